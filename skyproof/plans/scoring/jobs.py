"""Jobs that score new readings with the latest released detector and compare releases."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from skyproof.columns import LABEL, STEP_KEY
from skyproof.models import diagnostics, explanations
from skyproof.models.bundle import Bundle, load_latest_bundle, load_released_bundles
from skyproof.models.detector import decide_steps
from skyproof.operators import attacks, features, signals, verdicts
from skyproof.plans.inputs import resolve_output_folder, training_readings
from skyproof.sources import csv_files
from skyproof.sources.storage import publishing, write_table
from skyproof.sources.tables import get_latest_release, read_table


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each new reading's feature vector in the feature order saved with the detector."""
    release = get_latest_release(spark, data_dir)
    features_df = _derive_features(spark, data_dir)
    input_vector = features.build_input_vector(
        features_df, release.feature_names, release.phase_limit
    )
    return features_df.select("row_id", input_vector.alias("inputs"))


def boosted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted-tree log-odds and spoofing probability for each new reading."""
    return _score_new_readings(spark, data_dir).select("row_id", "margin", "proba")


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the isolation forest's mean path length and anomaly score for each new reading."""
    return _score_new_readings(spark, data_dir).select("row_id", "mean_path", "anomaly")


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both base scores, the stacker's probability and the prediction per new reading."""
    scored_df = _score_new_readings(spark, data_dir).fillna({"time_step": 0})
    return scored_df.select(
        "row_id", *STEP_KEY, "proba", "anomaly", "final_proba", "flagged"
    )


def explain_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each flagged reading by the contribution of each physical check to its score."""
    return explanations.explain_flagged(
        load_latest_bundle(spark, data_dir), _derive_features(spark, data_dir)
    )


def confirmed_attack_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one report, with supporting evidence, per attack confirmed by a site's receivers."""
    receivers_df, iono_maps_df = (
        read_table(spark, data_dir, name) for name in ("receivers", "iono_maps")
    )
    baselines_df = signals.fit_receiver_baselines(training_readings(spark, data_dir))
    reports_df = attacks.find_confirmed_attacks(
        _score_new_readings(spark, data_dir), receivers_df, baselines_df, iono_maps_df
    )
    return write_table(
        reports_df, resolve_output_folder(spark, output_dir, "attack-reports")
    )


def top_novel_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each receiver's ten most anomalous unflagged readings as potential new attacks."""
    return diagnostics.novel_anomalies(_score_new_readings(spark, data_dir))


def predict_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a verdict for every template line and return the predictions read back from CSV.

    Writes the predictions to ``verdicts`` in template order and the class counts to ``counts``.
    """
    predictions_df = _fill_verdict_template(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "prediction")
    with publishing(spark, folder) as temp_folder:
        csv_files.write_csv(
            predictions_df,
            posixpath.join(temp_folder, "verdicts"),
            order_by=["line_id"],
        )
        written_df = csv_files.read_csv(
            spark, posixpath.join(temp_folder, "verdicts"), predictions_df.schema
        )
        csv_files.write_csv(
            verdicts.verdict_distribution(written_df),
            posixpath.join(temp_folder, "counts"),
        )
    return csv_files.read_csv(
        spark, posixpath.join(folder, "verdicts"), predictions_df.schema
    )


def verdict_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the genuine and spoofed verdicts in the filled template."""
    return verdicts.verdict_distribution(_fill_verdict_template(spark, data_dir))


def bundle_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each release to its own folder, reload it and compare its scores with the original's."""
    root = resolve_output_folder(spark, output_dir, "bundles")
    original_bundles = load_released_bundles(spark, data_dir)
    reloaded_bundles = {}
    for bundle_id, bundle in original_bundles.items():
        folder = posixpath.join(root, str(bundle_id))
        bundle.save(spark, folder)
        reloaded_bundles[bundle_id] = Bundle.load(spark, folder)
    return diagnostics.compare_copies(
        _derive_features(spark, data_dir), original_bundles, reloaded_bundles
    )


def backtest_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each release's time step verdicts against the labelled readings."""
    labelled_df = _derive_features(spark, data_dir, "train_obs")
    return diagnostics.backtest(labelled_df, load_released_bundles(spark, data_dir))


def staged_validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's loss after every tree and early stopping point on labelled data."""
    labelled_df = _derive_features(spark, data_dir, "train_obs")
    losses_df = diagnostics.staged_loss(
        labelled_df, load_released_bundles(spark, data_dir)
    )
    return diagnostics.early_stopping(losses_df, ["bundle_id"])


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 30 features by split count in each release's boosted trees."""
    bundles_df = read_table(spark, data_dir, "model_bundles")
    nodes_df = read_table(spark, data_dir, "boost_nodes")
    return diagnostics.top_features(bundles_df, nodes_df, ["bundle_id"])


def _derive_features(
    spark: SparkSession, data_dir: str, table: str = "test_obs"
) -> DataFrame:
    return features.derive(read_table(spark, data_dir, table))


def _score_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_latest_bundle(spark, data_dir).score(_derive_features(spark, data_dir))


def _fill_verdict_template(spark: SparkSession, data_dir: str) -> DataFrame:
    step_verdicts_df = decide_steps(
        load_latest_bundle(spark, data_dir), _derive_features(spark, data_dir)
    )
    template_df = read_table(spark, data_dir, "verdict_template")
    return verdicts.fill_template(
        template_df, step_verdicts_df.select(*STEP_KEY, LABEL, "confidence")
    )
