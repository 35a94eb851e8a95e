"""Jobs that prepare training data, train the detector and evaluate its design."""

import posixpath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, struct, when

from skyproof.columns import LABEL, MODEL_INPUTS
from skyproof.functions.numeric import double_array, is_finite
from skyproof.models import (
    detector,
    diagnostics,
    isolation,
    releases,
    stacking,
    studies,
    trees,
)
from skyproof.models.bundle import Bundle, load_latest_bundle
from skyproof.models.examples import Assignment, Counts, Examples, may_be_drawn
from skyproof.models.settings import RELEASE, DetectorSettings
from skyproof.operators import features, splits
from skyproof.plans.inputs import (
    archived_scores,
    resolve_output_folder,
    training_readings,
)
from skyproof.sources.feature_tables import FeatureTables
from skyproof.sources.storage import (
    checkpoint,
    publishing,
    workspace,
    write_json,
    write_table,
)
from skyproof.sources.tables import read_table


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sample weights so that both classes contribute equally to training."""
    labels_df = _load_labels(spark, data_dir)
    return labels_df.withColumn(
        "weight", splits.balanced_weight(splits.count_rows_by_class(labels_df))
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training readings to five shuffled folds, stratified by class."""
    return splits.assign_stratified_folds(_load_labels(spark, data_dir))


def time_ordered_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the training readings chronologically and write them partitioned by ``side``."""
    split_df = splits.split_by_time(training_readings(spark, data_dir))
    written_df = write_table(
        split_df, resolve_output_folder(spark, output_dir, "split"), partition_by="side"
    )
    return written_df.select("row_id", "time_step", "side")


@workspace()
def train_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DetectorSettings = RELEASE,
) -> DataFrame:
    """Train a detector, save its bundle and reports, and return the out-of-fold scores."""
    folder = resolve_output_folder(spark, output_dir, "training")
    with publishing(spark, folder) as temp_folder:
        features_df, phase_limit = _materialize_features(spark, data_dir)
        detector.save_training(
            detector.train(features_df, phase_limit, settings), features_df, temp_folder
        )
    return spark.read.parquet(posixpath.join(folder, "out_of_fold"))


def trained_detector_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DetectorSettings = RELEASE,
) -> DataFrame:
    """Train a detector and evaluate its out-of-fold verdicts per time step, as in production."""
    folder = resolve_output_folder(spark, output_dir, "training")
    train_detector(spark, data_dir, folder, settings)
    metrics = spark.read.parquet(
        posixpath.join(folder, "reports", "step_quality")
    ).first()
    metric_columns = {
        name: lit(metrics[name]).cast("double") for name in ("weighted_f1", "auc")
    }
    return spark.read.parquet(posixpath.join(folder, "out_of_fold_steps")).withColumns(
        metric_columns
    )


@workspace()
def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DetectorSettings = RELEASE,
) -> DataFrame:
    """Train a candidate and promote it if it beats the current release on a time-based holdout.

    Writes the ``candidate`` with its reports, ``decision.json`` and the three model tables. Skips
    training if the fit split has only one class. Returns both detectors' results per holdout step.
    """
    split_df = splits.split_by_time(training_readings(spark, data_dir)).fillna(
        {LABEL: 0}
    )
    train_df, holdout_df = (
        split_df.where(col("side") == side) for side in ("fit", "holdout")
    )
    class_counts = splits.count_rows_by_class(train_df)
    current = load_latest_bundle(spark, data_dir)
    candidate = None
    with publishing(
        spark, resolve_output_folder(spark, output_dir, "release")
    ) as temp_folder:
        if all(class_counts):
            folder = posixpath.join(temp_folder, "candidate")
            features_df, phase_limit = features.fit_features(train_df, store=True)
            detector.save_training(
                detector.train(features_df, phase_limit, settings), features_df, folder
            )
            candidate = Bundle.load(spark, posixpath.join(folder, "bundle"))
        comparison = releases.compare(features.derive(holdout_df), current, candidate)
        releases.write_releases(
            spark, data_dir, temp_folder, candidate if comparison.promoted else None
        )
        metrics = {
            "candidate_threshold": candidate and candidate.decision_threshold,
            "current_f1": comparison.current_f1,
            "candidate_f1": comparison.candidate_f1,
        }
        decision = metrics | {"promoted": comparison.promoted}
        write_json(spark, posixpath.join(temp_folder, "decision.json"), decision)
    return comparison.steps.select(
        "*",
        lit(sum(class_counts)).cast("bigint").alias("n_fit"),
        *(lit(value).cast("double").alias(name) for name, value in metrics.items()),
        lit(comparison.promoted).alias("promoted"),
    )


@workspace()
def boosted_trees_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DetectorSettings = RELEASE,
) -> DataFrame:
    """Fit boosted trees with early stopping on a time-based holdout and return the holdout scores.

    Writes the holdout loss after every tree to ``losses`` and the best model to ``boost_nodes``.
    """
    with publishing(
        spark, resolve_output_folder(spark, output_dir, "holdout")
    ) as temp_folder:
        split_df = studies.holdout_features(read_table(spark, data_dir, "train_obs"))
        holdout_result = studies.boost_with_holdout(split_df, settings.boosting)
        losses_df = diagnostics.loss_table(
            spark, {0: holdout_result.fit}, "model_no"
        ).drop("model_no")
        losses_df.write.parquet(posixpath.join(temp_folder, "losses"))
        nodes_df = spark.createDataFrame(
            pa.Table.from_pandas(trees.trees_to_nodes(holdout_result.fit.trees))
        )
        _with_input_names(nodes_df).write.parquet(
            posixpath.join(temp_folder, "boost_nodes")
        )
    return checkpoint(holdout_result.scores)


def isolation_forest_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the isolation forest on training readings of both classes and write its nodes."""
    raw_nodes_df = isolation.grow_nodes(
        _build_forest_examples(spark, data_dir), RELEASE.forest
    )
    is_internal = col("left_no") != trees.LEAF
    split_columns = ("left_no", "right_no", "feature", "split_value")
    nodes_df = _with_input_names(raw_nodes_df).select(
        "tree_no",
        "node_no",
        "node_depth",
        *(when(is_internal, col(name)).alias(name) for name in split_columns),
        "n_samples",
        "sample_ids",
    )
    return write_table(nodes_df, resolve_output_folder(spark, output_dir, "forest"))


@workspace()
def novelty_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers with an unsupervised isolation forest fitted on the training set only."""
    train_df, phase_limit = _materialize_features(spark, data_dir)
    examples = Examples.of(train_df, [Assignment(MODEL_INPUTS)])
    (forest,) = isolation.fit_forests(examples, RELEASE.forest)
    test_df = features.finalize_features(
        features.derive(read_table(spark, data_dir, "test_obs")), phase_limit
    )
    combined_df = FeatureTables(train_df, test_df, phase_limit).combined()
    anomaly_score = forest.anomaly(
        trees.leaf_sum(forest.trees, double_array(MODEL_INPUTS))
    )
    scored_df = checkpoint(
        combined_df.select("data_set", "row_id", anomaly_score.alias("anomaly"))
    )
    return scored_df.withColumn(
        "outlier", (col("anomaly") < isolation.OUTLIER_LIMIT).cast("int")
    )


def stacker_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced logistic regression that stacks tree probability and anomaly score."""
    return stacking.build_stacker_report(
        archived_scores(spark, data_dir).where(is_finite("anomaly"))
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic calibration map from archived scores to observed spoofing rates."""
    return stacking.fit_calibration_map(archived_scores(spark, data_dir))


@workspace()
def three_model_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add boosted trees on temporal features as a third base model and score the holdout set."""
    split_df = studies.holdout_features(read_table(spark, data_dir, "train_obs"))
    return checkpoint(studies.three_model_stack(split_df))


@workspace()
def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure validation F1 gains from physics and temporal features, anomaly score and tuning."""
    features_df, _ = _materialize_features(spark, data_dir)
    return studies.ablation(features_df)


@workspace()
def forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation, training only on earlier time blocks to avoid leakage."""
    return checkpoint(
        studies.forward_validation(read_table(spark, data_dir, "train_obs"))
    )


@workspace()
def unseen_site_validation(
    spark: SparkSession, data_dir: str, *, settings: DetectorSettings = RELEASE
) -> DataFrame:
    """Estimate detector performance at a new installation by holding out entire sites."""
    tables = (read_table(spark, data_dir, name) for name in ("train_obs", "receivers"))
    return studies.unseen_site_validation(*tables, settings)


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        training_readings(spark, data_dir).select("row_id", LABEL).fillna(0)
    )


def _materialize_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, float | None]:
    return features.fit_features(read_table(spark, data_dir, "train_obs"), store=True)


def _build_forest_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Build the forest's training examples, keeping features only for rows it may sample.

    For all other rows, only the phase delta is checkpointed, to compute the phase limit.
    """
    n_rows = training_readings(spark, data_dir).count()
    forest_settings = RELEASE.forest
    derived_df = features.derive(read_table(spark, data_dir, "train_obs"))
    is_candidate = may_be_drawn(
        0,
        n_rows,
        forest_settings.trees * forest_settings.sample_rows,
        forest_settings.seed,
    )
    checkpointed_df = checkpoint(
        derived_df.select(
            "phase_delta_abs", when(is_candidate, struct("*")).alias("row")
        )
    )
    phase_limit = features.compute_phase_limits(checkpointed_df).first().phase_limit
    candidates_df = features.finalize_features(
        checkpointed_df.where(isnotnull("row")).select("row.*"), phase_limit
    )
    return Examples(candidates_df, [Assignment(MODEL_INPUTS)], {0: Counts((n_rows, 0))})


def _with_input_names(nodes_df: DataFrame) -> DataFrame:
    feature_index = col("feature_no").cast("int")
    return nodes_df.withColumn("feature", get(lit(list(MODEL_INPUTS)), feature_index))
