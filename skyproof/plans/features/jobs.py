"""Jobs for data cleaning, individual feature groups and the complete feature tables.

Unless documented otherwise, each job returns one row per valid training reading and fills undefined
features with 0.
"""

import posixpath
from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, percentile_approx, when

from skyproof import columns
from skyproof.columns import FEATURES, IDENTIFIERS, LABEL, MEASUREMENTS, PHASE_FLAG
from skyproof.incremental.features import FeatureTable
from skyproof.operators import cleaning, features, runs
from skyproof.plans.inputs import resolve_output_folder, training_readings
from skyproof.session import run_concurrently
from skyproof.sources.feature_tables import FeatureTables
from skyproof.sources.storage import checkpoint, workspace, write_table
from skyproof.sources.tables import get_latest_release, read_table

# The sketch's relative rank error is at most 1 / APPROX_QUANTILE_ACCURACY.
APPROX_QUANTILE_ACCURACY = 5000


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and parse the measurements, and drop rows with any corrupt measurement."""
    return training_readings(spark, data_dir).select(*IDENTIFIERS, *MEASUREMENTS, LABEL)


def correlator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute early, prompt and late correlator symmetry and power, which spoofing distorts."""
    features_df = training_readings(spark, data_dir).withColumns(
        features.correlator_shape_features()
    )
    return _select_zero_filled(features_df, columns.CORRELATOR_FEATURES)


def doppler_range_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each satellite's range rate with the velocity implied by its Doppler shift."""
    features_df = _derive_track_features(spark, data_dir, features.doppler_consistency)
    return _select_zero_filled(features_df, columns.DOPPLER_FEATURES)


def phase_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first and second differences of carrier phase, which expose injected signals."""
    features_df = _derive_track_features(spark, data_dir, features.phase_continuity)
    return _select_zero_filled(features_df, columns.PHASE_FEATURES)


def cn0_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure C/N0 stability over a rolling window of each satellite's last five readings."""
    return _select_zero_filled(
        _derive_track_features(spark, data_dir, features.cn0_stability),
        columns.CN0_FEATURES,
    )


def timing_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of signal travel time from its rolling mean, a replay indicator."""
    features_df = _derive_track_features(spark, data_dir, features.timing_consistency)
    return _select_zero_filled(features_df, columns.TIMING_FEATURES)


def signal_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tracking quality cross-checks and code delay deviation from its rolling mean."""
    features_df = _derive_track_features(spark, data_dir, features.signal_quality)
    return _select_zero_filled(features_df, columns.QUALITY_FEATURES)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag-1 and lag-2 values of five signals from the same satellite."""
    return _select_zero_filled(
        _derive_track_features(spark, data_dir, features.signal_history),
        columns.LAG_FEATURES,
    )


def constellation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading's C/N0 and Doppler with all readings of the same receiver and epoch."""
    features_df = features.derive(read_table(spark, data_dir, "train_obs"), groups=())
    return _select_zero_filled(features_df, columns.CONSTELLATION_FEATURES)


def phase_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phase-jump limit (exact 99th percentile of training phase changes) as one row."""
    phase_changes_df = features.select_phase_changes(
        _derive_track_features(spark, data_dir, features.phase_continuity)
    )
    return features.compute_phase_limits(checkpoint(phase_changes_df))


def phase_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate phase-jump limit as one row; the sketch needs no checkpoint."""
    phase_changes_df = features.select_phase_changes(
        _derive_track_features(spark, data_dir, features.phase_continuity)
    )
    phase_limit = percentile_approx(
        "phase_delta_abs", features.PHASE_LIMIT_QUANTILE, APPROX_QUANTILE_ACCURACY
    )
    return phase_changes_df.agg(
        count("*").alias("n_values"), phase_limit.alias("phase_limit")
    )


def phase_jump_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag phase jumps in new readings using the limit fitted on the training readings."""
    phase_limit = features.fit_phase_limit(read_table(spark, data_dir, "train_obs"))
    features_df = _derive_track_features(
        spark, data_dir, features.phase_continuity, "test_obs"
    )
    return features.finalize_features(features_df, phase_limit).select(
        "row_id", "phase_delta_abs", PHASE_FLAG
    )


def track_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned readings in track order, with global and per-track row numbers."""
    layout = features.BY_RECEIVER
    readings_df = checkpoint(clean_observations(spark, data_dir))
    numbered_df = runs.add_global_and_group_row_numbers(
        readings_df, layout.track, layout.order, "row_pos", "track_pos"
    )
    numbered_df = numbered_df.withColumn(
        "track_pos", when(isnotnull("prn"), col("track_pos"))
    )
    output_path = resolve_output_folder(spark, output_dir, "tracks")
    output_df = write_table(checkpoint(numbered_df).orderBy("row_pos"), output_path)
    return output_df.select("row_id", *layout.track, "rx_time", "row_pos", "track_pos")


def feature_tables(train_df: DataFrame, test_df: DataFrame) -> FeatureTables:
    """Derive training and test features separately, using the training phase limit for both.

    The training label becomes ``spoofed``; any test label is dropped. Only the phase changes used
    to fit the limit are materialized, so save the tables before reading them repeatedly.
    """
    fit_train = partial(features.fit_features, cleaning.parse_label_strict(train_df))
    derive_test = partial(features.derive, cleaning.drop_labels(test_df))
    (train_features_df, phase_limit), test_features_df = run_concurrently(
        call, [fit_train, derive_test]
    )
    return FeatureTables(
        train_features_df,
        features.finalize_features(test_features_df, phase_limit),
        phase_limit,
    )


@workspace()
def build_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 43 features for the training and test sets; return both, tagged by ``data_set``."""
    output_path = resolve_output_folder(spark, output_dir, "features")
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("train_obs", "test_obs")
    )
    feature_tables(train_df, test_df).save(output_path)
    combined_df = FeatureTables.load(spark, output_path).combined()
    return combined_df.select("data_set", *IDENTIFIERS, *MEASUREMENTS, *FEATURES, LABEL)


def incremental_feature_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update features for new readings in daily batches, recomputing rows affected by late data.

    Each release has its own phase limit and therefore its own table.
    """
    release = get_latest_release(spark, data_dir)
    base_path = resolve_output_folder(spark, output_dir, "feature-table")
    table = FeatureTable(
        spark, posixpath.join(base_path, str(release.bundle_id)), release.phase_limit
    )
    table.catch_up(read_table(spark, data_dir, "test_obs"), "received_at")
    return table.read().select("row_id", "receiver_id", "arrival_day", *FEATURES)


def _derive_track_features(
    spark: SparkSession,
    data_dir: str,
    feature_group: features.FeatureGroup,
    table_name: str = "train_obs",
) -> DataFrame:
    return features.derive(
        read_table(spark, data_dir, table_name), [feature_group], constellation=False
    )


def _select_zero_filled(
    features_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    return cleaning.fill_non_finite(features_df.select("row_id", *feature_cols))
