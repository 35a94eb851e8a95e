"""Interpretable, physics-based checks on the readings that require no model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from skyproof.operators import features, geometry, signals
from skyproof.plans.inputs import (
    load_new_readings,
    resolve_output_folder,
    training_readings,
)
from skyproof.sources.storage import checkpoint, write_table
from skyproof.sources.tables import read_table


def satellite_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise phase jumps and Doppler-pseudorange residuals per satellite."""
    tracked_df = read_table(spark, data_dir, "train_obs").filter(isnotnull("prn"))
    feature_groups = [features.doppler_consistency, features.phase_continuity]
    features_df = checkpoint(
        features.derive(tracked_df, feature_groups, constellation=False).select(
            "receiver_id", "prn", "phase_delta_abs", "doppler_pseudorange_residual_abs"
        )
    )
    phase_limit = features.compute_phase_limits(features_df).first().phase_limit
    return signals.summarise_satellite_integrity(
        features.finalize_features(features_df, phase_limit)
    )


def single_satellite_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find epochs where exactly one satellite is an outlier, indicating a targeted attack."""
    return signals.find_single_satellite_outliers(
        read_table(spark, data_dir, "test_obs")
    )


def meaconing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find epochs where many satellite signals are suddenly delayed, indicating a rebroadcast."""
    return signals.detect_meaconing(load_new_readings(spark, data_dir))


def cycle_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find epochs where carrier phase is inconsistent with Doppler, as in a spoofer takeover."""
    return signals.detect_cycle_slips(load_new_readings(spark, data_dir))


def track_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into continuous arcs to show unusually low or high signal strength variance."""
    return signals.build_track_arcs(training_readings(spark, data_dir))


def receiver_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each receiver on its first hour of readings and write the baselines."""
    baselines_df = signals.fit_receiver_baselines(training_readings(spark, data_dir))
    return write_table(
        baselines_df, resolve_output_folder(spark, output_dir, "baselines")
    )


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new reading's deviation from its receiver's baseline."""
    baselines_df = signals.fit_receiver_baselines(training_readings(spark, data_dir))
    return signals.compute_baseline_deviation(
        load_new_readings(spark, data_dir), baselines_df
    )


def ionosphere_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each time step's code delay with the ionosphere map's prediction at the receiver."""
    receivers_df, iono_maps_df = (
        read_table(spark, data_dir, name) for name in ("receivers", "iono_maps")
    )
    return signals.compute_ionosphere_excess(
        load_new_readings(spark, data_dir), receivers_df, iono_maps_df
    )


def constellation_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each epoch's ranges and Doppler shifts fit one position and the ephemerides."""
    ephemerides_df, receivers_df = (
        read_table(spark, data_dir, name) for name in ("ephemerides", "receivers")
    )
    return geometry.check_epochs(
        load_new_readings(spark, data_dir), ephemerides_df, receivers_df
    )
