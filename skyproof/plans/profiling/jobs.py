"""Data quality, class balance and distribution profiles of the readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyproof.columns import LABEL, MODEL_INPUTS, RAW_NAMES, SIGNALS
from skyproof.operators import features, profiles, quality, signals, splits
from skyproof.plans.inputs import training_readings
from skyproof.sources.tables import read_table

NORMAL_RANGE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def corrupt_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which receivers and measurements cause rows to be dropped in cleaning, and why."""
    train_df, test_df = (
        read_table(spark, data_dir, f"{name}_obs").withColumn("data_set", lit(name))
        for name in ("train", "test")
    )
    return quality.count_corrupt_cells(
        train_df.drop(LABEL).unionByName(test_df), ["data_set", "receiver_id"]
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each receiver's resent, late and out-of-order readings, which distort its tracks."""
    return quality.count_delivery_issues(read_table(spark, data_dir, "train_obs"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training readings per class to show the class imbalance."""
    return splits.class_distribution(training_readings(spark, data_dir))


def feature_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every model input per class, to see which physical checks separate the classes."""
    features_df, _ = features.fit_features(read_table(spark, data_dir, "train_obs"))
    return profiles.profile_by_class(features_df, MODEL_INPUTS)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the model inputs and the label to find redundant and predictive features."""
    features_df, _ = features.fit_features(read_table(spark, data_dir, "train_obs"))
    return profiles.compute_correlations(features_df, (*MODEL_INPUTS, LABEL))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model input's drift since training, to indicate when to retrain."""
    train_df, phase_limit = features.fit_features(
        read_table(spark, data_dir, "train_obs")
    )
    test_df = features.finalize_features(
        features.derive(read_table(spark, data_dir, "test_obs")), phase_limit
    )
    return profiles.compute_drift(train_df, test_df, MODEL_INPUTS)


def signal_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal range of every measurement, per satellite and class."""
    readings_df = signals.filter_tracked_readings(
        training_readings(spark, data_dir)
    ).fillna({LABEL: 0})
    ranges_df = profiles.compute_normal_ranges(
        readings_df.withColumnsRenamed(RAW_NAMES),
        ["prn", LABEL],
        [RAW_NAMES[name] for name in SIGNALS],
        NORMAL_RANGE_QUANTILES,
    )
    return ranges_df.withColumnRenamed("feature", "measurement")
