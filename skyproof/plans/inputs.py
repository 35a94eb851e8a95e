"""Shared input loaders and output path resolution for jobs."""

from pyspark.sql import DataFrame, SparkSession

from skyproof.operators import cleaning, metrics
from skyproof.sources.storage import new_folder_path
from skyproof.sources.tables import read_table


def training_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the labelled training readings."""
    return cleaning.clean(read_table(spark, data_dir, "train_obs"))


def load_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the readings to be scored."""
    return cleaning.clean(read_table(spark, data_dir, "test_obs"))


def archived_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived scores with a valid probability, treating unlabelled rows as genuine."""
    return metrics.prepare_labelled_scores(read_table(spark, data_dir, "score_archive"))


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a new path under the shared directory."""
    return output_dir or new_folder_path(spark, purpose)
