"""Jobs that validate, ingest and score uploaded captures."""

from pyspark.sql import DataFrame, SparkSession

from skyproof.incremental.uploads import CurrentCaptures, UploadArchive
from skyproof.models.bundle import load_latest_bundle
from skyproof.models.detector import decide_steps
from skyproof.operators import cleaning, features
from skyproof.plans.inputs import resolve_output_folder
from skyproof.sources import captures, csv_files
from skyproof.sources.storage import checkpoint
from skyproof.sources.tables import read_table

BY_FILE = features.WindowLayout(source=("file_id",), position="line_no")


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload's required columns, label column and valid line count before ingestion."""
    return captures.build_file_report(
        captures.split_uploads(read_table(spark, data_dir, "log_files"))
    )


def ingest_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new uploads into a typed readings table and quarantine invalid files and lines."""
    archive = UploadArchive(
        spark, resolve_output_folder(spark, output_dir, "upload-archive")
    )
    archive.ingest(read_table(spark, data_dir, "log_files"))
    return archive.readings()


def upsert_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploads by day, replacing re-uploaded captures, and return a capture summary."""
    table = CurrentCaptures(
        spark, resolve_output_folder(spark, output_dir, "current-captures")
    )
    table.catch_up(read_table(spark, data_dir, "log_files"), "uploaded_at")
    return table.summary()


def score_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each upload's time steps with the latest detector and write the verdicts as CSV.

    Track and epoch windows are partitioned by file, so uploads are scored independently.
    """
    chunks_df = captures.split_uploads(read_table(spark, data_dir, "log_files"))
    readings_df = checkpoint(cleaning.drop_labels(captures.readings(chunks_df)))
    step_key = ["file_id", "time_step"]
    features_df = features.derive(readings_df, layout=BY_FILE)
    verdicts_df = decide_steps(
        load_latest_bundle(spark, data_dir), features_df, step_key
    )
    folder = resolve_output_folder(spark, output_dir, "upload-verdicts")
    csv_files.write_csv(verdicts_df, folder, order_by=step_key)
    return csv_files.read_csv(spark, folder, verdicts_df.schema)
