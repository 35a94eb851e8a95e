"""Incremental tables of readings ingested from uploaded captures."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from skyproof.incremental.daily import Changes, DailyTable
from skyproof.operators.joins import broadcast_if_small
from skyproof.sources import captures
from skyproof.sources.captures import FILE_COLUMNS, READING_SCHEMA
from skyproof.sources.storage import checkpoint
from skyproof.sources.store import (
    BatchStore,
    PartitionOverwrite,
    get_distinct_partitions,
)

CAPTURE_KEY = ["receiver_id", "file_name"]

_FILE_SCHEMA = (
    "file_id BIGINT, receiver_id BIGINT, file_name STRING, uploaded_at TIMESTAMP"
)


class UploadArchive:
    """An archive that ingests each upload's readings exactly once and quarantines invalid data."""

    def __init__(self, spark: SparkSession, folder: str):
        schemas = {
            "files": f"{_FILE_SCHEMA}, status STRING",
            "readings": READING_SCHEMA,
            "quarantine": "file_id BIGINT, line_no BIGINT, reason STRING, text STRING",
        }
        self._store = BatchStore(spark, folder, schemas)

    def readings(self) -> DataFrame:
        """Return the valid readings from all accepted files."""
        return self._store.read("readings")

    def quarantine(self) -> DataFrame:
        """Return the quarantined files and lines with their rejection reasons."""
        return self._store.read("quarantine")

    def ingest(self, uploads_df: DataFrame) -> None:
        """Ingest the uploads whose ``file_id`` is not yet in the archive."""
        new_df = uploads_df.join(
            self._store.read("files").select("file_id"), "file_id", "left_anti"
        )
        chunks_df = checkpoint(captures.split_uploads(new_df))
        if chunks_df.isEmpty():
            return
        batch_no = len(self._store)
        self._store.apply(
            files=PartitionOverwrite(chunks_df.filter(col("chunk_no") == 0), batch_no),
            readings=PartitionOverwrite(captures.readings(chunks_df), batch_no),
            quarantine=PartitionOverwrite(captures.quarantine(chunks_df), batch_no),
        )


class CurrentCaptures(DailyTable):
    """Readings from the latest accepted upload of each capture.

    Readings are partitioned by ingestion batch. A new batch adds its own partition and rewrites
    those containing an upload it supersedes. Upload history is re-aggregated only for captures in
    the batch. The result is independent of batch order and size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schemas = {
            "uploads": f"{_FILE_SCHEMA}, batch_no INT",
            "readings": f"{READING_SCHEMA}, batch_no INT",
        }
        super().__init__(spark, folder, schemas, "file_id")

    def readings(self) -> DataFrame:
        """Return the valid readings from the current uploads."""
        return self._store.read("readings").drop("batch_no")

    def summary(self) -> DataFrame:
        """Return each capture's current upload, upload count, row count and time step range."""
        file_stats_df = (
            self.readings()
            .groupBy("file_id")
            .agg(
                count("*").alias("n_rows"),
                F.min("time_step").alias("first_step"),
                F.max("time_step").alias("last_step"),
            )
        )
        return (
            self._store.read("uploads")
            .groupBy(*CAPTURE_KEY)
            .agg(
                _latest_upload()["file_id"].alias("file_id"),
                count_distinct("file_id").alias("n_uploads"),
            )
            .join(file_stats_df, "file_id", "left")
            .fillna({"n_rows": 0})
            .select(
                *CAPTURE_KEY,
                "file_id",
                "n_uploads",
                "n_rows",
                "first_step",
                "last_step",
            )
        )

    def _changes(self, day: date, rows: DataFrame) -> Changes:
        batch_no = len(self._store)
        chunks_df = checkpoint(
            captures.split_uploads(rows).filter(captures.is_accepted())
        )
        new_uploads_df = chunks_df.filter(col("chunk_no") == 0).select(
            *FILE_COLUMNS, lit(batch_no).alias("batch_no")
        )
        affected_keys_df = broadcast_if_small(new_uploads_df.select(*CAPTURE_KEY))
        changes_df = broadcast_if_small(
            self._store.read("uploads")
            .join(affected_keys_df, CAPTURE_KEY, "left_semi")
            .unionByName(new_uploads_df)
            .groupBy(*CAPTURE_KEY)
            .agg(
                _latest_upload().alias("new"),
                _latest_upload(col("batch_no") < batch_no).alias("old"),
            )
            .filter(~col("new.file_id").eqNullSafe(col("old.file_id")))
            .select("new", "old")
        )
        stale_partitions = get_distinct_partitions(
            changes_df.filter(isnotnull("old")), "old.batch_no"
        )
        file_id = col("file_id")
        unchanged_df = self._store.read("readings", stale_partitions).join(
            changes_df, file_id == col("old.file_id"), "left_anti"
        )
        latest_chunks_df = chunks_df.join(
            changes_df, file_id == col("new.file_id"), "left_semi"
        )
        inserts_df = captures.readings(latest_chunks_df)
        merged_df = unchanged_df.unionByName(
            inserts_df.withColumn("batch_no", lit(batch_no))
        )
        return {
            "uploads": PartitionOverwrite(new_uploads_df, batch_no),
            "readings": PartitionOverwrite(
                merged_df, col("batch_no"), stale_partitions
            ),
        }


def _latest_upload(condition: Column | bool = True) -> Column:
    return F.max(when(lit(condition), struct("uploaded_at", "file_id", "batch_no")))
