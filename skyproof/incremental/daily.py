"""Incremental daily ingestion of a growing table, including its latest, incomplete day."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, concat_ws, count, xxhash64

from skyproof.functions.clock import utc_day
from skyproof.sources.store import PartitionAppend, BatchStore, PartitionOverwrite

Changes = dict[str, PartitionOverwrite | PartitionAppend]


class DailyTable(ABC):
    """A stored table that ingests each row exactly once, even if a day arrives in several batches.

    Merged row ids are partitioned by day and written in the same commit as the resulting changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str], row_id: str
    ):
        self._store = BatchStore(
            spark, folder, {**schemas, "merged": f"{row_id} BIGINT"}
        )
        self._row_id = row_id

    def catch_up(self, source_df: DataFrame, arrival_col: str) -> None:
        """Merge each UTC day of ``arrival_col`` whose checksum is new or changed, oldest first."""
        checksum_expr = concat_ws("/", count("*"), bit_xor(xxhash64(self._row_id)))
        for day, checksum in sorted(
            source_df.groupBy(utc_day(arrival_col)).agg(checksum_expr).collect()
        ):
            if self._store.progress.get(str(day)) != checksum:
                start = datetime.combine(day, time(), UTC)
                in_day = (col(arrival_col) >= start) & (
                    col(arrival_col) < start + timedelta(days=1)
                )
                self.merge(day, source_df.filter(in_day), checksum)

    def merge(self, day: date, rows: DataFrame, checksum: str | None = None) -> None:
        """Merge a day's rows, skipping those already ingested."""
        partition = day.toordinal()
        if partition in self._store.parts("merged"):
            rows = rows.join(
                self._store.read("merged", [partition]), self._row_id, "left_anti"
            )
            if rows.isEmpty():
                return
        self._store.apply(
            {str(day): checksum},
            merged=PartitionAppend(rows, partition),
            **self._changes(day, rows),
        )

    @abstractmethod
    def _changes(self, day: date, rows: DataFrame) -> Changes:
        """Return the partition writes for the new rows, keyed by table name."""
