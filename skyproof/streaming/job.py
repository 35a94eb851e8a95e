"""Base class for streaming jobs with exactly-once output across restarts."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyproof.sources import storage

_BATCH_COLUMN = "batch"


class StreamJob:
    """A group of streaming queries that store their tables and checkpoints under one folder.

    Recreating the same job with the same folder resumes it from its checkpoints.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._writers: list[DataStreamWriter] = []

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writers = (
            writer.trigger(**trigger) if trigger else writer for writer in self._writers
        )
        return [writer.start() for writer in writers]

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def table(self, name: str) -> DataFrame:
        """Read all rows written so far to the named output table."""
        return self.spark.read.parquet(self._path(name)).drop(_BATCH_COLUMN)

    def _write(self, stream: DataFrame, name: str) -> None:
        """Register a query that appends the stream to a table."""
        self._add(
            name, stream.writeStream.format("parquet").option("path", self._path(name))
        )

    def _for_each_batch(
        self,
        stream: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Register a query that calls ``handler(rows, batch_id)``; a crash may replay a batch."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            # Stage the batch so that state is updated once, however often the rows are read. Read
            # it with the job's session, which, unlike the stream's, has adaptive query execution.
            with storage.staged(rows, self.spark) as staged_rows:
                # The first batch creates the tables; later batches can be skipped if empty.
                if batch_id == 0 or not staged_rows.isEmpty():
                    handler(staged_rows, batch_id)

        self._add(name, stream.writeStream.outputMode(mode).foreachBatch(process_batch))

    def _append(self, name: str, batch_id: int, rows: DataFrame) -> None:
        """Append a batch to a table idempotently, skipping it if it was already written."""
        folder = self._path(name, f"{_BATCH_COLUMN}={batch_id}")
        if not storage.exists(self.spark, folder):
            storage.write_table(rows, folder)

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        self._writers.append(
            writer.option("checkpointLocation", self._path("progress", name))
        )

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.folder, *parts)
