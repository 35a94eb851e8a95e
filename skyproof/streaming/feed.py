"""Streaming sources for readings and scores, with watermarks that track time step completion.

A feed delivers rows in ``received_at`` order. A row that arrives more than ``MAX_DELAY_S`` after
its time step is late, so a step is complete once the feed has advanced that far past it. A row with
a null ``receiver_id`` is a *heartbeat*: it only advances the watermark, so that steps still
complete on an idle feed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, least, lit, timestamp_seconds
from pyspark.sql.types import StructType

from skyproof.functions.clock import MAX_DELAY_S, is_late
from skyproof.sources.tables import SCHEMAS

EVENT_TIME = "event_time"

# Sentinel in Unix seconds that exceeds any real timestamp, even one mistakenly in milliseconds.
END_OF_FEED_S = 4_000_000_000_000

_WATERMARK_DELAY = f"{MAX_DELAY_S + 1} seconds"


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that appear in a folder, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def create_heartbeat(
    spark: SparkSession, table: str, time_s: int = 2 * END_OF_FEED_S
) -> DataFrame:
    """Create a heartbeat for ``table`` at ``time_s`` (Unix seconds). The default ends the feed."""
    heartbeat = spark.sql(
        "SELECT timestamp_seconds(:at) AS received_at", {"at": time_s}
    )
    return heartbeat.to(StructType.fromDDL(SCHEMAS[table]))


def drop_heartbeats(feed: DataFrame) -> DataFrame:
    """Remove heartbeat rows from the feed."""
    return feed.filter(isnotnull("receiver_id"))


def filter_on_time(feed: DataFrame) -> DataFrame:
    """Return the rows that arrived on time, excluding heartbeats."""
    return drop_heartbeats(feed).filter(~is_late())


def with_event_time(
    rows: DataFrame, feed: DataFrame, step: Column | str = "time_step"
) -> DataFrame:
    """Add ``step`` to on-time rows as ``EVENT_TIME``, with a watermark that tracks step completion.

    With a watermark on time steps alone, one logger whose clock runs ahead would cause rows from
    all others to be dropped as late. Spark uses the minimum of a query's watermarks, so a second
    one on the collector's arrival time bounds it. No on-time row is ever dropped, regardless of
    micro-batch boundaries.
    """

    def select_markers(df: DataFrame) -> DataFrame:
        return df.select(
            *(col("received_at").alias(name) for name in (EVENT_TIME, "_tick"))
        )

    by_step = (
        rows.withColumn(EVENT_TIME, timestamp_seconds(least(step, lit(END_OF_FEED_S))))
        .unionByName(
            select_markers(feed.filter(isnull("receiver_id"))), allowMissingColumns=True
        )
        .withWatermark(EVENT_TIME, _WATERMARK_DELAY)
    )
    by_arrival = select_markers(feed).withWatermark(EVENT_TIME, _WATERMARK_DELAY)
    # Referencing the event time prevents predicate pushdown, so the marker rows are dropped only
    # after they have advanced the watermarks.
    is_marker = col(EVENT_TIME).eqNullSafe(col("_tick"))
    return (
        by_step.unionByName(by_arrival, allowMissingColumns=True)
        .filter(~is_marker)
        .drop("_tick")
    )


def buffer_until_step_complete(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Deduplicate and buffer on-time rows in Spark's state store until their time step is complete.

    In append mode, each micro-batch then contains only complete steps, all later than those of
    previous batches. State is keyed by the entire row, so a high-volume receiver is spread across
    all partitions.
    """
    watermarked = with_event_time(rows, feed)
    return watermarked.groupBy(*watermarked.columns).count().drop(EVENT_TIME, "count")
