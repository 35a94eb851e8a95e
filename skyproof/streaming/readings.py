"""Streaming jobs that consume a live feed of raw readings.

Out-of-order readings are buffered in Spark's state store, and each micro-batch of complete steps
then goes through the same operators as a stored table. This keeps streaming and batch results
consistent, and a large backlog is distributed across the cluster like any other input.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    unix_seconds,
    when,
)

from skyproof import columns
from skyproof.columns import IDENTIFIERS, MEASUREMENTS, STEP_KEY
from skyproof.functions.clock import HOUR, is_late, round_down
from skyproof.models.bundle import Bundle
from skyproof.models.detector import decide_steps
from skyproof.operators import cleaning, features, signals
from skyproof.operators.quality import ARRIVAL_ORDER
from skyproof.sources import storage
from skyproof.sources.store import BatchStore, PartitionOverwrite
from skyproof.streaming.feed import (
    EVENT_TIME,
    buffer_until_step_complete,
    drop_heartbeats,
    filter_on_time,
    with_event_time,
)
from skyproof.streaming.job import StreamJob

# Order tracks by time step first, so that a later step never changes an earlier step's features.
BY_STEP = features.WindowLayout(clock=("time_step", "rx_time"))

TRACK_FEATURES = (
    *columns.DOPPLER_FEATURES,
    *columns.PHASE_FEATURES,
    *columns.CN0_FEATURES,
    *columns.TIMING_FEATURES,
    *columns.LAG_FEATURES,
)


class IngestJob(StreamJob):
    """Write deduplicated valid readings to ``readings`` and late or corrupt rows to ``quarantine``.

    Duplicates share a time step, so the state store emits them all in one micro-batch, where the
    earliest arrival is kept. A reading is therefore written once its step is complete.
    """

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed.sparkSession, folder)
        rows = cleaning.normalize_columns(filter_on_time(feed))
        self._content = [name for name in rows.columns if name not in ARRIVAL_ORDER]
        arrivals = (
            with_event_time(rows.filter(cleaning.is_usable(rows)), feed)
            .groupBy(EVENT_TIME, *self._content, _arrival_hour())
            .agg(
                F.min(struct(*ARRIVAL_ORDER)).alias("first"), count("*").alias("n_rows")
            )
        )
        self._for_each_batch(arrivals.drop(EVENT_TIME), "readings", self._store)
        self._write(_select_quarantine_rows(feed), "quarantine")

    def result(self) -> DataFrame:
        """Count late, corrupt, resent and stored rows per receiver and arrival hour."""
        keys = ("receiver_id", _arrival_hour())
        counts = (
            self.table("quarantine")
            .select(*keys, "reason", lit(1).alias("n_rows"))
            .union(self.table("readings").select(*keys, lit("stored"), lit(1)))
            .unionByName(self.table("arrivals").withColumn("reason", lit("usable")))
            .groupBy("receiver_id", "hour_start")
            .pivot("reason", ["late", "corrupt", "usable", "stored"])
            .sum("n_rows")
            .fillna(0)
        )
        return counts.withColumn("usable", col("usable") - col("stored")).toDF(
            "receiver_id", "hour_start", "n_late", "n_corrupt", "n_resent", "n_stored"
        )

    def _store(self, arrivals: DataFrame, batch_id: int) -> None:
        deduplicated = arrivals.groupBy(*self._content).agg(
            F.min("first").alias("first")
        )
        readings = cleaning.clean(deduplicated.select("first.*", *self._content))
        counts = arrivals.groupBy("receiver_id", "hour_start").agg(
            F.sum("n_rows").alias("n_rows")
        )
        self._append("readings", batch_id, readings)
        self._append("arrivals", batch_id, counts)


class EpochStatisticsJob(StreamJob):
    """Write each epoch's summary statistics to ``epochs`` once its step is complete."""

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed.sparkSession, folder)
        input_columns = (
            "row_id",
            *STEP_KEY,
            "prn",
            "rx_time",
            *features.EPOCH_SIGNALS.values(),
        )
        readings = signals.filter_tracked_readings(
            cleaning.clean(filter_on_time(feed))
        ).select(*input_columns)
        self._for_each_batch(
            buffer_until_step_complete(readings, feed), "epochs", self._summarise
        )

    def result(self) -> DataFrame:
        """Return the statistics of all completed epochs."""
        return self.table("epochs")

    def _summarise(self, readings: DataFrame, batch_id: int) -> None:
        self._append("epochs", batch_id, signals.epoch_statistics(readings))


class _TrackJob(StreamJob, ABC):
    """Derive features for each micro-batch and write late or corrupt rows to ``quarantine``.

    The latest readings of each track are persisted in ``track_ends`` as history for the next batch.
    """

    def __init__(self, feed: DataFrame, folder: str, output: str, constellation: bool):
        super().__init__(feed.sparkSession, folder)
        self._output = output
        self._constellation = constellation
        readings = cleaning.clean(filter_on_time(feed)).select(
            *IDENTIFIERS, *MEASUREMENTS
        )
        if not constellation:
            # Idle channels and rows without a satellite are only needed for epoch-level features.
            readings = signals.filter_tracked_readings(readings)
        schemas = {"readings": readings.schema.toDDL()}
        self._track_ends = BatchStore(self.spark, self._path("track_ends"), schemas)
        self._for_each_batch(
            buffer_until_step_complete(readings, feed), output, self._advance
        )
        self._write(_select_quarantine_rows(feed), "quarantine")

    def result(self) -> DataFrame:
        """Return the output rows for all complete steps."""
        return self.table(self._output)

    @abstractmethod
    def _conclude(self, derived: DataFrame) -> DataFrame:
        """Build the output rows from the derived features of a batch of complete steps."""

    def _advance(self, readings: DataFrame, batch_id: int) -> None:
        if batch_id <= self._track_ends.progress.get("batch", -1):
            return
        history = self._track_ends.read("readings").withColumn("fresh", lit(False))
        readings = readings.withColumn("fresh", lit(True)).unionByName(history)
        derived = features.derive(
            readings, constellation=self._constellation, layout=BY_STEP
        )
        self._append(self._output, batch_id, self._conclude(derived.filter("fresh")))
        latest_readings = _last_rows(readings, BY_STEP.track, BY_STEP.order)
        self._track_ends.apply(
            {"batch": batch_id}, readings=PartitionOverwrite(latest_readings, 0)
        )


class TrackFeaturesJob(_TrackJob):
    """Write the rolling features of every satellite reading to ``features``."""

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed, folder, "features", constellation=False)

    def _conclude(self, derived: DataFrame) -> DataFrame:
        return cleaning.fill_non_finite(derived.select("row_id", *TRACK_FEATURES))


class VerdictsJob(_TrackJob):
    """Write one verdict per step to ``verdicts``.

    The first run saves its model bundle in the job's folder. Later runs load the saved bundle and
    ignore the ``bundle`` argument.
    """

    def __init__(self, feed: DataFrame, folder: str, bundle: Bundle):
        super().__init__(feed, folder, "verdicts", constellation=True)
        bundle_path = self._path("bundle")
        if storage.exists(self.spark, bundle_path):
            bundle = Bundle.load(self.spark, bundle_path)
        else:
            bundle.save(self.spark, bundle_path)
        self._bundle = bundle

    def _conclude(self, derived: DataFrame) -> DataFrame:
        return decide_steps(self._bundle, derived)


def _select_quarantine_rows(feed: DataFrame) -> DataFrame:
    """Return late and corrupt rows with their raw values and an added ``reason`` column."""
    rows = cleaning.normalize_columns(drop_heartbeats(feed))
    reason = when(is_late(), "late").when(~cleaning.is_usable(rows), "corrupt")
    return rows.withColumn("reason", reason).filter(isnotnull("reason"))


def _arrival_hour() -> Column:
    return round_down(unix_seconds("received_at"), HOUR).alias("hour_start")


def _last_rows(
    readings: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each track's last ``LOOKBACK_ROWS`` rows; tasks apply the limit before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked = readings.withColumn("age", row_number().over(latest_first))
    return ranked.filter(col("age") <= features.LOOKBACK_ROWS).drop("age", "fresh")
