"""Streaming jobs that consume a live feed of scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    sequence,
    size,
    unix_seconds,
    when,
    window,
)

from skyproof.columns import STEP_KEY
from skyproof.functions.clock import DAY, round_down
from skyproof.operators import fleet
from skyproof.operators.metrics import DEFAULT_THRESHOLD, prepare_labelled_scores
from skyproof.sources.store import (
    BatchStore,
    PartitionOverwrite,
    get_distinct_partitions,
)
from skyproof.streaming.feed import EVENT_TIME, filter_on_time, with_event_time
from skyproof.streaming.job import StreamJob

ONSET_TOLERANCE_S = 2
WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"

_WINDOW_KEY = ["cell_lat", "cell_lon", "window_start"]
_FEED_SCHEMA = (
    "cell_lat INT, cell_lon INT, window_start BIGINT, n_rows BIGINT, n_flagged BIGINT, "
    "n_alarm_receivers BIGINT, peak_confidence DOUBLE"
)


class ConfirmedAlarmsJob(StreamJob):
    """Write to ``alarms`` each alarm confirmed within two seconds by another receiver at the site.

    To avoid a self-join, each alarm is exploded into one vote per second of its tolerance window.
    ``n_witnesses`` counts the other receivers with a vote for the alarm's time step.
    """

    def __init__(self, feed: DataFrame, folder: str, receivers: DataFrame):
        super().__init__(feed.sparkSession, folder)
        step, second = col("time_step"), col("second")
        nearby_seconds = sequence(step - ONSET_TOLERANCE_S, step + ONSET_TOLERANCE_S)
        exploded_alarms = (
            prepare_labelled_scores(filter_on_time(feed))
            .filter(col("proba") > DEFAULT_THRESHOLD)
            .join(fleet.sited(receivers), "receiver_id")
            .select(
                "site_id", *STEP_KEY, "proba", explode(nearby_seconds).alias("second")
            )
        )
        votes = (
            with_event_time(exploded_alarms, feed, second + ONSET_TOLERANCE_S)
            .groupBy(EVENT_TIME, "site_id", "second", "receiver_id")
            .agg(F.max(when(step == second, col("proba"))).alias("confidence"))
        )
        self._for_each_batch(votes.drop(EVENT_TIME), "alarms", self._confirm)

    def result(self) -> DataFrame:
        """Return the confirmed alarms."""
        return self.table("alarms")

    def _confirm(self, votes: DataFrame, batch_id: int) -> None:
        # Each receiver has one vote per second, so a site's receiver count bounds the window size.
        n_witnesses = count("*").over(Window.partitionBy("site_id", "second")) - 1
        confirmed = (
            votes.withColumns({"time_step": col("second"), "n_witnesses": n_witnesses})
            .filter(isnotnull("confidence") & (col("n_witnesses") > 0))
            .select(*STEP_KEY, "site_id", "n_witnesses", "confidence")
        )
        self._append("alarms", batch_id, confirmed)


class ThreatFeedJob(StreamJob):
    """Maintain an anonymised table of activity aggregated by map cell and sliding window.

    Open windows are published immediately and upserted as more scores arrive.
    """

    def __init__(self, feed: DataFrame, folder: str, receivers: DataFrame):
        super().__init__(feed.sparkSession, folder)
        self._store = BatchStore(
            self.spark, self._path("threats"), {"windows": _FEED_SCHEMA}
        )
        scores = prepare_labelled_scores(filter_on_time(feed)).join(
            fleet.mapped(receivers), "receiver_id"
        )
        is_flagged = col("proba") > DEFAULT_THRESHOLD
        # The set size is bounded by the number of receivers installed in the cell.
        alarm_receivers = collect_set(when(is_flagged, col("receiver_id")))
        windows = (
            with_event_time(scores, feed)
            .groupBy(
                "cell_lat", "cell_lon", window(EVENT_TIME, WINDOW_LENGTH, WINDOW_SLIDE)
            )
            .agg(
                count("*").alias("n_rows"),
                count_if(is_flagged).alias("n_flagged"),
                size(alarm_receivers).alias("n_alarm_receivers"),
                F.max("proba").alias("peak_confidence"),
            )
            .withColumn("window_start", unix_seconds("window.start"))
        )
        self._for_each_batch(
            windows.drop("window"), "threats", self._revise, mode="update"
        )

    def result(self) -> DataFrame:
        """Return the current snapshot of the threat feed."""
        return self._store.read("windows")

    def _revise(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id <= self._store.progress.get("batch", -1):
            return
        day = round_down(col("window_start"), DAY)
        existing = self._store.read("windows", get_distinct_partitions(updates, day))
        merged = existing.join(updates, _WINDOW_KEY, "left_anti").unionByName(updates)
        self._store.apply(
            {"batch": batch_id},
            windows=PartitionOverwrite(merged.hint("rebalance"), day),
        )
