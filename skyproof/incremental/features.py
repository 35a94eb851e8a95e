"""An incremental feature table that matches a full recompute, even with out-of-order readings.

A batch appends only its own rows and the few whose lookback window includes one of them. Epoch
statistics are stored separately, one row per epoch, so adding a reading to a large epoch rewrites
none of its rows. Reads select the latest version of each row and epoch, and ``compact`` removes
superseded versions on demand.

Both tables are partitioned into time *slots* by receiver clock. A small index table counts each
track's rows per slot, to identify the slots a new reading affects and those it needs as history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from skyproof.columns import CONSTELLATION_FEATURES, FEATURES, MEASUREMENTS, PHASE_FLAG
from skyproof.functions.clock import DAY, HOUR
from skyproof.incremental.daily import Changes, DailyTable
from skyproof.operators import cleaning, features
from skyproof.operators.features import (
    BY_RECEIVER,
    EPOCH_SIGNALS,
    LOOKBACK_ROWS,
    FeatureExpressions,
    TrackWindow,
)
from skyproof.operators.joins import broadcast_if_small, join_lookup
from skyproof.operators.quantiles import SUMMARY_COLUMN, aggregate_with_quantiles
from skyproof.sources.storage import checkpoint
from skyproof.sources.store import PartitionAppend, PartitionOverwrite

SLOT_S = 3 * HOUR
WEEK_S = 7 * DAY

# Parsed readings are stored unchanged alongside their features, as input for later batches.
_READING_TYPES = {
    "row_id": "BIGINT",
    "receiver_id": "BIGINT",
    "arrival_day": "DATE",
    "time_step": "BIGINT",
    "prn": "INT",
    **dict.fromkeys(MEASUREMENTS, "DOUBLE"),
}
_TRACK_TYPES = {
    name: "DOUBLE" for name in FEATURES if name not in CONSTELLATION_FEATURES
}
_SUMMARY_TYPES = {
    f"{signal}_{stat}": "DOUBLE"
    for signal in EPOCH_SIGNALS
    for stat in ("median", "std")
}
# ``revision`` is 0 in a row's first version, and otherwise the number of the batch that wrote it.
_COLUMNS = {
    "features": _READING_TYPES | _TRACK_TYPES | {PHASE_FLAG: "INT", "revision": "INT"},
    "epochs": {
        "receiver_id": "BIGINT",
        "rx_time": "DOUBLE",
        "size": "BIGINT",
        "revision": "INT",
    }
    | _SUMMARY_TYPES,
    "segments": {
        "receiver_id": "BIGINT",
        "prn": "INT",
        "slot": "BIGINT",
        "n_rows": "BIGINT",
    },
}
_RECEIVER_SLOT_KEY = ["receiver_id", "slot"]
_SEGMENT_KEY = [*BY_RECEIVER.track, "slot"]
_EPOCH_KEY = list(BY_RECEIVER.epoch)


class FeatureTable(DailyTable):
    """Readings and their finalized features, with phase jumps flagged against a fixed threshold."""

    def __init__(self, spark: SparkSession, folder: str, phase_limit: float | None):
        schemas = {
            name: ", ".join(map(" ".join, _COLUMNS[name].items())) for name in _COLUMNS
        }
        super().__init__(spark, folder, schemas, "row_id")
        self._phase_limit = phase_limit

    def read(self) -> DataFrame:
        """Return the current snapshot of the feature table."""
        epoch_key = struct(*_EPOCH_KEY).alias("epoch")
        stats_df = self._epochs().select(
            epoch_key, struct("size", *_SUMMARY_TYPES).alias(SUMMARY_COLUMN)
        )
        joined_df = join_lookup(
            self._rows().select("*", epoch_key), stats_df, "epoch", spread_by="row_id"
        )
        features_df = joined_df.withColumns(
            features.epoch_comparison_features()
        ).select(*_READING_TYPES, *FEATURES)
        return cleaning.fill_non_finite(
            features_df, keep=[*_READING_TYPES, *_TRACK_TYPES]
        )

    def compact(self) -> None:
        """Rewrite the table into fewer files, dropping superseded versions."""

        def build_overwrite(latest_df: DataFrame) -> PartitionOverwrite:
            return PartitionOverwrite(
                _rebalance_by_slot(latest_df.withColumn("revision", lit(0))),
                col("slot"),
            )

        self._store.apply(
            features=build_overwrite(self._rows()),
            epochs=build_overwrite(self._epochs()),
        )

    def _rows(self) -> DataFrame:
        """Return the latest version of each row. Only revised rows are aggregated."""
        rows = self._store.read("features")
        revision = col("revision")
        latest_df = (
            rows.filter(revision > 0)
            .groupBy("row_id")
            .agg(F.max(revision).alias("latest"))
        )
        joined_df = rows.join(broadcast_if_small(latest_df), "row_id", "left")
        return joined_df.filter(revision == zeroifnull("latest")).drop("latest")

    def _epochs(self) -> DataFrame:
        latest_aggs = (
            max_by(name, "revision").alias(name) for name in ("size", *_SUMMARY_TYPES)
        )
        return self._store.read("epochs").groupBy(*_EPOCH_KEY).agg(*latest_aggs)

    def _changes(self, day: date, rows: DataFrame) -> Changes:
        batch_df = cleaning.clean(rows).withColumn("arrival_day", lit(day))
        batch_df = checkpoint(batch_df.select(*_READING_TYPES)).withColumn(
            "fresh", lit(1)
        )
        segments_df = checkpoint(
            batch_df.select(*BY_RECEIVER.track, _time_slot().alias("slot"), "fresh")
            .withColumn("n_rows", lit(1))
            .unionByName(self._store.read("segments").withColumn("fresh", lit(0)))
            .groupBy(*_SEGMENT_KEY)
            .agg(F.sum("n_rows").alias("n_rows"), (F.max("fresh") == 1).alias("fresh"))
        )
        affected_slots_df = broadcast_if_small(_find_affected_slots(segments_df))
        slots = [
            slot for (slot,) in affected_slots_df.select("slot").distinct().collect()
        ]
        readings_df = batch_df.union(
            self._store.read("features", slots)
            .filter(col("revision") == 0)
            .withColumn("slot", _time_slot())
            .join(affected_slots_df, _RECEIVER_SLOT_KEY)
            .select(*_READING_TYPES, lit(0))
        )

        def flag_affected(track: TrackWindow) -> FeatureExpressions:
            return FeatureExpressions(
                {"affected": track.rolling(F.max, "fresh", LOOKBACK_ROWS + 1)}, {}
            )

        is_new = col("fresh") == 1
        batch_no = lit(len(self._store))
        derived_df = features.derive(
            readings_df,
            [*features.ALL_FEATURE_GROUPS, flag_affected],
            constellation=False,
        )
        changed_df = features.finalize_features(
            derived_df.filter(is_new | (col("affected") == 1)),
            self._phase_limit,
            list(_READING_TYPES),
        ).withColumn("revision", when(is_new, 0).otherwise(batch_no))

        medians, other_aggs = features.epoch_aggregates()
        aggs = (
            expr.alias(name)
            for name, expr in (other_aggs | {"fresh": F.max("fresh")}).items()
        )
        epochs_df = aggregate_with_quantiles(
            readings_df, _EPOCH_KEY, medians, *aggs
        ).filter(is_new)
        return {
            "features": PartitionAppend(_rebalance_by_slot(changed_df), col("slot")),
            "epochs": PartitionAppend(
                _rebalance_by_slot(epochs_df.withColumn("revision", batch_no)),
                col("slot"),
            ),
            "segments": PartitionOverwrite(segments_df, 0),
        }


def _time_slot() -> Column:
    """Bucket ``rx_time``, clamping values outside the week to keep slots few and in time order."""
    return floor(greatest(lit(-1), least("rx_time", lit(WEEK_S))) / SLOT_S)


def _rebalance_by_slot(rows: DataFrame) -> DataFrame:
    return rows.withColumn("slot", _time_slot()).hint("rebalance", "slot")


def _find_affected_slots(segments_df: DataFrame) -> DataFrame:
    """Return the (receiver, slot) pairs with new readings or within lookback distance of one."""
    # A track has one segment per slot.
    track_window = Window.partitionBy(*BY_RECEIVER.track).orderBy("slot")
    forward_window = track_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    end = col("end")
    start = col("end") - col("n_rows")
    has_new_rows = col("fresh")
    rows_since_new = start - F.max(when(has_new_rows, end)).over(track_window)
    rows_until_new = F.min(when(has_new_rows, start)).over(forward_window) - end
    return (
        segments_df.withColumn("end", F.sum("n_rows").over(track_window))
        .withColumn("distance", least(rows_since_new, rows_until_new))
        .filter(col("distance") < LOOKBACK_ROWS)
        .select(*_RECEIVER_SLOT_KEY)
        .distinct()
    )
