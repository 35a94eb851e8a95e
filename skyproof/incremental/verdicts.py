"""An incremental verdict table that is updated by late-arriving scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from skyproof.columns import LABEL, STEP_KEY
from skyproof.functions.clock import DAY, round_down
from skyproof.incremental.daily import Changes, DailyTable
from skyproof.operators.verdicts import step_verdicts
from skyproof.sources.storage import checkpoint
from skyproof.sources.store import PartitionOverwrite, get_distinct_partitions

_SCHEMA = (
    "receiver_id BIGINT, time_step BIGINT, n_rows BIGINT, confidence DOUBLE, spoofed INT, "
    "first_n_rows BIGINT, first_confidence DOUBLE, first_spoofed INT, first_day DATE, last_day DATE"
)
# Aggregate functions for merging verdicts on the same time step.
_MERGE_AGGREGATES = {"n_rows": F.sum, "confidence": F.max, LABEL: F.max}


class VerdictTable(DailyTable):
    """The current and first-reported verdicts, one row per step, aggregated from valid scores.

    The table is partitioned by the day of the step, and a batch overwrites only affected days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, {"verdicts": _SCHEMA}, "score_id")

    def read(self) -> DataFrame:
        """Return the current verdicts."""
        return self._store.read("verdicts")

    def _changes(self, day: date, rows: DataFrame) -> Changes:
        first_reported_cols = {f"first_{name}": col(name) for name in _MERGE_AGGREGATES}
        day_cols = dict.fromkeys(("first_day", "last_day"), lit(day))
        batch_df = checkpoint(step_verdicts(rows)).withColumns(
            first_reported_cols | day_cols
        )
        step_day = round_down(col("time_step"), DAY)
        merged_df = (
            self._store.read("verdicts", get_distinct_partitions(batch_df, step_day))
            .unionByName(batch_df)
            .groupBy(*STEP_KEY)
            .agg(
                *(
                    agg_fn(name).alias(name)
                    for name, agg_fn in _MERGE_AGGREGATES.items()
                ),
                *(_first_reported_value(name) for name in _MERGE_AGGREGATES),
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
            )
        )
        return {"verdicts": PartitionOverwrite(merged_df, step_day)}


def _first_reported_value(name: str) -> Column:
    """Return the value as of the step's first arrival day, which may be split across batches."""
    first_col = f"first_{name}"
    is_same_day = F.min("first_day") == F.max("first_day")
    merged_value = when(is_same_day, _MERGE_AGGREGATES[name](first_col))
    return merged_value.otherwise(min_by(first_col, "first_day")).alias(first_col)
