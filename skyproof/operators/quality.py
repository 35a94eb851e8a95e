"""Data quality reports for raw observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, size, unix_micros, when

from skyproof.columns import RAW_NAMES
from skyproof.functions.clock import MAX_DELAY_S, delivery_delay
from skyproof.functions.numeric import is_finite
from skyproof.functions.parsing import is_blank, is_number
from skyproof.operators.blocks import Blocks

# Columns that differ between duplicate deliveries of a reading, in order of sort precedence.
ARRIVAL_ORDER = ("received_at", "row_id")

_FINITE, _INFINITE, _BLANK, _JUNK = range(4)


def count_corrupt_cells(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count blank, unparseable and infinite values per group and measurement.

    ``n_sole_cause`` counts the rows where that measurement is the only blank or unparseable one.

    Rows are first counted by the combination of their twelve cell states. Nearly all share one
    combination, so only a few aggregated rows are unpivoted rather than the whole table.
    """
    measurement_cols = list(RAW_NAMES.values())

    def classify_cell(name: str) -> Column:
        cell = col(name)
        numeric_state = when(is_finite(cell.try_cast("double")), _FINITE).otherwise(
            _INFINITE
        )
        return (
            when(is_number(cell), numeric_state)
            .when(is_blank(cell), _BLANK)
            .otherwise(_JUNK)
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    state = col("state")
    return (
        observations.groupBy(
            *keys, *(classify_cell(name).alias(name) for name in measurement_cols)
        )
        .count()
        .withColumn(
            "n_bad", size(F.filter(array(*measurement_cols), lambda x: x >= _BLANK))
        )
        .unpivot([*keys, "count", "n_bad"], measurement_cols, "measurement", "state")
        .groupBy(*keys, "measurement")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(state == _BLANK).alias("n_blank"),
            count_rows_where(state == _JUNK).alias("n_junk"),
            count_rows_where(state == _INFINITE).alias("n_infinite"),
            count_rows_where((state >= _BLANK) & (col("n_bad") == 1)).alias(
                "n_sole_cause"
            ),
        )
    )


def count_delivery_issues(observations: DataFrame) -> DataFrame:
    """Count duplicate, late and out-of-order rows per receiver."""
    payload_cols = [name for name in observations.columns if name not in ARRIVAL_ORDER]
    distinct_counts = (
        observations.select(*payload_cols).distinct().groupBy("receiver_id").count()
    )

    arrivals = observations.select(
        "receiver_id",
        "row_id",
        "time_step",
        unix_micros("received_at").alias("arrived"),
        delivery_delay().alias("delay"),
    )
    arrival_stats = (
        Blocks.of(arrivals, ["receiver_id"], ["arrived", "row_id"])
        .running_maxima(arrivals, {"latest_before": col("time_step")})
        .groupBy("receiver_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("delay") > MAX_DELAY_S).alias("n_late"),
            F.max("delay").alias("max_delay_s"),
            count_if(col("time_step") < col("latest_before")).alias("n_out_of_order"),
        )
    )
    return arrival_stats.join(distinct_counts, "receiver_id").select(
        "receiver_id",
        "n_rows",
        (col("n_rows") - col("count")).alias("n_resent"),
        "n_late",
        "max_delay_s",
        "n_out_of_order",
    )
