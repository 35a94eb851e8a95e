"""Exact quantiles for groups of any size, and quantile sketches for when an estimate is enough."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    percentile,
    percentile_approx,
    struct,
    when,
)

from skyproof.operators.blocks import BLOCK_COLUMN, Blocks, KeySample
from skyproof.sources.storage import checkpoint

SUMMARY_COLUMN = "_summary"


class Quantile(NamedTuple):
    """A linearly interpolated quantile of ``column`` at ``level``; defaults to the median."""

    column: str
    level: float = 0.5


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *aggregates: Column,
    sample: KeySample | None = None,
) -> DataFrame:
    """Compute ``groupBy(keys).agg(aggregates)`` plus exact quantiles under the given names.

    Spark's ``percentile`` collects a group's distinct values in one task, so it is only used for
    small groups. For large groups, the target rank is located from row counts. ``df`` is scanned
    more than once, so materialize it first. Passing a ``sample`` of the key and quantile columns
    saves one scan.
    """
    sample = sample or KeySample.of(
        df, [*keys, *(column for column, _ in quantiles.values())]
    )
    blocks = {
        name: sample.blocks(keys, [column]) for name, (column, _) in quantiles.items()
    }
    # Group size depends only on the keys, so any column's blocks can identify the large groups.
    any_blocks = next(iter(blocks.values()))
    small_group_quantiles = (
        percentile(when(col(BLOCK_COLUMN) == 0, col(column)), level).alias(name)
        for name, (column, level) in quantiles.items()
    )
    summary_df = (
        any_blocks.assign(df).groupBy(*keys).agg(*aggregates, *small_group_quantiles)
    )
    if not any_blocks.cuts:
        return summary_df
    for name, (_, level) in quantiles.items():
        quantile_df = _locate_quantile(df, blocks[name], level)
        if keys:
            # One row per large group, so at most MAX_BLOCKS rows are broadcast.
            join_condition = struct(*keys) == col("_group")
            quantile_df = quantile_df.select(struct(*keys).alias("_group"), "_quantile")
            summary_df = summary_df.join(broadcast(quantile_df), join_condition, "left")
        else:
            summary_df = summary_df.withColumn("_quantile", quantile_df.scalar())
        summary_df = summary_df.withColumn(name, coalesce(name, "_quantile"))
        summary_df = summary_df.drop("_group", "_quantile")
    return summary_df


def window_summary(
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Mapping[str, Column],
) -> Column:
    """Return a struct of exact quantiles and aggregates over a window; for small groups only."""
    stat_exprs = {name: percentile(*quantile) for name, quantile in quantiles.items()}
    stat_exprs |= aggregates
    window = Window.partitionBy(*keys)
    return struct(*(expr.over(window).alias(name) for name, expr in stat_exprs.items()))


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Mapping[str, Column],
    unique_col: str,
    sample: KeySample,
) -> DataFrame:
    """Add ``SUMMARY_COLUMN``, a struct of the exact quantiles and aggregates of each row's group.

    Small groups use a window. Large groups are aggregated separately and joined back; their rows
    are salted with ``unique_col`` so that each gets its own window partition. ``sample`` must
    include the keys and all aggregated columns.
    """
    stat_names = [*quantiles, *aggregates]

    def summarise_over(*partition_cols: str) -> Column:
        return window_summary(partition_cols, quantiles, aggregates)

    blocks = sample.blocks(keys, order=())
    if not blocks.cuts:
        return df.withColumn(SUMMARY_COLUMN, summarise_over(*keys))

    assigned_df = blocks.assign(df)
    is_large = col(BLOCK_COLUMN) > 0
    large_groups_df = checkpoint(
        assigned_df.filter(is_large).select(*sample.schema.names)
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    summary_df = blocks.assign(
        aggregate_with_quantiles(
            large_groups_df, keys, quantiles, *agg_exprs, sample=sample
        )
    )
    # One row per large group, so at most MAX_BLOCKS rows are broadcast.
    summary_df = broadcast(
        summary_df.select(BLOCK_COLUMN, struct(*stat_names).alias(SUMMARY_COLUMN))
    )
    return (
        assigned_df.join(summary_df, BLOCK_COLUMN, "left")
        .withColumn("_salt", when(is_large, col(unique_col)))
        .withColumn(
            SUMMARY_COLUMN, coalesce(SUMMARY_COLUMN, summarise_over(*keys, "_salt"))
        )
        .drop(BLOCK_COLUMN, "_salt")
    )


def quantile_points(column: Column | str, num_points: int, accuracy: int) -> Column:
    """Return an aggregate that approximates a distribution by evenly spaced quantiles.

    Their empirical CDF is within ``1 / (2 * num_points) + 1 / accuracy`` of the true CDF.
    """
    levels = ", ".join(
        f"{(index + 0.5) / num_points!r}D" for index in range(num_points)
    )
    return percentile_approx(column, F.expr(f"array({levels})"), accuracy)


def _locate_quantile(df: DataFrame, blocks: Blocks, level: float) -> DataFrame:
    """Compute the exact quantile of each large group.

    Counts the rows per block, then sorts only the one or two blocks containing the target rank.
    """
    (column,) = blocks.order
    values_df = blocks.assign(
        df.select(*blocks.keys, column).filter(col(column).isNotNull())
    )
    values_df = values_df.filter(col(BLOCK_COLUMN) > 0)
    row_count = col("count")
    first_rank = col("_first")
    target_rank = col("_position")
    lower_rank = floor(target_rank)
    upper_rank = ceil(target_rank)

    group_window = Window.partitionBy(*blocks.keys)
    # At most two rows per large group are broadcast.
    target_blocks_df = (
        values_df.groupBy(*blocks.keys, BLOCK_COLUMN)
        .count()
        .withColumn(
            "_first",
            F.sum(row_count).over(group_window.orderBy(BLOCK_COLUMN)) - row_count,
        )
        .withColumn("_position", (F.sum(row_count).over(group_window) - 1) * level)
        .filter((first_rank <= upper_rank) & (first_rank + row_count > lower_rank))
        .select(BLOCK_COLUMN, "_first", "_position")
    )
    ranked_df = (
        values_df.join(broadcast(target_blocks_df), BLOCK_COLUMN)
        .groupBy(*blocks.keys, BLOCK_COLUMN, "_first", "_position", column)
        .count()
        .withColumn(
            "_first", first_rank + F.sum(row_count).over(blocks.window) - row_count
        )
    )
    bounds_df = ranked_df.groupBy(*blocks.keys).agg(
        F.max(target_rank - lower_rank).alias("_weight"),
        F.max(when(first_rank <= lower_rank, col(column))).alias("_low"),
        F.max(when(first_rank <= upper_rank, col(column))).alias("_high"),
    )
    weight = col("_weight")
    low = col("_low")
    high = col("_high")
    interpolated = when(low == high, low).otherwise((1 - weight) * low + weight * high)
    return bounds_df.select(*blocks.keys, interpolated.alias("_quantile"))
