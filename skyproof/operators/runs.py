"""Row numbering and sessionization for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lag, lit, struct, try_subtract, when

from skyproof.operators.blocks import Blocks
from skyproof.operators.joins import broadcast_if_small
from skyproof.sources.storage import checkpoint


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number per group. ``order_cols`` must be unique within each group."""
    return Blocks.of(df, keys, order_cols).running_sums(df, {output_col: lit(1)})


def add_global_and_group_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    global_row_col: str,
    group_row_col: str,
) -> DataFrame:
    """Add 1-based global and per-group row numbers. Null keys sort last in the global order.

    ``df`` is scanned more than once, so materialize it first.
    """
    null_flags = {f"_{name}_is_null": isnull(name) for name in keys}
    group_order = [name for pair in zip(null_flags, keys, strict=True) for name in pair]
    counts_df = checkpoint(df.groupBy(*keys).count()).withColumns(null_flags)
    offsets_df = Blocks.of(counts_df, [], group_order).running_sums(
        counts_df, {global_row_col: col("count")}
    )
    offsets_df = broadcast_if_small(
        offsets_df.select(struct(*keys).alias("_group"), global_row_col)
    )
    return (
        add_row_number(df, keys, order_cols, group_row_col)
        .withColumn(group_row_col, col(group_row_col) + 1)
        .join(offsets_df, struct(*keys) == col("_group"))
        .withColumn(global_row_col, col(global_row_col) + col(group_row_col))
        .drop("_group")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    max_gap: float,
    output_col: str,
    end_col: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the 1-based session number of each row within its group.

    The first of ``order_cols`` is the row's start time; ``end_col`` is its end time if it covers an
    interval. A new session begins when a row starts more than ``max_gap`` after the previous row
    ends.
    """
    blocks = Blocks.of(df, keys, order_cols)
    start_col = order_cols[0]
    gap = try_subtract(start_col, lag(end_col or start_col).over(blocks.window))
    new_session_flag = when(gap <= max_gap, 0).otherwise(1)
    flagged_df = blocks.look_back(
        df, 1, lambda block_df: block_df.withColumn("_starts", new_session_flag)
    )
    sessions_df = blocks.running_sums(flagged_df, {output_col: col("_starts")})
    return sessions_df.withColumn(output_col, col(output_col) + col("_starts")).drop(
        "_starts"
    )
