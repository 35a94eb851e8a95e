"""Class balancing and validation splits for labelled readings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from skyproof.columns import LABEL
from skyproof.operators.runs import add_row_number
from skyproof.sources.storage import checkpoint

NUM_FOLDS = 5
SEED = 42


def class_distribution(readings_df: DataFrame) -> DataFrame:
    """Return the row count and share of each class present; unlabelled rows count as genuine."""
    label = zeroifnull(LABEL)
    class_stats = [
        struct(
            lit(value).alias(LABEL),
            count_if(label == value).alias("n_rows"),
            count_if((label == value) & isnull(LABEL)).alias("n_unlabelled"),
            try_divide(count_if(label == value), F.count("*")).alias("share"),
        )
        for value in (0, 1)
    ]
    counts_df = readings_df.agg(array(*class_stats).alias("classes"))
    return counts_df.select(inline("classes")).filter(col("n_rows") > 0)


def count_rows_by_class(labelled_df: DataFrame) -> tuple[int, int]:
    """Return the row counts as ``(genuine, spoofed)``."""
    return tuple(
        labelled_df.agg(*(count_if(col(LABEL) == value) for value in (0, 1))).first()
    )


def compute_class_weights(class_counts: Sequence[int]) -> list[float]:
    """Compute per-class row weights so that every class present has the same total weight."""
    num_classes = sum(count > 0 for count in class_counts)
    return [
        sum(class_counts) / (num_classes * count) if count else 0.0
        for count in class_counts
    ]


def balanced_weight(class_counts: Sequence[int]) -> Column:
    """Return each row's class weight, as given by ``compute_class_weights``."""
    genuine_weight, spoofed_weight = compute_class_weights(class_counts)
    return when(col(LABEL) == 1, spoofed_weight).otherwise(genuine_weight)


def assign_stratified_folds(
    labelled_df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column; within each class, fold sizes differ by at most one.

    Each class is ordered by a hash of ``row_id`` and assigned to folds round-robin, so the result
    does not depend on partitioning or row order. ``labelled_df`` is scanned more than once, so
    materialize it first.
    """
    hashed_df = labelled_df.withColumn("_shuffle", xxhash64(lit(seed), "row_id"))
    numbered_df = add_row_number(hashed_df, [LABEL], ["_shuffle", "row_id"], "fold")
    return numbered_df.withColumn(
        "fold", (col("fold") % num_folds + 1).cast("int")
    ).drop("_shuffle")


def split_by_time(
    readings_df: DataFrame, fit_percent: int = 80, cutoff_filter: Column | bool = True
) -> DataFrame:
    """Add ``side``: 'fit' for the earliest ``fit_percent`` of distinct time steps, else 'holdout'.

    The cutoff is computed only from the time steps of rows matching ``cutoff_filter``.
    """
    readings_df = readings_df.fillna({"time_step": 0})
    filtered_df = readings_df.filter(lit(cutoff_filter))
    bucket_index = _time_bucket_index(
        filtered_df, lambda num_steps: [num_steps * fit_percent // 100]
    )
    return readings_df.withColumn(
        "side", when(bucket_index == 0, "fit").otherwise("holdout")
    )


def assign_time_blocks(
    readings_df: DataFrame, num_blocks: int = NUM_FOLDS
) -> DataFrame:
    """Add a 1-based ``block_no`` that splits distinct time steps evenly into contiguous blocks."""
    readings_df = readings_df.fillna({"time_step": 0})
    bucket_index = _time_bucket_index(
        readings_df,
        lambda num_steps: [
            (num_steps * n + num_blocks - 1) // num_blocks for n in range(1, num_blocks)
        ],
    )
    return readings_df.withColumn("block_no", bucket_index + 1)


def _time_bucket_index(
    readings_df: DataFrame, get_boundary_ranks: Callable[[int], list[int]]
) -> Column:
    """Return each row's bucket index: the number of boundaries at or before its time step.

    Boundaries are specified as ranks among the distinct time steps.
    """
    steps_df = checkpoint(readings_df.select("time_step").distinct())
    ranks = get_boundary_ranks(steps_df.count())
    boundaries_df = add_row_number(steps_df, [], ["time_step"], "rank").filter(
        col("rank").isin(ranks)
    )
    step_by_rank = {row.rank: row.time_step for row in boundaries_df.collect()}
    conditions = [
        col("time_step") >= step_by_rank[rank] for rank in ranks if rank in step_by_rank
    ]
    return sum((condition.cast("int") for condition in conditions), lit(0))
