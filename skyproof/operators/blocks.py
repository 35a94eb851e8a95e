"""Skew-resistant ordered window calculations over groups of any size.

A window sends each group to one task, and adaptive query execution cannot split it. A single track,
class or receiver may hold a third of a table, so oversized groups are range-partitioned into
consecutive *blocks* and the window runs per block. The state a block needs from preceding blocks,
their last few rows or their totals, is small and is propagated separately.

Block boundaries (``cuts``) come from a bounded random sample of the sort keys. They affect only
load balancing: results are exact for any boundaries. If no group is large, there are no boundaries
and the plan is a plain window.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    floor,
    from_json,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    rand,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

BLOCK_COLUMN = "_block"
LEAD_IN_COLUMN = "_lead_in"

MIN_ROWS_CONFIG_KEY = "spark.skyproof.minRowsPerBlock"
DEFAULT_MIN_ROWS = 25_000
BLOCKS_PER_PARTITION = 8
MAX_BLOCKS = 32_768
SAMPLES_PER_BLOCK = 16
LARGE_TABLE_BLOCKS = 16
# Approximate row count above which saving a shuffle outweighs copying rows between more blocks.
SHARED_SHUFFLE_ROWS = 250_000


@dataclass(frozen=True)
class Blocks:
    """Block boundaries for the large groups of ``keys``, with rows sorted by ``order``.

    ``cuts`` holds the key and order values at which each block starts, in ascending order. The
    columns must be numeric, boolean or string; they sort ascending, nulls first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple, ...]
    schema: StructType

    @classmethod
    def of(
        cls, frame: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Blocks":
        """Sample the DataFrame in one pass and choose block boundaries."""
        return KeySample.of(frame, [*keys, *order]).blocks(keys, order)

    @property
    def window(self) -> WindowSpec:
        """The ordered per-block window, for DataFrames returned by ``assign``."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    def assign(self, frame: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN``: the block's 1-based index in ``cuts``, or 0 for unsplit groups."""
        frame = frame.withColumn(BLOCK_COLUMN, lit(0))
        if not self.cuts:
            return frame
        names = (*self.keys, *self.order)
        frame = frame.withColumn(
            "_point", struct(*names).cast(self._struct_type(names))
        )
        sort_key = col("_point")
        block_id = col(BLOCK_COLUMN)
        # Binary search, unrolled into one projection per bit to stay in whole-stage codegen.
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self._constant(self.cuts[2**bit - 1 :: 2 ** (bit + 1)], names)
            next_bit = when(sort_key >= get(pivots, block_id), 1).otherwise(0)
            frame = frame.withColumn(BLOCK_COLUMN, 2 * block_id + next_bit)
        if self.keys:
            block_keys = get(self._constant(self.cuts, self.keys), block_id - 1)
            block_id = when(block_keys == struct(*self.keys), block_id).otherwise(0)
        # The explode blocks predicate pushdown. A pushed-down filter would inline the projections
        # and double in size with every bit.
        return frame.withColumn(BLOCK_COLUMN, explode(array(block_id))).drop("_point")

    def around_cuts(self, frame: DataFrame) -> DataFrame:
        """Filter to a superset of the split groups, with predicates that push down to scans."""
        for position, key in enumerate(self.keys):
            values = {boundary[position] for boundary in self.cuts} - {None}
            if not any(isinstance(value, float) for value in values):
                frame = frame.filter(col(key).isin(sorted(values)) | isnull(key))
        return frame

    def look_back(
        self,
        frame: DataFrame,
        rows: int,
        transform: Callable[[DataFrame], DataFrame],
        history: DataFrame | None = None,
        cut_like: "Blocks | None" = None,
    ) -> DataFrame:
        """Apply ``transform``, which uses ``window`` to read at most ``rows`` preceding rows.

        ``order`` must be unique within a group. ``history`` may supply the same rows as ``frame``
        from a cheaper plan, with only the columns that the transform reads from preceding rows.
        ``cut_like`` overrides the block boundaries; its keys and order must be prefixes of this
        instance's keys and order.
        """
        partitioner = cut_like or self
        with_blocks = partitioner.assign(frame)
        if not partitioner.cuts or not rows:
            return transform(with_blocks).drop(BLOCK_COLUMN)
        overlap = self._lead_in(
            with_blocks if history is None else partitioner.assign(history), rows
        )
        padded = with_blocks.unionByName(overlap, allowMissingColumns=True)
        return (
            transform(padded)
            .filter(col(LEAD_IN_COLUMN).isNull())
            .drop(BLOCK_COLUMN, LEAD_IN_COLUMN)
        )

    def running_sums(self, frame: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        """Add each named expression's running sum per group, excluding the current row."""
        return self._running(
            frame, exprs, F.sum, lambda *sums: sum(zeroifnull(part) for part in sums)
        )

    def running_maxima(
        self, frame: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add each named expression's maximum over the group's preceding rows, or null if none."""
        return self._running(frame, exprs, F.max, greatest)

    def _running(
        self,
        frame: DataFrame,
        exprs: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        with_blocks = self.assign(frame)
        carry_exprs = dict.fromkeys(exprs, lit(None))
        if self.cuts:
            preceding_blocks = (
                Window.partitionBy(*self.keys)
                .orderBy(BLOCK_COLUMN)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            totals = (
                aggregate(name).over(preceding_blocks).alias(name) for name in exprs
            )
            # One row per boundary, so at most 2 * MAX_BLOCKS rows are broadcast.
            carry_by_block = (
                with_blocks.filter(col(BLOCK_COLUMN) > 0)
                .groupBy(*self.keys, BLOCK_COLUMN)
                .agg(*(aggregate(expr).alias(name) for name, expr in exprs.items()))
                .select(BLOCK_COLUMN, struct(*totals).alias("_carry"))
            )
            with_blocks = with_blocks.join(
                broadcast(carry_by_block), BLOCK_COLUMN, "left"
            )
            carry_exprs = {name: col("_carry")[name] for name in exprs}
        preceding_rows = self.window.rowsBetween(Window.unboundedPreceding, -1)
        running_exprs = {
            name: combine(aggregate(expr).over(preceding_rows), carry_exprs[name])
            for name, expr in exprs.items()
        }
        return with_blocks.withColumns(running_exprs).drop(BLOCK_COLUMN, "_carry")

    def _lead_in(self, with_blocks: DataFrame, rows: int) -> DataFrame:
        """Return copies of the ``rows`` rows preceding each block, tagged with that block's ID.

        These overlap rows come from the tails of preceding blocks, and may span several short ones.
        """
        desc_window = Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy(
            *map(desc, self.order)
        )
        next_rows = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, rows)
        )
        target_blocks = array_except(
            collect_set(BLOCK_COLUMN).over(next_rows), array(BLOCK_COLUMN)
        )
        return (
            with_blocks.filter(col(BLOCK_COLUMN) > 0)
            .withColumn(LEAD_IN_COLUMN, row_number().over(desc_window))
            .filter(col(LEAD_IN_COLUMN) <= rows)
            .withColumn(BLOCK_COLUMN, target_blocks)
            .withColumn(BLOCK_COLUMN, explode(BLOCK_COLUMN))
        )

    def _constant(self, boundaries: Sequence[tuple], names: Sequence[str]) -> Column:
        """Build a constant array of structs from the leading ``names`` fields of each boundary."""
        json_str = json.dumps(
            [dict(zip(names, boundary, strict=False)) for boundary in boundaries]
        )
        return from_json(lit(json_str), ArrayType(self._struct_type(names)))

    def _struct_type(self, names: Sequence[str]) -> StructType:
        return StructType(
            [StructField(name, self.schema[name].dataType) for name in names]
        )


@dataclass(frozen=True)
class KeySample:
    """A uniform sample of key columns, in which ``SAMPLES_PER_BLOCK`` rows represent one block."""

    rows: list[Row]
    schema: StructType
    min_block_rows: int = DEFAULT_MIN_ROWS

    @classmethod
    def of(cls, frame: DataFrame, columns: Sequence[str]) -> "KeySample":
        """Draw a sample bounded by the shuffle partition count, regardless of data volume."""
        conf = frame.sparkSession.conf
        min_rows = int(conf.get(MIN_ROWS_CONFIG_KEY, str(DEFAULT_MIN_ROWS)))
        n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        max_samples = SAMPLES_PER_BLOCK * min(
            BLOCKS_PER_PARTITION * n_partitions, MAX_BLOCKS
        )
        keys = frame.select(*dict.fromkeys(columns))
        sampled = (
            keys.sample(min(1.0, SAMPLES_PER_BLOCK / min_rows), seed=0)
            .select(struct("*").alias("key"), rand(seed=1 << 32).alias("draw"))
            .groupBy(floor(col("draw") * max_samples))
            .agg(min_by("key", "draw").alias("key"))
        )
        return cls(sampled.select("key.*").collect(), keys.schema, min_rows)

    @property
    def favours_shared_shuffle(self) -> bool:
        """Whether the table is large enough for windows over different keys to share a shuffle."""
        return (
            len(self.rows) / SAMPLES_PER_BLOCK * self.min_block_rows
            >= SHARED_SHUFFLE_ROWS
        )

    def gather(self, with_blocks: DataFrame, blocks: Blocks) -> DataFrame:
        """Pre-partition a large table for the block window, to avoid shuffling later columns."""
        if len(self.rows) <= LARGE_TABLE_BLOCKS * SAMPLES_PER_BLOCK:
            return with_blocks
        return self.shuffle(with_blocks, blocks)

    def shuffle(self, with_blocks: DataFrame, blocks: Blocks) -> DataFrame:
        """Repartition by block, for reuse by all windows whose keys include ``blocks.keys``."""
        # Spark drops constant keys from a window, and would shuffle again if they were used here.
        varying_keys = (
            key for key in blocks.keys if len({row[key] for row in self.rows}) > 1
        )
        partition_keys = [*varying_keys, *([BLOCK_COLUMN] if blocks.cuts else [])]
        return (
            with_blocks.repartition(*partition_keys) if partition_keys else with_blocks
        )

    def blocks(self, keys: Sequence[str], order: Sequence[str]) -> Blocks:
        """Choose boundaries for every group with more than ``SAMPLES_PER_BLOCK`` sampled rows."""
        points = [tuple(row[name] for name in (*keys, *order)) for row in self.rows]
        points.sort(key=_spark_sort_key)
        boundaries = []
        for _, group in groupby(
            points, key=lambda point: _spark_sort_key(point[: len(keys)])
        ):
            split_points = list(group)[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
            if split_points:
                group_start = split_points[0][: len(keys)] + (None,) * len(order)
                boundaries += dict.fromkeys([group_start, *split_points])
        return Blocks(tuple(keys), tuple(order), tuple(boundaries), self.schema)


def _spark_sort_key(point: tuple) -> list[tuple]:
    """Return a sort key that puts null first and NaN last, as Spark does."""
    return [
        (0,) if value is None else (1, value) if value == value else (2,)
        for value in point
    ]
