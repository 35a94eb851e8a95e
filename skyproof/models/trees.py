"""Decision tree node table conversion and shuffle-free scoring."""

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

LEAF = -1
NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "left_no",
    "right_no",
    "feature_no",
    "split_value",
)

# Models are sent to every task. The largest model training can produce has under 200,000 nodes.
MAX_NODES = 2_000_000

# Maximum number of cached feature/threshold comparisons. Each takes one bit per row.
MAX_COMPARISONS = 4096

# Leaf values are accumulated in chunks of trees and rows so the sums stay in the CPU cache.
TREES_PER_CHUNK = 16
ROWS_PER_CHUNK = 32_768

# Each split has a fixed per-call overhead and a batch may be divided among several keys, so
# batches are concatenated to this size before scoring.
SCORING_ROWS = 60_000

# A split (leaf, feature_no, threshold) moves that leaf's rows above the threshold to a new leaf.
Split = tuple[int, int, float]


class Tree(NamedTuple):
    """A decision tree stored as a sequence of splits and one value per leaf.

    All rows start in leaf 0, and the n-th split creates leaf n.
    """

    splits: Sequence[Split]
    values: np.ndarray

    def reading(self, indices: Sequence[int]) -> "Tree":
        """Return the tree with each feature index ``i`` remapped to ``indices[i]``."""
        return Tree(
            [(leaf, indices[i], threshold) for leaf, i, threshold in self.splits],
            self.values,
        )


class LeafFinder:
    """Evaluates any number of trees on one columnar batch of rows.

    Row sets are stored as bitmaps, and threshold comparisons are cached across trees.
    """

    def __init__(self, columns: np.ndarray):
        @lru_cache(MAX_COMPARISONS)
        def exceeds_threshold(feature_no: int, threshold: float) -> np.ndarray:
            return np.packbits(columns[feature_no] > threshold)

        self._above = exceeds_threshold
        self._size = columns.shape[1]

    def leaves(self, splits: Sequence[Split]) -> np.ndarray:
        """Return the leaf index of each row."""
        bitmaps = np.zeros(
            (2 ** len(splits).bit_length(), (self._size + 7) // 8), np.uint8
        )
        bitmaps[0] = 0xFF
        masks = list(bitmaps)
        for new_mask, (leaf, feature_no, threshold) in zip(masks[1:], splits):
            masks[leaf] ^= np.bitwise_and(
                masks[leaf], self._above(feature_no, threshold), new_mask
            )
        leaves = np.zeros(self._size, np.min_scalar_type(len(splits)))
        # Decode leaf indices bit by bit: leaves in the upper half have the highest bit set, and
        # OR-ing the two halves together exposes the next bit.
        while half := len(bitmaps) // 2:
            bitmaps, upper_half = bitmaps[:half], bitmaps[half:]
            leaves += leaves
            leaves += np.unpackbits(np.bitwise_or.reduce(upper_half), count=self._size)
            bitmaps |= upper_half
        return leaves

    def add_up(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return each row's sum of leaf values across all trees."""
        sums = np.zeros(self._size)
        for tree_chunk in batched(trees, TREES_PER_CHUNK):
            leaf_assignments = [
                (values, self.leaves(splits)) for splits, values in tree_chunk
            ]
            for start in range(0, self._size, ROWS_PER_CHUNK):
                row_slice = slice(start, start + ROWS_PER_CHUNK)
                for values, leaves in leaf_assignments:
                    sums[row_slice] += take_unchecked(values, leaves[row_slice])
        return sums


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be valid; bounds checking would triple the cost."""
    return values.take(indices, mode="wrap")


def find_leaves(splits: Sequence[Split], columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in a single tree."""
    return LeafFinder(columns).leaves(splits)


def add_up(trees: Sequence[Tree], columns: np.ndarray) -> np.ndarray:
    """Return each row's sum of leaf values across all trees."""
    return LeafFinder(columns).add_up(trees)


def columns_by_key(
    keys: pa.Array, features: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(key, row mask, feature columns)`` for each distinct key in an Arrow batch."""
    keys = keys.to_numpy()
    for key in np.unique(keys):
        mask = keys == key
        values = features.filter(mask).flatten().to_numpy()
        yield int(key), mask, np.ascontiguousarray(values.reshape(mask.sum(), -1).T)


def leaf_sum_by(
    ensembles: Mapping[int, Sequence[Tree]], key: Column, features: Column
) -> Column:
    """Sum the leaf values for each row's feature array, using the ensemble selected by ``key``."""

    @arrow_udf("double")
    def sum_leaves(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        sums = np.empty(len(keys))
        for ensemble_id, mask, columns in columns_by_key(keys, vectors):
            sums[mask] = add_up(ensembles[ensemble_id], columns)
        return pa.array(sums)

    # Marked nondeterministic to block pushdown of score filters, which would run the UDF twice.
    return sum_leaves.asNondeterministic()(key, features)


def leaf_sums_by(
    models: Sequence[Mapping[int, Sequence[Tree]]], key: Column, features: Column
) -> Column:
    """Return an array of each model's ``leaf_sum_by``, serializing features to Python only once."""

    def score_batches(batches: Sequence[tuple[pa.Array, pa.Array]]) -> pa.Array:
        keys, vectors = map(pa.concat_arrays, zip(*batches))
        sums = np.empty((len(keys), len(models)))
        for ensemble_id, mask, columns in columns_by_key(keys, vectors):
            finder = LeafFinder(columns)
            sums[mask] = np.column_stack(
                [finder.add_up(model[ensemble_id]) for model in models]
            )
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, len(models)), sums.ravel()
        )

    @arrow_udf("array<double>")
    def sum_leaves(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        buffer, n_rows = [], 0
        for keys, vectors in batches:
            buffer.append((keys, vectors))
            if (n_rows := n_rows + len(keys)) >= SCORING_ROWS:
                yield score_batches(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield score_batches(buffer)

    return sum_leaves.asNondeterministic()(key, features)


def leaf_sum(trees: Sequence[Tree], features: Column) -> Column:
    """Sum the leaf values for each row's feature array, using a single ensemble."""
    return leaf_sum_by({0: trees}, lit(0), features)


def collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    """Collect a node table to the driver, raising if it is too large to send to tasks."""
    arrow_table = nodes.limit(MAX_NODES + 1).toArrow()
    if arrow_table.num_rows > MAX_NODES:
        raise ValueError(
            f"Models with more than {MAX_NODES:,} nodes cannot be loaded at once"
        )
    return arrow_table.to_pandas()


def trees_from_nodes(
    nodes: pd.DataFrame, leaf_value: Callable[[tuple, int], float]
) -> list[Tree]:
    """Build trees from a node table, ordered by ``tree_no``.

    ``leaf_value`` is called with each leaf's row and depth.
    """
    nodes_by_id = {
        (node.tree_no, node.node_no): node for node in nodes.itertuples(index=False)
    }
    trees = []
    for tree_no in range(1, nodes["tree_no"].nunique() + 1):
        splits, values = [], {}
        queue = deque([(0, 0, 0)])
        while queue:
            node_no, leaf, depth = queue.popleft()
            node = nodes_by_id.pop((tree_no, node_no), None)
            if node is None:
                raise ValueError(
                    f"Tree {tree_no} is not whole: node {node_no} is missing"
                )
            if node.left_no == LEAF:
                values[leaf] = leaf_value(node, depth)
            else:
                splits.append((leaf, node.feature_no, node.split_value))
                queue += (node.left_no, leaf, depth + 1), (
                    node.right_no,
                    len(splits),
                    depth + 1,
                )
        trees.append(
            Tree(splits, np.array([values[leaf] for leaf in sorted(values)], float))
        )
    return trees


def trees_to_nodes(trees: Sequence[Tree]) -> pd.DataFrame:
    """Convert trees to a node table with a ``leaf_value`` column."""
    rows = []
    for tree_no, (splits, values) in enumerate(trees, 1):
        leaf_to_node = [0]
        for new_leaf, (leaf, feature_no, threshold) in enumerate(splits, 1):
            left, right = 2 * new_leaf - 1, 2 * new_leaf
            rows.append(
                (tree_no, leaf_to_node[leaf], left, right, feature_no, threshold, 0.0)
            )
            leaf_to_node[leaf] = left
            leaf_to_node.append(right)
        for node_no, value in zip(leaf_to_node, values, strict=True):
            rows.append((tree_no, node_no, LEAF, LEAF, LEAF, 0.0, value))
    return pd.DataFrame(rows, columns=[*NODE_COLUMNS, "leaf_value"])
