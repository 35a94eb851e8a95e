"""Decompose a reading's boosted-tree margin into feature contributions along its decision paths."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    element_at,
    lit,
    transform,
)

from skyproof.models.bundle import Bundle
from skyproof.models.trees import Tree, find_leaves
from skyproof.sources.storage import checkpoint

# Contributions that are equal when rounded to this many decimals are treated as ties.
CONTRIBUTION_DECIMALS = 9


def explain_flagged(bundle: Bundle, features: DataFrame) -> DataFrame:
    """Return ``margin``, ``base_margin``, ``contributions`` and ``top_feature`` per flagged row.

    A node's expected value is the mean leaf value of all readings that reach it. At each split, the
    change in expected value is attributed to the split feature, so the base margin and the
    contributions (in the bundle's feature order) sum to the margin. Only leaf counts are shuffled.
    """
    scored = bundle.score(features.withColumn("inputs", bundle.inputs(features)))
    rows = checkpoint(scored.select("row_id", "margin", "flagged", "inputs"))
    trees = bundle.boosted_trees
    n_features = len(bundle.feature_names)
    counts = _count_rows_per_leaf(rows, trees)
    bias = sum(
        tree.values @ n / max(n.sum(), 1) for tree, n in zip(trees, counts, strict=True)
    )

    @arrow_udf("array<double>")
    def explain_batch(vectors: pa.Array) -> pa.Array:
        columns = _to_column_major(vectors)
        total = np.zeros((len(vectors), n_features))
        for tree, leaf_counts in zip(trees, counts, strict=True):
            total += compute_path_contributions(tree, leaf_counts, n_features)[
                find_leaves(tree.splits, columns)
            ]
        return pa.array(list(total), pa.list_(pa.float64()))

    rounded = transform("contributions", lambda x: F.round(x, CONTRIBUTION_DECIMALS))
    top_position = array_position(rounded, array_max(rounded)).cast("int")
    return (
        rows.filter(col("flagged") == 1)
        .withColumns(
            {"base_margin": lit(float(bias)), "contributions": explain_batch("inputs")}
        )
        .withColumn(
            "top_feature", element_at(lit(list(bundle.feature_names)), top_position)
        )
        .drop("flagged", "inputs")
    )


def compute_path_contributions(
    tree: Tree, leaf_counts: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute feature contributions along the path to each leaf, given the row counts per leaf."""
    # Merge the splits bottom-up to get the row count and sum of leaf values at every node.
    totals = np.column_stack([leaf_counts * tree.values, leaf_counts])
    split_deltas = []

    def expected_value(leaf: int) -> float:
        return totals[leaf, 0] / max(totals[leaf, 1], 1)

    for right, (left, feature_no, _) in reversed(list(enumerate(tree.splits, 1))):
        child_values = np.array([expected_value(left), expected_value(right)])
        totals[left] += totals[right]
        split_deltas.append(
            (left, right, feature_no, child_values - expected_value(left))
        )

    contributions = np.zeros((len(leaf_counts), n_features))
    for left, right, feature_no, deltas in reversed(split_deltas):
        contributions[right] = contributions[left]
        contributions[[left, right], feature_no] += deltas
    return contributions


def _count_rows_per_leaf(rows: DataFrame, trees: Sequence[Tree]) -> list[np.ndarray]:
    """Count the rows that reach each leaf of each tree."""
    offsets = np.cumsum([len(tree.values) for tree in trees])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(offsets[-1], np.int64)
        for columns in (_to_column_major(batch["inputs"]) for batch in batches):
            for (splits, _), leaf_counts in zip(
                trees, np.split(totals, offsets[:-1]), strict=True
            ):
                leaf_counts += np.bincount(
                    find_leaves(splits, columns), minlength=len(leaf_counts)
                )
        yield pa.record_batch({"leaf": np.arange(len(totals)), "n_rows": totals})

    partial_counts = rows.select("inputs").mapInArrow(
        count_partition, "leaf BIGINT, n_rows BIGINT"
    )
    counts = np.zeros(offsets[-1])
    for leaf, n_rows in partial_counts.groupBy("leaf").sum("n_rows").collect():
        counts[leaf] = n_rows
    return np.split(counts, offsets[:-1])


def _to_column_major(vectors: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )
