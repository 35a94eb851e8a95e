"""Isolation forests (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import math
from collections import deque
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from skyproof.models import trees
from skyproof.models.examples import Examples
from skyproof.models.settings import ForestSettings
from skyproof.models.trees import LEAF, NODE_COLUMNS, Tree

EULER_GAMMA = 0.5772156649
OUTLIER_LIMIT = -0.5

_NODE_TYPES = {
    "model_no": "INT",
    "tree_no": "INT",
    "node_no": "INT",
    "node_depth": "INT",
    "left_no": "INT",
    "right_no": "INT",
    "feature_no": "INT",
    "split_value": "DOUBLE",
    "n_samples": "INT",
    "sample_ids": "ARRAY<BIGINT>",
}


def expected_path_length(rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``rows`` samples."""
    if rows <= 2:
        return float(rows == 2)
    return 2 * (math.log(rows - 1) + EULER_GAMMA) - 2 * (rows - 1) / rows


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """A fitted forest: its node table, including ``n_samples``, and the subsample size per tree."""

    nodes: pd.DataFrame
    sample_rows: int

    @cached_property
    def trees(self) -> list[Tree]:
        """The trees, with each leaf's path length as its value."""
        return trees.trees_from_nodes(
            self.nodes, lambda leaf, depth: depth + expected_path_length(leaf.n_samples)
        )

    def mean_path(self, path_sum: Column) -> Column:
        """Return the mean path length, given the sum over all trees."""
        return path_sum / max(len(self.trees), 1)

    def anomaly(self, path_sum: Column) -> Column:
        """Return a score in [-1, 0), lower for anomalies; -0.5 if fit on fewer than two rows."""
        if self.sample_rows < 2:
            return lit(OUTLIER_LIMIT)
        return -F.pow(
            2.0, -self.mean_path(path_sum) / expected_path_length(self.sample_rows)
        )


def grow_nodes(examples: Examples, settings: ForestSettings) -> DataFrame:
    """Return the nodes of one forest per model, fitting each tree in a task on its own subsample.

    The table is scanned once to sample a pool large enough for all trees. Each tree's pool slots
    are sampled as if from the full table, so the subsamples overlap exactly as much as independent
    samples would.
    """
    slot_maps = []
    for model_no, counts in examples.counts.items():
        size = min(settings.sample_rows, counts.n_fit)
        rng = np.random.default_rng([settings.seed, model_no])
        subsamples = [
            rng.choice(counts.n_fit, size, replace=False) for _ in range(settings.trees)
        ]
        _, slots = np.unique(np.concatenate(subsamples), return_inverse=True)
        tree_nos = np.repeat(np.arange(1, settings.trees + 1), size)
        model_nos = np.full(len(slots), model_no)
        slot_maps.append(
            pa.table({"model_no": model_nos, "tree_no": tree_nos, "slot": slots})
        )

    def fit_tree(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("row_id")
        rng = np.random.default_rng([settings.seed, *key])
        nodes = _grow_isolation_tree(
            sample["row_id"].to_numpy(), np.stack(sample["inputs"]), rng
        )
        return pd.DataFrame(
            [(*key, *node) for node in nodes], columns=list(_NODE_TYPES)
        )

    spark = examples.features.sparkSession
    # The broadcast is bounded by trees * sample_rows rows per model, regardless of table size.
    return (
        examples.draw(settings.trees * settings.sample_rows, settings.seed)
        .join(
            broadcast(spark.createDataFrame(pa.concat_tables(slot_maps))),
            ["model_no", "slot"],
        )
        .select("model_no", "tree_no", "row_id", "inputs")
        .repartition(
            min(spark.sparkContext.defaultParallelism, settings.trees), "tree_no"
        )
        .groupBy("model_no", "tree_no")
        .applyInPandas(fit_tree, ", ".join(map(" ".join, _NODE_TYPES.items())))
    )


def fit_forests(examples: Examples, settings: ForestSettings) -> list[IsolationForest]:
    """Fit one forest per model assignment in ``examples``. Labels are ignored."""
    nodes_df = grow_nodes(examples, settings).select(
        "model_no", *NODE_COLUMNS, "n_samples"
    )
    nodes = trees.collect_nodes(nodes_df)
    return [
        IsolationForest(
            nodes[nodes["model_no"] == model_no].drop(columns="model_no"),
            min(settings.sample_rows, counts.n_fit),
        )
        for model_no, counts in examples.counts.items()
    ]


def _grow_isolation_tree(
    ids: np.ndarray, inputs: np.ndarray, rng: np.random.Generator
) -> list:
    """Build one isolation tree and return its nodes, numbered in breadth-first order."""
    max_depth = math.ceil(math.log2(len(ids)))
    nodes, queue = [], deque([(0, ids, inputs)])
    while queue:
        depth, ids, inputs = queue.popleft()
        mins = inputs.min(axis=0)
        maxs = inputs.max(axis=0)
        splittable = np.flatnonzero(mins < maxs)
        split = (LEAF, LEAF, LEAF, 0.0)
        if depth < max_depth and len(splittable):
            feature_no = splittable[rng.integers(len(splittable))]
            frac = rng.random()
            low, high = mins[feature_no], maxs[feature_no]
            threshold = min(
                max(low, (1 - frac) * low + frac * high), math.nextafter(high, low)
            )
            left_no = len(nodes) + len(queue) + 1
            split = (left_no, left_no + 1, feature_no, threshold)
            left_mask = inputs[:, feature_no] <= threshold
            queue += (
                (depth + 1, ids[mask], inputs[mask]) for mask in (left_mask, ~left_mask)
            )
        nodes.append((len(nodes), depth, *split, len(ids), ids))
    return nodes
