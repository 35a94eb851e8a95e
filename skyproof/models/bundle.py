"""Detector model bundles: scoring, and persistence in model tables or a standalone folder."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from skyproof.functions.numeric import exceeds, sigmoid
from skyproof.models import trees
from skyproof.models.isolation import IsolationForest
from skyproof.models.stacking import BASE_SCORES, Stacker
from skyproof.models.trees import NODE_COLUMNS, Tree
from skyproof.operators.features import build_input_vector
from skyproof.sources import storage
from skyproof.sources.tables import get_latest_release, read_table

DESCRIPTION_FILE = "bundle.json"

# Maps each node table to the (column, type) that it adds to the common tree schema.
NODE_TABLES = {
    "boost_nodes": ("leaf_value", "DOUBLE"),
    "forest_nodes": ("n_samples", "INT"),
}
_TREE_SCHEMA = "tree_no INT, node_no INT, left_no INT, right_no INT, feature_no INT, split_value DOUBLE"


class IncompleteBundleError(ValueError):
    """Raised when a saved bundle is missing a required component."""


@dataclass(frozen=True, eq=False)
class Bundle:
    """Boosted trees, an isolation forest and their stacker, with feature order and thresholds."""

    feature_names: tuple[str, ...]
    phase_limit: float | None
    decision_threshold: float
    boosted_trees: list[Tree]
    forest: IsolationForest
    stacker: Stacker

    def inputs(self, features: DataFrame) -> Column:
        """Build this bundle's feature vector. Raise ``ValueError`` if a feature is missing."""
        return build_input_vector(features, self.feature_names, self.phase_limit)

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``margin``, ``proba``, ``mean_path``, ``anomaly``, ``final_proba`` and ``flagged``.

        Requires no shuffle. Column pruning skips any model whose outputs are not selected.
        """
        path_sum = col("_path_sum")
        return (
            features.withColumn("_inputs", self.inputs(features))
            .withColumns(
                dict(zip(("margin", "_path_sum"), self._leaf_sums(col("_inputs"))))
            )
            .withColumns(
                {
                    "proba": sigmoid(col("margin")),
                    "mean_path": self.forest.mean_path(path_sum),
                    "anomaly": self.forest.anomaly(path_sum),
                }
            )
            .withColumn("final_proba", self.stacker.proba())
            .withColumn("flagged", exceeds(col("final_proba"), self.decision_threshold))
            .drop("_inputs", "_path_sum")
        )

    def final_proba(self, features: DataFrame) -> Column:
        """Return the stacker's probability as one expression, so bundles can share a scan."""
        margin, path_sum = self._leaf_sums(self.inputs(features))
        return self.stacker.proba(
            proba=sigmoid(margin), anomaly=self.forest.anomaly(path_sum)
        )

    @property
    def nodes(self) -> dict[str, pd.DataFrame]:
        """The node tables of both tree models, keyed by table name."""
        boost_nodes = trees.trees_to_nodes(self.boosted_trees)
        return {"boost_nodes": boost_nodes, "forest_nodes": self.forest.nodes}

    @property
    def description(self) -> dict[str, object]:
        """Bundle metadata (everything except the trees), keyed by release table column name."""
        return {
            "feature_names": self.feature_names,
            "phase_limit": self.phase_limit,
            "decision_threshold": self.decision_threshold,
            "stack_intercept": self.stacker.intercept,
            **{f"stack_w_{name}": self.stacker.weights[name] for name in BASE_SCORES},
            "forest_sample": self.forest.sample_rows,
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the bundle to a new folder, which is published only after the write completes."""
        nodes = self.nodes
        description = self.description | {
            "node_counts": {n: len(nodes[n]) for n in nodes}
        }
        with storage.publishing(spark, folder) as staging_dir:
            for name, (extra_column, _) in NODE_TABLES.items():
                table = pa.table(dict(nodes[name][[*NODE_COLUMNS, extra_column]]))
                df = spark.createDataFrame(table, _node_schema(name))
                df.coalesce(1).write.parquet(posixpath.join(staging_dir, name))
            storage.write_json(
                spark, posixpath.join(staging_dir, DESCRIPTION_FILE), description
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Bundle":
        """Load a bundle written by ``save``. Raise ``IncompleteBundleError`` if incomplete."""
        missing = {DESCRIPTION_FILE, *NODE_TABLES} - set(
            storage.children(spark, folder)
        )
        if missing:
            raise IncompleteBundleError(f"{folder} lacks {', '.join(sorted(missing))}")
        description = storage.read_json(spark, posixpath.join(folder, DESCRIPTION_FILE))
        nodes = {
            name: trees.collect_nodes(read_saved_nodes(spark, folder, name))
            for name in NODE_TABLES
        }
        if {name: len(table) for name, table in nodes.items()} != description.get(
            "node_counts"
        ):
            raise IncompleteBundleError(
                f"The nodes in {folder} are not the ones that were saved"
            )
        try:
            return _build_bundle(description, **nodes)
        except KeyError as error:
            raise IncompleteBundleError(
                f"{DESCRIPTION_FILE} in {folder} lacks {error}"
            ) from error

    def _leaf_sums(self, inputs: Column) -> tuple[Column, Column]:
        return trees.leaf_sum(self.boosted_trees, inputs), trees.leaf_sum(
            self.forest.trees, inputs
        )


def read_saved_nodes(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the 'boost_nodes' or 'forest_nodes' table of a saved bundle."""
    return spark.read.schema(_node_schema(table_name)).parquet(
        posixpath.join(folder, table_name)
    )


def load_released_bundles(spark: SparkSession, data_dir: str) -> dict[int, Bundle]:
    """Load all bundles from the three model tables in ``data_dir``, keyed by ``bundle_id``."""
    return _load_bundles(
        spark, data_dir, read_table(spark, data_dir, "model_bundles").collect()
    )


def load_latest_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """Load the released bundle with the highest ``bundle_id``."""
    (bundle,) = _load_bundles(
        spark, data_dir, [get_latest_release(spark, data_dir)]
    ).values()
    return bundle


def _load_bundles(
    spark: SparkSession, data_dir: str, releases: list[Row]
) -> dict[int, Bundle]:
    bundle_filter = col("bundle_id").isin([release.bundle_id for release in releases])
    nodes = {
        name: trees.collect_nodes(
            read_table(spark, data_dir, name).where(bundle_filter)
        )
        for name in NODE_TABLES
    }
    return {
        release.bundle_id: _build_bundle(
            release.asDict(),
            **{
                name: pdf[pdf["bundle_id"] == release.bundle_id]
                for name, pdf in nodes.items()
            },
        )
        for release in sorted(releases, key=lambda row: row.bundle_id)
    }


def _build_bundle(
    description: Mapping, boost_nodes: pd.DataFrame, forest_nodes: pd.DataFrame
) -> Bundle:
    if boost_nodes.empty or forest_nodes.empty:
        raise IncompleteBundleError(
            "A bundle needs both boosted trees and an isolation forest"
        )
    weights = {name: description[f"stack_w_{name}"] for name in BASE_SCORES}
    return Bundle(
        feature_names=tuple(description["feature_names"]),
        phase_limit=description["phase_limit"],
        decision_threshold=description["decision_threshold"],
        boosted_trees=trees.trees_from_nodes(
            boost_nodes, lambda leaf, _: leaf.leaf_value
        ),
        forest=IsolationForest(forest_nodes, description["forest_sample"]),
        stacker=Stacker(description["stack_intercept"], weights),
    )


def _node_schema(table_name: str) -> str:
    return f"{_TREE_SCHEMA}, {' '.join(NODE_TABLES[table_name])}"
