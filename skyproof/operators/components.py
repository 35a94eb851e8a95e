"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from skyproof.operators.joins import join_lookup
from skyproof.sources.storage import checkpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component.

    ``nodes`` has a ``node`` column, and ``edges`` has columns ``a`` and ``b`` of the same type. In
    each iteration, every node takes the label with the lowest hash among itself and its neighbours.
    This shrinks every component by a constant fraction, so even a long chain converges in
    O(log n) iterations, and no component ever has to fit in one task.
    """
    labels = nodes.select("node", col("node").alias("component"))
    edges = _deduplicate_edges(edges)
    for iteration in count():
        if edges.isEmpty():
            break
        endpoints = array("a", "b")
        label_map = checkpoint(
            edges.select(explode(endpoints).alias("old"), endpoints.alias("ends"))
            .select("old", explode("ends").alias("new"))
            .groupBy("old")
            .agg(min_by("new", xxhash64(lit(iteration), "new")).alias("new"))
        )
        labels = checkpoint(_relabel_components(labels, "component", label_map))
        edges = _deduplicate_edges(
            _relabel_components(
                _relabel_components(edges, "a", label_map), "b", label_map
            )
        )
    return nodes.join(labels, "node")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return checkpoint(ordered.filter(col("a") != col("b")).distinct())


def _relabel_components(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    """Apply ``label_map`` to ``column``, salting the join because large components cause skew."""
    salted = df.withColumn("spread", xxhash64(*df.columns))
    joined = join_lookup(
        salted, label_map.withColumnRenamed("old", column), column, "spread", "left"
    )
    return joined.withColumn(column, coalesce("new", column)).drop("new", "spread")
