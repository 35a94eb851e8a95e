"""Cluster similar sets without enumerating every pair in a large group of near-duplicates.

A *sets* DataFrame has ``id`` and ``items``, an array of distinct longs. Two sets are *linked* if
their Jaccard similarity meets the threshold. ``star_pairs`` connects large groups at linear cost,
and ``find_cross_group_links`` then finds all remaining links. No Python runs on the executors.
"""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from skyproof.operators.joins import (
    join_salted,
    join_lookup,
    salt_bitmask_agg,
    with_salts,
)
from skyproof.sources.storage import checkpoint

PASSES_IN_ID_ORDER = 4


def exact_ratio(threshold: float) -> Fraction:
    """Convert the threshold to a fraction, so boundary cases use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A similarity threshold lies in (0, 1], not at {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def length_partition(size: Column, threshold: float | Fraction) -> Column:
    """Partition by set size so that linked sets fall in the same or adjacent partitions."""
    width = 1e-6 - math.log(threshold)
    return floor(ln(greatest(size, lit(1))) / width)


def find_shared_bucket_members(buckets: DataFrame) -> DataFrame:
    """Return the (``id``, ``bucket``) rows whose bucket has more than one member.

    Adds the bucket's smallest id as ``hub`` and its member count as ``crowd``.
    """
    shared_buckets = (
        buckets.groupBy("bucket")
        .agg(
            F.min("id").alias("hub"),
            F.count("*").alias("crowd"),
            salt_bitmask_agg("id"),
        )
        .filter(col("crowd") > 1)
    )
    return checkpoint(join_salted(buckets, shared_buckets, "bucket", "id"))


def star_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct pairs of a bucket's hub ``a`` and each of its other members ``b``."""
    pairs = members.select(col("hub").alias("a"), col("id").alias("b"))
    return checkpoint(pairs.filter(col("a") != col("b")).distinct())


def confirm(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Filter materialized ``pairs`` (``a``, ``b``) to those whose full sets meet the threshold."""
    ratio, joined = exact_ratio(threshold), pairs
    if pairs.isEmpty():
        return pairs
    for join_key, salt_col in ("ab", "ba"):
        items_df = sets.select(
            col("id").alias(join_key), col("items").alias(f"items_{join_key}")
        )
        joined = join_salted(
            joined, with_salts(items_df, pairs, join_key, salt_col), join_key, salt_col
        )
    overlap = F.size(array_intersect("items_a", "items_b")).cast("long")
    total_size = F.size("items_a").cast("long") + F.size("items_b")
    return joined.filter(_meets_jaccard_threshold(overlap, total_size, ratio)).select(
        *pairs.columns
    )


def find_cross_group_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of groups (``a``, ``b``) that contain linked sets.

    ``sets`` must be materialized and have a ``group`` column.

    The result is exact. Items are ordered by ascending frequency, and two sets are compared only
    if, from their first shared item on, both have enough items left to meet the threshold (prefix
    and positional filtering; Xiao, Wang, Lin and Yu, WWW 2008). Boilerplate sorts last, so it
    generates no candidates, and the largest group for an item is never joined with itself.
    """
    ratio = exact_ratio(threshold)
    postings = checkpoint(_prefix_postings(sets, ratio))
    largest_groups = (
        postings.groupBy("item", "group")
        .count()
        .groupBy("item")
        .agg(max_by("group", "count").alias("largest"), F.count("*").alias("groups"))
        .filter(col("groups") > 1)
    )
    candidates = _find_candidate_pairs(
        join_lookup(postings, largest_groups, "item", "id"), ratio
    )
    low = least("x", "y")
    high = greatest("x", "y")
    pairs = candidates.select(
        low["id"].alias("a"),
        high["id"].alias("b"),
        low["group"].alias("group_a"),
        high["group"].alias("group_b"),
    )
    links = confirm(checkpoint(pairs.distinct()), sets, threshold)
    return links.select(col("group_a").alias("a"), col("group_b").alias("b"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` with ``group``, the smallest id in its connected component.

    Only ids that an edge (``a``, ``b``) connects to another id are returned. Each iteration merges
    every node into the lowest-ranked of itself and its neighbours. Early iterations rank by id,
    which collapses star graphs immediately. Later ones rank by a reseeded hash, which shrinks even
    a long chain by a constant factor. No component ever has to fit in a single task.
    """
    edges = _normalize_edges(edges)
    labels = edges.select(col("a").alias("id"), col("a").alias("group"))
    for iteration in count():
        if edges.isEmpty():
            break
        rank = (
            col("group")
            if iteration < PASSES_IN_ID_ORDER
            else xxhash64(lit(iteration), "group")
        )
        updates = checkpoint(
            edges.withColumn("id", explode(array("a", "b")))
            .withColumn("group", explode(array("a", "b")))
            .groupBy("id")
            .agg(min_by("group", rank).alias("group"))
        )
        labels = (
            checkpoint(relabel(labels, "group", updates, "id"))
            if iteration
            else updates
        )
        edges = edges.withColumn("edge", xxhash64("a", "b"))
        edges = _normalize_edges(
            relabel(relabel(edges, "a", updates, "edge"), "b", updates, "edge")
        )
    if iteration <= PASSES_IN_ID_ORDER:
        return labels
    min_ids = labels.groupBy("group").agg(F.min("id")).toDF("id", "group")
    return checkpoint(relabel(labels, "group", min_ids, "id"))


def relabel(
    rows: DataFrame, id_col: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each id in ``id_col`` with its ``group`` from ``labels``, if it has one."""
    lookup = labels.select(col("id").alias(id_col), col("group").alias("label"))
    joined = join_lookup(rows, lookup, id_col, spread_by, "left")
    return joined.withColumn(id_col, coalesce("label", id_col)).select(*rows.columns)


def assign_groups(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``group`` column from ``labels``, defaulting to the row's own ``id``."""
    return relabel(rows.withColumn("group", col("id")), "group", labels, "id")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, ratio: Fraction
) -> Column:
    """Check whether two sets are linked, given their intersection size and the sum of their sizes."""
    return (
        overlap * (ratio.numerator + ratio.denominator) >= total_size * ratio.numerator
    )


def _prefix_postings(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Build inverted index postings for each set's prefix.

    The prefix holds the items that could be the rarest one shared with a linked set in another
    group. ``rest`` counts the current item and the more frequent ones. Items that occur in only
    one group cannot be shared, so they are dropped.
    """
    size = F.size("items").cast("long").alias("size")
    postings = sets.select("id", "group", size, "items").select(
        "id", "group", "size", explode("items").alias("item")
    )
    cross_group_items = (
        postings.groupBy("item")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("group") < F.max("group")).alias("crosses"),
            salt_bitmask_agg("id"),
        )
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("frequency"), "item")
    return (
        join_salted(postings, cross_group_items, "item", "id")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(col("rest") * ratio.denominator >= col("size") * ratio.numerator)
        .select("item", "id", "group", "size", "rest")
    )


def _find_candidate_pairs(postings: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair postings ``x`` and ``y`` that share an item, differ in group and may still be linked.

    Postings are indexed into cells by item, length partition and the ``leads`` flag, which marks
    postings with enough items left to match a set of the same size. The smaller of two linked sets
    must satisfy that condition. Only postings outside the item's ``largest`` group probe the
    index, and only in cells whose smallest set could match them. A large cluster of sets that all
    fall just below the threshold therefore generates no pairs.
    """
    size, remaining = col("size"), col("rest")
    in_short_prefix = _meets_jaccard_threshold(remaining, 2 * size, ratio)
    posting = struct("id", "group", "size", "rest")
    cell_key = xxhash64("item", "partition", "leads").alias("cell")
    indexed = postings.withColumns(
        {"partition": length_partition(size, ratio), "leads": in_short_prefix}
    ).select(cell_key, "id", posting.alias("x"))
    cell_stats = indexed.groupBy("cell").agg(
        F.min("x.size").alias("smallest"), salt_bitmask_agg("id")
    )

    size_bounds = (
        floor(size * float(ratio)),
        ceil(remaining * float(1 + 1 / ratio)) - size,
    )
    probe_partitions = sequence(
        *(length_partition(bound, ratio) for bound in size_bounds)
    )
    probes = (
        postings.filter(col("group") != col("largest"))
        .withColumn("partition", explode(probe_partitions))
        .withColumn(
            "leads", explode(array_distinct(array(lit(True), ~in_short_prefix)))
        )
        .select(cell_key, "id", posting.alias("y"))
    )
    filtered_probes = (
        join_lookup(
            probes, cell_stats.withColumnRenamed("salts", "filed_salts"), "cell", "id"
        )
        .filter(
            _meets_jaccard_threshold(
                col("y.rest"), col("y.size") + col("smallest"), ratio
            )
        )
        .select("cell", "y", col("filed_salts").alias("salts"))
    )
    can_match = _meets_jaccard_threshold(
        least("x.rest", "y.rest"), col("x.size") + col("y.size"), ratio
    )
    is_cross_group = col("x.group") != col("y.group")
    return join_salted(indexed, filtered_probes, "cell", "id").filter(
        is_cross_group & can_match
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return checkpoint(ordered.filter(col("a") != col("b")).distinct())
