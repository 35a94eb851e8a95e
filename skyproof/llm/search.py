"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

A *term vector* table has an ``id`` and two integer arrays: ``terms`` (distinct) and ``weights``.
Weights may be negative, so the same search supports both quantized embeddings and weighted words.
"""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from skyproof.session import get_shuffle_partitions
from skyproof.sources.storage import checkpoint

_INT64_LIMITS = np.iinfo(np.int64)


class Postings(NamedTuple):
    """A term's posting list in one shard: sorted row indices, weights, and min and max weight."""

    rows: np.ndarray
    weights: np.ndarray
    lowest: int
    highest: int

    def bound(self, query_weight: int) -> int:
        """Return the term's maximum score contribution to any row, including rows without it."""
        return max(0, query_weight * self.lowest, query_weight * self.highest)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the term's weight for each row, returning 0 where the term is absent."""
        positions = np.minimum(self.rows.searchsorted(rows), len(self.rows) - 1)
        return self.weights[positions] * (self.rows[positions] == rows)


class ShardIndex:
    """Inverted index for one shard. ``traversed`` counts the postings scanned by searches."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("id")
        self.ids = vectors["id"].to_numpy()
        self.traversed = 0
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        rows = pc.list_parent_indices(vectors["terms"].combine_chunks()).to_numpy()[
            order
        ]
        weights = pc.list_flatten(vectors["weights"]).to_numpy()[order]
        term_ids, starts = np.unique(terms[order], return_index=True)
        groups = zip(
            term_ids.tolist(), np.split(rows, starts[1:]), np.split(weights, starts[1:])
        )
        self._postings = {
            term: Postings(row_indices, values, int(values.min()), int(values.max()))
            for term, row_indices, values in groups
        }

    def search(
        self, query: dict[int, int], k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, breaking ties by ascending id."""
        terms = [
            (self._postings[t], weight)
            for t, weight in query.items()
            if t in self._postings
        ]
        terms.sort(key=lambda term: term[0].bound(term[1]), reverse=True)
        # max_gain[i] is an upper bound on the total score contribution of terms[i:].
        upper_bounds = [postings.bound(weight) for postings, weight in terms]
        max_gain = list(accumulate(reversed(upper_bounds), initial=0))[::-1]
        max_abs_score = sum(
            abs(weight) * max(-p.lowest, p.highest) for p, weight in terms
        )
        dtype = np.int64 if 2 * max_abs_score <= _INT64_LIMITS.max else object

        def score_term(rows: np.ndarray, term_index: int) -> np.ndarray:
            postings, weight = terms[term_index]
            return postings.probe(rows).astype(dtype, copy=False) * weight

        def compute_threshold(num_scanned: int) -> int:
            """Return a pruning threshold: the lowest full score among the current top ``k``."""
            top_rows = candidates[np.argpartition(partial_scores[candidates], -k)[-k:]]
            remaining_scores = sum(
                score_term(top_rows, i) for i in range(num_scanned, len(terms))
            )
            return int((partial_scores[top_rows] + remaining_scores).min())

        # A term is essential if an unseen row could reach the threshold using it and later terms.
        candidates = np.flatnonzero(self.ids != excluded_id)
        partial_scores = np.zeros(len(self.ids), dtype)
        threshold = -max_abs_score
        num_essential = 0
        while num_essential < len(terms) and max_gain[num_essential] >= threshold:
            postings, weight = terms[num_essential]
            np.add.at(
                partial_scores,
                postings.rows,
                postings.weights.astype(dtype, copy=False) * weight,
            )
            self.traversed += len(postings.rows)
            num_essential += 1
            halved = (
                max_gain[num_essential].bit_length()
                < max_gain[num_essential - 1].bit_length()
            )
            if (
                halved
                and 2 * max_gain[num_essential] <= max_gain[0]
                and len(candidates) > k
            ):
                threshold = max(threshold, compute_threshold(num_essential))

        scores = partial_scores[candidates]
        for term_index in range(num_essential, len(terms) + 1):
            is_competitive = scores >= threshold - max_gain[term_index]
            candidates, scores = candidates[is_competitive], scores[is_competitive]
            if term_index < len(terms):
                scores += score_term(candidates, term_index)
        best = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[best]], scores[best].clip(
            _INT64_LIMITS.min, _INT64_LIMITS.max
        ).astype(np.int64)


def quantize(
    rows: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Convert dense vectors to term vectors, with one term of weight floor(scale * x) per dimension.

    Vectors that are null, or contain a null or non-finite component, are dropped.
    """
    values = col(vector_column).cast("array<double>")
    is_finite = forall(values, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return rows.filter(is_finite).select(
        col(id_column).alias("id"),
        transform(values, lambda _, dimension: dimension).alias("terms"),
        transform(values, lambda x: floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_own: bool = False,
    rows_per_shard: int = 16_384,
    rows_per_block: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, ``id``, ``score``.

    Candidates are hash-partitioned into shards and queries into blocks of about the given sizes.
    Each block is searched against each shard separately, so neither side is broadcast or has to fit
    in memory, and only ``k`` rows per query and shard are merged. ``exclude_own`` excludes the
    candidate with the same id as the query.

    Ties are broken by ascending id. A term missing from either side contributes 0, so vectors may
    be empty or differ in length. Rows with a null id or array are dropped, and the rest are
    deduplicated by id, keeping the vector that sorts last. Scores are clamped to the int64 range.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    num_blocks = max(1, math.ceil(queries.count() / rows_per_block))
    num_shards = max(1, math.ceil(candidates.count() / rows_per_shard))
    # Search is expensive for its input size, so set the partition count to prevent coalescing.
    num_tasks = min(
        4 * num_blocks * num_shards, get_shuffle_partitions(candidates.sparkSession)
    )

    def group_by_tile(vectors_df: DataFrame, block: Column, shard: Column):
        tiles_df = vectors_df.select("*", block.alias("block"), shard.alias("shard"))
        return tiles_df.repartition(num_tasks, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        index = ShardIndex(shard)
        hits = [np.empty((3, 0), np.int64)]
        for query in block.to_pylist():
            weights = dict(zip(query["terms"], query["weights"], strict=True))
            ids, scores = index.search(weights, k, query["id"] if exclude_own else None)
            hits.append(np.stack([np.full(len(ids), query["id"]), ids, scores]))
        return pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"])

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        group_by_tile(
            queries, _hash_partition_id(num_blocks), _explode_partition_ids(num_shards)
        )
        .cogroup(
            group_by_tile(
                candidates,
                _explode_partition_ids(num_blocks),
                _hash_partition_id(num_shards),
            )
        )
        .applyInArrow(search_shard, "query_id long, id long, score long")
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .filter(col("rank") <= k)
    )


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    vector = struct("terms", col("weights").cast("array<long>").alias("weights"))
    return checkpoint(
        vectors_df.dropna(subset=["id", "terms", "weights"])
        .groupBy(col("id").cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
        .select("id", "vector.*")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
