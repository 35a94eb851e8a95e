"""Near-duplicate detection using min-max hashing (Ji, Li, Yan, Tian and Zhang, ICDM 2013)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    first,
    min_by,
    size,
    struct,
)
from xxhash import xxh3_128_digest

from skyproof.llm import linking
from skyproof.llm.batches import (
    lengths_to_offsets,
    combine_hashes,
    distinct,
    ngram_hashes,
    iter_slices,
    split_words,
    to_utf8_buffer,
)
from skyproof.operators.joins import broadcast_if_small, join_lookup, salt_bitmask_agg
from skyproof.sources.storage import checkpoint


@dataclass(frozen=True)
class MinMaxHashing:
    """Computes shingle sets, min-max hash signatures and LSH buckets.

    The band count is chosen so that two sets with similarity exactly at ``threshold`` share no
    bucket with probability at most ``miss_rate``. False negatives are far rarer above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"A similarity threshold lies in (0, 1], not at {self.threshold}"
            )

    @property
    def permutations(self) -> int:
        """Number of permutations: half the signature length, as each yields a min and a max."""
        band_match_prob = self.threshold**self.band_rows
        num_bands = (
            math.log(self.miss_rate) / math.log1p(-band_match_prob)
            if band_match_prob < 1
            else 1
        )
        return math.ceil(num_bands / 2) * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        words = split_words(*to_utf8_buffer(texts))
        return [
            distinct(ngram_hashes(words.hashes[start:end], self.shingle_words))
            for start, end in pairwise(words.bounds.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: all permutation minima, then all maxima; zeros if empty."""
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        non_empty_indices = np.flatnonzero(np.diff(offsets))
        values = np.concatenate(shingle_sets).astype(np.uint32)
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.permutations, 2)
        )
        extrema = np.empty((2, self.permutations, len(non_empty_indices)), np.uint32)
        starts = offsets[non_empty_indices]
        permuted = np.empty_like(values)
        for i, (multiplier, increment) in enumerate(coefficients.astype(np.uint32)):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        signatures = np.zeros((len(shingle_sets), 2 * self.permutations), np.uint32)
        signatures[non_empty_indices] = np.concatenate(extrema).T
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature, hashing each band with its index."""
        bands = signatures.reshape(len(signatures), -1, self.band_rows)
        band_indices = np.broadcast_to(np.arange(bands.shape[1]), bands.shape[:2])
        return combine_hashes([band_indices, *np.moveaxis(bands, 2, 0)])


def find_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size has
    one shingle. Documents are linked if the Jaccard similarity of their full shingle sets meets the
    threshold. Each connected component is labelled with its smallest id and keeps that document.

    Identical sets are deduplicated before banding. Each bucket member is then compared only with
    the bucket's representative, and buckets that still span several components are resolved
    exactly. Shingle sets are stored or shuffled only for documents that share a bucket.

    Null, empty or blank text has no shingles and no links. A row with a null id has no links
    either, and is kept with a null component. Rows that share an id count as one document with
    the links of all its texts. Other columns are ignored, and empty input produces no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = checkpoint(_compute_sketches(texts, hashing))
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    unique_sketches = checkpoint(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
            salt_bitmask_agg("doc_id"),
        )
    )
    groups, cross_group_edges = _link_originals(unique_sketches, texts, hashing)

    duplicate_digests = unique_sketches.filter(col("copies") > 1).select(
        "digest", "id", "salts"
    )
    duplicates = join_lookup(
        valid_sketches,
        linking.assign_groups(duplicate_digests, groups),
        "digest",
        "doc_id",
    )
    edges = cross_group_edges.union(groups.select("group", "id")).union(
        duplicates.select("group", "doc_id")
    )
    components = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id"), "digest"
    )
    components = linking.relabel(
        components, "component_id", linking.find_connected_components(edges), "digest"
    )
    return components.drop("digest").withColumn(
        "kept", equal_null("doc_id", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Keep one document per connected component, preserving all columns.

    All rows with a null id are kept. Among rows sharing an id, the first by text order is kept.
    """
    retained_ids = find_near_duplicates(docs, hashing).filter("kept").select("doc_id")
    deduplicated = (
        docs.select("doc_id", struct("*").alias("row"))
        .join(retained_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(min_by("row", struct("row.text")).alias("row"))
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _link_originals(
    unique_sketches: DataFrame, texts: DataFrame, hashing: MinMaxHashing
) -> tuple[DataFrame, DataFrame]:
    """Return the groups formed by verified star-graph edges, and the edges between those groups."""
    members = linking.find_shared_bucket_members(
        unique_sketches.select("id", explode("buckets").alias("bucket"))
    )
    candidate_ids = broadcast_if_small(
        members.select(col("id").alias("doc_id")).distinct()
    )
    shingle_sets = checkpoint(
        _compute_shingle_sets(texts.join(candidate_ids, "doc_id", "semi"), hashing)
    )
    star_edges = linking.confirm(
        linking.star_pairs(members), shingle_sets, hashing.threshold
    )
    groups = linking.find_connected_components(star_edges)

    # Skip two-member buckets: their only pair was already compared as a star edge.
    large_bucket_members = linking.assign_groups(
        members.filter(col("crowd") > 2), groups
    )
    multi_group_buckets = (
        large_bucket_members.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("divided"), salt_bitmask_agg("id"))
        .filter("divided")
    )
    unresolved = (
        join_lookup(large_bucket_members, multi_group_buckets, "bucket", "id")
        .select("id", "group")
        .distinct()
    )
    grouped_sets = checkpoint(shingle_sets.join(unresolved, "id"))
    return groups, linking.find_cross_group_links(grouped_sets, hashing.threshold)


def _compute_sketches(texts: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingle_sets in _iter_shingle_sets(batches, hashing):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                    "buckets": _to_int64_list_array(
                        list(hashing.buckets(hashing.signatures(shingle_sets)))
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(texts: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingle_sets in _iter_shingle_sets(batches, hashing):
            yield pa.record_batch(
                {"id": doc_ids, "items": _to_int64_list_array(shingle_sets)}
            )

    return texts.mapInArrow(shingle_batches, "id long, items array<long>").filter(
        size("items") > 0
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], hashing: MinMaxHashing
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch["doc_id"][row_slice], hashing.shingle_sets(
                batch["text"][row_slice]
            )


def _to_int64_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = pa.array(lengths_to_offsets([len(row) for row in rows]), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))
