"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008) in pure Spark SQL.

Articles and auxiliary verbs are common in prose but rare in menus and banners, so the content
words that follow them identify a text regardless of the surrounding boilerplate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    first,
    get,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from skyproof.llm import linking
from skyproof.operators.joins import join_lookup, salt_bitmask_agg
from skyproof.sources.storage import checkpoint

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = (
    "a an the is are was were be has have had "
    "der die das den dem ein eine ist sind hat "
    "le la les un une des est sont "
    "el los las una es"
).split()
# Other function words in the same languages, skipped when building chains.
STOPWORDS = (
    "and as at by for from in it of on or that this to with "
    "als auf für im mit nicht sich und von zu "
    "au avec dans de du en et ou par pas pour que qui sur "
    "al con del lo no para por se su y"
).split()


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from an anchor and ``chain`` content words after it, ``distance`` apart."""

    anchors: Sequence[str] = tuple(ANCHORS)
    fillers: Sequence[str] = tuple(STOPWORDS)
    chain: int = 3
    distance: int = 1

    def signatures(self, text: Column) -> Column:
        """Return the distinct signatures of the full text as a sorted array of 64-bit hashes.

        Words are lowercased sequences of letters and digits. Chains may be truncated at the end of
        the text. If a text has no chains (e.g. a list or an unsupported language), every word is
        used as an anchor. Null texts and texts without words have no signatures.
        """
        anchors = [lit(word) for word in self.anchors]
        stopwords = anchors + [lit(word) for word in self.fillers]

        def hash_chain(anchor: Column, words: Column, start: Column) -> Column:
            offsets = range(0, self.chain * self.distance, self.distance)
            return xxhash64(anchor, *(get(words, start + offset) for offset in offsets))

        def hash_anchored_chains(words: Column, content_words: Column) -> Column:
            def hash_chain_at(pos: Column, stopwords_before: Column) -> Column:
                start = pos - stopwords_before
                starts_chain = words[pos].isin(anchors) & (start < size(content_words))
                return when(starts_chain, hash_chain(words[pos], content_words, start))

            stopword_positions = transform(
                words, lambda word, pos: when(word.isin(stopwords), pos)
            )
            return array_compact(
                transform(array_compact(stopword_positions), hash_chain_at)
            )

        def build_signatures(words: Column) -> Column:
            content_words = F.filter(words, lambda word: ~word.isin(stopwords))
            fallback = transform(
                words, lambda word, pos: hash_chain(word, words, pos + 1)
            )
            return _evaluate_once(
                _evaluate_once(
                    content_words, lambda content: hash_anchored_chains(words, content)
                ),
                lambda hashes: when(size(hashes) > 0, hashes).otherwise(fallback),
            )

        lowercase_text = lower(coalesce(text, lit("")))
        words = regexp_extract_all(lowercase_text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return sort_array(array_distinct(_evaluate_once(words, build_signatures)))


def fingerprint(signatures: Column) -> Column:
    """Encode the signatures as a single string, using 16 hex digits per signature."""
    return array_join(transform(signatures, lambda sig: lpad(F.hex(sig), 16, "0")), "")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature arrays, or 1 if both are empty."""
    total_size = size(left) + size(right)
    overlap = size(array_intersect(left, right))
    return _evaluate_once(
        overlap, lambda n: coalesce(try_divide(n, total_size - n), lit(1.0))
    )


def compare_texts(
    rows: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    spotsigs: SpotSigs = SpotSigs(),
    threshold: float = 0.8,
) -> DataFrame:
    """Fingerprint ``text_col`` and compare it with each of ``other_cols`` in the same row.

    Adds ``fingerprint`` and its ``length_partition`` at ``threshold``, plus ``<name>_fingerprint``
    and the Jaccard similarity ``near_<name>`` for each other column. Existing columns with those
    names are replaced. Nulls are treated as empty, identical texts get identical fingerprints,
    and rows are processed independently.
    """
    signatures_df = rows.select(
        struct("*").alias("row"),
        *(
            spotsigs.signatures(col(name)).alias(f"of_{name}")
            for name in (text_col, *other_cols)
        ),
    )
    text_signatures = col(f"of_{text_col}")
    new_cols = {
        "fingerprint": fingerprint(text_signatures),
        "length_partition": linking.length_partition(size(text_signatures), threshold),
    }
    for name in other_cols:
        new_cols[f"{name}_fingerprint"] = fingerprint(col(f"of_{name}"))
        new_cols[f"near_{name}"] = jaccard_similarity(
            text_signatures, col(f"of_{name}")
        )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in new_cols
    ]
    return signatures_df.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in new_cols.items())
    )


def match_documents(
    docs: DataFrame, threshold: float = 0.8, spotsigs: SpotSigs = SpotSigs()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_signatures`` and ``class_id``.

    ``class_id`` is the smallest id in the document's connected component. Documents match if their
    Jaccard similarity meets the threshold, with no false negatives. Identical fingerprints are
    deduplicated first. Sets are compared only within the same or adjacent length partitions, using
    an inverted index of their rarest signatures, and only if they can still meet the threshold.

    Texts without words match nothing. Rows with a null id are dropped, and for duplicate ids the
    row whose signatures sort last is used. Other columns are ignored.
    """
    signatures_df = checkpoint(
        docs.filter(col("doc_id").isNotNull())
        .select(
            col("doc_id").cast("long"), spotsigs.signatures(col("text")).alias("items")
        )
        .groupBy("doc_id")
        .agg(F.max("items").alias("items"))
        .withColumn("digest", unhex(md5(fingerprint(col("items")))))
    )
    sets = checkpoint(
        signatures_df.filter(size("items") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            first("items").alias("items"),
            salt_bitmask_agg("doc_id"),
        )
    )
    # Near-duplicates usually share their min or max signature, so bucketing on those merges large
    # clusters cheaply.
    partition = linking.length_partition(size("items"), threshold)
    bucket_keys = array(
        *(xxhash64(partition, fn("items")) for fn in (array_min, array_max))
    )
    members = linking.find_shared_bucket_members(
        sets.select("id", explode(bucket_keys).alias("bucket"))
    )
    star_edges = linking.confirm(linking.star_pairs(members), sets, threshold)
    grouped_sets = linking.assign_groups(
        sets, linking.find_connected_components(star_edges)
    )

    merged_labels = linking.find_connected_components(
        linking.find_cross_group_links(grouped_sets, threshold)
    )
    clusters = linking.relabel(
        grouped_sets.select("digest", "group", "salts"),
        "group",
        merged_labels,
        "digest",
    )
    signature_counts = signatures_df.select(
        "doc_id", "digest", size("items").cast("long").alias("n_signatures")
    )
    return join_lookup(signature_counts, clusters, "digest", "doc_id", "left").select(
        "doc_id", "n_signatures", coalesce("group", "doc_id").alias("class_id")
    )


def _evaluate_once(expr: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``fn``. Inlined in a lambda, it would run per element."""
    return transform(array(expr), fn)[0]
