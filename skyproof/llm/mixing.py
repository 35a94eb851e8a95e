"""Mix sources to target weights by sampling fixed-length blocks, using only Spark SQL.

Each source's documents are concatenated into a stream and split into blocks. Every output shard
samples a block count per source, which assigns it a contiguous range of that source's slots. A
pseudorandom permutation maps slots to blocks, so each epoch samples blocks without replacement.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from skyproof.session import get_shuffle_partitions
from skyproof.sources.storage import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]*"
BUCKETS_PER_STREAM = 1024
DRAWS_PER_ROW = 65_536
PERMUTATION_ROUNDS = 32


@dataclass(frozen=True)
class MixSettings:
    """Settings to sample ``budget`` times the corpus word count, capped at ``max_epochs``."""

    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 16_384
    seed: int = 42


@dataclass(frozen=True)
class Mix:
    """A sampling plan expressed as word offsets; no text has been shuffled yet.

    ``documents`` has one row per input row: its ``stream`` (the source wrapped in a struct),
    ``doc_id``, ``digest``, ``size`` and a ``place`` that is unique within the stream. ``streams``
    has each source's ``source_size`` and ``target``. Each row of ``spans`` maps ``length`` words of
    a document, beginning at ``start``, to an ``offset`` in the block at (``shard``, ``position``).
    """

    documents: DataFrame
    streams: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size and sampled word count, with its source size and target."""
        sampled_words = self.spans.groupBy("stream", "place").agg(
            F.sum("length").alias("taken")
        )
        buckets = (
            self.documents.select("stream", "lane")
            .distinct()
            .join(self.streams, "stream")
        )
        return (
            self.documents.join(sampled_words, ["stream", "place"], "left")
            .join(buckets, ["stream", "lane"])
            .withColumn("taken", coalesce("taken", lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "stream.source")
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch in which any of its words are sampled.

        For partially sampled documents, ``text`` contains only the sampled words. Rows with the
        same id, source and text take their other columns from an arbitrary one of those rows.
        """
        passages = sort_array(collect_list(struct("start", "length")))
        samples = (
            self.spans.groupBy(
                struct("doc_id", "digest").alias("key"), "place", "size", "epoch"
            )
            .agg(when(F.sum("length") < col("size"), passages).alias("passages"))
            .select("key", "passages")
        )
        join_key = struct("doc_id", _document_hash().alias("digest")).alias("key")
        unique_docs = docs.select(join_key, struct("*").alias("row")).dropDuplicates(
            ["key"]
        )

        def extract_passages(words: Column) -> Column:
            parts = transform(
                "passages", lambda p: F.slice(words, p["start"] + 1, p["length"])
            )
            return array_join(flatten(parts), "")

        words_with_whitespace = regexp_extract_all("row.text", lit(WORD + SPACE), 0)
        partial_text = transform(array(words_with_whitespace), extract_passages)[0]
        text = when(col("passages").isNull(), col("row.text")).otherwise(partial_text)
        sampled_docs = unique_docs.join(samples, "key").select(
            col("row").withField("text", text).alias("row")
        )
        return sampled_docs.select("row.*")


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Mix documents (``doc_id``, ``source``, ``text``) by ``weights`` (``source``, ``weight``).

    The budget is allocated in proportion to weight. Any allocation a source cannot fill within
    ``max_epochs`` is redistributed to the others. Each source meets its target to the nearest word,
    regardless of partitioning.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null
    or blank text has size 0. Duplicate rows and rows with a null id count as separate documents.
    Other columns are ignored, and empty input produces an empty mix.
    """
    documents = _assign_word_offsets(docs)
    stream_weights = weights.groupBy(_stream_key()).agg(F.sum("weight").alias("weight"))
    streams = checkpoint(
        documents.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(stream_weights, "stream", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    word_budget = settings.budget * (streams.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * settings.max_epochs
    allocation = col("weight") * _solve_words_per_weight(streams, cap, word_budget)
    streams = streams.withColumn("target", least(cap.cast("double"), allocation))

    num_shards = max(
        1, math.ceil(word_budget / (settings.block_words * settings.shard_blocks))
    )
    slots = _assign_blocks_to_slots(
        _sample_block_counts(streams, num_shards, settings), settings
    )
    # Slots are exploded from one row per source, so Spark would underestimate and broadcast them.
    spans = (
        _split_into_blocks(documents, settings.block_words)
        .join(slots.hint("merge"), ["stream", "block"])
        .withColumn("length", least("length", col("wanted") - col("offset")))
        .filter(col("length") > 0)
        .drop("wanted")
    )
    return Mix(documents, streams, spans)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed_sources = checkpoint(
        sorted_sources.select(
            "source", spark_partition_id(), monotonically_increasing_id()
        )
    ).toDF("source", "part", "number")
    # One row per partition, so this global window stays small regardless of the source count.
    partition_offsets = (
        indexed_sources.groupBy("part")
        .agg(count("*").alias("sources"), F.min("number").alias("lowest"))
        .withColumn(
            "shift",
            _exclusive_running_sum("sources", Window.orderBy("part")) - col("lowest"),
        )
    )
    weight_index = ((col("number") + col("shift")) % len(weights)).cast("int")
    weight = array(*(lit(float(value)) for value in weights))[weight_index]
    return indexed_sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of 0 .. size - 1 determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012), which works for any
    size and needs neither a sort nor a lookup table.
    """

    def apply_round(value: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - value, size)
        should_swap = xxhash64(key, round_number, greatest(value, partner)) < 0
        return when(should_swap, partner).otherwise(value)

    return aggregate(
        sequence(lit(1), lit(PERMUTATION_ROUNDS)), index.cast("long"), apply_round
    )


def _assign_word_offsets(docs: DataFrame) -> DataFrame:
    """Compute each document's starting word offset (``first``) in its source's stream.

    Streams are split into hash buckets so that no single task sums an entire source.
    """
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    doc_sizes = checkpoint(
        docs.select(
            _stream_key(),
            "doc_id",
            _document_hash().alias("digest"),
            word_count.alias("size"),
        )
    ).withColumn("lane", pmod("digest", lit(BUCKETS_PER_STREAM)))
    bucket_offsets = (
        doc_sizes.groupBy("stream", "lane")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "first",
            _exclusive_running_sum(
                "words", Window.partitionBy("stream").orderBy("lane")
            ),
        )
        .drop("words")
    )
    bucket_window = Window.partitionBy("stream", "lane").orderBy("digest", "doc_id")
    return checkpoint(
        doc_sizes.join(bucket_offsets, ["stream", "lane"]).withColumns(
            {
                "first": col("first") + _exclusive_running_sum("size", bucket_window),
                "place": row_number().over(bucket_window).cast("long")
                * BUCKETS_PER_STREAM
                + col("lane"),
            }
        )
    )


def _solve_words_per_weight(
    streams: DataFrame, cap: Column, word_budget: float
) -> float:
    """Solve for words per unit of weight, iteratively redistributing capped sources' excess."""
    weighted_streams = streams.filter(col("weight") > 0)
    rate = 0.0
    while True:
        is_capped = cap <= col("weight") * rate
        totals = F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        capped_words, uncapped_weight = weighted_streams.agg(*totals).first()
        next_rate = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _sample_block_counts(
    streams: DataFrame, num_shards: int, settings: MixSettings
) -> DataFrame:
    """Sample the number of blocks each shard takes from each source.

    Assigning each draw to a random shard gives multinomial counts conditioned on the source's
    total. Unconstrained sampling would miss targets and exceed caps.
    """
    size = col("source_size")
    quota = col("quota")
    block_words = settings.block_words
    num_draws = _div(quota, size) * _count_blocks(size, block_words) + _count_blocks(
        quota % size, block_words
    )
    last_draw_in_row = least(col("from") + DRAWS_PER_ROW, num_draws) - 1
    shard = pmod(xxhash64(lit(settings.seed), "stream", "draw"), lit(num_shards))
    return (
        streams.withColumn("quota", F.round("target").cast("long"))
        .filter(quota > 0)
        .withColumn(
            "from", explode(sequence(lit(0), num_draws - 1, lit(DRAWS_PER_ROW)))
        )
        .repartition(get_shuffle_partitions(streams.sparkSession), "stream", "from")
        .withColumn("draw", explode(sequence("from", last_draw_in_row)))
        .groupBy("stream", "source_size", "quota", shard.alias("shard"))
        .count()
    )


def _assign_blocks_to_slots(
    block_counts: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign each shard slot a ``block`` and compute the remaining word quota (``wanted``).

    A source's trailing partial block comes last in each epoch, so a slot's word offset can be
    derived from its index, and the final slot can be truncated to meet the target.
    """
    size = col("source_size")
    slot = col("slot")
    block_words = settings.block_words
    blocks_per_epoch = _count_blocks(size, block_words)
    num_full_blocks = _div(size, lit(block_words))
    epoch_slot = col("turn")
    first_slot = col("first")
    permuted_block = permute_index(
        epoch_slot, num_full_blocks, xxhash64(lit(settings.seed), "stream", "epoch")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("stream", "slot"), "stream", "slot"
    )
    return (
        block_counts.withColumn(
            "first",
            _exclusive_running_sum(
                "count", Window.partitionBy("stream").orderBy("shard")
            ),
        )
        .repartition(
            get_shuffle_partitions(block_counts.sparkSession), "stream", "shard"
        )
        .withColumn(
            "slot", explode(sequence(first_slot, first_slot + col("count") - 1))
        )
        .withColumns(
            {"epoch": _div(slot, blocks_per_epoch), "turn": slot % blocks_per_epoch}
        )
        .select(
            "stream",
            when(epoch_slot < num_full_blocks, permuted_block)
            .otherwise(epoch_slot)
            .alias("block"),
            "shard",
            (row_number().over(shard_window) - 1).alias("position"),
            "epoch",
            (col("quota") - col("epoch") * size - epoch_slot * block_words).alias(
                "wanted"
            ),
        )
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one span per stream ``block`` that it overlaps."""
    doc_start = col("first")
    doc_end = col("first") + col("size")
    blocks = sequence(
        _div(doc_start, lit(block_words)), _div(doc_end - 1, lit(block_words))
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    return (
        documents.filter(col("size") > 0)
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "start": span_start - doc_start,
                "length": least(doc_end, block_start + block_words) - span_start,
                "offset": span_start - block_start,
            }
        )
        .drop("lane", "first")
    )


def _stream_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("stream")


def _document_hash() -> Column:
    return xxhash64("doc_id", "source", isnull("source"), "text")


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - col(column)


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _count_blocks(word_count: Column, block_words: int) -> Column:
    return _div(word_count + (block_words - 1), lit(block_words))
