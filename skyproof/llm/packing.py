"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999)."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyproof.llm.batches import binary, lengths_to_offsets, to_utf8_buffer
from skyproof.llm.tokens import Vocabulary, broadcast_encoder

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECES_PER_BATCH = 512


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    pool_pieces: int = 16_384,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and pack them into ``capacity``-token sequences.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, its token ``ids``
    as little-endian 32-bit integers, ``sequence_id`` and ``offset``. No tokens are dropped.
    Documents are split only at multiples of the capacity, so one that fits is never split.

    Pieces are hash-partitioned into pools, each an unbiased sample of the length distribution, and
    a task packs at most ``pool_pieces`` pieces at a time. This is the only shuffle, and the result
    is independent of input partitioning. Sequence ids are unique but may have gaps.

    Null or empty text encodes to just the end token. Duplicate rows and rows with a null id are
    each packed in full. Other columns are ignored, and empty input produces no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    num_pools = max(1, math.ceil(2 * texts.count() / pool_pieces))
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in get_encoder().encode_batches(batches):
            yield _split_into_pieces(doc_ids, token_ids, doc_offsets, capacity)

    def pack_pool(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_bins = 0
        for chunk in _iter_piece_pools(batches, pool_pieces):
            bin_ids, offsets = place(
                np.concatenate([batch["length"] for batch in chunk]), capacity
            )
            sequence_ids = (num_bins + bin_ids) * num_pools + key[0].as_py()
            num_bins += bin_ids.max() + 1
            for batch, start in zip(chunk, lengths_to_offsets(list(map(len, chunk)))):
                row_slice = slice(start, start + len(batch))
                data, byte_offsets = to_utf8_buffer(batch["ids"])
                token_ids = data.view(vocabulary.id_type)
                yield (
                    batch.drop_columns(["ids", "lot", "pool"])
                    .append_column(
                        "ids",
                        binary(
                            token_ids.astype("<u4"), byte_offsets // token_ids.itemsize
                        ),
                    )
                    .append_column("sequence_id", pa.array(sequence_ids[row_slice]))
                    .append_column("offset", pa.array(offsets[row_slice]))
                )

    return (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("lot", xxhash64("doc_id", "start", "doc_tokens", "ids"))
        .withColumn("pool", pmod("lot", lit(num_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", "lot")
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids`` and piece ``lengths`` for attention masks.

    A sequence is padded to the capacity, unless its length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity)
    padded_ids = rpad(
        token_ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded_ids.alias("ids"), lengths)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces into bins and return each piece's bin id and offset within the bin.

    Each bin is seeded with the longest remaining piece, which would be the hardest to place later
    (Fleszar and Hindi, 2002), then filled with the lengths that minimize its slack. The same
    packing pattern is reused while enough pieces of those lengths remain.
    """
    pending_by_length: dict[int, list[int]] = {}
    for piece_index, length in enumerate(lengths.tolist()):
        pending_by_length.setdefault(length, []).append(piece_index)
    remaining_counts = {
        length: len(pieces) for length, pieces in pending_by_length.items()
    }
    available = sorted(remaining_counts)
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bin_id = 0
    while available:
        max_length = available[-1]
        slack = capacity - max_length
        remaining_counts[max_length] -= 1
        pattern = find_min_slack_packing(
            available[: bisect_right(available, slack)], remaining_counts, slack
        )
        remaining_counts[max_length] += 1
        pattern[max_length] += 1
        layout = sorted(pattern.elements(), reverse=True)
        for _ in range(
            min(remaining_counts[length] // count for length, count in pattern.items())
        ):
            offset = 0
            for length in layout:
                piece_index = pending_by_length[length].pop()
                bin_ids[piece_index], offsets[piece_index] = bin_id, offset
                offset += length
            bin_id += 1
        for length in pattern:
            remaining_counts[length] = len(pending_by_length[length])
            if not remaining_counts[length]:
                del available[bisect_right(available, length) - 1]
    return bin_ids, offsets


def find_min_slack_packing(
    lengths: list[int], max_counts: dict[int, int], capacity: int
) -> Counter[int]:
    """Return the piece counts by length that best fill ``capacity``, bounded by ``max_counts``.

    ``lengths`` must be ascending. Bit ``s`` of the bitset is set if a slack of ``s`` is reachable.
    Long pieces are tried first, and the search stops at an exact fit, so short pieces are saved for
    the bins that need them.
    """
    slack_bitset, steps = 1 << capacity, []
    for length in reversed(lengths):
        for _ in range(max_counts[length]):
            next_bitset = slack_bitset | slack_bitset >> length
            if next_bitset == slack_bitset:
                break
            steps.append((length, slack_bitset))
            slack_bitset = next_bitset
        if slack_bitset & 1:
            break

    slack = (slack_bitset & -slack_bitset).bit_length() - 1
    counts = Counter()
    for length, previous_bitset in reversed(steps):
        if not previous_bitset >> slack & 1:
            counts[length] += 1
            slack += length
    return counts


def _iter_piece_pools(
    batches: Iterator[pa.RecordBatch], max_pieces: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield chunks of up to ``max_pieces`` pieces, split into batches that fit in the CPU cache."""
    chunk, remaining = [], max_pieces
    for batch in batches:
        while len(batch):
            num_rows = min(len(batch), remaining, _PIECES_PER_BATCH)
            chunk.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining = remaining - num_rows
            if not remaining:
                yield chunk
                chunk, remaining = [], max_pieces
    if chunk:
        yield chunk


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    ) * capacity
    piece_offsets = np.append(doc_offsets[doc_indices] + starts, doc_offsets[-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": binary(token_ids, piece_offsets),
        }
    )
