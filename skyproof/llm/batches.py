"""Executor-side helpers for processing Arrow text batches as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20


class WordBatch(NamedTuple):
    """Flattened word hashes and lengths; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes each, to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets. Nulls are treated as empty."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` as an Arrow binary array split at ``offsets``, without copying the data."""
    offset_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordBatch:
    """Split each text on ASCII whitespace, lowercase A-Z, and hash the resulting words."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    chars = data[is_word_byte]
    chars |= ((chars >= ord("A")) & (chars <= ord("Z"))).view(np.uint8) * np.uint8(0x20)
    byte_offsets = np.append(np.flatnonzero(is_word_start[is_word_byte]), len(chars))
    encoded = binary(chars, byte_offsets).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return WordBatch(
        hashes[encoded.indices.to_numpy()], np.diff(byte_offsets), word_offsets
    )


def combine_hashes(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine same-shaped arrays element-wise into order-sensitive 64-bit hashes."""
    first, *rest = arrays
    state = first.astype(np.uint64)
    for hashes in rest:
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
        state += hashes
    return state


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each word n-gram. Input shorter than ``n`` gives one hash; empty input gives none."""
    n = max(min(n, len(word_hashes)), 1)
    num_ngrams = len(word_hashes) - n + 1
    return combine_hashes(
        word_hashes[offset : offset + num_ngrams] for offset in range(n)
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def iter_rows(batches: Iterable[pa.RecordBatch], large_column: str) -> Iterator[dict]:
    """Yield rows as dicts, converting each batch in slices sized by ``large_column``."""
    for batch in batches:
        for row_slice in iter_slices(batch[large_column]):
            yield from batch[row_slice].to_pylist()


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches bounded by row count and by total size per ``size_fn``."""
    pending, batch_bytes = [], 0
    for row in rows:
        pending.append(row)
        batch_bytes += size_fn(row)
        if batch_bytes >= 4 * SLICE_BYTES or len(pending) >= 4096:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, batch_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)
