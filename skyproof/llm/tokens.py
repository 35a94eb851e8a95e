"""Tokenization with a public BPE tokenizer, caching the token ids of distinct words per worker."""

import hashlib
import json
import os
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyproof.llm.batches import binary, lengths_to_offsets, iter_slices, to_utf8_buffer

MAX_REMEMBERED_WORDS = 2_000_000
MAX_CACHE_BYTES = 32 << 20
ENCODING_SLICE_BYTES = 4 << 20

# Pre-tokenizer pattern for end-of-word BPE vocabularies. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that never use context across the start of a word.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAYBE_SPACE, _GAP, _VISIBLE, _LETTER, _MARK = range(5)


def _classify_byte(byte: int) -> int:
    if byte in b" \n":
        return _GAP
    # In UTF-8, all non-ASCII whitespace begins with one of these four bytes.
    if byte < 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3):
        return _MAYBE_SPACE
    if chr(byte) in string.ascii_letters:
        return _LETTER
    return _MARK if chr(byte) in string.punctuation else _VISIBLE


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id, serialized to the executors."""

    definition: str
    end_id: int
    id_type: str
    splits_at_words: bool

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file from ``folder``, by default ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = "<u2" if max_id < 1 << 16 else "<u4"
        return cls(
            definition, end_id, id_type, _splits_at_words(json.loads(definition))
        )

    @property
    def sha256(self) -> str:
        """The hash that identifies this tokenizer definition in stored data."""
        return hashlib.sha256(self.definition.encode()).hexdigest()


class Encoder:
    """Produces the same ids as the tokenizer, without special tokens, followed by ``end_id``.

    If tokens cannot span word boundaries, texts are split into words and only cache misses are
    tokenized; the rest use an Arrow lookup. Other tokenizers receive whole texts. Special token
    strings in the input are treated as ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.post_processor = None
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null is treated as empty text."""
        data, offsets = to_utf8_buffer(texts)
        word_offsets = self._word_edges(data, offsets)
        dict_encoded = binary(data, word_offsets).dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        end_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets[1:])
        ]
        ids = ids_per_word.values.to_numpy().astype(self._vocabulary.id_type)
        lengths = np.diff(end_offsets, prepend=0) + 1
        return np.insert(ids, end_offsets, self._vocabulary.end_id), lengths_to_offsets(
            lengths
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode batches in size-bounded slices, yielding document ids, token ids and offsets."""
        for batch in batches:
            for row_slice in iter_slices(batch["text"], ENCODING_SLICE_BYTES):
                yield batch["doc_id"][row_slice], *self.encode(batch["text"][row_slice])

    def _word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets between texts and before leading spaces or trailing punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._vocabulary.splits_at_words:
            classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
            is_boundary[:-2] = (classes[:-1] == _GAP) & (classes[1:] >= _VISIBLE)
            # A text's last byte cannot be a leading space: the next byte belongs to another text.
            is_boundary[offsets - 1] = False
            is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _MARK)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if (
            len(self._words) > MAX_REMEMBERED_WORDS
            or self._words.nbytes > MAX_CACHE_BYTES
        ):
            self._forget()
        # Building a hash table of the few requested words is cheaper than one of the whole cache.
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_joinable = self._is_joinable(words.take(cache_misses))
        standalone = cache_misses[~is_joinable]
        joinable = cache_misses[is_joinable]
        cache_indices[np.append(standalone, joinable)] = len(self._words) + np.arange(
            len(cache_misses)
        )
        standalone = words.take(standalone)
        joinable = words.take(joinable)
        new_ids = [
            *map(self._one_by_one, _iter_word_batches(standalone)),
            *map(self._as_one_text, _iter_word_batches(joinable)),
        ]
        self._words = pa.concat_arrays([self._words, standalone, joinable])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        # The allocator would otherwise retain the memory of the replaced arrays.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _is_joinable(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words that start at a word boundary regardless of the preceding text."""
        data, offsets = to_utf8_buffer(words)
        classes = np.frombuffer(
            (data.tobytes() + b" ").translate(_BYTE_CLASSES), np.uint8
        )
        has_leading_space = (classes[offsets[:-1]] == _GAP) & (
            classes[offsets[:-1] + 1] >= _VISIBLE
        )
        return (
            has_leading_space
            & (np.diff(offsets) > 1)
            & self._vocabulary.splits_at_words
        )

    def _one_by_one(self, words: Sequence[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _as_one_text(self, words: Sequence[str]) -> pa.ListArray:
        """Encode the words as one string, then split the token ids by word offset.

        Returns the same ids as ``_one_by_one`` with less per-word overhead.
        """
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        offsets = token_starts.searchsorted(lengths_to_offsets(list(map(len, words))))
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], _ID_LIST_TYPE)


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a function that gets or creates the encoder for the current Python worker.

    Workers retain broadcast values between tasks, so the encoder's word cache is reused.
    """
    encoder_cache = spark.sparkContext.broadcast([])

    def get_encoder() -> Encoder:
        if not encoder_cache.value:
            encoder_cache.value.append(Encoder(vocabulary))
        return encoder_cache.value[0]

    return get_encoder


def _iter_word_batches(words: pa.Array) -> Iterator[tuple[str, ...]]:
    return batched(words.cast(pa.string()).to_numpy(zero_copy_only=False), 256)


def _splits_at_words(definition: dict) -> bool:
    """Return whether the tokenizer configuration is known to encode each word independently."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        stage_config = definition.get(stage)
        return stage_config.get(steps_key, [stage_config]) if stage_config else []

    normalizers = get_steps("normalizer", "normalizers")
    if not all(token["special"] for token in definition.get("added_tokens", [])):
        return False
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return not normalizers
        case [
            {"pattern": pattern, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel"},
        ]:
            is_word_local = all(step in _LOCAL_NORMALIZERS for step in normalizers)
            return is_word_local and pattern == {"Regex": _WORD_PATTERN}
    return False
