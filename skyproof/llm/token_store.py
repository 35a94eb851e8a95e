"""On-disk token id storage, with one zstandard frame per document and a shared dictionary.

Short documents compress poorly on their own, and compressing them together prevents random access.
A dictionary trained on the token id arrays allows both good compression and random access. A store
is a folder containing:

- ``dictionary.zdict``: the compression dictionary.
- ``shard-<n>.tokens``: ``MAGIC``, the dictionary's SHA-256, the frames in ascending ``doc_id``
  order, one ``INDEX_ENTRY`` per frame, and an eight-byte entry count.
- ``manifest.json``: the dictionary and tokenizer hashes, the token id dtype, and each shard's
  document range.

All integers are little-endian.
"""

import hashlib
import math
import posixpath
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyproof.llm.batches import iter_record_batches, iter_rows
from skyproof.llm.files import committing, create_file, open_file
from skyproof.llm.tokens import Encoder, Vocabulary, broadcast_encoder
from skyproof.session import get_shuffle_partitions
from skyproof.sources import storage

MAGIC = b"ZTOKENS1"
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("bytes", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
SAMPLES_PER_SHARD = 32

_MIN_DOC_ID = -(1 << 63)
_SHARD_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "first_id", "last_id", "documents", "tokens"], pa.int64())
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64()) | {"ids": pa.binary()}
)


@dataclass(frozen=True)
class CompressionSettings:
    """Settings for zstandard compression and dictionary training.

    The dictionary targets short documents and is trained on up to ``sample_documents`` texts of at
    most ``sample_text_bytes`` each. It affects only file size, never the decoded content.
    """

    level: int = 3
    dictionary_bytes: int = 112_640
    sample_documents: int = 2_000
    sample_text_bytes: int = 8_192


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Fetching a single document does not require a Spark session."""

    uri: str
    manifest: dict
    dictionary: bytes

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all documents, using one task per shard.

        The columns are ``doc_id``, ``start`` (the total token count of all preceding documents),
        ``n_tokens``, and ``ids`` as little-endian 32-bit integers.
        """
        shards = self.manifest["shards"]

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_index in batch["id"].to_pylist():
                    documents = self._documents(shards[shard_index])
                    yield from iter_record_batches(
                        documents, _DOCUMENT_SCHEMA, lambda row: len(row["ids"])
                    )

        shard_indices_df = spark.range(
            0, len(shards), numPartitions=max(1, len(shards))
        )
        return shard_indices_df.mapInArrow(
            read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
        )

    def fetch(self, doc_id: int) -> np.ndarray:
        """Binary-search the shard's index for ``doc_id`` and return the first match's token ids."""
        shards = self.manifest["shards"]
        search_key = (doc_id, True)
        shard_index = bisect_left(shards, doc_id, key=itemgetter("last_id"))
        if shard_index < len(shards):
            with open_file(_shard_uri(self.uri, shards[shard_index]["shard"])) as file:

                def read_entry_key(offset: int) -> tuple[int, bool]:
                    return _read_index_entries(file, offset, 1)[
                        ["doc_id", "has_id"]
                    ].item()

                offsets = self._index_places(file)
                offsets = offsets[
                    bisect_left(offsets, search_key, key=read_entry_key) :
                ]
                if offsets and read_entry_key(offsets[0]) == search_key:
                    return next(
                        self._decode(file, _read_index_entries(file, offsets[0], 1))
                    )
        raise KeyError(doc_id)

    def _documents(self, shard: dict) -> Iterator[dict]:
        token_offset = shard["start"]
        with open_file(_shard_uri(self.uri, shard["shard"])) as file:
            offsets = self._index_places(file)
            index = _read_index_entries(file, offsets.start, len(offsets))
            entry_keys = index[["doc_id", "has_id"]].tolist()
            for (doc_id, has_id), ids in zip(
                entry_keys, self._decode(file, index), strict=True
            ):
                yield {
                    "doc_id": doc_id if has_id else None,
                    "start": token_offset,
                    "n_tokens": len(ids),
                    "ids": ids.tobytes(),
                }
                token_offset += len(ids)

    def _index_places(self, file: pa.NativeFile) -> range:
        """Validate the shard header and return the byte offset of each index entry."""
        header = _build_header(self.dictionary)
        if file.read_at(len(header), 0) != header:
            raise ValueError(
                f"A shard in {self.uri} was not written with the store's dictionary"
            )
        index_end = file.size() - 8
        index_bytes = (
            int.from_bytes(file.read_at(8, index_end), "little") * INDEX_ENTRY.itemsize
        )
        return range(index_end - index_bytes, index_end, INDEX_ENTRY.itemsize)

    def _decode(self, file: pa.NativeFile, entries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids for consecutive index entries, using one sequential read."""
        codec = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        stream = file.get_stream(int(entries["offset"][0]), int(entries["bytes"].sum()))
        reader = pa.BufferedInputStream(stream, 1 << 20)
        for size in entries["bytes"].tolist():
            ids = np.frombuffer(
                codec.decompress(reader.read(size)), self.manifest["id_type"]
            )
            yield ids.astype("<u4")


def open_token_store(spark: SparkSession, folder: str) -> TokenStore:
    """Load a store's manifest and dictionary, and verify the dictionary's checksum."""
    uri = storage.qualify_path(spark, folder)
    manifest = storage.read_json(spark, posixpath.join(folder, "manifest.json"))
    with open_file(posixpath.join(uri, "dictionary.zdict")) as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that its manifest names"
        )
    return TokenStore(uri, manifest, dictionary)


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shards: int | None = None,
    compression: CompressionSettings = CompressionSettings(),
    shard_bytes: int = 1 << 30,
) -> TokenStore:
    """Tokenize documents (``doc_id``, ``text``) into a new folder, published only when complete.

    Writes about ``shards`` files of similar size (default: one per shuffle partition), or more if
    each would cover over ``shard_bytes`` of input text. Only compressed frames are shuffled. Each
    task streams them to its file and keeps only that file's index in memory.

    Null or empty text is encoded as just the end-of-document token. Rows with a null id sort first.
    Rows with duplicate ids are all stored, ordered by their compressed frames. Other columns are
    ignored. An empty table produces a store with no shards.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    stats_df = storage.checkpoint(_measure_and_sample_texts(texts_df, compression))
    boundaries = _estimate_shard_boundaries(
        stats_df, shards or get_shuffle_partitions(spark), shard_bytes
    )
    dictionary = _train_dictionary(stats_df, vocabulary, compression)
    get_encoder = broadcast_encoder(spark, vocabulary)

    def encode_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        codec = zstandard.ZstdCompressor(
            compression.level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        for doc_ids, ids, offsets in get_encoder().encode_batches(batches):
            frames = [
                codec.compress(ids[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "shard": boundaries.searchsorted(
                        doc_ids.fill_null(_MIN_DOC_ID).to_numpy()
                    ),
                    "doc_id": doc_ids,
                    "n_tokens": np.diff(offsets),
                    "frame": pa.array(frames, pa.binary()),
                }
            )

    with storage.publishing(spark, folder) as staging_dir:
        uri = storage.qualify_path(spark, staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, rows in groupby(
                iter_rows(batches, "frame"), itemgetter("shard")
            ):
                summary = _write_shard(_shard_uri(uri, shard), rows, dictionary)
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard} | summary], _SHARD_SCHEMA
                )

        with create_file(posixpath.join(uri, "dictionary.zdict")) as file:
            file.write(dictionary)
        summaries_df = (
            texts_df.mapInArrow(
                encode_and_compress,
                "shard long, doc_id long, n_tokens long, frame binary",
            )
            .repartitionById(len(boundaries) + 1, col("shard").cast("int"))
            .sortWithinPartitions("shard", "doc_id", "frame")
            .mapInArrow(write_partition, from_arrow_schema(_SHARD_SCHEMA))
        )
        shard_entries, token_offset = [], 0
        for shard in sorted(summaries_df.collect()):
            shard_entries.append(shard.asDict() | {"start": token_offset})
            token_offset += shard.tokens
        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": vocabulary.sha256,
            "id_type": vocabulary.id_type,
            "end_id": vocabulary.end_id,
            "shards": shard_entries,
        }
        storage.write_json(
            spark, posixpath.join(staging_dir, "manifest.json"), manifest
        )
    return open_token_store(spark, folder)


def _measure_and_sample_texts(
    texts_df: DataFrame, compression: CompressionSettings
) -> DataFrame:
    """Compute each document's ``bytes`` and keep ``text`` for about twice the sample size."""
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    is_sampled = sample_key * texts_df.count() < 2 * compression.sample_documents
    sampled_text = when(
        is_sampled & (text_bytes <= compression.sample_text_bytes), col("text")
    )
    row_bytes = (text_bytes + INDEX_ENTRY.itemsize).alias("bytes")
    return texts_df.select(
        "doc_id", row_bytes, sample_key.alias("lot"), sampled_text.alias("text")
    )


def _estimate_shard_boundaries(
    stats_df: DataFrame, min_shards: int, shard_bytes: int
) -> np.ndarray:
    """Estimate the last ids of balanced shards from a size-weighted sample of about 32 per shard."""
    total_bytes = stats_df.agg(F.sum("bytes")).first()[0] or 1
    num_shards = max(min_shards, math.ceil(total_bytes / shard_bytes))
    probability = col("bytes") * (SAMPLES_PER_SHARD * num_shards / total_bytes)
    sampled_df = (
        stats_df.where(col("lot") < probability).select("doc_id").dropna().distinct()
    )
    doc_ids = np.sort(sampled_df.toArrow()["doc_id"].to_numpy())
    return doc_ids[SAMPLES_PER_SHARD - 1 :: SAMPLES_PER_SHARD].copy()


def _train_dictionary(
    stats_df: DataFrame, vocabulary: Vocabulary, compression: CompressionSettings
) -> bytes:
    sampled_df = stats_df.where(isnotnull("text")).orderBy("lot")
    sample = sampled_df.limit(compression.sample_documents).toArrow()
    if not len(sample):
        return b""
    ids, offsets = Encoder(vocabulary).encode(sample["text"].combine_chunks())
    training_samples = [ids[start:end].tobytes() for start, end in pairwise(offsets)]
    try:
        zstd_dict = zstandard.train_dictionary(
            compression.dictionary_bytes,
            training_samples,
            k=200,
            d=6,
            level=compression.level,
        )
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to using the sample as a raw-content dictionary.
        return ids.tobytes()[: compression.dictionary_bytes]
    return zstd_dict.as_bytes()


def _write_shard(uri: str, rows: Iterable[dict], dictionary: bytes) -> dict:
    with committing(uri) as temp_uri, create_file(temp_uri) as file:

        def write_frame(row: dict) -> tuple:
            has_id = row["doc_id"] is not None
            offset = file.tell()
            doc_id = row["doc_id"] if has_id else _MIN_DOC_ID
            return doc_id, has_id, offset, file.write(row["frame"]), row["n_tokens"]

        file.write(_build_header(dictionary))
        index = np.fromiter(map(write_frame, rows), INDEX_ENTRY)
        file.write(index.tobytes() + len(index).to_bytes(8, "little"))
    return {
        "first_id": int(index["doc_id"][0]),
        "last_id": int(index["doc_id"][-1]),
        "documents": len(index),
        "tokens": int(index["n_tokens"].sum()),
    }


def _read_index_entries(file: pa.NativeFile, offset: int, count: int) -> np.ndarray:
    return np.frombuffer(
        file.read_at(count * INDEX_ENTRY.itemsize, offset), INDEX_ENTRY
    )


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _shard_uri(folder: str, shard: int) -> str:
    return posixpath.join(folder, f"shard-{shard:06d}.tokens")
