"""Corpus queries with production settings, each taking a Spark session and a data directory."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, when

from skyproof.llm import (
    extraction,
    fingerprints,
    mixing,
    near_duplicates,
    packing,
    quality,
    search,
    sharding,
    token_store,
    warc,
)
from skyproof.llm.tokens import Vocabulary
from skyproof.sources.storage import new_folder_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = mixing.MixSettings(budget=1.5, max_epochs=2)
SEQUENCE_TOKENS = 2048
SHARD_BYTES = 64 << 20
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 100th embedding's top 10 matches by quantized inner product, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = search.quantize(embeddings, "vec_id", "embedding")
    hits = search.top_k(
        vectors.filter(col("id") % 100 == 0), vectors, k=10, exclude_own=True
    )
    return hits.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    return build_training_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of documents with matching spot signatures."""
    return fingerprints.match_documents(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    return pack_training_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of at most 64 MiB of text and return their shard assignments."""
    output_path = output_dir or new_folder_path(spark, "shards")
    docs = read_corpus_table(spark, data_dir, "documents")
    sharding.write_shards(
        docs, output_path, key="doc_id", payload="text", max_bytes=SHARD_BYTES
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    assignments = sharding.read_shards(spark, output_path).select(
        "doc_id", n_bytes, "shard"
    )
    with_metadata = assignments.join(
        sharding.read_directory(spark, output_path), "shard"
    )
    return with_metadata.select(
        *assignments.columns, "depth", "shard_rows", "shard_bytes", "oversized"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to a compressed store, then read it back and summarise each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    output_path = output_dir or new_folder_path(spark, "tokens")
    store = token_store.write_token_store(docs, output_path, vocabulary)
    return store.scan(spark).withColumn("ids_crc32", crc32("ids")).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(docs)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at a shingle Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(
        docs, near_duplicates.MinMaxHashing(threshold=0.85)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, then read them back and return each record's metadata."""
    output_path = output_dir or new_folder_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_path)
    fields = col("fields")
    declared_bytes = when(
        col("record_type") == "revisit", fields["payload-length"].cast("long")
    )
    return warc.read_archives(spark, output_path).select(
        fields["page-id"].cast("long").alias("page_id"),
        coalesce(length("payload"), declared_bytes).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
        "status",
    )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> quality.QualityClassifier:
    """Train the quality classifier on the 80% of labels outside the holdout set."""
    return quality.train_classifier(
        docs, labels.filter(~_is_holdout()), QUALITY_THRESHOLD
    )


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1."""
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_SETTINGS
    )


def pack_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and add a checksum of each piece's token ids."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    pieces = packing.pack_documents(docs, vocabulary, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
