"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), in pure Spark SQL.

A row's *address* is a leading 1 bit followed by 62 hash bits. Its bucket id at depth ``d`` is the
leading 1 and the next ``d`` bits, so bucket ``n`` splits into ``2n`` and ``2n + 1``. When a table
grows, only the shards that overflow are split, and all other rows keep their shard assignment.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyproof.operators.joins import join_lookup
from skyproof.session import get_shuffle_partitions
from skyproof.sources import storage

KEY_BITS, ROW_BITS = 38, 24
ADDRESS_BITS = KEY_BITS + ROW_BITS
BITS_PER_PAGE = 8
_BUCKET_COLUMNS = ("shard", "depth", "shard_rows", "shard_bytes")


@dataclass(frozen=True)
class Directory:
    """Maps hash prefixes to shards.

    Each page pairs a prefix length in bits with a lookup table from each prefix (``slot``) to its
    bucket. The first page is sized for the input table. Only buckets that still overflow get a
    deeper page, so a hot key does not repeatedly double the whole directory.
    """

    address: Column
    pages: Sequence[tuple[int, DataFrame]]
    max_bytes: int

    def shards(self) -> DataFrame:
        """Return ``depth``, ``shard_rows``, ``shard_bytes`` and ``oversized`` per ``shard``."""
        slots_df = reduce(DataFrame.union, (page_df for _, page_df in self.pages))
        buckets_df = slots_df.select("bucket.*").distinct()
        return buckets_df.withColumn("oversized", col("shard_bytes") > self.max_bytes)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add or replace the ``shard`` column on the rows that the directory was built from."""
        assigned_df = rows.select(
            struct("*").alias("row"),
            self.address.alias("address"),
            lit(None).cast("long").alias("shard"),
        )
        for bits, page_df in self.pages:
            keyed_df = assigned_df.withColumn(
                "slot", shiftright("address", ADDRESS_BITS - bits)
            )
            lookup_df = page_df.select("slot", col("bucket.shard").alias("found"))
            assigned_df = join_lookup(
                keyed_df, lookup_df, "slot", "address", "left"
            ).select("row", "address", coalesce("shard", "found").alias("shard"))
        cols = (
            col("row")[name].alias(name)
            for name in rows.columns
            if name.lower() != "shard"
        )
        return assigned_df.select(*cols, "shard")


def build_directory(
    rows: DataFrame, key: str, payload: str, max_bytes: int
) -> Directory:
    """Build a directory by splitting only overflowing buckets until each fits in ``max_bytes``.

    A row's size is the byte length of its ``payload``, or 0 if null. Rows with the same ``key``,
    including null, share a shard unless they alone exceed the limit. In that case they are split by
    the payload hash in the low address bits. Data that cannot be split (one very large row, or
    duplicates of the same key and payload) gets its own shard, marked ``oversized``. Empty buckets
    do not become shards, so an empty table has none.
    """
    address = shiftleft(_key_prefix(col(key)), ROW_BITS) + _hash_bits(
        col(payload), ROW_BITS
    )
    row_bytes = coalesce(octet_length(payload), lit(0)).cast("long")
    pending_df = storage.checkpoint(
        rows.select(address.alias("address"), row_bytes.alias("bytes"))
    )
    total_bytes = pending_df.agg(F.sum("bytes")).first()[0] or 0

    pages = []
    min_depth = 0
    bits = (total_bytes // max_bytes).bit_length() + 1
    while True:
        keyed_df = pending_df.withColumn(
            "slot", shiftright("address", ADDRESS_BITS - bits)
        )
        buckets_df = storage.checkpoint(
            _compute_bucket_sizes(keyed_df, min_depth, bits, max_bytes)
        )
        pages.append(
            (bits, storage.checkpoint(_build_directory_page(buckets_df, bits)))
        )
        overflow_df = buckets_df.filter((col("depth") == bits) & ~col("settled"))
        if overflow_df.isEmpty():
            return Directory(address, pages, max_bytes)
        overflow_slots_df = overflow_df.select(col("shard").alias("slot"))
        pending_df = storage.checkpoint(
            join_lookup(keyed_df, overflow_slots_df, "slot", "address")
        )
        min_depth = bits + 1
        bits = min(bits + BITS_PER_PAGE, ADDRESS_BITS)


def write_shards(
    rows: DataFrame, folder: str, key: str, payload: str, max_bytes: int
) -> None:
    """Write one Parquet file per shard, plus the shard directory, to a new folder."""
    spark = rows.sparkSession
    directory = build_directory(rows, key, payload, max_bytes)
    assigned_df = directory.assign(rows)
    num_tasks = get_shuffle_partitions(spark)
    # Shard ids are mostly consecutive, so modulo partitioning is more balanced than hashing.
    partitioned_df = assigned_df.repartitionById(
        num_tasks, (col("shard") % num_tasks).cast("int")
    )
    with storage.publishing(spark, folder) as staging_dir:
        sorted_df = partitioned_df.sortWithinPartitions("shard", key)
        sorted_df.write.parquet(
            posixpath.join(staging_dir, "rows"), partitionBy="shard"
        )
        directory.shards().write.parquet(posixpath.join(staging_dir, "directory"))
        layout = {
            "key": key,
            "max_bytes": max_bytes,
            "schema": assigned_df.schema.jsonValue(),
        }
        storage.write_json(spark, posixpath.join(staging_dir, "layout.json"), layout)


def read_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard metadata in ``folder``, with the same schema as ``Directory.shards``."""
    return spark.read.parquet(posixpath.join(folder, "directory"))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows of a sharded dataset, including the ``shard`` column."""
    layout = storage.read_json(spark, posixpath.join(folder, "layout.json"))
    schema = StructType.fromJson(layout["schema"])
    return spark.read.schema(schema).parquet(posixpath.join(folder, "rows"))


def read_key(spark: SparkSession, folder: str, value: object) -> DataFrame:
    """Read the rows for one key, pruning shards that do not match its hash prefix."""
    key = storage.read_json(spark, posixpath.join(folder, "layout.json"))["key"]
    df = read_shards(spark, folder)
    key_value = lit(value).cast(df.schema[key].dataType)
    prefix_bits = least("depth", lit(KEY_BITS))
    shard_prefix = _shift("right", col("shard"), col("depth") - prefix_bits)
    key_prefix = _shift("right", _key_prefix(key_value), KEY_BITS - prefix_bits)
    shards = (
        read_directory(spark, folder)
        .filter(shard_prefix == key_prefix)
        .select("shard")
        .collect()
    )
    return df.filter(col("shard").isin([shard for (shard,) in shards])).filter(
        col(key).eqNullSafe(key_value)
    )


def _compute_bucket_sizes(
    df: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Compute bucket sizes at every depth from ``min_depth`` to ``bits`` in a single pass."""
    slot_stats_df = df.groupBy("slot").agg(
        count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    within_limit = F.sum("bytes") <= max_bytes
    unsplittable = F.min("lowest") == F.max("highest")
    return (
        slot_stats_df.withColumn("depth", explode(sequence(lit(min_depth), lit(bits))))
        .groupBy(
            _shift("right", col("slot"), bits - col("depth")).alias("shard"), "depth"
        )
        .agg(
            F.sum("rows").alias("shard_rows"),
            F.sum("bytes").alias("shard_bytes"),
            (within_limit | unsplittable).alias("settled"),
        )
    )


def _build_directory_page(buckets_df: DataFrame, bits: int) -> DataFrame:
    """Map slots to leaf buckets: those that need no further split but whose parent was split."""
    settled_df = buckets_df.filter("settled")
    parents_df = settled_df.select(col("shard").alias("parent"))
    leaves_df = settled_df.withColumn("parent", shiftright("shard", 1)).join(
        parents_df, "parent", "anti"
    )
    start, end = (
        _shift("left", col("shard") + offset, bits - col("depth")) for offset in (0, 1)
    )
    slot = explode(sequence(start, end - 1)).alias("slot")
    return leaves_df.select(slot, struct(*_BUCKET_COLUMNS).alias("bucket"))


def _key_prefix(key: Column) -> Column:
    return _hash_bits(key, KEY_BITS) + (1 << KEY_BITS)


def _hash_bits(value: Column, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - bits)


def _shift(direction: str, value: Column, bits: Column) -> Column:
    return call_function(f"shift{direction}", value, bits)
