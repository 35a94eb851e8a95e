from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from skyproof.llm import queries, sharding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
    without_broadcasts,
)
from tests.support import collect_sorted_rows, sample_dir

SHARD_SIZE_LIMIT = 6_000
ROWS = [
    *(
        (n, generate_text(n, n % 50 + 5), "hot" if n % 3 == 0 else f"site{n % 40}")
        for n in range(300)
    ),
    *((500 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(None, "y" * 2_500, "repeats")] * 3,
]


def split(
    rows: list[tuple[int, int]], bucket: int = 1, depth: int = 0
) -> dict[int, tuple]:
    """Compute the expected shards by recursive extendible hashing of (address, bytes) rows."""
    size = sum(size for _, size in rows)
    if size <= SHARD_SIZE_LIMIT or len({address for address, _ in rows}) == 1:
        return {bucket: (depth, len(rows), size, size > SHARD_SIZE_LIMIT)}
    rows_by_child, shards = defaultdict(list), {}
    for row in rows:
        rows_by_child[row[0] >> (sharding.ADDRESS_BITS - depth - 1)].append(row)
    for child, child_rows in rows_by_child.items():
        shards |= split(child_rows, child, depth + 1)
    return shards


def check_directory(docs, key: str) -> None:
    directory = sharding.build_directory(docs, key, "text", SHARD_SIZE_LIMIT)
    size = coalesce(octet_length("text"), lit(0))
    expected = split(docs.select(directory.address, size).collect())
    assert {
        shard: tuple(stats) for shard, *stats in directory.shards().collect()
    } == expected
    assert sum(oversized for *_, oversized in expected.values()) == 3

    assigned_df = directory.assign(docs)
    assert sorted(assigned_df.columns) == sorted(docs.columns)
    assert not uses_python_workers(assigned_df)
    actual = assigned_df.groupBy("shard").agg(count("*"), F.sum(size)).collect()
    assert {shard: tuple(stats) for shard, *stats in actual} == {
        shard: stats[1:3] for shard, stats in expected.items()
    }


def test_only_oversized_buckets_split(spark):
    check_directory(with_clashing_columns(documents(spark, ROWS)), "doc_id")


def test_splits_hot_key_when_directory_is_too_large_to_broadcast(spark):
    with without_broadcasts(spark):
        check_directory(with_clashing_columns(documents(spark, ROWS)), "source")


def test_adding_data_moves_rows_only_to_child_shards(spark):
    def assign_shards(rows: list) -> dict[int, int]:
        docs = documents(spark, rows)
        assigned_df = sharding.build_directory(
            docs, "doc_id", "text", SHARD_SIZE_LIMIT
        ).assign(docs)
        return dict(collect_sorted_rows(assigned_df, "doc_id", "shard"))

    before = assign_shards(ROWS[:250])
    after = assign_shards(ROWS[:300])
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before)
    )


def test_shards_round_trip_and_support_key_lookup(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    docs = with_clashing_columns(documents(spark, ROWS))
    sharding.write_shards(docs, output_dir, "source", "text", SHARD_SIZE_LIMIT)
    stored_df = sharding.read_shards(spark, output_dir)
    assert Counter(
        collect_sorted_rows(stored_df, "doc_id", "text", "source")
    ) == Counter(ROWS)
    assert (
        len(stored_df.inputFiles())
        == sharding.read_directory(spark, output_dir).count()
    )
    for source in ("site1", "hot", None, "absent"):
        matches = sharding.read_key(spark, output_dir, source).collect()
        assert Counter(row.doc_id for row in matches) == Counter(
            r[0] for r in ROWS if r[2] == source
        )
        assert (len({row.shard for row in matches}) > 1) == (source in ("hot", None))


def test_empty_table_produces_no_shards(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    sharding.write_shards(
        documents(spark, []), output_dir, "doc_id", "text", SHARD_SIZE_LIMIT
    )
    assert sharding.read_shards(spark, output_dir).count() == 0
    assert sharding.read_directory(spark, output_dir).count() == 0


def test_document_shards_query_lists_each_document_once(spark):
    rows = queries.document_shards(spark, sample_dir("sf0.001")).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == rows[0].shard_rows
    assert (
        sum(row.n_bytes for row in rows) == rows[0].shard_bytes <= queries.SHARD_BYTES
    )
