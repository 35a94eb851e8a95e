from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from skyproof.llm import mixing, queries
from skyproof.sources.tables import create_inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows, sample_dir

SETTINGS = mixing.MixSettings(
    budget=1.5, max_epochs=2, block_words=32, shard_blocks=200
)
SOURCES = ["hot", "hot", "hot", "a", "B", "é", "\U0001f600", "～", None]
ROWS = [
    *((i, generate_text(i, i % 150), SOURCES[i % 9]) for i in range(400)),
    *((1000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(2000, "a repeated row", "a")] * 3,
    (None, "a row without an id", "a"),
    (2001, "", "wordless"),
]


def expected_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 2 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def check_usage(usage: list, rows: list[tuple]) -> None:
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in usage) == expected_sizes
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in expected_targets(rows).items():
        source_rows = [row for row in usage if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5


def mix_documents(docs):
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, (5, 2, 1)), SETTINGS
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(documents(spark, ROWS))


@pytest.fixture(scope="module")
def mix(docs):
    return mix_documents(docs)


def test_each_source_meets_target_within_epoch_cap(mix):
    check_usage(mix.usage().collect(), ROWS)
    assert not uses_python_workers(mix.usage())


def test_blocks_are_contiguous_and_shards_match_target_proportions(mix):
    blocks = defaultdict(list)
    shard_word_counts = defaultdict(Counter)
    for span in mix.spans.orderBy("offset").collect():
        assert span.offset == sum(blocks[span.shard, span.position])
        blocks[span.shard, span.position].append(span.length)
        shard_word_counts[span.shard][span.stream.source] += span.length
    assert sum(sum(lengths) != 32 for lengths in blocks.values()) <= 2 * len(SOURCES)
    targets = expected_targets(ROWS)
    assert len(shard_word_counts) > 10
    for counts in shard_word_counts.values():
        for source, target in targets.items():
            assert (
                abs(counts[source] / counts.total() - target / sum(targets.values()))
                < 0.15
            )


def test_mix_is_independent_of_partitioning(docs, mix):
    repartitioned_mix = mix_documents(docs.repartition(5))
    assert collect_sorted_rows(repartitioned_mix.spans) == collect_sorted_rows(
        mix.spans
    )


def test_texts_contain_exactly_the_sampled_words(docs, mix):
    texts = mix.texts(docs)
    assert texts.columns == docs.columns
    originals = {doc_id: text for doc_id, text, _ in ROWS}
    actual = Counter()
    expected = Counter()
    for row in texts.collect():
        actual[row.doc_id] += len(split_words(row.text))
        remaining = iter(split_words(originals[row.doc_id]))
        assert all(word in remaining for word in split_words(row.text))
    for row in mix.usage().collect():
        expected[row.doc_id] += row.taken
    assert actual == expected


def test_excludes_sources_without_positive_weight_even_if_budget_is_unmet(spark, docs):
    weights = create_inline_table(
        spark, [(None, 1.0), ("a", -1.0)], "source STRING, weight DOUBLE"
    )
    for row in mixing.mix_sources(docs, weights, SETTINGS).usage().collect():
        assert row.taken == (2 * row.size if row.source is None else 0)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_index_permutations_are_one_to_one(spark, size):
    permutations = [
        mixing.permute_index(col("id"), lit(size), lit(key)) for key in (1, 2)
    ]
    first, second = map(list, zip(*spark.range(size).select(*permutations).collect()))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 7 or first not in (second, sorted(first))


def test_empty_input_produces_empty_mix(spark):
    empty_docs = documents(spark, [])
    mix = mix_documents(empty_docs)
    assert mix.usage().count() == mix.texts(empty_docs).count() == 0


def test_source_mix_query_meets_targets_on_sample_data(spark):
    folder = sample_dir("sf0.001")
    docs = queries.read_corpus_table(spark, folder, "documents")
    rows = collect_sorted_rows(docs, "doc_id", "text", "source")
    check_usage(queries.source_mix(spark, folder).collect(), rows)
