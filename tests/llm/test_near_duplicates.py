import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from skyproof.llm import definitions, linking, near_duplicates, queries
from skyproof.llm.near_duplicates import MinMaxHashing
from skyproof.sources.tables import create_inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
    run_sql,
    with_clashing_columns,
    without_broadcasts,
    split_words,
)
from tests.support import assert_same_table, collect_sorted_rows, sample_dir

NUMBERED_WORDS = [f"w{i}" for i in range(400)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "One",
    "ÉTÉ",
    "été",
    # Clusters with pairwise similarities both above and below the threshold.
    *(
        replace_random_words(generate_text(seed % 3, 200), seed, seed % 8)
        for seed in range(150)
    ),
    # A chain in which only adjacent documents are similar.
    *(" ".join(NUMBERED_WORDS[start : start + 104]) for start in range(0, 280, 7)),
    # Shared boilerplate followed by unique text of increasing length.
    *(
        f"{generate_text(5, 80)} {generate_text(100 + seed, seed)}"
        for seed in range(60)
    ),
]


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record how many pairs each ``linking.confirm`` call receives for exact set comparison."""
    counts, original_confirm = [], linking.confirm

    def confirm_spy(pairs, sets, threshold):
        counts.append(pairs.count())
        return original_confirm(pairs, sets, threshold)

    monkeypatch.setattr(linking, "confirm", confirm_spy)
    return counts


def check_against_all_pairs(spark, threshold: str) -> None:
    texts_by_id = dict(zip(random.Random(1).sample(range(-50, 999), len(TEXTS)), TEXTS))
    docs = with_clashing_columns(documents(spark, texts_by_id.items()))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in sorted(
            brute_force_components(shingle_sets, threshold).items()
        )
    ]
    actual = near_duplicates.find_near_duplicates(docs, MinMaxHashing(float(threshold)))
    assert collect_sorted_rows(actual) == expected


def test_components_match_brute_force(spark):
    check_against_all_pairs(spark, "0.85")


def test_components_match_brute_force_with_salted_joins(spark):
    with without_broadcasts(spark):
        check_against_all_pairs(spark, "0.8")


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(NUMBERED_WORDS[start:end])
        for start, end in [(0, 104), (0, 89), (16, 104)]
    ]
    actual = near_duplicates.find_near_duplicates(
        documents(spark, enumerate(texts)), MinMaxHashing(0.85)
    )
    assert collect_sorted_rows(actual) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 84, 2, True),
    ]


def test_comparison_count_is_linear_for_clusters_and_boilerplate(spark, compared_pairs):
    cluster = [
        replace_random_words(generate_text(1, 300), seed, 1) for seed in range(600)
    ]
    templated = [
        f"{generate_text(2, 150)} {generate_text(seed, 30)}"
        for seed in range(1000, 1600)
    ]
    actual = near_duplicates.find_near_duplicates(
        documents(spark, enumerate(cluster + templated))
    )
    assert actual.filter("kept").count() == 1 + len(templated)
    assert sum(compared_pairs) < 10 * (len(cluster) + len(templated))


def test_min_and_max_hashes_estimate_similarity_without_bias():
    hashing = MinMaxHashing()
    rng = np.random.default_rng(3)
    hash_matches = []
    for _ in range(200):
        items = rng.integers(1 << 63, size=100).astype(np.uint64)
        left, right = hashing.signatures([items[:80], items[20:]])
        hash_matches.append(left == right)
    assert len(hash_matches[0]) == 2 * hashing.permutations
    for half in np.hsplit(np.array(hash_matches), 2):
        assert half.mean() == pytest.approx(0.6, abs=0.015)
    band_matches = np.reshape(hash_matches, (-1, hashing.band_rows)).all(axis=1)
    assert band_matches.mean() == pytest.approx(0.6**hashing.band_rows, rel=0.15)


def test_exact_matching_finds_all_cross_group_links(spark):
    rng = random.Random(2)
    sets = {
        set_id: set(rng.sample(range(14), rng.randint(1, 10))) for set_id in range(120)
    }
    rows = [(set_id, set_id % 40, sorted(items)) for set_id, items in sets.items()]
    df = create_inline_table(
        spark, rows, "id BIGINT, group BIGINT, items ARRAY<BIGINT>"
    )
    expected = {
        frozenset((a % 40, b % 40))
        for a in sets
        for b in sets
        if a % 40 != b % 40 and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    assert (
        set(
            map(
                frozenset, collect_sorted_rows(linking.find_cross_group_links(df, 0.75))
            )
        )
        == expected
    )


def test_long_chain_forms_single_component(spark):
    edges = spark.range(300).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    assert collect_sorted_rows(linking.find_connected_components(edges)) == [
        (node, 0) for node in range(301)
    ]


def test_deduplication_keeps_one_full_row_per_component(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, replace_random_words(text_a, 1, 1)),
        (7, text_b),
        (8, None),
        (9, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None, text_a), (None, text_a)])
    )
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, text_a),
        (None, text_a),
        (5, text_a),
        *rows[3:],
    ]


def test_rows_with_same_id_are_treated_as_one_document(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs = documents(spark, [(1, text_a), (2, text_b), (3, text_a), (3, text_b)])
    assert (
        collect_sorted_rows(near_duplicates.find_near_duplicates(docs), "component_id")
        == [(1,)] * 4
    )


def test_empty_input_produces_no_components(spark):
    assert near_duplicates.find_near_duplicates(documents(spark, [])).count() == 0


def test_duplicate_components_query_matches_reference_sql(spark):
    folder = sample_dir("sf0.01")
    expected = run_sql(definitions.DUPLICATE_COMPONENTS_SQL, folder, "documents")
    assert_same_table(queries.duplicate_components(spark, folder).toArrow(), expected)
