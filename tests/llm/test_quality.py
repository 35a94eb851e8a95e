import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from skyproof.llm import additive, quality, queries
from skyproof.sources.tables import create_inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    get_physical_plan,
    reference_roc_auc,
    collect_sorted_rows,
    sample_dir,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text in uppercase with excessive punctuation."""
    return generate_text(seed, 40).upper().replace(" ", "!! ")


def test_main_effects_recover_additive_function_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (20_000, 4))
    true_probs = 1 / (
        1 + np.exp(-(2 * np.sin(3 * features[:, 0]) + 2 * (features[:, 1] > 0.5)))
    )
    model = additive.fit(
        features[:15_000], (rng.random(20_000) < true_probs)[:15_000].astype(float)
    )
    assert (
        np.abs(model.probabilities(features[15_000:]) - true_probs[15_000:]).mean()
        < 0.03
    )


def test_pairwise_interaction_learns_xor():
    features = np.random.default_rng(1).uniform(-1, 1, (6_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def compute_accuracy(pairs: int) -> float:
        model = additive.fit(
            features[:4_000], labels[:4_000], additive.BoostingSettings(pairs=pairs)
        )
        return np.mean((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:])

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.95


def test_features_cover_full_text_and_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " $$$"]
    batched = quality.extract_text_features(pa.array(texts))
    unbatched = np.vstack(
        [quality.extract_text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.isfinite(batched).all() and np.array_equal(batched, unbatched)
    assert not batched[:2].any() and (batched[-1] != batched[-2]).any()


def test_filters_low_quality_text_despite_edge_cases_and_clashing_columns(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 20 + n))
        for n in range(120)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        rows[1],
        (None, "a row without an id"),
    ]
    docs = with_clashing_columns(documents(spark, rows + edge_case_rows))
    labels = [(n, int(n % 4 != 0)) for n in range(80)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    classifier = quality.train_classifier(
        docs, create_inline_table(spark, labels, LABEL_SCHEMA), max_examples=60
    )

    scored_df = classifier.score(docs)
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = collect_sorted_rows(scored_df, "score", "predicted")
    assert len(scores) == len(rows + edge_case_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for score, predicted in scores
    )
    accepted_df = classifier.keep_accepted(docs).filter("doc_id BETWEEN 80 AND 119")
    assert collect_sorted_rows(accepted_df, "doc_id", "score") == [
        (n, "theirs") for n in range(80, 120) if n % 4
    ]

    log_odds = classifier.model.intercept + sum(
        classifier.explain(generate_low_quality_text(0)).values()
    )
    assert scored_df.filter("doc_id = 0").first().score == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


@pytest.mark.parametrize(
    ("labels", "accepted"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)]
)
def test_training_without_both_classes(spark, labels, accepted):
    docs = documents(spark, [(1, "some text")])
    classifier = quality.train_classifier(
        docs, create_inline_table(spark, labels, LABEL_SCHEMA)
    )
    assert classifier.keep_accepted(docs).count() == accepted
    assert classifier.score(documents(spark, [])).count() == 0


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    y_true, y_score, y_pred = map(
        np.array, zip(*collect_sorted_rows(scored_df, "quality", "score", "predicted"))
    )
    assert reference_roc_auc(y_true, y_score) > 0.995
    assert y_pred[y_true == 1].mean() > 0.995 and y_pred[y_true == 0].mean() < 0.05


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark):
    data_dir = sample_dir("sf0.001")
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_labels = labels.withColumn(
        "quality", F.abs(is_held_out.cast("int") - col("quality"))
    )
    masked_docs = docs.withColumns({"lang": lit("xx"), "source": lit(None)})
    scored_df = queries.train_quality_classifier(masked_docs, flipped_labels).score(
        masked_docs
    )
    expected_df = queries.quality_scores(spark, data_dir)
    assert collect_sorted_rows(scored_df, "doc_id", "score") == collect_sorted_rows(
        expected_df, "doc_id", "score"
    )
