"""Tests classification metrics and decision thresholds against hand-computed cases."""

import pytest
from skyproof.operators import metrics
from skyproof.sources.tables import create_inline_table
from tests.support import collect_sorted_rows


def labelled(spark, labels, probabilities):
    return create_inline_table(
        spark, zip(labels, probabilities), "spoofed INT, proba DOUBLE"
    )


@pytest.fixture(scope="module")
def scores(spark):
    return labelled(spark, [0, 0, 0, 1, 1], [0.1, 0.3, 0.6, 0.5, 0.9])


def test_score_equal_to_threshold_is_classified_as_genuine(scores):
    assert tuple(metrics.compute_f1_by_group(scores, []).first()) == pytest.approx(
        (1, 1, 1, 2, 0.6)
    )


def test_select_best_threshold_breaks_ties_by_lowest_threshold(scores):
    best = metrics.select_best_threshold(metrics.sweep_thresholds(scores)).first()
    assert tuple(best) == pytest.approx((0.3, 0.8, 0.6))


def test_tune_threshold_returns_default_when_all_predictions_are_wrong(spark):
    assert metrics.tune_threshold(labelled(spark, [0, 1], [1.0, 0.0])) == 0.5


def test_sweep_classifies_scores_equal_to_each_threshold_as_genuine(spark):
    sweep_df = metrics.sweep_thresholds(
        labelled(spark, [1] * 101, [n / 100 for n in range(101)])
    )
    assert collect_sorted_rows(sweep_df, "threshold_pct", "tp") == [
        (n, 100 - n) for n in range(10, 91)
    ]


def test_roc_curve_and_auc(scores):
    points = [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (3, 2)]
    assert (
        collect_sorted_rows(metrics.roc_curve(scores, thin=False), "fp", "tp") == points
    )
    assert collect_sorted_rows(metrics.roc_curve(scores), "fp", "tp") == [
        p for p in points if p != (2, 2)
    ]
    assert metrics.roc_auc(scores).first().auc == pytest.approx(5 / 6)


def test_roc_auc_is_null_for_single_class(spark):
    assert tuple(metrics.roc_auc(labelled(spark, [1, 1], [0.2, 0.4])).first()) == (
        2,
        0,
        None,
    )
