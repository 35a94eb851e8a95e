"""Tests that the stacker minimizes its objective and calibration matches a brute-force isotonic fit."""

import numpy as np
import pytest

from skyproof.models import stacking
from skyproof.plans.inputs import archived_scores
from skyproof.plans.training.jobs import probability_calibration, stacker_fit
from skyproof.sources.tables import create_inline_table
from tests.awkward_data import write_awkward_tables, write_empty_tables
from tests.support import sample_dir


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.001")
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"))


def reference_isotonic_regression(n_spoofed, n_rows):
    """Compute the isotonic fit with the max-min formula (max over starts, min over ends of the interval mean)."""
    cum_spoofed, cum_rows = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (n_spoofed, n_rows)
    )
    return [
        (
            (cum_spoofed[i:] - cum_spoofed[:i, None])
            / (cum_rows[i:] - cum_rows[:i, None])
        )
        .min(axis=1)
        .max()
        for i in range(1, len(cum_rows))
    ]


def test_stacker_matches_newtons_method(spark, data_dir):
    scores = archived_scores(spark, data_dir).toPandas()
    scores = scores[np.isfinite(scores.anomaly)]
    labels = scores.spoofed.to_numpy()
    inputs = np.column_stack([np.ones(len(labels)), scores.proba, scores.anomaly])
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([0, 1, 1])
    coefs = np.zeros(3)
    for _ in range(30):
        proba = 1 / (1 + np.exp(-inputs @ coefs))
        hessian = inputs.T * (weights * proba * (1 - proba)) @ inputs + penalty
        coefs -= np.linalg.solve(
            hessian, inputs.T @ (weights * (proba - labels)) + penalty @ coefs
        )
    losses = np.logaddexp(0, (1 - 2 * labels) * (inputs @ coefs))
    objective = weights @ losses + coefs[1:] @ coefs[1:] / 2

    report = stacker_fit(spark, data_dir).first()
    assert report[:2] == (len(labels), labels.sum())
    assert report[2:5] == pytest.approx(coefs, abs=1e-4)
    assert report.objective == pytest.approx(objective, rel=1e-9)


@pytest.mark.parametrize("labels", [[], [0, 0], [1]])
def test_stacker_report_has_null_coefficients_when_a_class_is_missing(spark, labels):
    rows = [(label, 0.5, -0.5) for label in labels]
    scores = create_inline_table(
        spark, rows, "spoofed INT, proba DOUBLE, anomaly DOUBLE"
    )
    assert stacking.build_stacker_report(scores).collect() == [
        (len(labels), sum(labels), *[None] * 4)
    ]


def test_calibration_matches_isotonic_regression(spark, data_dir):
    table = probability_calibration(spark, data_dir).orderBy("proba").toPandas()
    assert (
        table.proba.is_unique
        and table.n_rows.sum() == archived_scores(spark, data_dir).count()
    )
    assert list(table.calibrated) == pytest.approx(
        reference_isotonic_regression(table.n_spoofed, table.n_rows)
    )


def test_calibration_pools_across_partitions(spark, monkeypatch):
    original_score_counts = stacking.score_counts
    monkeypatch.setattr(
        stacking,
        "score_counts",
        lambda scores: original_score_counts(scores).repartition(9),
    )
    scores = spark.range(3000).selectExpr(
        "id % 300 / 300 AS proba",
        "int(rand(1) < abs(sin(proba * 5)) * proba) AS spoofed",
    )
    table = stacking.fit_calibration_map(scores).orderBy("proba").toPandas()
    assert list(table.calibrated) == pytest.approx(
        reference_isotonic_regression(table.n_spoofed, table.n_rows)
    )


def test_calibration_returns_no_rows_for_empty_input(spark, tmp_path):
    assert probability_calibration(spark, write_empty_tables(tmp_path)).collect() == []
