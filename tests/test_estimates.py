"""Tests that approximate jobs stay within their stated error bounds."""

import numpy as np
import pytest

from skyproof.columns import MODEL_INPUTS, RAW_NAMES, SIGNALS
from skyproof.operators import metrics, profiles
from skyproof.plans.catalog import discover_jobs
from skyproof.plans.definitions import definition, expand_sql_template
from skyproof.sources.tables import create_inline_table
from tests.awkward_data import write_awkward_tables, write_empty_tables
from tests.support import reference_roc_auc, run_sql, sample_dir

JOBS = discover_jobs()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.01")
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"))


def load_scores_with_day(data_dir):
    query = expand_sql_template(
        "WITH $archived_scores SELECT * FROM scores WHERE time_step IS NOT NULL"
    )
    scores = run_sql(query, data_dir).to_pandas()
    return scores.assign(day_start=scores.time_step // 86400 * 86400)


def assert_rank_within(values, estimate, quantile, relative_error):
    assert (values <= estimate).sum() + 1 >= (quantile - relative_error) * len(values)
    assert (values < estimate).sum() - 1 <= (quantile + relative_error) * len(values)


def test_approx_phase_threshold_is_within_rank_error(spark, data_dir):
    query = expand_sql_template(
        "WITH $training_readings, $features_by_receiver SELECT * FROM derived"
    )
    phase_deltas = run_sql(query, data_dir).to_pandas().phase_delta_abs.dropna()
    n_values, phase_limit = JOBS["phase_threshold_approx"](spark, data_dir).first()
    assert n_values == len(phase_deltas)
    assert_rank_within(phase_deltas, phase_limit, 0.99, 0.001)


def test_approx_signal_quantiles_are_within_rank_error(spark, data_dir):
    readings = run_sql(definition("clean_observations"), data_dir).to_pandas()
    readings = readings[readings.prn > 0].fillna({"spoofed": 0})
    unpivoted = readings.melt(["prn", "spoofed"], list(SIGNALS)).replace(
        {"variable": RAW_NAMES}
    )
    groups = (
        unpivoted[np.isfinite(unpivoted.value)]
        .groupby(["prn", "spoofed", "variable"])
        .value
    )
    quantile_rows = JOBS["signal_quantiles_approx"](spark, data_dir).collect()
    assert len(quantile_rows) == groups.ngroups
    for prn, spoofed, measurement, n_values, *estimates in quantile_rows:
        values = groups.get_group((prn, spoofed, measurement))
        assert n_values == len(values)
        for estimate, quantile in zip(estimates, (0.01, 0.5, 0.99), strict=True):
            assert_rank_within(values, estimate, quantile, 0.001)


def test_feature_drift_approximates_ks_statistic(spark, data_dir):
    table = run_sql(definition("build_feature_tables"), data_dir).to_pandas()
    drift = JOBS["feature_drift"](spark, data_dir).collect()
    assert sorted(row.feature for row in drift) == sorted(MODEL_INPUTS)
    for feature, n_train, n_test, distance in drift:
        values = table[feature]
        train, test = (
            np.sort(values[table.data_set == split]) for split in ("train", "test")
        )
        cdfs = [
            np.searchsorted(sample, values, "right") / len(sample)
            for sample in (train, test)
        ]
        assert (n_train, n_test) == (len(train), len(test))
        assert distance == pytest.approx(
            np.abs(cdfs[0] - cdfs[1]).max(), abs=0.004
        ), feature


def test_drift_is_null_for_empty_input(spark, tmp_path):
    drift = JOBS["feature_drift"](spark, write_empty_tables(tmp_path)).collect()
    assert [tuple(row)[1:] for row in drift] == [(0, 0, None)] * len(MODEL_INPUTS)
    single_row_df = create_inline_table(spark, [(1.0,)], "x DOUBLE")
    assert profiles.compute_drift(
        single_row_df, single_row_df.limit(0), ["x"]
    ).collect() == [("x", 1, 0, None)]


def test_approx_daily_roc_auc_is_within_tolerance(spark, data_dir):
    scores_by_day = load_scores_with_day(data_dir).groupby("day_start")
    estimates = JOBS["roc_auc_approx"](spark, data_dir).collect()
    assert len(estimates) == scores_by_day.ngroups
    for day_start, n_spoofed, n_genuine, auc in estimates:
        scores = scores_by_day.get_group(day_start)
        assert (n_spoofed, n_genuine) == (
            scores.spoofed.sum(),
            len(scores) - scores.spoofed.sum(),
        )
        exact_auc = (
            reference_roc_auc(scores.spoofed, scores.proba)
            if n_spoofed and n_genuine
            else None
        )
        assert auc == pytest.approx(exact_auc, abs=0.001)


def test_approx_roc_auc_handles_nearly_identical_scores(spark):
    scores = spark.range(200_000).selectExpr(
        "1 AS day",
        "int(id % 9 = 0) AS spoofed",
        "0.5 + (rand(1) + spoofed / 4) * 1e-9 AS proba",
    )
    exact_auc = metrics.roc_auc(scores).first().auc
    assert metrics.estimate_roc_auc(scores, ["day"]).first().auc == pytest.approx(
        exact_auc, abs=0.001
    )


def test_approx_satellite_exposure_is_within_tolerance(spark, data_dir):
    scores = load_scores_with_day(data_dir).query("prn > 0")
    exposure = JOBS["satellite_exposure_approx"](spark, data_dir).collect()
    assert (
        len(exposure)
        == scores.groupby(["prn", "day_start"]).ngroups + scores.prn.nunique()
    )
    for prn, day_start, n_rows, *estimates in exposure:
        rows = scores[
            (scores.prn == prn)
            & ((scores.day_start == day_start) | (day_start is None))
        ]
        subsets = (rows, rows[rows.proba > 0.5])
        exact_counts = [
            len(subset.drop_duplicates(["receiver_id", "time_step"]))
            for subset in subsets
        ]
        assert n_rows == len(rows)
        assert estimates == pytest.approx(exact_counts, rel=0.04)
