"""Tests for training with the release settings and for experiments, evaluated on held-out data."""

from itertools import count
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyproof.columns import MODEL_INPUTS, STEP_KEY
from skyproof.models.bundle import Bundle
from skyproof.operators import metrics
from skyproof.plans.inputs import training_readings
from skyproof.plans.training import jobs
from skyproof.sources import storage
from skyproof.sources.tables import read_table
from tests.awkward_data import generate_models, write_empty_tables
from tests.support import (
    make_observation,
    reference_roc_auc,
    collect_sorted_rows,
    sample_dir,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("training") / "run"


@pytest.fixture(scope="module")
def steps(spark, folder):
    return jobs.trained_detector_quality(spark, sample_dir("sf0.01"), str(folder))


@pytest.fixture(scope="module")
def scores(spark, folder, steps):
    return spark.read.parquet(str(folder / "out_of_fold"))


def weighted_f1(actual, predicted):
    def f1(label):
        true_positives = ((actual == label) & (predicted == label)).sum()
        return (
            2
            * true_positives
            / max((actual == label).sum() + (predicted == label).sum(), 1)
        )

    return sum((actual == label).mean() * f1(label) for label in (0, 1))


def test_every_row_is_scored_once_in_its_fold(spark, scores):
    folds_df = jobs.stratified_folds(spark, sample_dir("sf0.01"))
    assert collect_sorted_rows(
        scores, "row_id", "spoofed", "fold"
    ) == collect_sorted_rows(folds_df)


def test_all_three_scores_separate_the_classes(scores):
    pdf = scores.toPandas()
    assert reference_roc_auc(pdf.spoofed, pdf.proba) >= 0.9
    assert reference_roc_auc(pdf.spoofed, pdf.stacked) >= 0.9
    assert reference_roc_auc(pdf.spoofed, -pdf.anomaly) >= 0.7
    assert (pdf.predicted == (pdf.proba > pdf.threshold)).all()


def test_bundle_has_tuned_threshold_and_mean_tree_count(spark, folder, scores):
    bundle = Bundle.load(spark, str(folder / "bundle"))
    first_row = scores.first()
    best_rounds = [
        n_trees
        for _, n_trees in collect_sorted_rows(
            scores.select("fold", "best_round").distinct()
        )
    ]
    assert len(best_rounds) == 5
    assert len(bundle.boosted_trees) == first_row.final_rounds == sum(best_rounds) // 5
    assert (
        bundle.decision_threshold
        == first_row.threshold
        == metrics.tune_threshold(scores)
    )
    assert bundle.feature_names == MODEL_INPUTS
    assert (len(bundle.forest.trees), bundle.forest.sample_rows) == (100, 256)


def test_training_writes_reports(spark, folder, scores):
    def read_report(name):
        return spark.read.parquet(str(folder / "reports" / name)).toPandas()

    expected_counts = {
        "class_distribution": 2,
        "fold_f1": 5,
        "top_features": 30,
        "confusion_matrix": 4,
    }
    assert {name: len(read_report(name)) for name in expected_counts} == expected_counts
    assert read_report("confusion_matrix").n_rows.sum() == scores.count()
    curve = read_report("roc_curve").sort_values(["fp", "tp"])
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
        read_report("roc_auc").auc[0]
    )


def test_detector_quality_uses_max_stacked_score_per_step(spark, scores, steps):
    readings_df = (
        training_readings(spark, sample_dir("sf0.01"))
        .select("row_id", *STEP_KEY)
        .fillna(0)
    )
    grouped_by_step = scores.join(readings_df, "row_id").groupBy(*STEP_KEY)
    expected_df = grouped_by_step.agg(F.count("*"), F.max("spoofed"), F.max("stacked"))
    assert collect_sorted_rows(steps, *steps.columns[:5]) == sorted(
        expected_df.collect()
    )
    pdf = steps.toPandas()
    assert (pdf.predicted == (pdf.confidence > scores.first().threshold)).all()
    f1 = weighted_f1(pdf.spoofed, pdf.predicted)
    assert 0.85 <= f1 == pytest.approx(pdf.weighted_f1[0])
    assert (
        0.9
        <= reference_roc_auc(pdf.spoofed, pdf.confidence)
        == pytest.approx(pdf.auc[0])
    )


def test_single_class_training_split_produces_no_candidate(spark, tmp_path):
    rows = [
        make_observation(step, time_step=step, spoofed=int(step == 4))
        for step in range(5)
    ]
    data_dir = write_tables(tmp_path, train_obs=rows, **generate_models(Random(1)))
    (result,) = jobs.retrain_and_promote(spark, data_dir).collect()
    assert (result.time_step, result.spoofed, result.n_fit, result.promoted) == (
        4,
        1,
        4,
        False,
    )
    assert (
        result.candidate_confidence
        is result.candidate_threshold
        is result.candidate_f1
        is None
    )


def test_training_on_empty_input_fails_and_leaves_no_output(spark, tmp_path):
    with pytest.raises(ValueError, match="no usable rows"):
        jobs.train_detector(spark, write_empty_tables(tmp_path), str(tmp_path / "run"))
    assert not (tmp_path / "run").exists()


def test_trees_fitted_on_earlier_readings_detect_later_attacks(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    pdf = jobs.boosted_trees_holdout(spark, data_dir, str(tmp_path / "run")).toPandas()
    row_ids_by_split = (
        jobs.time_ordered_split(spark, data_dir).toPandas().groupby("side").row_id
    )
    assert sorted(pdf.row_id) == sorted(row_ids_by_split.get_group("holdout"))
    assert set(pdf.n_fit) == {row_ids_by_split.size()["fit"]}
    assert reference_roc_auc(pdf.spoofed, pdf.proba) >= 0.7

    losses_df = spark.read.parquet(str(tmp_path / "run" / "losses"))
    nodes_df = spark.read.parquet(str(tmp_path / "run" / "boost_nodes"))
    best_round = losses_df.orderBy("log_loss", "round_no").first().round_no
    assert (
        set(pdf.best_round)
        == {best_round}
        == {nodes_df.agg({"tree_no": "max"}).first()[0]}
    )
    assert losses_df.count() == min(best_round + 50, 1000)


def test_three_model_stack_has_linear_log_odds_and_detects_later_attacks(spark):
    pdf = jobs.three_model_stack(spark, sample_dir("sf0.01")).toPandas()
    design_matrix = (
        pdf[["proba_full", "proba_temporal", "anomaly"]].assign(intercept=1).to_numpy()
    )
    log_odds = np.log(pdf.stacked / (1 - pdf.stacked)).to_numpy()
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-6
    )
    assert (pdf.predicted == (pdf.stacked > pdf.threshold)).all()
    assert reference_roc_auc(pdf.spoofed, pdf.stacked) >= 0.65


def test_forward_validation_fits_on_all_earlier_blocks(spark):
    pdf = jobs.forward_validation(spark, sample_dir("sf0.01")).toPandas()
    block_stats = pdf.groupby("block_no").n_fit.agg(["max", "size"])
    assert list(block_stats.index) == [2, 3, 4, 5] and pdf.row_id.is_unique
    assert list(np.diff(block_stats["max"])) == list(block_stats["size"][:-1])
    assert reference_roc_auc(pdf.spoofed, pdf.proba) >= 0.6


def test_site_validation_holds_out_entire_sites_and_detects_attacks(spark):
    data_dir = sample_dir("sf0.01")
    pdf = jobs.unseen_site_validation(spark, data_dir).toPandas()
    assert (
        pdf.receiver_id.is_unique and (pdf.groupby("site_id").fold.nunique() == 1).all()
    )
    n_steps = (
        training_readings(spark, data_dir)
        .select(*STEP_KEY)
        .fillna(0)
        .distinct()
        .count()
    )
    assert pdf[list(metrics.OUTCOMES)].sum().sum() == n_steps
    assert pdf.threshold.between(0.1, 0.9).all()
    assert pdf.auc.median() >= 0.85


def test_every_ablation_stage_counts_all_rows(spark):
    pdf = (
        jobs.feature_group_ablation(spark, sample_dir("sf0.01"))
        .orderBy("stage_no")
        .toPandas()
    )
    assert list(pdf.stage) == ["raw", "physics", "temporal", "anomaly", "tuned"]
    assert list(pdf.n_inputs) == [10, 20, 34, 35, 35]
    assert (pdf.tp + pdf.fp + pdf.fn + pdf.tn == pdf.n_rows).all()
    assert (pdf.tp + pdf.fn == pdf.n_spoofed).all()
    assert (pdf.auc >= 0.75).all() and (pdf.threshold[:4] == 0.5).all()
    assert pdf.weighted_f1[4] >= pdf.weighted_f1[3]
