"""Tests for stratified folds and time-based splits."""

from collections import Counter
from itertools import pairwise

import pytest

from skyproof.operators import splits
from skyproof.sources.tables import create_inline_table
from tests.support import blocks_of, collect_sorted_rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(9003).selectExpr(
        "5 * id AS row_id", "int(id % 8 = 0) AS spoofed"
    )


def test_folds_are_balanced_and_shuffled_within_each_class(labelled):
    assignments = collect_sorted_rows(splits.assign_stratified_folds(labelled))
    for label in (0, 1):
        folds = [fold for _, spoofed, fold in assignments if spoofed == label]
        fold_sizes = Counter(folds)
        assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        assert 0.16 < sum(a == b for a, b in pairwise(folds)) / len(folds) < 0.24


def test_folds_depend_on_seed_but_not_partitioning(spark, labelled):
    assignments = collect_sorted_rows(splits.assign_stratified_folds(labelled))
    with blocks_of(spark, 200):
        assert (
            collect_sorted_rows(splits.assign_stratified_folds(labelled.repartition(7)))
            == assignments
        )
    assert (
        collect_sorted_rows(splits.assign_stratified_folds(labelled, seed=1))
        != assignments
    )


@pytest.mark.parametrize(
    ("sizes", "weights"), [((8, 2), [0.625, 2.5]), ((3, 0), [1, 0]), ((0, 0), [0, 0])]
)
def test_class_weights(sizes, weights):
    assert splits.compute_class_weights(sizes) == weights


@pytest.mark.parametrize("n_steps", [1, 3, 5, 13])
def test_time_blocks_are_assigned_by_dense_rank_of_time_step(spark, n_steps):
    steps = [rank**2 for rank in range(n_steps)]
    df = create_inline_table(
        spark, zip([None, *steps, *steps[-1:] * 20]), "time_step BIGINT"
    )
    expected = [(step, 1 + 5 * rank // n_steps) for rank, step in enumerate(steps)]
    assert collect_sorted_rows(splits.assign_time_blocks(df).distinct()) == expected
