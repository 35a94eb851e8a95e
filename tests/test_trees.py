"""Tests for vectorized tree inference, compared against row-by-row traversal."""

import numpy as np
import pytest

from skyproof.models import trees


@pytest.mark.parametrize("n_rows", [0, 1, 203])
@pytest.mark.parametrize("n_splits", [0, 1, 4, 63, 300])
def test_find_leaves_matches_row_by_row_traversal(n_rows, n_splits):
    rng = np.random.default_rng(n_splits)
    columns = rng.choice([*np.linspace(0, 1, 9), np.nan, np.inf], (3, n_rows))
    splits = [
        (rng.integers(i + 1), i % 3, rng.integers(8) / 8) for i in range(n_splits)
    ]

    def traverse(row):
        current_leaf = 0
        for new_leaf, (leaf, feature_idx, threshold) in enumerate(splits, 1):
            current_leaf = (
                new_leaf
                if current_leaf == leaf and row[feature_idx] > threshold
                else current_leaf
            )
        return current_leaf

    assert trees.find_leaves(splits, columns).tolist() == list(map(traverse, columns.T))


def test_split_comparisons_are_reused_across_trees():
    accessed_features = []

    class ArraySpy(np.ndarray):
        def __getitem__(self, feature_idx):
            accessed_features.append(feature_idx)
            return np.asarray(self)[feature_idx]

    columns = np.array([[0.0, 1.0, 1.0], [0.0, 0.0, 1.0]]).view(ArraySpy)
    tree = trees.Tree([(0, 0, 0.5), (1, 1, 0.5)], np.array([1.0, 2.0, 3.0]))
    assert trees.add_up([tree] * 10, columns).tolist() == [10, 20, 30]
    assert accessed_features == [0, 1]


@pytest.mark.parametrize("n_rows", [0, 1, 2 * trees.ROWS_PER_CHUNK + 5])
def test_chunked_sum_exactly_matches_tree_by_tree_sum(n_rows):
    rng = np.random.default_rng(3)
    columns = rng.random((2, n_rows))
    stumps = [
        trees.Tree([(0, tree_idx % 2, rng.random())], rng.normal(size=2))
        for tree_idx in range(2 * trees.TREES_PER_CHUNK + 3)
    ]
    expected = sum(
        leaf_values[trees.find_leaves(splits, columns)]
        for splits, leaf_values in stumps
    )
    assert np.array_equal(trees.add_up(stumps, columns), expected)
