"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a row are a sum of table lookups: one table for each feature, and a few for pairs
of features. The tables are fitted by cyclic gradient boosting of shallow trees.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np

# A tree is represented as (leaf index of each table cell, total gain).
Tree = tuple[np.ndarray, float]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    To avoid fitting noise, a split must achieve ``min_gain`` times the gain expected by chance.
    """

    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 60
    learning_rate: float = 0.1
    l2: float = 0.1
    min_gain: float = 4.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> "Term":
        """Create a zero-initialized term. ``edges`` holds the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [bin_edges.searchsorted(rows[:, feature]) for feature, bin_edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Its size depends only on the hyperparameters."""

    intercept: float
    terms: Sequence[Term]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the intercept plus one lookup per term."""
        total = np.full(len(rows), self.intercept)
        for term in self.terms:
            total += term.table.ravel()[term.cells(rows)]
        return total

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's predicted probability of label 1."""
        return _sigmoid(self.log_odds(rows))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit all main effects, then the pairwise interactions that best explain the residuals.

    With no rows, the model always predicts 0.5. With one class, it predicts the smoothed prior.
    """
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if not len(rows):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(rows), intercept)
    features = range(rows.shape[1])

    edges = [compute_bin_edges(column, settings.bins) for column in rows.T]
    main_effects = [Term.blank((feature,), edges) for feature in features]
    _boost(main_effects, _grow_main_effect_tree, rows, labels, log_odds, settings)

    def score_interaction(term: Term) -> float:
        sums = _gradient_sums(term, term.cells(rows), labels, log_odds)
        return _grow_interaction_tree(sums, settings)[1]

    edges = [compute_bin_edges(column, settings.pair_bins) for column in rows.T]
    candidates = (Term.blank(pair, edges) for pair in combinations(features, 2))
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : settings.pairs
    ]
    _boost(interactions, _grow_interaction_tree, rows, labels, log_odds, settings)
    return AdditiveModel(
        intercept, [term for term in main_effects + interactions if term.table.any()]
    )


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges for at most ``max_bins`` bins, midway between adjacent distinct values.

    Half are quantiles. The rest are evenly spaced, to capture the gaps around small clusters.
    """
    uniques = np.unique(values)
    fractions = np.linspace(0, 1, max_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(values, fractions), uniques[0] + fractions * np.ptp(uniques)]
    )
    upper_idx = np.unique(uniques.searchsorted(candidates, "right"))
    upper_idx = upper_idx[upper_idx < len(uniques)]
    return (uniques[upper_idx - 1] + uniques[upper_idx]) / 2


def _boost(
    terms: Sequence[Term],
    grow_tree: Callable[[np.ndarray, BoostingSettings], Tree],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> None:
    """Fit one tree per term per cycle, updating the terms' tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(rows)) for term in terms]
    for _ in range(settings.cycles):
        probs, improved = _sigmoid(log_odds), False
        # About 1 when labels look random, and near 0 when the features separate the classes.
        dispersion = np.sum((labels - probs) ** 2) / (
            np.sum(probs * (1 - probs)) + settings.l2
        )
        cycle_settings = replace(settings, min_gain=settings.min_gain * dispersion)
        for term, cells in term_cells:
            sums = _gradient_sums(term, cells, labels, log_odds)
            leaves, gain = grow_tree(sums, cycle_settings)
            if gain > 0:
                residual, hessian = (
                    np.bincount(leaves.ravel(), hist.ravel()) for hist in sums
                )
                leaf_values = np.clip(residual / (hessian + settings.l2), -10, 10)
                step = settings.learning_rate * leaf_values[leaves]
                term.table[...] += step
                log_odds += step.ravel()[cells]
                improved = True
        if not improved:
            break


def _gradient_sums(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the log loss residual and Hessian histograms, each shaped like the term's table."""
    probs = _sigmoid(log_odds)
    row_stats = labels - probs, probs * (1 - probs)
    sums = [np.bincount(cells, stat, term.table.size) for stat in row_stats]
    return np.reshape(sums, (2, *term.table.shape))


def _find_best_split(sums: np.ndarray, settings: BoostingSettings) -> tuple[int, float]:
    """Return the number of bins left of the best split, and its gain in excess of ``min_gain``.

    If no split qualifies, all bins go left.
    """
    left_sums = sums.cumsum(axis=1)
    scores = _newton_gain(left_sums, settings) + _newton_gain(
        left_sums[:, -1:] - left_sums, settings
    )
    gains = scores - scores[-1] - settings.min_gain
    gains[-1] = 0
    return int(gains.argmax()) + 1, float(gains.max())


def _grow_main_effect_tree(sums: np.ndarray, settings: BoostingSettings) -> Tree:
    """Grow a single-feature tree from the best root split and the best split of either child."""
    bins = np.arange(sums.shape[1])
    root_split, gain = _find_best_split(sums, settings)
    if not gain:
        return np.zeros_like(bins), 0.0
    left_split, left_gain = _find_best_split(sums[:, :root_split], settings)
    right_split, right_gain = _find_best_split(sums[:, root_split:], settings)
    child_split = left_split if left_gain >= right_gain else root_split + right_split
    return np.add(bins >= root_split, bins >= child_split, dtype=int), gain + max(
        left_gain, right_gain
    )


def _grow_interaction_tree(sums: np.ndarray, settings: BoostingSettings) -> Tree:
    """Grow a tree with one split on each of two features, evaluating all split pairs at once."""
    cum_sums = sums.cumsum(axis=1).cumsum(axis=2)
    row_sums = cum_sums[:, :, -1:]
    col_sums = cum_sums[:, -1:, :]
    total = cum_sums[:, -1:, -1:]
    quadrants = (
        cum_sums,
        row_sums - cum_sums,
        col_sums - cum_sums,
        total - row_sums - col_sums + cum_sums,
    )
    scores = sum(_newton_gain(quadrant, settings) for quadrant in quadrants)
    row_split, col_split = np.unravel_index(scores.argmax(), scores.shape)
    row_idx, col_idx = np.indices(scores.shape)
    gain = scores.max() - scores[-1, -1] - 3 * settings.min_gain
    return 2 * (row_idx > row_split) + (col_idx > col_split), float(gain)


def _newton_gain(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Return twice the loss reduction of a Newton step, given residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + settings.l2)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
