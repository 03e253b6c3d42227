"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair.
The tables are learned by cyclic boosting, which updates each in turn with a shallow tree.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum, which shrinks leaves with few rows towards zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters: bin counts, number of feature pairs, boosting cycles and learning rate."""

    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16
    cycles: int = 60
    pair_cycles: int = 30
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, one axis each, binned at ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(cuts) + 1 for cuts in term_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            cuts.searchsorted(values[:, col])
            for col, cuts in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _logistic(log_odds)


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Labels are 0 or 1. If the training set is empty, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])

    def boost(terms: list[Term], cycles: int) -> None:
        for term, cells in [(term, term.cells(values)) for term in terms] * cycles:
            step = (
                settings.learning_rate
                * _fit_best_tree(term, cells, labels, log_odds)[1]
            )
            np.add(term.table, step, out=term.table)
            np.add(log_odds, step.take(cells), out=log_odds)

    fine_edges = [_compute_bin_edges(column, settings.bins) for column in values.T]
    main_effects = [Term.blank((feature,), fine_edges) for feature in features]
    boost(main_effects, settings.cycles)

    coarse_edges = [
        _compute_bin_edges(column, settings.pair_bins) for column in values.T
    ]
    pairs = [Term.blank(pair, coarse_edges) for pair in combinations(features, 2)]
    pairs.sort(
        key=lambda term: -_fit_best_tree(term, term.cells(values), labels, log_odds)[0]
    )
    boost(pairs[: settings.pairs], settings.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *pairs[: settings.pairs]))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent observed values."""
    distinct = np.unique(column)
    quantiles = np.quantile(
        column, np.linspace(0, 1, bins, endpoint=False), method="lower"
    )
    lower_indices = np.unique(distinct.searchsorted(quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_best_tree(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best depth-2 tree on the term's bins; return its gain and per-cell Newton step."""
    probabilities = _logistic(log_odds)
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    sums = np.stack(
        [np.bincount(cells, deriv, term.table.size) for deriv in derivatives], axis=-1
    )
    if term.table.ndim == 1:
        split = _split_gains(sums).argmax() + 1
        (left_gain, left), (right_gain, right) = _fit_stump(sums[:split]), _fit_stump(
            sums[split:]
        )
        return left_gain + right_gain, np.append(left, right)
    sums = sums.reshape(*term.table.shape, 2)
    (gain, step), (swapped_gain, swapped_step) = _fit_interaction_tree(
        sums
    ), _fit_interaction_tree(sums.swapaxes(0, 1))
    return (gain, step) if gain >= swapped_gain else (swapped_gain, swapped_step.T)


def _split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the split gain after each bin, given gradient and Hessian sums on the last axis."""
    left = sums.cumsum(axis=-2)
    sides = left, left[..., -1:, :] - left
    return sum(side[..., 0] ** 2 / (side[..., 1] + _L2_PENALTY) for side in sides)


def _fit_stump(sums: np.ndarray) -> tuple[float, np.ndarray]:
    step = np.zeros(len(sums))
    if not len(sums):
        return 0.0, step
    gains = _split_gains(sums)
    split = gains.argmax() + 1
    for leaf in (slice(split), slice(split, None)):
        gradient, hessian = sums[leaf].sum(axis=0)
        step[leaf] = gradient / (hessian + _L2_PENALTY)
    return gains.max(), step


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Search exhaustively for the best tree that splits on axis 0, then on axis 1 in each child."""
    left = sums.cumsum(axis=0)
    right = left[-1] - left
    gains = _split_gains(left).max(axis=1) + _split_gains(right).max(axis=1)
    best = gains.argmax()
    is_left = np.arange(len(sums))[:, None] <= best
    return gains[best], np.where(
        is_left, _fit_stump(left[best])[1], _fit_stump(right[best])[1]
    )
