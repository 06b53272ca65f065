"""A generalised additive model with pairwise interactions, trained by cyclic gradient boosting.

A row's log-odds are an intercept plus one lookup table entry per feature and per selected feature
pair (Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions",
2013). Each boosted tree is merged into its lookup table, so scoring needs no tree traversal.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``l2`` regularises leaves with little supporting data."""

    rounds: int = 100
    pair_rounds: int = 50
    pairs: int = 8
    bins: int = 128
    pair_bins: int = 16
    depth: int = 2
    learning_rate: float = 0.05
    l2: float = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds, with one binned axis for each of its one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [np.searchsorted(edges, matrix[:, feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(matrix), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(matrix))
        return _sigmoid(log_odds)


def fit_additive_model(
    matrix: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept)
    log_odds = np.full(len(labels), intercept)
    features = range(matrix.shape[1])

    fine_edges = [_compute_bin_edges(values, params.bins) for values in matrix.T]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    _boost(main_effects, matrix, labels, log_odds, params.rounds, params)

    derivatives = _compute_derivatives(labels, log_odds)

    def estimate_gain(term: Term) -> float:
        gradient, hessian = _build_histograms(term, term.cells(matrix), derivatives)
        return float(
            (gradient * _grow_tree(gradient, hessian, params.depth, params.l2)).sum()
        )

    coarse_edges = [_compute_bin_edges(values, params.pair_bins) for values in matrix.T]
    candidates = [_init_term(pair, coarse_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=estimate_gain, reverse=True)[: params.pairs]
    _boost(interactions, matrix, labels, log_odds, params.pair_rounds, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return one edge per quantile range, at the midpoint of its widest gap between values."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    chunks = np.array_split(np.arange(len(gaps)), n_bins - 1)
    widest = np.array(
        [chunk[gaps[chunk].argmax()] for chunk in chunks if gaps[chunk].any()], int
    )
    return sorted_values[widest] + gaps[widest] / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges]))


def _compute_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _build_histograms(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, ...]
) -> list[np.ndarray]:
    return [
        np.bincount(cells, d, term.table.size).reshape(term.table.shape)
        for d in derivatives
    ]


def _boost(
    terms: list[Term],
    matrix: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    params: BoostingParams,
) -> None:
    """Fit one shallow tree per term per round, updating the tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(matrix) for term in terms]
    for _ in range(n_rounds):
        for term, cells in zip(terms, cells_by_term, strict=True):
            gradient, hessian = _build_histograms(
                term, cells, _compute_derivatives(labels, log_odds)
            )
            step = params.learning_rate * _grow_tree(
                gradient, hessian, params.depth, params.l2
            )
            term.table[...] += step
            log_odds += step.take(cells)


def _grow_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int, l2: float
) -> np.ndarray:
    """Grow a tree of ``depth`` levels on the histograms and return the Newton step for each bin."""
    axes = [axis for axis, n_bins in enumerate(gradient.shape) if n_bins > 1]
    if not depth or not axes:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + l2))
    gains = {
        axis: _compute_split_gains(gradient, hessian, axis, depth > 1, l2)
        for axis in axes
    }
    axis = max(axes, key=lambda axis: gains[axis].max())
    split = [gains[axis].argmax() + 1]
    children = zip(
        np.split(gradient, split, axis), np.split(hessian, split, axis), strict=True
    )
    return np.concatenate([_grow_tree(g, h, depth - 1, l2) for g, h in children], axis)


def _compute_split_gains(
    gradient: np.ndarray, hessian: np.ndarray, axis: int, look_ahead: bool, l2: float
) -> np.ndarray:
    """Return the gain of each split along ``axis``.

    With ``look_ahead``, include each child's best split on the other axis. A pure interaction gains
    nothing from its first split, so it can only be detected this way.
    """
    histograms = np.moveaxis(np.stack([gradient, hessian]), axis + 1, 1)
    cumsums = histograms.reshape(2, gradient.shape[axis], -1).cumsum(1).cumsum(2)
    if not look_ahead:
        cumsums = cumsums[:, :, -1:]

    def get_best_gain(child: np.ndarray) -> np.ndarray:
        leaves = (child, child[:, :, -1:] - child)
        return sum(g**2 / (h + l2) for g, h in leaves).max(axis=1)

    return get_best_gain(cumsums[:, :-1]) + get_best_gain(
        cumsums[:, -1:] - cumsums[:, :-1]
    )
