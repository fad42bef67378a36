"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup table entries: one table per feature, and one per selected feature pair. The tables
are trained by cyclic gradient boosting. Each round updates every table in order by fitting a shallow tree to the
current residuals over its bins and adding the result, scaled by the learning rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink leaves with few rows toward zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: rounds, learning rate, bin counts and the number of pairwise interactions."""

    rounds: int = 120
    pair_rounds: int = 40
    learning_rate: float = 0.05
    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds for one or two ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log-odds, with shape ``(terms, rows)``."""
        return np.array(
            [term.table.take(term.cells(rows)) for term in self.terms]
        ).reshape(len(self.terms), len(rows))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        return sigmoid(self.intercept + self.contributions(rows).sum(axis=0))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent values: most at quantiles, the rest in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    num_gap_edges = num_bins // 4
    quantile_idx = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(values), num_bins - num_gap_edges + 1)[1:-1],
    )
    split_idx = np.union1d(
        quantile_idx, np.argsort(-np.diff(distinct), kind="stable")[:num_gap_edges]
    )
    split_idx = split_idx[split_idx < len(distinct) - 1]
    return (distinct[split_idx] + distinct[split_idx + 1]) / 2


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood's gradient and negative Hessian per cell, stacked along the first axis."""
    probs = sigmoid(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_gain(hist: np.ndarray) -> np.ndarray:
    return hist[0] ** 2 / (hist[1] + _L2_PENALTY)


def _split_gains(hist: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting after each bin of the last axis. The final entry represents no split."""
    left = np.cumsum(hist, axis=-1)
    return _leaf_gain(left) + _leaf_gain(left[..., -1:] - left)


def _fit_stump(hist: np.ndarray) -> np.ndarray:
    """Fit a decision stump and return each bin's Newton step. A deeper tree would overfit individual rows."""
    split = int(np.argmax(_split_gains(hist))) + 1
    steps = np.empty(hist.shape[1])
    for leaf in (slice(split), slice(split, None)):
        gradient, hessian = hist[:, leaf].sum(axis=1)
        steps[leaf] = gradient / (hessian + _L2_PENALTY)
    return steps


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and table of the best tree that splits on one feature, then on the other in each branch."""

    def fit_first_axis(hist: np.ndarray) -> tuple[float, np.ndarray]:
        left = np.cumsum(hist, axis=1)
        right = left[:, -1:] - left
        gains = _split_gains(left).max(axis=1) + _split_gains(right).max(axis=1)
        root_split = int(np.argmax(gains))
        left_steps = _fit_stump(left[:, root_split])
        right_steps = _fit_stump(right[:, root_split])
        return gains[root_split], np.where(
            np.arange(len(gains))[:, None] <= root_split, left_steps, right_steps
        )

    (gain, table), (other_gain, other_table) = fit_first_axis(hist), fit_first_axis(
        hist.transpose(0, 2, 1)
    )
    return (gain, table) if gain >= other_gain else (other_gain, other_table.T)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to feature rows and 0/1 labels. If either class is missing, it predicts the smoothed base rate."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept)
    log_odds = np.full(len(labels), intercept)

    def boost(terms: Sequence[Term], rounds: int) -> None:
        cells_by_term = [term.cells(rows) for term in terms]
        for _ in range(rounds):
            for term, cells in zip(terms, cells_by_term):
                hist = _histogram(term, cells, labels, log_odds)
                step = config.learning_rate * (
                    _fit_stump(hist)
                    if term.table.ndim == 1
                    else _fit_interaction_tree(hist)[1]
                )
                term.table[...] += step
                log_odds[...] += step.take(cells)

    features = range(rows.shape[1])
    main_edges, pair_edges = (
        [_bin_edges(column, bins) for column in rows.T]
        for bins in (config.bins, config.pair_bins)
    )
    main_effects = [_init_term((feature,), main_edges) for feature in features]
    boost(main_effects, config.rounds)

    # Select the interactions where a single tree best explains the residuals of the main effects.
    interactions = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    interactions.sort(
        key=lambda term: -_fit_interaction_tree(
            _histogram(term, term.cells(rows), labels, log_odds)
        )[0]
    )
    boost(interactions[: config.pairs], config.pair_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions[: config.pairs]))
