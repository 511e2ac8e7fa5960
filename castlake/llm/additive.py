"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of table lookups, one per feature and one per selected feature pair. The lookup
tables are trained by cyclic boosting: each in turn is updated with a shallow tree fitted to the residuals.
"""

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: bins per feature, number of interaction pairs, boosting cycles and learning rate."""

    bins: int = 64
    pairs: int = 8
    feature_cycles: int = 40
    pair_cycles: int = 15
    learning_rate: float = 0.08


@dataclass
class AdditiveModel:
    """Bin edges per feature and a log-odds lookup table per term. A term is a tuple of one or two feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def binned(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.binned(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to a feature matrix and boolean labels. With no training rows, it always predicts 0.5."""
    n_positives = int(labels.sum())
    intercept = float(np.log((n_positives + 1) / (len(labels) - n_positives + 1)))
    model = AdditiveModel(
        [_bin_edges(values, params.bins) for values in features.T], intercept
    )
    if n_positives in (0, len(labels)):
        return model
    bins = model.binned(features)
    log_odds = np.full(len(labels), intercept)

    def table_shape(term: Term) -> tuple[int, ...]:
        return tuple(len(model.edges[feature]) + 1 for feature in term)

    def cell_indices(term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [bins[feature] for feature in term], table_shape(term)
        )

    def build_histogram(
        term: Term, cells: np.ndarray, grad_hess: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(cells, stat, np.prod(table_shape(term))).reshape(
                    table_shape(term)
                )
                for stat in grad_hess
            ]
        )

    def boost(terms: list[Term], cycles: int) -> None:
        cells = {term: cell_indices(term) for term in terms}
        for term in terms * cycles:
            fit_tree = _fit_feature_tree if len(term) == 1 else _fit_pair_tree
            step = params.learning_rate * fit_tree(
                build_histogram(
                    term, cells[term], _gradients_and_hessians(log_odds, labels)
                )
            )
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[cells[term]]

    non_constant = [feature for feature, edges in enumerate(model.edges) if len(edges)]
    boost([(feature,) for feature in non_constant], params.feature_cycles)
    grad_hess = _gradients_and_hessians(log_odds, labels)
    gains = {
        pair: _interaction_gain(build_histogram(pair, cell_indices(pair), grad_hess))
        for pair in combinations(non_constant, 2)
    }
    boost(
        sorted(gains, key=gains.get, reverse=True)[: params.pairs], params.pair_cycles
    )
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gradients_and_hessians(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's log-likelihood gradient and negated Hessian, stacked on axis 0 as in the histograms."""
    probs = _sigmoid(log_odds)
    return np.stack([labels - probs, probs * (1 - probs)])


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between observed values, mixing quantile and equal-width bins to resolve sparse tails."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)]
    )
    upper_idx = np.unique(
        np.searchsorted(distinct, candidates, "right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the combined gain of the two leaves for each split point along the last axis."""
    cumulative = histogram.cumsum(-1)
    return _leaf_gain(cumulative[..., :-1]) + _leaf_gain(
        cumulative[..., -1:] - cumulative[..., :-1]
    )


def _fit_feature_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if depth == 0 or histogram.shape[1] == 1:
        gradient, hessian = histogram.sum(1)
        return np.full(histogram.shape[1], gradient / (hessian + _L2_PENALTY))
    children = np.split(histogram, [_split_gains(histogram).argmax() + 1], axis=1)
    return np.concatenate([_fit_feature_tree(child, depth - 1) for child in children])


def _split_histograms(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the second feature's left and right histograms for each split point of a pair's first feature."""
    cumulative = histogram.cumsum(1)
    return cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]


def _fit_pair_tree(histogram: np.ndarray) -> np.ndarray:
    """Return the per-cell values of the best depth-2 tree that splits on one feature, then on the other."""

    def fit_with_first_feature_as_root(
        pair_histogram: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        children = _split_histograms(pair_histogram)
        gains = sum(_split_gains(child).max(-1) for child in children)
        best_split = gains.argmax()
        leaves = [
            _fit_feature_tree(child[:, best_split], depth=1) for child in children
        ]
        return gains[best_split], np.repeat(
            leaves, [best_split + 1, len(gains) - best_split], axis=0
        )

    gain, table = fit_with_first_feature_as_root(histogram)
    swapped_gain, swapped_table = fit_with_first_feature_as_root(
        histogram.swapaxes(1, 2)
    )
    return table if gain >= swapped_gain else swapped_table.T


def _interaction_gain(histogram: np.ndarray) -> float:
    """Return the gain of a pair's best four-quadrant split over the best split on either feature alone."""
    quadrant_gain = sum(
        _split_gains(child) for child in _split_histograms(histogram)
    ).max()
    return quadrant_gain - max(
        _split_gains(histogram.sum(axis)).max() for axis in (1, 2)
    )
