"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Each feature is cut into bins and owns a lookup table with one log-odds share per bin; chosen
pairs of features own a small two-way table. Shallow trees, fitted to the remaining error one
feature after another, are added into those tables. A score is the sum of the looked-up
shares, so the model can be read and plotted feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

_SHRINK = 1.0
"""Added to every leaf's curvature, so that leaves with few rows stay near zero."""


@dataclass
class AdditiveModel:
    """Lookup tables of a fitted model; ``probability`` scores a matrix of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.intercept)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, column], "right")]
        coarse = [np.searchsorted(e, features[:, c], "right") for c, e in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return total

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(features))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, bins: int = 32, pair_bins: int = 8,
                       pairs: int = 8, rounds: int = 400, rate: float = 0.1,
                       patience: int = 30) -> AdditiveModel:
    """Fit the model to rows of finite ``features`` and their 0/1 ``labels``.

    Every fifth row is kept aside to stop boosting once its error no longer falls. Without
    rows the model answers 0.5, with a single class near that class.
    """
    labels = np.asarray(labels, float)
    n, width = len(labels), features.shape[1]
    prior = (labels.sum() + 0.5) / (n + 1.0)
    edges = [_bin_edges(features[:, c], bins) for c in range(width)]
    pair_edges = [_bin_edges(features[:, c], pair_bins) for c in range(width)]
    model = AdditiveModel(float(np.log(prior / (1 - prior))), edges,
                          [np.zeros(len(e) + 1) for e in edges], pair_edges)
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    fine = [np.searchsorted(e, features[:, c], "right") for c, e in enumerate(edges)]
    coarse = [np.searchsorted(e, features[:, c], "right") for c, e in enumerate(pair_edges)]
    train = np.arange(n) % 5 != 4
    odds = np.full(n, model.intercept)

    def boost_features() -> None:
        for column, table in enumerate(model.tables):
            step = _feature_tree(*_sums(fine[column][train], odds[train], labels[train], len(table)))
            table += rate * step
            odds[:] += rate * step[fine[column]]

    def boost_pairs() -> None:
        for (a, b), table in model.pairs.items():
            cell = coarse[a] * table.shape[1] + coarse[b]
            gradient, curvature = _sums(cell[train], odds[train], labels[train], table.size)
            step = _pair_tree(gradient.reshape(table.shape), curvature.reshape(table.shape))
            table += rate * step
            odds[:] += rate * step.ravel()[cell]

    _boost(boost_features, model.tables, odds, labels, ~train, rounds, patience)
    odds[:] = model.log_odds(features)
    for a, b in _strongest_pairs(coarse, pair_edges, odds, labels, train, pairs):
        model.pairs[a, b] = np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1))
    _boost(boost_pairs, list(model.pairs.values()), odds, labels, ~train, rounds, patience)
    return model


def _boost(step, tables, odds, labels, aside, rounds, patience) -> None:
    """Repeat ``step`` and leave in ``tables`` the state with the least error on rows set aside."""
    best, kept, waited = _log_loss(odds[aside], labels[aside]), [t.copy() for t in tables], 0
    for _ in range(rounds):
        step()
        loss = _log_loss(odds[aside], labels[aside])
        if loss < best - 1e-6:
            best, kept, waited = loss, [t.copy() for t in tables], 0
        else:
            waited += 1
            if waited >= patience:
                break
    for table, values in zip(tables, kept):
        table[:] = values


def _log_loss(odds: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, odds) - labels * odds)) if len(labels) else 0.0


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    if not len(column):
        return np.zeros(0)
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _sums(cell, odds, labels, size) -> tuple[np.ndarray, np.ndarray]:
    """Per cell, the sum of errors and of curvatures of the log loss."""
    chance = _sigmoid(odds)
    return (np.bincount(cell, labels - chance, size), np.bincount(cell, chance * (1 - chance), size))


def _feature_tree(gradient: np.ndarray, curvature: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values, per bin, of a tree that cuts the ordered bins at most ``depth`` times deep."""
    total, weight = gradient.sum(), curvature.sum()
    if depth and len(gradient) > 1:
        left, below = np.cumsum(gradient)[:-1], np.cumsum(curvature)[:-1]
        gain = (left ** 2 / (below + _SHRINK) + (total - left) ** 2 / (weight - below + _SHRINK))
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total ** 2 / (weight + _SHRINK) + 1e-9:
            return np.concatenate([_feature_tree(gradient[:cut], curvature[:cut], depth - 1),
                                   _feature_tree(gradient[cut:], curvature[cut:], depth - 1)])
    return np.full(len(gradient), total / (weight + _SHRINK))


def _pair_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Leaf values, per cell, of the best tree with one cut on each of the two features."""
    rows, columns = gradient.shape
    if rows < 2 or columns < 2:
        return np.zeros_like(gradient)

    def quarters(cells):
        low = cells.cumsum(0).cumsum(1)
        a, top, side = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1]
        return np.stack([a, top - a, side - a, low[-1, -1] - top - side + a])

    value = quarters(gradient) / (quarters(curvature) + _SHRINK)
    gain = (value * quarters(gradient)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    leaves = value[:, i, j].reshape(2, 2)
    return np.repeat(np.repeat(leaves, [i + 1, rows - i - 1], 0), [j + 1, columns - j - 1], 1)


def _strongest_pairs(coarse, edges, odds, labels, train, count) -> list[tuple[int, int]]:
    """The pairs whose cells explain most of the error that single features leave."""
    def gain(a: int, b: int) -> float:
        size = (len(edges[a]) + 1) * (len(edges[b]) + 1)
        cell = coarse[a][train] * (len(edges[b]) + 1) + coarse[b][train]
        gradient, curvature = _sums(cell, odds[train], labels[train], size)
        return float((gradient ** 2 / (curvature + _SHRINK)).sum())

    return sorted(combinations(range(len(edges)), 2), key=lambda p: -gain(*p))[:count]
