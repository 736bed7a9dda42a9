"""A generalised additive model with pairwise interactions, for two classes.

Every feature is cut into bins and has a table with one addend per bin; chosen
pairs of features have a table over both bins. The tables are learnt by boosting
shallow trees on one feature after another, round after round, and a score is the
logistic function of the addends' sum.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS = 300, 100
RATE, PENALTY = 0.1, 5.0
PAIRS = 8


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + PENALTY)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + PENALTY)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> int:
    """The bin before which to cut for the largest gain, or 0."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
    return int(gain.argmax()) + 1 if len(gain) and gain.max() > 0 else 0


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Addend per bin of a tree with up to two levels of cuts."""
    cut = _best_cut(gradient, weight) if depth else 0
    if not cut:
        return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    parts = [_tree(gradient[part], weight[part], depth - 1) for part in (slice(None, cut), slice(cut, None))]
    return np.concatenate(parts)


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and addends of the best cut of a table into four quadrants."""
    sums = []
    for table in (gradient, weight):
        low = table.cumsum(0).cumsum(1)
        total, row, column = low[-1, -1], low[:-1, -1:], low[-1:, :-1]
        corner = low[:-1, :-1]
        sums.append(np.stack([corner, row - corner, column - corner, total - row - column + corner]))
    gain = _gain(*sums).sum(0) - _gain(gradient.sum(), weight.sum())
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = _leaf(sums[0][:, i, j], sums[1][:, i, j])
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = a, b, c, d
    return float(gain.max()), out


class AdditiveModel:
    """Fitted to ``features`` (rows by features) and ``labels`` of 0 and 1.

    Without rows every score is 0.5; with one class only, scores stay near it.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        n, width = features.shape
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(f, quantiles)) if n else np.zeros(0) for f in features.T]
        share = (labels.sum() + 0.5) / (n + 1)
        self.base = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        if not n:
            return
        bins = self._bins(features)
        margin = np.full(n, self.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-margin))
            return labels - p, p * (1 - p)

        for _ in range(ROUNDS):
            for f, table in enumerate(self.tables):
                sums = [np.bincount(bins[f], s, len(table)) for s in slopes()]
                step = RATE * _tree(*sums)
                table += step
                margin += step[bins[f]]

        coarse = self._coarse(bins)

        def pair_sums(i: int, j: int) -> list[np.ndarray]:
            at = coarse[i] * PAIR_BINS + coarse[j]
            return [np.bincount(at, s, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for s in slopes()]

        gains = {pair: _quadrants(*pair_sums(*pair))[0] for pair in combinations(range(width), 2)}
        self.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
        self.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in self.pairs]
        for _ in range(PAIR_ROUNDS):
            for (i, j), table in zip(self.pairs, self.pair_tables):
                step = RATE * _quadrants(*pair_sums(i, j))[1]
                table += step
                margin += step[coarse[i], coarse[j]]

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(c, f, side="right") for c, f in zip(self.cuts, features.T)]

    def _coarse(self, bins: list[np.ndarray]) -> list[np.ndarray]:
        return [b * PAIR_BINS // (len(c) + 1) for b, c in zip(bins, self.cuts)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        bins = self._bins(features)
        coarse = self._coarse(bins)
        margin = self.base + sum(t[b] for t, b in zip(self.tables, bins))
        for (i, j), table in zip(self.pairs, self.pair_tables):
            margin = margin + table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-margin))
