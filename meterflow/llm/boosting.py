"""Gradient-boosted regression trees for small training sets."""

from __future__ import annotations

import numpy as np

DEPTH = 3


class BoostedTrees:
    """Log-odds from trees of depth three, each fitted to what the earlier ones left over."""

    def __init__(self) -> None:
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, rows: np.ndarray, good: np.ndarray, trees: int = 40, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], 1)
        mean = (good.sum() + 1) / (len(good) + 2)
        self.start = float(np.log(mean / (1 - mean)))
        odds = np.full(len(rows), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-odds))
            pull, curve = good - p, p * (1 - p)
            feature, limit = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
            node = np.zeros(len(rows), np.int64)
            for at in range(2**DEPTH - 1):
                here = np.flatnonzero(node == at)
                best = 1e-6
                for f, e in enumerate(edges):
                    if not len(e) or not len(here):
                        continue
                    g = np.cumsum(np.bincount(binned[here, f], pull[here], len(e) + 1))
                    h = np.cumsum(np.bincount(binned[here, f], curve[here], len(e) + 1))
                    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                    if gain.max() > best:
                        best, feature[at], limit[at] = gain.max(), f, e[gain.argmax()]
                node[here] = 2 * at + 1 + (rows[here, feature[at]] > limit[at])
            leaf = node - (2**DEPTH - 1)
            value = rate * np.bincount(leaf, pull, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + 1)
            self.trees.append((feature, limit, value))
            odds += value[leaf]
        return self

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, value in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += value[node - (2**DEPTH - 1)]
        return total
