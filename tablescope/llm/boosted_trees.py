"""Gradient-boosted decision trees for two classes, on binned features in NumPy."""

from __future__ import annotations

import numpy as np

_BINS = 48


class BoostedTrees:
    """Logistic boosting with complete trees of a fixed depth; small enough to broadcast."""

    def __init__(self, depth: int = 4, rounds: int = 80, rate: float = 0.2, smooth: float = 5.0):
        self.depth, self.rounds, self.rate, self.smooth = depth, rounds, rate, smooth
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
        share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        self.start = float(np.log(share / (1 - share)))
        logit = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-logit))
            tree = self._grow(binned, edges, y - p, p * (1 - p))
            self.trees.append(tree)
            logit += self._values(tree, x)
        return self

    def _grow(self, binned, edges, gradient, curvature):
        """Split every node of a level where the loss falls most; ``feature`` and ``above`` are in heap order."""
        inner = 2 ** self.depth - 1
        feature, above = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(gradient), dtype=np.int64)
        for level in range(self.depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f, edge in enumerate(edges):
                if not len(edge):
                    continue
                cell = (node - first) * _BINS + binned[:, f]
                g = np.bincount(cell, gradient, width * _BINS).reshape(width, _BINS).cumsum(axis=1)
                h = np.bincount(cell, curvature, width * _BINS).reshape(width, _BINS).cumsum(axis=1)
                gain = (g ** 2 / (h + self.smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.smooth)
                        - g[:, -1:] ** 2 / (h[:, -1:] + self.smooth))[:, :len(edge)]
                at = gain.argmax(axis=1)
                value = gain[np.arange(width), at]
                better = np.flatnonzero(value > best)
                best[better] = value[better]
                feature[first + better], above[first + better] = f, edge[at[better]]
            columns = feature[node]
            cut = np.array([np.searchsorted(edges[f], v) if np.isfinite(v) else _BINS for f, v in zip(feature, above)])
            node = 2 * node + 1 + (binned[np.arange(len(node)), columns] > cut[node])
        leaf = node - inner
        leaves = self.rate * (np.bincount(leaf, gradient, inner + 1)
                              / (np.bincount(leaf, curvature, inner + 1) + self.smooth))
        return feature, above, leaves

    def _values(self, tree, x: np.ndarray) -> np.ndarray:
        feature, above, leaves = tree
        node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, feature[node]] > above[node])
        return leaves[node - len(feature)]

    def logit(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for every row of ``x``."""
        return self.start + sum(self._values(tree, x) for tree in self.trees)
