"""Gradient-boosted trees for a few thousand rows of small whole-number features."""

from __future__ import annotations

import numpy as np

DEPTH = 3
TREES = 40
RATE = 0.3
#: Feature values are cut off above this one.
HIGHEST = 31


class BoostedTrees:
    """Trees of fixed depth fitted one after another to the gradient of the logistic loss."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        rows = np.minimum(rows, HIGHEST)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self._base = float(np.log(share / (1 - share)))
        self._trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        score = np.full(len(rows), self._base)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(rows, chance - labels, chance * (1 - chance))
            self._trees.append(tree)
            score += self._leaf_values(tree, rows)

    @staticmethod
    def _grow(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray):
        features = np.zeros(2**DEPTH - 1, int)
        cuts = np.full(2**DEPTH - 1, HIGHEST)
        node = np.zeros(len(rows), int)
        for parent in range(2**DEPTH - 1):
            own = node == parent
            best = 1e-6
            for f in range(rows.shape[1]):
                g, h = (np.cumsum(np.bincount(rows[own, f], x[own], HIGHEST + 1))
                        for x in (gradient, weight))
                gain = (g**2 / (h + 1) + (g[-1] - g)**2 / (h[-1] - h + 1)
                        - g[-1]**2 / (h[-1] + 1))
                if gain.max() > best:
                    best, features[parent], cuts[parent] = gain.max(), f, gain.argmax()
            node[own] = 2 * parent + 1 + (rows[own, features[parent]] > cuts[parent])
        leaf = node - (2**DEPTH - 1)
        g, h = (np.bincount(leaf, x, 2**DEPTH) for x in (gradient, weight))
        return features, cuts, -RATE * g / (h + 1)

    @staticmethod
    def _leaf_values(tree, rows: np.ndarray) -> np.ndarray:
        features, cuts, values = tree
        node = np.zeros(len(rows), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > cuts[node])
        return values[node - (2**DEPTH - 1)]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        rows = np.minimum(rows, HIGHEST)
        score = self._base + sum(self._leaf_values(t, rows) for t in self._trees)
        return 1 / (1 + np.exp(-score))
