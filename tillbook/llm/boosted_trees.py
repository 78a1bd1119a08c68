"""Small gradient-boosted trees for a yes-or-no question, with a logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of one depth: node k splits on ``features[tree, k]`` at ``cuts[tree, k]``."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of a yes for every row."""
        total = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node[0] < len(features) if len(node) else False:
                node = 2 * node + 1 + (rows[at_row, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return total


def fit(rows: np.ndarray, yes: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit each tree to the gradient of the loss so far, on features cut into at most ``bins`` parts."""
    n_features, smooth = rows.shape[1], 1.0
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    binned = np.column_stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)])
    share = np.clip(yes.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    inner = 2**depth - 1
    features, cuts = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = yes - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gains = np.full((width, n_features), -np.inf)
            places = np.zeros((width, n_features), np.int64)
            for f in range(n_features):
                if not len(edges[f]):
                    continue
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, curve, width * bins).reshape(width, bins).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g**2 / (h + smooth) + rest_g**2 / (rest_h + smooth))[:, : len(edges[f])]
                places[:, f] = gain.argmax(axis=1)
                gains[:, f] = gain.max(axis=1)
            best = gains.argmax(axis=1)
            for k in range(width):
                if np.isfinite(gains[k, best[k]]):
                    features[tree, first + k] = best[k]
                    cuts[tree, first + k] = edges[best[k]][places[k, best[k]]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree, node]] > cuts[tree, node])
        g = np.bincount(node - inner, slope, inner + 1)
        h = np.bincount(node - inner, curve, inner + 1)
        leaves[tree] = rate * g / (h + smooth)
        total += leaves[tree, node - inner]
    return BoostedTrees(base, features, cuts, leaves)
