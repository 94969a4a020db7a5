"""Gradient-boosted regression trees on binned features, for small training sets."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """One logistic model per class.  Every tree is complete to ``depth``: node
    k splits on ``feature[k]`` at ``cut[k]`` and leads to 2k + 1 or 2k + 2."""

    def __init__(self, x: np.ndarray, label: np.ndarray, classes: int, rounds: int = 16, depth: int = 4,
                 rate: float = 0.5, bins: int = 24, ridge: float = 1.0):
        self.depth = depth
        self.trees: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = []
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)]).astype(np.int8)
        for k in range(classes):
            score, trees = np.zeros(len(x)), []
            for _ in range(rounds):
                p = 1 / (1 + np.exp(-score))
                tree = self._grow(binned, cuts, (label == k) - p, p * (1 - p), bins, ridge, rate)
                trees.append(tree)
                score += self._walk(tree, x)
            self.trees.append(trees)

    def _grow(self, binned, cuts, gradient, weight, bins, ridge, rate):
        inner = 2**self.depth - 1
        feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(gradient), dtype=np.int64)
        for k in range(inner):
            own = np.flatnonzero(node == k)
            best = 1e-6
            g, h = gradient[own], weight[own]
            whole = g.sum() ** 2 / (h.sum() + ridge)
            chosen, mine = None, binned[:, own]
            for f, c in enumerate(cuts if len(own) > 1 else []):
                if not len(c):
                    continue
                left_g = np.cumsum(np.bincount(mine[f], g, minlength=bins + 1))[: len(c)]
                left_h = np.cumsum(np.bincount(mine[f], h, minlength=bins + 1))[: len(c)]
                gain = left_g**2 / (left_h + ridge) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + ridge) - whole
                if gain.max() > best:
                    best, chosen = gain.max(), (f, int(gain.argmax()))
            if chosen:
                feature[k], cut[k] = chosen[0], cuts[chosen[0]][chosen[1]]
                right = mine[chosen[0]] > chosen[1]
            else:
                right = np.zeros(len(own), dtype=bool)
            node[own] = 2 * k + 1 + right
        leaf = node - inner
        g = np.bincount(leaf, gradient, minlength=inner + 1)
        return feature, cut, rate * g / (np.bincount(leaf, weight, minlength=inner + 1) + ridge)

    def _walk(self, tree, x: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node, row = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, feature[node]] > cut[node])
        return value[node - len(feature)]

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        """Log-probability of every class, normalised over the classes."""
        score = np.stack([sum(self._walk(t, x) for t in trees) for trees in self.trees], axis=1)
        p = 1 / (1 + np.exp(-score)) + 1e-6
        return np.log(p / p.sum(axis=1, keepdims=True))
