"""Small gradient-boosted trees for features in numpy arrays, fit on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Binary classifier: complete trees of equal depth whose leaves add up to log-odds."""

    depth: int = 3
    rounds: int = 40
    rate: float = 0.3
    least_weight: float = 1.0
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit to rows ``x`` and labels ``y`` (0 or 1) by Newton steps on the logistic loss."""
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
        bins = np.stack([np.searchsorted(e, c, "left") for e, c in zip(cuts, x.T, strict=True)], axis=1)
        score = np.full(len(y), self.start)
        for _ in range(self.rounds if len(y) else 0):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(len(y), int)
            feature, border = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf)
            for level in range(self.depth):
                base, n = 2**level - 1, 2**level
                best = np.full(n, 1e-9)
                for f, edges in enumerate(cuts):
                    at = node * (len(edges) + 1) + bins[:, f]
                    g, h = (np.bincount(at, v, n * (len(edges) + 1)).reshape(n, -1).cumsum(axis=1) for v in (slope, curve))
                    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    gain = np.where((h >= self.least_weight) & (rest_h >= self.least_weight), gain, 0)[:, :-1]
                    top = gain.argmax(axis=1)
                    won = gain[np.arange(n), top] > best
                    best[won] = gain[np.arange(n), top][won]
                    feature[base:][:n][won], border[base:][:n][won] = f, edges[top[won]]
                node = 2 * node + (x[np.arange(len(y)), feature[base + node]] > border[base + node])
            g, h = (np.bincount(node, v, 2**self.depth) for v in (slope, curve))
            leaves = self.rate * g / (h + 1)
            self.trees.append((feature, border, leaves))
            score += leaves[node]
        return self

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(x), self.start)
        for feature, border, leaves in self.trees:
            node = np.zeros(len(x), int)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (x[np.arange(len(x)), feature[at]] > border[at])
            score += leaves[node]
        return 1 / (1 + np.exp(-score))


def cutoff_for_precision(probability: np.ndarray, y: np.ndarray, precision: float) -> float:
    """Least cutoff from which on held-out rows reach ``precision``; over 1 if none does."""
    order = np.argsort(-probability, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    ends = np.append(np.diff(probability[order]) < 0, True)[: len(y)]
    good = np.flatnonzero((right >= precision) & ends)
    return float(probability[order][good[-1]]) if len(good) else 1.1
