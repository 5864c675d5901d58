"""Histogram gradient-boosted trees in numpy, for two classes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth, flattened by level: node k has the
    children 2k + 1 and 2k + 2.  A row goes right where its value is above the
    node's threshold."""

    feature: np.ndarray  # [trees, inner nodes]
    threshold: np.ndarray  # [trees, inner nodes]
    leaf: np.ndarray  # [trees, leaves]
    base: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``: all rows walk down
        all trees together, one level at a time."""
        rows = np.arange(len(values))[:, None]
        trees = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(values), len(self.feature)), np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            above = values[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + above
        total = self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def train(
    values: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    least: float = 1.0,
    shrink: float = 1.0,
) -> Forest:
    """Fit to ``values`` [rows, features] and 0/1 ``labels``.  A split needs at
    least ``least`` of second-order weight on either side.  Without both labels
    the forest gives their smoothed share for every row."""
    n, width = values.shape
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if n == 0 or labels.min() == labels.max():
        return Forest(feature, threshold, leaf, base)

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in values.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, values.T)], axis=1)
    flat = binned + np.arange(width) * bins
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + flat).ravel()
            size = count * width * bins
            g, h = (
                np.bincount(cell, np.repeat(x, width), size).reshape(count, width, bins).cumsum(axis=2) for x in (slope, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink) - all_g**2 / (all_h + shrink)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                f, b = divmod(int(best[k]), bins)
                if gain[k, f, b] > 1e-9 and b < len(cuts[f]):
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (values[np.arange(n), feature[t, node]] > threshold[t, node])
        place = node - inner
        leaf[t] = rate * np.bincount(place, slope, leaves) / (np.bincount(place, weight, leaves) + shrink)
        score += leaf[t][place]
    return Forest(feature, threshold, leaf, base)
