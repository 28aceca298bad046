"""Histogram gradient-boosted trees for a probability, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of equal depth.

    Node k of a tree has children 2k+1 and 2k+2; ``leaf`` holds the values
    below the last level. A row goes right if its feature is above the
    threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        count, inner = self.feature.shape
        node, tree, row = np.zeros((len(rows), count), dtype=np.int64), np.arange(count), np.arange(len(rows))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64,
        smoothing: float = 1.0, least: float = 2.0) -> Trees:
    """Fit trees to labels between 0 and 1 by second-order boosting of the logistic loss.

    Features are cut at ``bins`` quantiles; each level of a tree sums
    gradients by node, feature and bin and takes the best cut of each node.
    Without rows the probability is one half.
    """
    inner, features = (1 << depth) - 1, rows.shape[1]
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Trees(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), float(np.log(mean / (1 - mean))))
    if not len(labels):
        return model
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    place = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(features)], axis=1)
    flat, margin, every = place + np.arange(features) * bins, np.full(len(rows), model.base), np.arange(len(rows))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            cell = (flat + (node - first)[:, None] * (features * bins)).ravel()
            g, h = (np.bincount(cell, np.repeat(v, features), width * features * bins).reshape(width, features, bins).cumsum(axis=2)
                    for v in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smoothing) + (all_g - g)**2 / (all_h - h + smoothing) - all_g**2 / (all_h + smoothing)
            gain = np.where((h >= least) & (all_h - h >= least), gain, 0)[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            f, cut = np.divmod(best, bins - 1)
            split = gain[np.arange(width), best] > 1e-9
            model.feature[t, first:first + width] = f
            model.threshold[t, first:first + width] = np.where(split, cuts[cut, f], np.inf)
            node = 2 * node + 1 + (rows[every, model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        model.leaf[t] = rate * g / (h + smoothing)
        margin += model.leaf[t, leaf]
    return model
