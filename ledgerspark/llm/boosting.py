"""Gradient-boosted trees for a yes/no label, with monotonic constraints, as numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Binary trees in heap order: the children of node ``i`` are ``2i + 1`` (value up to the threshold) and ``2i + 2``.

    Each array has one row per tree and one column per node. A node whose
    feature is -1 is a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row of features."""
        score = np.full(len(x), self.base)
        rows, depth = np.arange(len(x)), int(np.log2(self.feature.shape[1] + 1)) - 1 if self.feature.size else 0
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                split = feature[node]
                node = np.where(split < 0, node, 2 * node + 1 + (x[rows, split] > threshold[node]))
            score += value[node]
        return 1 / (1 + np.exp(-score))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    directions: np.ndarray,
    trees: int = 80,
    depth: int = 3,
    bins: int = 64,
    rate: float = 0.15,
    penalty: float = 1.0,
    least_weight: float = 2.0,
) -> Trees:
    """Fit trees to features ``x`` and labels ``y`` of 0 and 1.

    ``directions`` has 1 or -1 for each feature with which the probability may
    only rise or only fall, and 0 for the others. A split that would break a
    constraint is not taken, and the leaves below a constrained split stay on
    their side of its middle. Without rows, or with a single label, the result
    is a constant.
    """
    size = 2 ** (depth + 1) - 1
    rate_of_yes = (float(y.sum()) + 1) / (len(y) + 2)
    base = float(np.log(rate_of_yes / (1 - rate_of_yes)))
    if len(y) == 0 or y.min() == y.max():
        trees = 0
    feature, threshold, value = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    if not trees:
        return Trees(feature, threshold, value, base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = y - p, p * (1 - p)
        pending = [(0, np.arange(len(y)), -np.inf, np.inf)]
        while pending:
            node, rows, low, high = pending.pop()
            g, h = slope[rows].sum(), weight[rows].sum()
            leaf = float(np.clip(g / (h + penalty), low, high))
            split = None
            if node < size // 2:
                split = _best_split(binned[rows], slope[rows], weight[rows], edges, directions, penalty, least_weight, low, high)
            if split is None:
                value[t, node] = rate * leaf
                score[rows] += rate * leaf
                continue
            column, cut, left_value, right_value = split
            feature[t, node], threshold[t, node] = column, edges[column][cut]
            middle, goes_left = (left_value + right_value) / 2, binned[rows, column] <= cut
            left, right = (low, high), (low, high)
            if directions[column]:
                left, right = ((low, middle), (middle, high)) if directions[column] > 0 else ((middle, high), (low, middle))
            pending += [(2 * node + 1, rows[goes_left], *left), (2 * node + 2, rows[~goes_left], *right)]
    return Trees(feature, threshold, value, base)


def _best_split(binned, slope, weight, edges, directions, penalty, least_weight, low, high):
    """The split with the largest gain that keeps the constraints: feature, bin, and the value on either side."""
    g, h = slope.sum(), weight.sum()
    best, found = 1e-6 + g * g / (h + penalty), None
    for column, cuts in enumerate(edges):
        if not len(cuts):
            continue
        left_g = np.cumsum(np.bincount(binned[:, column], slope, len(cuts) + 1))[:-1]
        left_h = np.cumsum(np.bincount(binned[:, column], weight, len(cuts) + 1))[:-1]
        right_g, right_h = g - left_g, h - left_h
        left, right = np.clip(left_g / (left_h + penalty), low, high), np.clip(right_g / (right_h + penalty), low, high)
        gain = left_g**2 / (left_h + penalty) + right_g**2 / (right_h + penalty)
        allowed = (left_h >= least_weight) & (right_h >= least_weight) & (directions[column] * (right - left) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        cut = int(gain.argmax())
        if gain[cut] > best:
            best, found = gain[cut], (column, cut, float(left[cut]), float(right[cut]))
    return found
