"""A linear-chain conditional random field over numbered features, fitted and decoded with numpy.

A word has one feature number per feature group; its score for a label is the sum of
their weights. All sequences advance one word at a time together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE = 0  # the label of ordinary words
_FORBIDDEN = -1e4


@dataclass
class LabelChain:
    """``weights`` by feature and label, ``steps`` from label to label, ``first`` by the first word's label."""

    weights: np.ndarray
    steps: np.ndarray
    first: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The score of each word (rows) for each label."""
        total = self.weights[features[:, 0]]
        for group in features.T[1:]:
            total += self.weights[group]
        return total

    def label(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The labels of the best path through each sequence; ``starts`` are their first words and the end."""
        labels = np.zeros(len(features), np.int64)
        if not len(features):
            return labels
        scores = self.scores(features)
        begins, lengths = starts[:-1], np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # sequences with a word at each position
        best, came_from = scores[begins] + self.first, []
        for position, n in enumerate(running[1:], 1):
            ways = best[:n, :, None] + self.steps
            came_from.append(ways.argmax(axis=1).astype(np.int8))
            best[:n] = ways.max(axis=1) + scores[begins[:n] + position]
        last = best.argmax(axis=1)
        for position in range(lengths[0] - 1, -1, -1):
            n = running[position]
            labels[begins[:n] + position] = last[:n]
            if position:
                last[:n] = came_from[position - 1][np.arange(n), last[:n]]
        return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def fit_chain(features: np.ndarray, n_features: int, starts: np.ndarray, labels: np.ndarray, allowed: np.ndarray, rounds: int = 100, decay: float = 0.02) -> LabelChain:
    """The chain under which the labels of all sequences are most likely, by gradient steps with weight decay.

    ``allowed`` says which label may follow which; the first word follows ``OUTSIDE``.
    """
    n_labels = len(allowed)
    order = np.argsort(-np.diff(starts), kind="stable")  # longest first, so those with a word at a position are the first ones
    lengths, begins = np.diff(starts)[order], starts[:-1][order]
    longest, rows = lengths[0], np.arange(len(lengths))
    at = np.minimum(begins[:, None] + np.arange(longest), len(labels) - 1)
    inside = np.arange(longest) < lengths[:, None]
    running = inside.sum(axis=0)
    used = np.zeros((len(labels), n_features), np.float32)
    used[np.arange(len(labels))[:, None], features] = 1
    truth = np.eye(n_labels)[labels]
    pairs = np.zeros((n_labels, n_labels))
    follows = np.ones(len(labels), bool)
    follows[starts[:-1]] = False
    np.add.at(pairs, (labels[:-1][follows[1:]], labels[1:][follows[1:]]), 1)

    barred = np.where(allowed, 0, _FORBIDDEN)
    values = [np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels)]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for count in range(1, rounds + 1):
        weights, steps, first = values[0], values[1] + barred, values[2] + barred[OUTSIDE]
        scores = (used @ weights.astype(np.float32))[at]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0] + first
        for i, n in enumerate(running[1:], 1):
            forward[:n, i] = scores[:n, i] + _log_sum(forward[:n, i - 1, :, None] + steps, 1)
        total = _log_sum(forward[rows, lengths - 1], 1)[:, None]
        moves = np.zeros_like(pairs)
        for i in range(longest - 2, -1, -1):
            n = running[i + 1]
            ahead = steps + (scores[:n, i + 1] + backward[:n, i + 1])[:, None, :]
            backward[:n, i] = _log_sum(ahead, 2)
            moves += np.exp(forward[:n, i, :, None] + ahead - total[:n, :, None]).sum(axis=0)
        expected = np.zeros_like(truth)
        expected[at[inside]] = np.exp((forward + backward - total[:, None])[inside])
        difference = truth - expected
        slopes = [used.T @ difference.astype(np.float32), pairs - moves, difference[starts[:-1]].sum(axis=0)]
        for value, slope, m, s in zip(values, slopes, mean, square):
            slope = slope - decay * len(lengths) / 100 * value
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            value += 0.1 * (m / (1 - 0.9**count)) / (np.sqrt(s / (1 - 0.99**count)) + 1e-8)
    return LabelChain(values[0].astype(np.float32), (values[1] + barred).astype(np.float32), (values[2] + barred[OUTSIDE]).astype(np.float32))
