"""Gradient-boosted trees and isotonic calibration, for a sample that fits in memory."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_HESSIAN = 0.2


class Tree(NamedTuple):
    """A full binary tree in heap order. A row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        node = np.zeros(len(rows), np.int64)
        row_indices = np.arange(len(rows))
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row_indices, self.features[node]] > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log odds of label 1."""

    bias: float
    trees: list[Tree]

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds for each feature row."""
        return sum(
            (tree.predict(rows) for tree in self.trees), np.full(len(rows), self.bias)
        )


class Calibration(NamedTuple):
    """A non-decreasing mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def apply(self, margins: np.ndarray) -> np.ndarray:
        """Interpolate linearly between the calibration points, clamping outside their range."""
        return np.interp(margins, self.margins, self.probabilities)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 3,
    learning_rate: float = 0.15,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, splitting at feature quantiles."""
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(bias, [])
    quantiles = np.arange(1, _NUM_BINS + 1) / _NUM_BINS
    bin_edges = np.stack(
        [np.quantile(np.unique(column), quantiles) for column in rows.T]
    )
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T, strict=True)]
    )
    margins, trees = np.full(len(rows), bias), []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-margins))
        tree = _grow_tree(bins, bin_edges, labels - probs, probs * (1 - probs), depth)
        trees.append(tree._replace(leaves=learning_rate * tree.leaves))
        margins += trees[-1].predict(rows)
    return BoostedTrees(bias, trees)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression by pooling adjacent violators. Empty input gives constant zero."""
    if not len(margins):
        return Calibration(np.zeros(1), np.zeros(1))
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for margin, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), counts, strict=True
    ):
        min_margin = margin
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_margin, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_margin, margin, positives, count))
    table = np.array(pools)
    return Calibration(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level. Splitting at the last bin sends every row left (no split)."""
    node, row_indices = np.zeros(len(neg_gradients), np.int64), np.arange(
        len(neg_gradients)
    )
    features, thresholds = [], []
    for level in range(depth):
        histogram_indices = node * _NUM_BINS + bins
        grad, hess = (
            _left_split_sums(histogram_indices, x, 2**level)
            for x in (neg_gradients, hessians)
        )
        right_grad = grad[..., -1:] - grad
        right_hess = hess[..., -1:] - hess
        gains = grad**2 / (hess + _L2_REGULARIZATION) + right_grad**2 / (
            right_hess + _L2_REGULARIZATION
        )
        gains[..., :-1] *= np.minimum(hess, right_hess)[..., :-1] >= _MIN_HESSIAN
        feature, split_bin = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        features += feature.tolist()
        thresholds += np.where(
            split_bin == _NUM_BINS - 1, np.inf, bin_edges[feature, split_bin]
        ).tolist()
        node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
    grad, hess = (np.bincount(node, x, 2**depth) for x in (neg_gradients, hessians))
    return Tree(
        np.array(features), np.array(thresholds), grad / (hess + _L2_REGULARIZATION)
    )


def _left_split_sums(
    histogram_indices: np.ndarray, weights: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Sum the row weights in the left child for each node, feature and candidate split."""
    histograms = [
        np.bincount(indices, weights, num_nodes * _NUM_BINS).reshape(
            num_nodes, _NUM_BINS
        )
        for indices in histogram_indices
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)
