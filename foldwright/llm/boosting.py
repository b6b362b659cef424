"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters."""

    trees: int = 80
    depth: int = 4
    rate: float = 0.15
    bins: int = 64
    l2_penalty: float = 1.0
    min_leaf_weight: float = 0.5


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, with one row per tree in each array.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``. A value above the threshold goes right,
    so a node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, params: Boosting = Boosting()
    ) -> Forest:
        """Fit the ensemble by minimizing log loss. With no training rows, it predicts 0.5."""
        num_internal_nodes = 2**params.depth - 1
        forest = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            np.zeros((params.trees, num_internal_nodes), np.int64),
            np.full((params.trees, num_internal_nodes), np.inf),
            np.zeros((params.trees, num_internal_nodes + 1)),
        )
        if len(labels):
            edges = np.array([_bin_edges(column, params.bins) for column in values.T])
            binned = np.array(list(map(np.searchsorted, edges, values.T)))
            margins = np.full(len(labels), forest.bias)
            for tree in range(params.trees):
                probs = sigmoid(margins)
                gradients = probs - labels
                hessians = probs * (1 - probs)
                margins += forest._grow(
                    tree, binned, edges, gradients, hessians, params
                )
        return forest

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict probabilities by traversing all trees for all rows at once, level by level."""
        rows, trees = np.ogrid[: len(values), : len(self.leaves)]
        nodes = np.zeros((len(values), len(self.leaves)), np.int64)
        num_internal_nodes = self.features.shape[1]
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                values[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )

    def _grow(
        self,
        tree: int,
        binned: np.ndarray,
        edges: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        params: Boosting,
    ) -> np.ndarray:
        """Grow one tree in place, level by level, and return each row's margin update."""
        rows = np.arange(len(gradients))
        nodes = np.zeros(len(gradients), np.int64)
        for level in range(params.depth):
            width = 2**level
            feature, split_bin = _find_best_splits(
                nodes, width, binned, gradients, hessians, params
            )
            self.features[tree, width - 1 : 2 * width - 1] = feature
            self.thresholds[tree, width - 1 : 2 * width - 1] = edges[feature, split_bin]
            nodes = 2 * nodes + (binned[feature[nodes], rows] > split_bin[nodes])
        grad, hess = (
            np.bincount(nodes, stat, 2**params.depth) for stat in (gradients, hessians)
        )
        self.leaves[tree] = -params.rate * grad / (hess + params.l2_penalty)
        return self.leaves[tree, nodes]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last edge is infinite."""
    distinct = np.unique(column)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return midpoints[np.searchsorted(distinct, quantiles)]


def _find_best_splits(
    nodes: np.ndarray,
    width: int,
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: Boosting,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = nodes * params.bins + binned

    def compute_left_sums(stat: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, stat, width * params.bins) for idx in histogram_indices
        ]
        return (
            np.reshape(histograms, (-1, width, params.bins))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score_leaf(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (hess + params.l2_penalty)

    grad = compute_left_sums(gradients)
    hess = compute_left_sums(hessians)
    total_grad = grad[:, :, -1:]
    total_hess = hess[:, :, -1:]
    gains = score_leaf(grad, hess) + score_leaf(total_grad - grad, total_hess - hess)
    gains -= score_leaf(total_grad, total_hess)
    gains[np.minimum(hess, total_hess - hess) < params.min_leaf_weight] = 0
    gains = gains.reshape(width, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)
