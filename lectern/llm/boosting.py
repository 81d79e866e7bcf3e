"""Gradient-boosted decision trees with log loss (Friedman, 2001), trained on binned features.

Every tree is complete and stored in heap order, so scoring a batch takes a few array lookups per
level. Each tree is trained on a gradient-based sample that favours poorly predicted rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32
ROWS_PER_TREE = 8000
# Added to each leaf's Hessian sum to shrink the values of leaves with little support.
L2_REGULARIZATION = 5.0


class Tree(NamedTuple):
    """A decision tree. Rows above the threshold at node ``i`` (1-based) go to child ``2i + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        num_rows = features.shape[1]
        flat = features.ravel()
        row = np.arange(num_rows)
        node = np.ones(num_rows, np.int64)
        offsets = self.feature * num_rows
        for _ in range(len(self.value).bit_length() - 1):
            node = 2 * node + (
                flat.take(offsets.take(node) + row) > self.threshold.take(node)
            )
        return self.value.take(node - len(self.value))


class Forest(NamedTuple):
    trees: tuple[Tree, ...]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each sample in a ``(num_features, num_samples)`` matrix."""
        return sum(
            (tree.predict(features) for tree in self.trees), np.zeros(features.shape[1])
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.25,
    seed: int = 0,
) -> Forest:
    """Fit a boosted ensemble to boolean labels, taking one Newton step per tree."""
    rng = np.random.default_rng(seed)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.quantile(features, quantiles, axis=1, method="lower").T
    edges = np.column_stack([edges, np.full(len(edges), np.inf, features.dtype)])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, features)], np.uint8
    ).T.copy()

    fitted_trees, logits = [], np.zeros(len(labels))
    for _ in range(trees):
        prob = np.exp(-np.logaddexp(0, -logits))
        neg_gradient, hessian = labels - prob, prob * (1 - prob)
        importance = np.abs(neg_gradient) + 1e-3
        sample_prob = np.minimum(importance * ROWS_PER_TREE / importance.sum(), 1)
        sampled = np.flatnonzero(rng.random(len(importance)) < sample_prob)
        weighted = (
            values[sampled] / sample_prob[sampled] for values in (neg_gradient, hessian)
        )
        feature, split_bin, value = _grow_tree(bins[sampled], *weighted, depth)
        fitted_trees.append(
            Tree(feature, edges[feature, split_bin], learning_rate * value)
        )
        logits += fitted_trees[-1].predict(features)
    return Forest(tuple(fitted_trees))


def _grow_tree(
    bins: np.ndarray, neg_gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level, choosing each node's highest-gain split from its histograms."""
    num_rows, num_features = bins.shape
    feature, split_bin = np.zeros((2, 1 << depth), np.int64)
    global_bins, node = bins + BINS * np.arange(num_features), np.ones(
        num_rows, np.int64
    )
    for level in range(depth):
        num_nodes = 1 << level
        index = (
            global_bins + ((node - num_nodes) * num_features * BINS)[:, None]
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(
                index, np.repeat(values, num_features), num_nodes * num_features * BINS
            )
            .reshape(num_nodes, num_features, BINS)
            .cumsum(axis=2)
            for values in (neg_gradient, hessian)
        )
        gain = grad_sum**2 / (hess_sum + L2_REGULARIZATION)
        gain += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + L2_REGULARIZATION
        )
        best = gain.reshape(num_nodes, -1).argmax(axis=1)
        feature[num_nodes : 2 * num_nodes], split_bin[num_nodes : 2 * num_nodes] = (
            np.divmod(best, BINS)
        )
        node = 2 * node + (bins[np.arange(num_rows), feature[node]] > split_bin[node])
    grad_sum, hess_sum = (
        np.bincount(node - len(feature), v, len(feature))
        for v in (neg_gradient, hessian)
    )
    return feature, split_bin, grad_sum / (hess_sum + L2_REGULARIZATION)
