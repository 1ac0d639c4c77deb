"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 4096


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees of equal depth, stored one per array row.

    Node i routes a row to node 2i + 2 if its ``feature`` exceeds the ``threshold``, and to node 2i + 1 otherwise.
    A node with too little gain to split has an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds of label 1. Traversal is vectorized over rows and trees, one level at a time."""
        tree_ids = np.arange(len(self.leaf))
        num_internal_nodes = self.feature.shape[1]
        margins = np.full(len(features), self.bias)
        for start in range(0, len(features), _ROWS_PER_BATCH):
            batch = features[start : start + _ROWS_PER_BATCH]
            nodes = np.zeros((len(batch), len(tree_ids)), np.int64)
            for _ in range(num_internal_nodes.bit_length()):
                values = np.take_along_axis(
                    batch, self.feature[tree_ids, nodes], axis=1
                )
                nodes = 2 * nodes + 1 + (values > self.threshold[tree_ids, nodes])
            margins[start : start + len(batch)] += self.leaf[
                tree_ids, nodes - num_internal_nodes
            ].sum(axis=1)
        return margins


@dataclass(frozen=True)
class NewtonBooster:
    """Newton boosting with logistic loss. ``penalty`` is the L2 leaf penalty; split gain must exceed ``min_gain``."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    rate: float = 0.15
    penalty: float = 2.0
    min_gain: float = 1.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to labels between 0 and 1. With no training rows, it predicts a probability of 0.5."""
        num_internal_nodes = 2**self.depth - 1
        ensemble = TreeEnsemble(
            np.zeros((self.trees, num_internal_nodes), np.int64),
            np.full((self.trees, num_internal_nodes), np.inf),
            np.zeros((self.trees, num_internal_nodes + 1)),
            float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))),
        )
        if not len(labels):
            return ensemble
        bin_edges = np.array([self._cuts(column) for column in features.T])
        binned = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        flat_bins = binned + np.arange(len(bin_edges)) * self.bins
        rows = np.arange(len(labels))
        margins = np.full(len(labels), ensemble.bias)
        for tree in range(self.trees):
            probs = sigmoid(margins)
            gradient, hessian = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(labels), np.int64)
            for num_nodes in 2 ** np.arange(self.depth):
                feature, split_bin = self._best_splits(
                    flat_bins, nodes, num_nodes, gradient, hessian
                )
                ensemble.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
                ensemble.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                    feature, split_bin
                ]
                nodes = 2 * nodes + (binned[rows, feature[nodes]] > split_bin[nodes])
            grad_sum, hess_sum = (
                np.bincount(nodes, values, num_internal_nodes + 1)
                for values in (gradient, hessian)
            )
            ensemble.leaf[tree] = self.rate * grad_sum / (hess_sum + self.penalty)
            margins += ensemble.leaf[tree, nodes]
        return ensemble

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Return the upper edges of roughly equal-frequency bins, each at the midpoint between two values."""
        values = np.unique(column).astype(np.float64)
        midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
        if len(values) > self.bins:
            quantiles = np.quantile(
                column, np.arange(1, self.bins) / self.bins, method="lower"
            )
            midpoints = np.unique(midpoints[np.searchsorted(values, quantiles)])
        return np.pad(
            midpoints, (0, self.bins - len(midpoints)), constant_values=np.inf
        )

    def _best_splits(
        self,
        flat_bins: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each node in a level, the best split feature and the last bin routed to the left child."""
        num_features = flat_bins.shape[1]
        hist_idx = (flat_bins + (nodes * num_features * self.bins)[:, None]).ravel()
        cum_grad, cum_hess = (
            np.bincount(
                hist_idx,
                np.repeat(values, num_features),
                num_nodes * num_features * self.bins,
            )
            .reshape(num_nodes, num_features, -1)
            .cumsum(2)
            for values in (gradient, hessian)
        )
        left_score = cum_grad**2 / (cum_hess + self.penalty)
        right_score = (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + self.penalty
        )
        gains = (left_score + right_score - left_score[..., -1:]).reshape(num_nodes, -1)
        return np.divmod(
            np.where(
                gains.max(axis=1) > self.min_gain, gains.argmax(axis=1), self.bins - 1
            ),
            self.bins,
        )
