"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 3
    l2: float = 1.0


class FlatTrees(NamedTuple):
    """A flattened tree ensemble. A right child is at ``left + 1``; a leaf is its own left child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over all rows and trees at each level."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _Split(NamedTuple):
    feature: int
    goes_left: np.ndarray
    middle: float


class _TreeBuilder:
    """Builds trees in a shared node list, fitting each to reduce the ensemble's logistic loss."""

    def __init__(
        self, features: np.ndarray, constraints: Sequence[int], settings: TreeSettings
    ):
        self.nodes: list[tuple | None] = []
        self._features = features
        self._directions = np.array(constraints)
        self._settings = settings
        quantiles = np.arange(1, settings.bins) / settings.bins
        self._bins = np.column_stack(
            [
                np.searchsorted(np.quantile(column, quantiles), column)
                for column in features.T
            ]
        )

    def add_tree(self, labels: np.ndarray, margins: np.ndarray) -> int:
        """Grow a tree, add its leaf values to ``margins`` in place and return its root index."""
        probs = _sigmoid(margins)
        grad_stats = np.stack(
            [probs - labels, probs * (1 - probs), np.ones(len(labels))]
        )
        root = len(self.nodes)
        self.nodes.append(None)
        pending = [(root, np.arange(len(labels)), 0, (-np.inf, np.inf))]
        while pending:
            node, rows, depth, bounds = pending.pop()
            node_stats = grad_stats[:, rows]
            split = (
                self._best_split(rows, node_stats, bounds)
                if depth < self._settings.depth
                else None
            )
            if split is None:
                value = (
                    self._settings.rate * self._leaf(node_stats.sum(axis=1), bounds)[0]
                )
                self.nodes[node] = (0, np.inf, node, value)
                margins[rows] += value
                continue
            children = rows[split.goes_left], rows[~split.goes_left]
            column = self._features[:, split.feature]
            threshold = (column[children[0]].max() + column[children[1]].min()) / 2
            self.nodes[node] = (split.feature, threshold, len(self.nodes), 0.0)
            for child_rows, child_bounds in zip(
                children, self._child_bounds(split, bounds)
            ):
                pending.append((len(self.nodes), child_rows, depth + 1, child_bounds))
                self.nodes.append(None)
        return root

    def _leaf(self, totals: np.ndarray, bounds: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        gradient = totals[0]
        hessian = totals[1] + self._settings.l2
        value = np.clip(-gradient / hessian, *bounds)
        return value, -(gradient * value + hessian * value**2 / 2)

    def _best_split(
        self, rows: np.ndarray, node_stats: np.ndarray, bounds: tuple
    ) -> _Split | None:
        n_features = len(self._directions)
        n_bins = self._settings.bins
        bin_ids = (self._bins[rows] + n_bins * np.arange(n_features)).ravel()
        histograms = [
            np.bincount(bin_ids, np.repeat(stat, n_features), n_features * n_bins)
            for stat in node_stats
        ]
        left = np.reshape(histograms, (3, n_features, n_bins)).cumsum(axis=2)
        parent = left[:, :, -1:]
        left_value, left_gain = self._leaf(left, bounds)
        right_value, right_gain = self._leaf(parent - left, bounds)
        is_valid = np.minimum(left[2], parent[2] - left[2]) >= max(
            self._settings.min_leaf_rows, 1
        )
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid, left_gain + right_gain - self._leaf(parent, bounds)[1], 0
        )
        best = feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < 1e-6:
            return None
        midpoint = (left_value[best] + right_value[best]) / 2
        return _Split(feature, self._bins[rows, feature] <= split_bin, midpoint)

    def _child_bounds(self, split: _Split, bounds: tuple) -> list[tuple]:
        """Return each child's leaf value bounds, enforcing the feature's monotonic constraint."""
        direction = self._directions[split.feature]
        if direction == 0:
            return [bounds, bounds]
        return [(bounds[0], split.middle), (split.middle, bounds[1])][::direction]


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: TreeSettings = TreeSettings(),
) -> FlatTrees:
    """Fit boosted trees to labels in [0, 1]. With no training rows, the model predicts 0.5.

    ``constraints`` sets the prediction's monotonicity in each feature: 1 for non-decreasing,
    -1 for non-increasing and 0 for unconstrained.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    nodes, roots = [(0, np.inf, 0, 0.0)], [0]
    if len(labels) and settings.trees:
        builder = _TreeBuilder(features, constraints, settings)
        margins = np.full(len(labels), prior)
        roots = [builder.add_tree(labels, margins) for _ in range(settings.trees)]
        nodes = builder.nodes
    return FlatTrees(
        *map(np.array, zip(*nodes)), np.array(roots), settings.depth, prior
    )
