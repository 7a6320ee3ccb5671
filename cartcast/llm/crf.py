"""A conditional random field over an arbitrary token graph, using loopy belief propagation.

Label 0 is the background. Edges can only penalise disagreement, and a feature can only have a
positive weight for another label if it nearly always occurred with that label in training. Without
such evidence the whole text is labelled background, no matter how often a token repeats.
"""

from typing import NamedTuple

import numpy as np

from cartcast.llm.optimizer import Adam

PASSES = 5
MIN_EVIDENCE_COUNT = 6
MIN_EVIDENCE_PURITY = 0.9

# Minimum penalty on a label from each non-evidence feature, so that ties go to the background.
MIN_UNCERTAINTY = 0.02

# Maximum number of nodes or edges processed at once, regardless of text length.
BLOCK = 1 << 15


class Graph(NamedTuple):
    """An edge list with endpoints in ``ends``. Edges of the same kind share a potential table.

    The message from an edge's second endpoint to its first is scaled by its weight in ``shares``.
    Many edges into one node can thus count as a single edge, instead of dominating by number.
    """

    ends: np.ndarray
    kinds: np.ndarray
    shares: np.ndarray


def split_into_blocks(values: np.ndarray) -> list[np.ndarray]:
    """Split an array into one or more consecutive blocks of at most ``BLOCK`` elements."""
    return np.split(values, range(BLOCK, len(values), BLOCK))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


def _sum_by_key(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum each row of per-node values by key. ``places`` holds each node's key indices."""
    return np.stack(
        [np.bincount(places.ravel(), np.tile(row, len(places)), size) for row in rows]
    )


class _EdgeBlock:
    """A block of edges of one kind, with the latest message received by each endpoint."""

    def __init__(self, graph: Graph, edges: np.ndarray, kind: int, unary: np.ndarray):
        self.kind = kind
        self._ends = graph.ends.take(edges, 1)
        self._shares = graph.shares[edges]
        self._heard = np.zeros((2, len(unary), len(edges)), unary.dtype)

    def own_views(self, beliefs: np.ndarray) -> list[np.ndarray]:
        """Return each endpoint's cavity distribution: its belief without the other's message."""
        return [
            _softmax(beliefs.take(idx, 1) - msg)
            for idx, msg in zip(self._ends, self._heard)
        ]

    def send(
        self, table: np.ndarray, beliefs: np.ndarray, new_beliefs: np.ndarray
    ) -> None:
        """Update the messages in both directions and accumulate them into ``new_beliefs``."""
        first, second = self.own_views(beliefs)
        self._heard[:] = np.log(table @ second) * self._shares, np.log(table.T @ first)
        for nodes, incoming in zip(self._ends, self._heard):
            for belief, messages in zip(new_beliefs, incoming):
                np.add.at(belief, nodes, messages)


class BeliefPropagation:
    """Sum-product message passing on log potentials, with labels along the first axis.

    Messages are updated synchronously for a fixed number of passes, so disconnected components
    never affect each other.
    """

    def __init__(
        self,
        unary: np.ndarray,
        graph: Graph,
        pairwise: np.ndarray,
        passes: int = PASSES,
    ):
        self._tables = np.exp(pairwise).astype(unary.dtype)
        self._beliefs = unary
        self._blocks = [
            _EdgeBlock(graph, edges, kind, unary)
            for kind in np.unique(graph.kinds)
            for edges in split_into_blocks(np.flatnonzero(graph.kinds == kind))
        ]
        for _ in range(passes):
            beliefs = unary.copy()
            for block in self._blocks:
                block.send(self._tables[block.kind], self._beliefs, beliefs)
            self._beliefs = beliefs

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._beliefs)

    def pair_counts(self) -> np.ndarray:
        """Return the expected count of each endpoint label pair, per edge kind."""
        counts = np.zeros_like(self._tables)
        for block in self._blocks:
            table, (first, second) = self._tables[block.kind], block.own_views(
                self._beliefs
            )
            normalizers = (first * (table @ second)).sum(axis=0)
            counts[block.kind] += table * (first / normalizers @ second.T)
        return counts


class Evidence(NamedTuple):
    """Sorted ``keys`` of the features allowed a positive weight, and the ``labels`` they support."""

    keys: np.ndarray
    labels: np.ndarray


def find_evidence(features: np.ndarray, labels: np.ndarray) -> Evidence:
    """Find the features that nearly always occur with a single non-background label."""
    keys, key_indices = np.unique(features, return_inverse=True)
    counts = _sum_by_key(
        key_indices, np.arange(labels.max() + 1)[:, None] == labels, len(keys)
    )
    min_counts = np.maximum(
        MIN_EVIDENCE_PURITY * counts.sum(axis=0), MIN_EVIDENCE_COUNT
    )
    is_evidence = (counts.max(axis=0) >= min_counts) & (counts.argmax(axis=0) > 0)
    return Evidence(keys[is_evidence], counts.argmax(axis=0)[is_evidence])


class Crf(NamedTuple):
    """A fitted CRF: sorted feature ``keys``, per-label ``weights`` and ``pairwise`` edge tables."""

    evidence: Evidence
    keys: np.ndarray
    weights: np.ndarray
    pairwise: np.ndarray

    def unary(self, features: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Return each label's log potential at the given nodes. Unknown features are ignored."""
        key_indices = np.minimum(
            np.searchsorted(self.keys, features), len(self.keys) - 1
        )
        scores = (
            self.weights[:, key_indices] * (self.keys[key_indices] == features)
        ).sum(axis=1)
        return np.where(allowed, scores, -np.inf).astype(np.float32)


def fit_crf(
    features: np.ndarray,
    allowed: np.ndarray,
    graph: Graph,
    labels: np.ndarray,
    evidence: Evidence,
    n_edge_kinds: int,
    steps: int = 60,
    l2: float = 0.03,
) -> Crf:
    """Fit a CRF by maximum likelihood, using belief propagation for the expected counts."""
    n_labels = len(allowed)
    keys, key_indices = np.unique(features, return_inverse=True)
    weights = np.zeros((n_labels, len(keys)))
    pairwise = np.zeros((n_edge_kinds, n_labels, n_labels))
    observed = np.zeros_like(pairwise)
    np.add.at(observed, (graph.kinds, *labels[graph.ends]), 1)
    one_hot_labels = np.arange(n_labels)[:, None] == labels
    is_evidence = [
        np.isin(keys, evidence.keys[evidence.labels == label])
        for label in range(n_labels)
    ]
    max_weights = np.where(is_evidence, np.inf, -MIN_UNCERTAINTY)

    optimizer = Adam([weights, pairwise])
    for step in range(steps):
        scores = np.stack(
            [row.take(key_indices).sum(axis=0) for row in weights.astype(np.float32)]
        )
        inference = BeliefPropagation(
            np.where(allowed, scores, -np.inf), graph, pairwise
        )
        d_weights = _sum_by_key(
            key_indices, inference.marginals() - one_hot_labels, len(keys)
        )
        gradients = [
            d_weights + l2 * weights,
            inference.pair_counts() - observed + l2 * pairwise,
        ]
        optimizer.step(gradients, 0.3 * min(1, 2 * (1 - step / steps)))
        np.minimum(weights, max_weights, out=weights)
        weights[0] = 0
        pairwise *= (pairwise < 0) & ~np.eye(n_labels, dtype=bool)
    return Crf(evidence, keys, weights, pairwise)
