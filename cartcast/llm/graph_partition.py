"""Balanced partitioning of the nearest-neighbour graph of a sample of vectors.

The graph is split by recursive bisection. Each bisection projects the points onto their principal
axis, smooths the projection along the edges to move it towards the sparsest cut, and splits at the
median. It then swaps nodes with more external than internal edges, equally many from each side.

Bisection leaves irregular partitions, which are hard for a classifier to learn. A few rounds of
balanced label propagation make them more compact at about the same edge cut: each node prefers the
partition with most of its neighbours and a nearby centroid, and every partition keeps its size.
"""

import numpy as np

_POWER_ITERATIONS = 10
_SMOOTHING_STEPS = 8
_SWAP_ROUNDS = 8
_PROPAGATION_ROUNDS = 4

# In label propagation, one edge is worth this fraction of the mean squared point-centroid distance.
_EDGE_WEIGHT = 0.03


def _project_on_principal_axis(points: np.ndarray) -> np.ndarray:
    """Project the points onto their first principal component using power iteration."""
    centred = points - points.mean(axis=0)
    projection = np.cos(np.arange(len(points)))
    for _ in range(_POWER_ITERATIONS):
        projection = centred @ (projection @ centred)
        projection /= np.abs(projection).max() or 1
    return projection


def _sum_neighbours(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.bincount(edges[0], values[edges[1]], len(values))


def _refine_by_swaps(sides: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply the best half of the positive-gain swaps and return the new side labels (-1 or 1)."""
    gains = -sides * _sum_neighbours(sides, edges)
    gain_order = np.argsort(-gains, kind="stable")
    left, right = (
        gain_order[sides[gain_order] == side][: len(sides) // 2] for side in (-1, 1)
    )
    num_swaps = (np.count_nonzero(gains[left] + gains[right] > 0) + 1) // 2
    swapped = sides.copy()
    swapped[left[:num_swaps]], swapped[right[:num_swaps]] = 1, -1
    return swapped


def edge_cut_fraction(labels: np.ndarray, edges: np.ndarray) -> float:
    """Return the fraction of edges whose endpoints are in different partitions."""
    return np.count_nonzero(labels[edges[0]] != labels[edges[1]]) / max(
        edges.shape[1], 1
    )


def _bisect_graph(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    projection = _project_on_principal_axis(points)
    degrees = np.bincount(edges[0], minlength=len(points))
    for _ in range(_SMOOTHING_STEPS):
        projection = (projection + _sum_neighbours(projection, edges)) / (1 + degrees)
    sides = np.ones(len(points))
    sides[np.argsort(projection, kind="stable")[: len(points) // 2]] = -1
    for _ in range(_SWAP_ROUNDS):
        swapped = _refine_by_swaps(sides, edges)
        if edge_cut_fraction(swapped, edges) >= edge_cut_fraction(sides, edges):
            break
        sides = swapped
    return sides > 0


def _parts(points: np.ndarray, edges: np.ndarray, depth: int) -> np.ndarray:
    labels = np.zeros(len(points), np.int64)
    if depth and len(points) > 1:
        is_upper = _bisect_graph(points, edges)
        for side, mask in enumerate([~is_upper, is_upper]):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = 2 * _parts(points[mask], subgraph_edges, depth - 1) + side
    return labels


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each partition."""
    sums = np.zeros((labels.max() + 1, points.shape[1]))
    np.add.at(sums, labels, points)
    return sums / np.maximum(np.bincount(labels), 1)[:, None]


def _assign_with_capacity(affinity: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Assign nodes to partitions by descending affinity; overflow nodes retry those not yet full."""
    labels = np.full(len(affinity), -1)
    remaining = capacities.copy()
    while len(unassigned := np.flatnonzero(labels < 0)):
        open_partitions = np.flatnonzero(remaining)
        scores = affinity[np.ix_(unassigned, open_partitions)]
        preferred = open_partitions[scores.argmax(axis=1)]
        order = np.lexsort([-scores.max(axis=1), preferred])
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < remaining[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        remaining -= np.bincount(preferred[accepted], minlength=len(remaining))
    return labels


def _propagate_labels(
    points: np.ndarray, edges: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = compute_centroids(points, labels)
    sq_norms = np.add.outer(
        np.square(points).sum(axis=1), np.square(centroids).sum(axis=1)
    )
    mean_sq_distance = np.square(points - centroids[labels]).sum(axis=1).mean() or 1
    affinity = (2 * points @ centroids.T - sq_norms) / (_EDGE_WEIGHT * mean_sq_distance)
    np.add.at(affinity, (edges[0], labels[edges[1]]), edges[0] != edges[1])
    return _assign_with_capacity(affinity, np.bincount(labels))


def partition_graph(points: np.ndarray, edges: np.ndarray, depth: int) -> np.ndarray:
    """Assign each point to one of ``2**depth`` partitions whose sizes differ by at most one.

    ``edges`` has two rows: point indices and the corresponding neighbour indices.
    """
    symmetric_edges = np.concatenate([edges, edges[::-1]], axis=1)
    labels = _parts(points, symmetric_edges, depth)
    for _ in range(_PROPAGATION_ROUNDS):
        labels = _propagate_labels(points, symmetric_edges, labels)
    return labels
