"""Grow one boosted tree, level by level, from gradient and Hessian histograms.

Let G and H be the sums over a leaf's rows, and S be G soft-thresholded by the L1 penalty. A Newton
step gives the leaf the value -S / (H + l2) and lowers the loss in proportion to S^2 / (H + l2), its
*structure score* (Chen and Guestrin, 2016). A split's gain is the increase in that score.

This module never reads rows. A histogram is an array of G and H, indexed by leaf, feature and bin.
It is built only for the child with the smaller Hessian sum; the sibling's is derived by subtraction
from the parent's.
"""

from collections.abc import Callable

import numpy as np

from cartcast.models.bins import MISSING_CODE
from cartcast.models.recipes import BoosterSettings
from cartcast.models.trees import ROOT, DepthwiseTree, SymmetricTree, Tree

# Builds the histograms for the given leaves of a tree, in one pass over the rows.
HistogramFn = Callable[[Tree, np.ndarray], np.ndarray]

# Relative tolerance that keeps floating-point error from deciding between two splits.
_EPSILON = 1e-10


def _soft_threshold(gradients: np.ndarray, settings: BoosterSettings) -> np.ndarray:
    return gradients - np.clip(gradients, -settings.l1, settings.l1)


def _structure_score(sums: np.ndarray, settings: BoosterSettings) -> np.ndarray:
    return _soft_threshold(sums[0], settings) ** 2 / np.maximum(
        sums[1] + settings.l2, _EPSILON
    )


def _leaf_values(sums: np.ndarray, settings: BoosterSettings) -> np.ndarray:
    step = _soft_threshold(sums[0], settings) / np.maximum(
        sums[1] + settings.l2, _EPSILON
    )
    return -settings.learning_rate * step


def _argmax_with_tolerance(scores: np.ndarray) -> np.ndarray:
    return (scores >= scores.max(axis=-1, keepdims=True) * (1 - _EPSILON)).argmax(
        axis=-1
    )


def _child_histograms(
    count: HistogramFn,
    tree: Tree,
    parent_histograms: np.ndarray,
    children: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the child histograms. ``children`` and ``hessians`` list all left children first."""
    (left, right), right_is_smaller = np.split(children, 2), np.greater(
        *np.split(hessians, 2)
    )
    smaller = count(tree, np.where(right_is_smaller, right, left))
    larger = parent_histograms - smaller
    swapped = right_is_smaller[:, None, None]
    return np.hstack(
        [np.where(swapped, larger, smaller), np.where(swapped, smaller, larger)]
    )


def grow_depthwise(
    count: HistogramFn, cuts: np.ndarray, settings: BoosterSettings
) -> DepthwiseTree:
    """Grow a tree using each node's highest-gain split, trying missing values on both sides.

    ``cuts`` is a mask of the candidate (feature, bin) splits. A split must gain at least
    ``split_penalty`` and leave each child at least ``min_leaf_weight``. Ties go to the split that
    sends missing values left, then to the first feature, then to the lowest threshold.
    """
    tree = DepthwiseTree.unsplit(settings.max_depth)
    nodes = np.array([ROOT])
    histograms = count(tree, nodes)
    tree.sums[:, nodes] = histograms[:, :, 0].sum(axis=-1)
    for depth in range(1, settings.max_depth + 1):
        cumulative = histograms.cumsum(axis=-1)
        totals = tree.sums[:, nodes, None]
        left = np.stack(
            [cumulative, cumulative - histograms[..., [MISSING_CODE]]], axis=2
        )
        left = left.reshape(2, len(nodes), -1)
        right = totals - left
        scores = _structure_score(left, settings) + _structure_score(right, settings)
        gains = scores - _structure_score(totals, settings)
        is_valid = np.minimum(left[1], right[1]) >= settings.min_leaf_weight
        is_valid &= (gains >= settings.split_penalty) & (gains > _EPSILON * scores)
        is_valid &= np.tile(cuts.ravel(), 2)

        splittable = np.flatnonzero(is_valid.any(axis=1))
        best = _argmax_with_tolerance(np.where(is_valid, scores, 0)[splittable])
        parents = nodes[splittable]
        splits = np.unravel_index(best, (2, *cuts.shape))
        tree.missing_right[parents], tree.feature[parents], tree.cut[parents] = splits
        tree.gain[parents] = gains[splittable, best]
        nodes = np.concatenate([2 * parents, 2 * parents + 1])
        tree.sums[:, nodes] = np.hstack(
            [left[:, splittable, best], right[:, splittable, best]]
        )
        if depth == settings.max_depth or not len(nodes):
            break
        hessians = tree.sums[1, nodes]
        histograms = _child_histograms(
            count, tree, histograms[:, splittable], nodes, hessians
        )
    return tree._replace(values=_leaf_values(tree.sums, settings))


def grow_symmetric(
    count: HistogramFn, cuts: np.ndarray, settings: BoosterSettings
) -> SymmetricTree:
    """Grow a tree with one split per level, chosen to maximise the total score of all leaves.

    If no new split helps, an earlier one is repeated, so every tree reaches its full depth. Ties go
    to the first feature, then to the lowest threshold.
    """
    tree = SymmetricTree()
    histograms = count(tree, np.array([0]))
    for depth in range(1, settings.max_depth + 1):
        left = histograms.cumsum(axis=-1)
        right = left[..., -1:] - left
        scores = (
            _structure_score(left, settings) + _structure_score(right, settings)
        ).sum(axis=0)
        best = _argmax_with_tolerance(np.where(cuts, scores, -1).ravel())
        feature, cut = divmod(int(best), cuts.shape[1])
        gain = float(
            scores[feature, cut] - _structure_score(left[:, :, 0, -1], settings).sum()
        )
        sums = np.hstack([left[:, :, feature, cut], right[:, :, feature, cut]])
        splits = (*tree.feature, feature), (*tree.cut, cut), (*tree.gain, gain)
        tree = SymmetricTree(*splits, _leaf_values(sums, settings))
        if depth < settings.max_depth:
            histograms = _child_histograms(
                count, tree, histograms, np.arange(1 << depth), sums[1]
            )
    return tree
