"""Depthwise and symmetric boosted trees over the bin codes from :mod:`cartcast.models.bins`.

A split sends a row right if its bin code exceeds ``cut``, that is, if its value exceeds the
threshold at that index. Row sets are stored as bitsets, which take an eighth of the work of a
boolean mask to split.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from cartcast.models.bins import MISSING_CODE

ROOT = 1
NO_SPLIT = np.iinfo(np.int32).max

# Up to this many splits, evaluating each split on all rows is faster than per-row traversal.
MAX_BITSET_SPLITS = 255


def _full_bitset(num_rows: int) -> np.ndarray:
    return np.full(-(-num_rows // 8), 0xFF, np.uint8)


def _decode_bitsets(
    bitsets: Sequence[np.ndarray], ids: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the ID of the single bitset containing each row, or 0 if none does."""
    max_id = int(ids.max())
    bitsets = np.array(bitsets)
    decoded = np.zeros(num_rows, np.min_scalar_type(max_id))
    for bit in reversed(range(max_id.bit_length())):
        decoded += decoded
        decoded += np.unpackbits(
            np.bitwise_or.reduce(bitsets[(ids >> bit) % 2 == 1]), count=num_rows
        )
    return decoded


def _leaf_positions_from_bitsets(
    bitsets: Sequence[np.ndarray], num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.bitwise_or.reduce(bitsets), _decode_bitsets(
        bitsets, np.arange(len(bitsets)), num_rows
    )


def _leaf_positions_by_lookup(
    tree: "Tree", codes: np.ndarray, leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    position_by_leaf = np.full(len(tree.values), len(leaves), np.uint16)
    position_by_leaf[leaves] = np.arange(len(leaves))
    positions = position_by_leaf.take(tree.leaves(codes), mode="wrap")
    return np.packbits(positions < len(leaves)), positions


class DepthwiseTree(NamedTuple):
    """A tree in which each node has its own split and default direction for missing values.

    The arrays are indexed by node, and the children of node n are 2n and 2n + 1. ``sums`` holds the
    gradient and Hessian sums over each node's training rows.
    """

    feature: np.ndarray
    cut: np.ndarray
    missing_right: np.ndarray
    gain: np.ndarray
    sums: np.ndarray
    values: np.ndarray

    @classmethod
    def unsplit(cls, max_depth: int) -> Self:
        """Create a root-only tree with arrays preallocated for ``max_depth`` levels below it."""
        size = 2 << max_depth
        splits = (
            np.zeros(size, np.intp),
            np.full(size, NO_SPLIT, np.int32),
            np.zeros(size, bool),
        )
        return cls(*splits, np.zeros(size), np.zeros((2, size)), np.zeros(size))

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each row."""
        split_nodes = np.flatnonzero(self.cut != NO_SPLIT)
        return (
            self._selected
            if 0 < len(split_nodes) <= MAX_BITSET_SPLITS
            else self._walked
        )(codes, split_nodes)

    def places(
        self, codes: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitset of the rows in ``leaves``, and each such row's index into ``leaves``."""
        split_nodes = np.flatnonzero(self.cut != NO_SPLIT)
        if len(split_nodes) > MAX_BITSET_SPLITS:
            return _leaf_positions_by_lookup(self, codes, leaves)
        bitsets = self._rows_by_leaf(codes, split_nodes)
        return _leaf_positions_from_bitsets(
            [bitsets[leaf] for leaf in leaves.tolist()], codes.shape[1]
        )

    def leaf_numbers(self) -> np.ndarray:
        """Return the IDs of all leaves."""
        split_nodes = np.flatnonzero(self.cut != NO_SPLIT)
        return np.setdiff1d([ROOT, *2 * split_nodes, *2 * split_nodes + 1], split_nodes)

    def admitted_codes(
        self, leaves: np.ndarray, num_features: int, num_codes: int
    ) -> np.ndarray:
        """Return a (leaf, feature, code) mask of the codes satisfying each leaf's decision path."""
        allowed = np.ones((len(leaves), num_features, num_codes), bool)
        code = np.arange(num_codes)
        for step in range(int(leaves.max()).bit_length() - 1):
            positions = np.flatnonzero(leaves >> step > ROOT)
            node, side = np.divmod(leaves[positions] >> step, 2)
            defaults_right = (code == MISSING_CODE) & self.missing_right[node, None]
            goes_right = defaults_right | (code > self.cut[node, None])
            allowed[positions, self.feature[node]] &= goes_right == side[:, None]
        return allowed

    def _rows_by_leaf(
        self, codes: np.ndarray, split_nodes: np.ndarray
    ) -> dict[int, np.ndarray]:
        bitsets = {ROOT: _full_bitset(codes.shape[1])}
        splits = (
            array[split_nodes].tolist()
            for array in (self.feature, self.cut, self.missing_right)
        )
        for node, feature, cut, missing_right in zip(split_nodes.tolist(), *splits):
            goes_right = codes[feature] > cut
            if missing_right:
                goes_right |= codes[feature] == MISSING_CODE
            left = bitsets.pop(node)
            right = np.packbits(goes_right)
            right &= left
            left ^= right
            bitsets[2 * node], bitsets[2 * node + 1] = left, right
        return bitsets

    def _selected(self, codes: np.ndarray, split_nodes: np.ndarray) -> np.ndarray:
        bitsets = self._rows_by_leaf(codes, split_nodes)
        return _decode_bitsets(
            list(bitsets.values()), np.array(list(bitsets)), codes.shape[1]
        )

    def _walked(self, codes: np.ndarray, split_nodes: np.ndarray) -> np.ndarray:
        rows = np.arange(codes.shape[1])
        node = np.full(len(rows), ROOT)
        next_node = np.arange(len(self.cut))
        next_node[split_nodes] *= 2
        for _ in range(int(split_nodes.max(initial=0)).bit_length()):
            code = codes.take((self.feature * len(rows)).take(node) + rows)
            defaults_right = (code == MISSING_CODE) & self.missing_right.take(node)
            node = next_node.take(node) + (
                defaults_right | (code > self.cut.take(node))
            )
        return node


class SymmetricTree(NamedTuple):
    """A tree with one split per level. Split i gives bit i of the leaf ID; missing values give 0.

    It needs no node traversal, and having few splits makes it less prone to overfitting.
    """

    feature: tuple[int, ...] = ()
    cut: tuple[int, ...] = ()
    gain: tuple[float, ...] = ()
    values: np.ndarray = np.zeros(1)
    leaf_rows: np.ndarray | None = None

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each row."""
        leaf_ids = np.zeros(
            codes.shape[1], np.min_scalar_type((1 << len(self.cut)) - 1)
        )
        for feature, cut in zip(self.feature[::-1], self.cut[::-1]):
            leaf_ids += leaf_ids
            leaf_ids += (codes[feature] > int(cut)).view(np.uint8)
        return leaf_ids

    def places(
        self, codes: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitset of the rows in ``leaves``, and each such row's index into ``leaves``."""
        if len(self.values) > MAX_BITSET_SPLITS:
            return _leaf_positions_by_lookup(self, codes, leaves)
        bitsets = _full_bitset(codes.shape[1])[None]
        for feature, cut in zip(self.feature, self.cut):
            right = bitsets & np.packbits(codes[feature] > int(cut))
            bitsets = np.concatenate([bitsets ^ right, right])
        return _leaf_positions_from_bitsets(bitsets[leaves], codes.shape[1])

    def leaf_numbers(self) -> np.ndarray:
        """Return the IDs of all leaves."""
        return np.arange(len(self.values))

    def admitted_codes(
        self, leaves: np.ndarray, num_features: int, num_codes: int
    ) -> np.ndarray:
        """Return a (leaf, feature, code) mask of the codes satisfying each leaf's decision path."""
        allowed = np.ones((len(leaves), num_features, num_codes), bool)
        code = np.arange(num_codes)
        for level, (feature, cut) in enumerate(zip(self.feature, self.cut)):
            allowed[:, feature] &= (code > cut) == (leaves[:, None] >> level) % 2
        return allowed


Tree = DepthwiseTree | SymmetricTree
