"""Executor-side dictionary encoding of rows: one ID per feature group instead of per feature.

Correlated features, such as those of a product, have few distinct combinations. Each combination of
bin codes in a feature group is a *kind*. Features that are constant over a run of consecutive rows
form one more group, whose kinds are the runs of a block. The encoding is lossless.

Tree splits are evaluated on the kinds, so routing a row to its leaf takes one lookup per group.
Histograms also take one update per row and group, and are expanded to per-feature bins at the end.
"""

import math
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from itertools import accumulate, combinations

import numpy as np

from cartcast.models.histograms import (
    JOINT_CELLS,
    JointHistogram,
    take_rows,
    sparse_totals,
)
from cartcast.models.trees import Tree

# Groups above this cardinality are split, which bounds the size of a task's tables.
MAX_KINDS = 1 << 16

# Each leaf takes one bit of a 64-bit mask.
MAX_KIND_DEPTH = 6

# Minimum average rows per kind in a block for groups to be merged, which keeps the tables small.
_ROWS_PER_KIND = 16

FeatureGroup = tuple[int, ...]

# Maps each group to its bin codes, with one row per feature and one column per kind.
Codebook = dict[FeatureGroup, np.ndarray]


def _joint_codes(
    codes: np.ndarray, group: FeatureGroup, bin_counts: Sequence[int]
) -> np.ndarray:
    return np.ravel_multi_index(codes, [bin_counts[f] for f in group])


def _distinct_codes(
    codes: np.ndarray, group: FeatureGroup, bin_counts: Sequence[int]
) -> np.ndarray:
    """Return the distinct columns of a group's codes, in ascending order."""
    joint = np.sort(_joint_codes(codes, group, bin_counts))
    joint = joint[np.diff(joint, prepend=-1) != 0]
    return np.array(
        np.unravel_index(joint, [bin_counts[f] for f in group]), codes.dtype
    )


def group_related_features(
    codes: np.ndarray, run_features: FeatureGroup, bin_counts: Sequence[int]
) -> list[FeatureGroup]:
    """Greedily group all but ``run_features`` based on one block, most correlated first."""

    @cache
    def cardinality(group: FeatureGroup) -> float:
        if math.prod(bin_counts[f] for f in group) > np.iinfo(np.intp).max:
            return math.inf
        return 1 + np.count_nonzero(
            np.diff(np.sort(_joint_codes(codes[list(group)], group, bin_counts)))
        )

    groups = [(f,) for f in range(len(bin_counts)) if f not in run_features]
    max_cardinality = codes.shape[1] / _ROWS_PER_KIND
    while pairs := [
        (a, b)
        for a, b in combinations(groups, 2)
        if cardinality(a + b) <= max_cardinality
    ]:
        _, first, second = min(
            (cardinality(a + b) / cardinality(a) / cardinality(b), a, b)
            for a, b in pairs
        )
        groups = [
            *(group for group in groups if group not in (first, second)),
            first + second,
        ]
    return groups


def has_too_many_kinds(codes: np.ndarray) -> bool:
    """Return whether a group exceeds ``MAX_KINDS`` and must be split. A single feature never is."""
    return len(codes) > 1 and codes.shape[1] > MAX_KINDS


def merge_codebooks(
    codebooks: Iterable[Codebook], bin_counts: Sequence[int]
) -> Codebook:
    """Union and deduplicate codebooks. A group stops growing once it has too many kinds."""
    merged: Codebook = {}
    for codebook in codebooks:
        for group, codes in codebook.items():
            if not has_too_many_kinds(existing := merged.get(group, codes[:, :0])):
                merged[group] = _distinct_codes(
                    np.hstack([existing, codes]), group, bin_counts
                )
    return merged


def encode_kinds(
    codes: np.ndarray,
    codebook: Codebook,
    run_features: FeatureGroup,
    bin_counts: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded rows (a kind ID per group, then a run ID) and each run's bin codes."""
    kinds = [
        _joint_codes(kind_codes, group, bin_counts).searchsorted(
            _joint_codes(codes[list(group)], group, bin_counts)
        )
        for group, kind_codes in codebook.items()
    ]
    run_feature_codes = codes[list(run_features)]
    is_run_start = np.append(
        True, (run_feature_codes[:, 1:] != run_feature_codes[:, :-1]).any(axis=0)
    )
    kinds = np.array([*kinds, is_run_start.cumsum() - 1])
    return kinds.astype(np.min_scalar_type(kinds.max())), run_feature_codes.compress(
        is_run_start, axis=1
    )


def bit_positions(bits: np.ndarray) -> np.ndarray:
    """Return the index of the single set bit in each value."""
    return np.bitwise_count(bits - 1).astype(np.intp)


class KindRoutes:
    """Lookup tables mapping each kind to a bitmask of the selected leaves it can reach."""

    def __init__(
        self,
        tree: Tree,
        leaves: np.ndarray,
        codebook: Codebook,
        bin_counts: Sequence[int],
    ):
        self._all = (1 << len(leaves)) - 1
        bits = np.array(
            [1 << i for i in range(len(leaves))], np.min_scalar_type(self._all)
        )
        allowed = tree.admitted_codes(leaves, len(bin_counts), max(bin_counts))
        self._by_code = np.bitwise_or.reduce(allowed * bits[:, None, None])
        self._is_tested = (self._by_code != self._all).any(axis=1).tolist()
        self._by_kind = [
            self._of_kinds(group, codes) for group, codes in codebook.items()
        ]

    def reached(
        self, kinds: np.ndarray, run_features: FeatureGroup, run_codes: np.ndarray
    ) -> np.ndarray:
        """Return the bit of each row's leaf, or 0 if that leaf is not among those selected."""
        tables = [*self._by_kind, self._of_kinds(run_features, run_codes)]
        bits = np.full(kinds.shape[1], self._all, self._by_code.dtype)
        for table, kind_ids in zip(tables, kinds, strict=True):
            if table is not None:
                bits &= table.take(kind_ids, mode="wrap")
        return bits

    def _of_kinds(self, group: FeatureGroup, codes: np.ndarray) -> np.ndarray | None:
        """Return each kind's mask of reachable leaves, or ``None`` if no split uses the group."""
        split_indices = [
            i for i, feature in enumerate(group) if self._is_tested[feature]
        ]
        bits = [self._by_code[group[i]].take(codes[i]) for i in split_indices]
        return reduce(np.bitwise_and, bits) if bits else None


def _accumulate_by_code(
    histogram: JointHistogram, codes: np.ndarray, cells: np.ndarray, totals: np.ndarray
) -> None:
    """Add the totals of flattened (leaf, kind) cells to the matching bins of the histogram."""
    leaf_indices = cells // codes.shape[1]
    kinds = cells - leaf_indices * codes.shape[1]
    histogram.add(
        codes.take(kinds, axis=1), leaf_indices, np.arange(len(cells)), totals
    )


class KindHistogram:
    """A histogram of complex-valued weights, indexed by leaf and kind."""

    def __init__(
        self,
        codebook: Codebook,
        run_features: FeatureGroup,
        bin_counts: Sequence[int],
        num_leaves: int,
    ):
        self._book = codebook
        self._steady = run_features
        self._sizes = bin_counts
        self._starts = [0, *accumulate(codes.shape[1] for codes in codebook.values())]
        self._table = np.zeros((num_leaves, self._starts[-1]), complex)
        self._of_runs = self._feature_sums(run_features)

    def add(
        self,
        kinds: np.ndarray,
        run_codes: np.ndarray,
        rows: np.ndarray,
        leaf_indices: np.ndarray | np.intp,
        weights: np.ndarray,
    ) -> None:
        """Add the ``weights`` of ascending ``rows``. ``leaf_indices`` is per row, or a scalar."""
        (num_leaves, width), cells = self._table.shape, self._table.reshape(-1)
        *group_kinds, run_ids = (take_rows(kind_ids, rows) for kind_ids in kinds)
        leaf_offsets = leaf_indices * width
        for start, kind_ids in zip(self._starts, group_kinds):
            np.add.at(cells[start:], leaf_offsets + kind_ids, weights)
        if not self._steady:
            return
        num_runs = run_codes.shape[1]
        active_cells, totals = sparse_totals(
            leaf_indices * num_runs + run_ids, weights, num_leaves * num_runs
        )
        _accumulate_by_code(self._of_runs, run_codes, active_cells, totals)

    def by_feature(self) -> np.ndarray:
        """Return one row per leaf, with the per-bin sums concatenated in feature order."""
        histograms = {self._steady: self._of_runs} if self._steady else {}
        for start, (group, codes) in zip(self._starts, self._book.items()):
            totals = self._table[:, start : start + codes.shape[1]].ravel()
            active_cells, histograms[group] = np.flatnonzero(
                totals != 0
            ), self._feature_sums(group)
            _accumulate_by_code(
                histograms[group], codes, active_cells, totals[active_cells]
            )
        features = [feature for group in histograms for feature in group]
        bin_features = np.repeat(features, [self._sizes[f] for f in features])
        sums = np.hstack([histogram.by_feature() for histogram in histograms.values()])
        return sums.take(bin_features.argsort(stable=True), axis=1)

    def _feature_sums(self, group: FeatureGroup) -> JointHistogram:
        return JointHistogram(
            [self._sizes[f] for f in group], len(self._table), JOINT_CELLS
        )
