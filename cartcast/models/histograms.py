"""Task-local histogram aggregation by leaf, feature and bin, using feature bundling.

Histogram updates are the bottleneck, so the bin codes of several features are combined into one
index. Each row updates one joint cell per bundle, and per-feature marginals are computed at the end.

Order-level and user-level features are constant across the candidates of an order. For these
features, the order's rows are pre-aggregated by leaf and only the totals are added to the histogram.
"""

import math
from collections.abc import Sequence

import numpy as np

# A table with this many cells fits in the CPU cache and can be indexed with 16 bits.
JOINT_CELLS = 18_000

# Below this average run length, pre-aggregation costs more than it saves.
MIN_RUN_ROWS = 8

# If less than this fraction of a block is selected, filtering before combining codes is cheaper.
FEW_ROWS_SHARE = 0.35


def take_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select values at ascending, in-range row indices. Wrap mode is used only to skip bounds checks."""
    return values if len(rows) == len(values) else values.take(rows, mode="wrap")


def sparse_totals(
    cells: np.ndarray, weights: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty cells and their totals. Most cells are empty and stay uninitialized."""
    totals = np.empty(num_cells, complex)
    has_rows = np.zeros(num_cells, bool)
    has_rows[cells] = True
    nonempty_cells = np.flatnonzero(has_rows)
    totals[nonempty_cells] = 0
    np.add.at(totals, cells, weights)
    return nonempty_cells, take_rows(totals, nonempty_cells)


def bundle_features(sizes: Sequence[int], max_cells: int) -> list[list[int]]:
    """Bundle features by bin count, up to ``max_cells`` joint bins each. Larger features go alone."""
    groups: list[list[int]] = []
    for feature in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        for group in groups:
            if math.prod(sizes[i] for i in (*group, feature)) <= max_cells:
                group.append(feature)
                break
        else:
            groups.append([feature])
    return groups


class JointHistogram:
    """Accumulates complex weights over bundled features, sized for blocks of about ``rows`` rows."""

    def __init__(self, sizes: Sequence[int], num_leaves: int, rows: int):
        self._sizes = sizes
        self._groups = bundle_features(sizes, min(JOINT_CELLS, rows) // num_leaves)
        self._tables = [
            np.zeros((num_leaves, *(sizes[i] for i in group)), complex)
            for group in self._groups
        ]

    def add(
        self,
        codes: Sequence[np.ndarray],
        leaf_indices: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add ``weights`` for the ascending indices ``rows``. ``leaf_indices`` covers every row."""
        if len(rows) < FEW_ROWS_SHARE * len(leaf_indices):
            codes, leaf_indices = [
                take_rows(values, rows) for values in codes
            ], take_rows(leaf_indices, rows)
        for group, table in zip(self._groups, self._tables):
            cells = leaf_indices.astype(
                np.promote_types(np.min_scalar_type(table.size), codes[0].dtype)
            )
            for feature in group:
                cells *= self._sizes[feature]
                cells += codes[feature]
            np.add.at(
                table.reshape(-1), take_rows(cells, rows).astype(np.intp), weights
            )

    def by_feature(self) -> np.ndarray:
        """Return one row per leaf, with the per-bin sums concatenated in feature order."""
        sums = {}
        for group, table in zip(self._groups, self._tables):
            for feature in group:
                table = table.reshape(len(table), self._sizes[feature], -1)
                sums[feature], table = table.sum(axis=2), table.sum(axis=1)
        return np.hstack([sums[feature] for feature in sorted(sums)])


def find_runs(
    codes: np.ndarray, keys: np.ndarray
) -> tuple[tuple, np.ndarray, np.ndarray]:
    """Return the features constant within each run of equal keys, plus run offsets and bin codes.

    All three are empty if the runs are too short on average or no feature is constant.
    """
    same_key = keys[1:] == keys[:-1]
    run_starts = np.flatnonzero(np.append(True, ~same_key)).astype(np.int32)
    run_features = [
        i for i, row in enumerate(codes) if not ((row[1:] != row[:-1]) & same_key).any()
    ]
    if not run_features or len(run_starts) * MIN_RUN_ROWS > len(keys):
        run_features, run_starts = [], run_starts[:0]
    return tuple(run_features), run_starts, codes[run_features].take(run_starts, axis=1)


class RunHistogram:
    """Like :class:`JointHistogram`, but pre-aggregates run-constant ``run_features`` by run and leaf."""

    def __init__(
        self,
        sizes: Sequence[int],
        num_leaves: int,
        rows: int,
        run_features: Sequence[int],
    ):
        self._sizes = sizes
        self._leaves = num_leaves
        self._steady = run_features
        self._varying = [i for i in range(len(sizes)) if i not in run_features]
        self._of_rows = JointHistogram(
            [sizes[i] for i in self._varying], num_leaves, rows
        )
        self._of_runs = JointHistogram(
            [sizes[i] for i in run_features], num_leaves, rows // MIN_RUN_ROWS
        )

    def add(
        self,
        codes: np.ndarray,
        leaf_indices: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        run_starts: np.ndarray,
        run_codes: np.ndarray,
    ) -> None:
        """Add ``weights`` for the ascending indices ``rows``, using runs from :func:`find_runs`."""
        self._of_rows.add(
            [codes[i] for i in self._varying], leaf_indices, rows, weights
        )
        if not self._steady:
            return
        offsets = rows.searchsorted(run_starts)
        run_lengths = np.diff(offsets, append=len(rows))
        if self._leaves == 1:
            cells = np.flatnonzero(run_lengths)
            totals = np.add.reduceat(weights, take_rows(offsets, cells))
        else:
            cells, totals = self._by_run_and_leaf(
                run_lengths, take_rows(leaf_indices, rows), weights
            )
        runs = cells // self._leaves
        cell_codes = run_codes.take(runs, axis=1)
        cell_leaves = cells - runs * self._leaves
        self._of_runs.add(cell_codes, cell_leaves, np.arange(len(cells)), totals)

    def _by_run_and_leaf(
        self, run_lengths: np.ndarray, leaf_indices: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_cells = len(run_lengths) * self._leaves
        cells = np.arange(0, num_cells, self._leaves).repeat(run_lengths)
        cells += leaf_indices
        return sparse_totals(cells, weights, num_cells)

    def by_feature(self) -> np.ndarray:
        """Return one row per leaf, with the per-bin sums concatenated in feature order."""
        is_run_feature = np.isin(np.arange(len(self._sizes)), self._steady).repeat(
            self._sizes
        )
        sums = np.empty((self._leaves, len(is_run_feature)), complex)
        for column_mask, histogram in [
            (is_run_feature, self._of_runs),
            (~is_run_feature, self._of_rows),
        ]:
            if column_mask.any():
                sums[:, column_mask] = histogram.by_feature()
        return sums
