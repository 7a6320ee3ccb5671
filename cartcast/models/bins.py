"""Feature binning for histogram-based tree learners."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, posexplode, when

from cartcast.functions.numeric import finite_or_null
from cartcast.operators.skew import find_hot_keys, ordered_groups
from cartcast.sources.folders import materialize, scratch_scope

MISSING_CODE = 0

# The first threshold of every feature, which separates missing from non-missing values.
MIN_THRESHOLD = float(np.finfo(np.float64).min)


class Bins(NamedTuple):
    """Ascending ``thresholds`` per feature. A value's bin code counts the thresholds it exceeds."""

    thresholds: list[list[float]]

    @property
    def code_count(self) -> int:
        """The maximum number of bins in any feature."""
        return 1 + max(map(len, self.thresholds))

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold every bin code."""
        return np.min_scalar_type(self.code_count - 1)

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """Return bin codes with shape (features, rows). NaN maps to ``MISSING_CODE``."""
        codes = np.empty(rows.shape[::-1], self.code_type)
        for out, thresholds, values in zip(codes, self.thresholds, rows.T, strict=True):
            out[:] = np.where(
                np.isnan(values), MISSING_CODE, np.searchsorted(thresholds, values)
            )
        return codes

    def cuts(self) -> np.ndarray:
        """Return a (feature, bin) mask of candidate splits: the bins with an upper threshold."""
        return np.arange(self.code_count) < np.array(
            [[len(edges)] for edges in self.thresholds]
        )


def fit_bins(matrix: DataFrame, max_bins: int) -> Bins:
    """Fit exact quantile bins per feature, or one bin per value for up to ``max_bins`` distinct values.

    Uses every row, and the result is independent of row order and partitioning.
    """
    values_df = matrix.select(posexplode("features").alias("axis", "value"))
    value = finite_or_null(col("value")).alias("value")
    with scratch_scope(matrix.sparkSession):
        counts_df = materialize(
            values_df.groupBy("axis", value).agg(count(value).alias("rows"))
        )
        totals = sorted(
            counts_df.groupBy("axis").agg(count("value"), F.sum("rows")).collect()
        )
        _, num_distinct, num_rows = (
            lit(np.array(stat))[col("axis")] for stat in zip(*totals)
        )

        non_null_df = counts_df.dropna()
        ordered = ordered_groups(
            non_null_df, ["axis"], ["value"], find_hot_keys(non_null_df, ["axis"])
        )
        ranked_df = ordered.running_totals(rank=lit(1), rows_so_far=col("rows"))
        quantile = floor((col("rows_so_far") - col("rows") / 2) / num_rows * max_bins)
        bin_index = when(num_distinct <= max_bins, col("rank")).otherwise(quantile)
        upper_bounds = sorted(
            ranked_df.groupBy("axis", bin_index).agg(F.max("value")).collect()
        )
    bin_edges = [
        [bound for axis, _, bound in upper_bounds if axis == row.axis] for row in totals
    ]
    return Bins([[MIN_THRESHOLD, *edges[:-1]] for edges in bin_edges])
