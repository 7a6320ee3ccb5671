"""Compute the expected F1 of every prefix of a ranked list in O(n log n) time.

Let T be the number of products purchased and TP the number purchased among the top k. The
expectation of 2 TP / (c + T) is hard to compute only because of the division. Approximating 1/m by
a short sum of exponentials, ``sum_j w_j t_j**m``, makes it factor over independent products::

    E[2 TP / (c + T)] = 2 sum_j  w_j  t_j**c  G(t_j)  H_k(t_j)
    G(t)   = product over all i of  (1 - p_i + p_i t)
    H_k(t) = sum over i <= k of  p_i t / (1 - p_i + p_i t)

Here c is k, or k + 1 when None is also predicted. Every term is positive, so the result has the
same relative error as the exponential sum, which defaults to double precision. Both log G and H
are additive over products, so a long list can be split into slices that only need to exchange
these partial sums.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

EXACT_TOLERANCE = 1e-15

_CURVES_TYPE = (
    "struct<alone: array<double>, beside_none: array<double>, p_none: double>"
)
_PRODUCTS_PER_STEP = 4096
_MAX_SLICED_LIST_LENGTH = 2**40


class ExponentialSum(NamedTuple):
    """Rates and weights such that ``sum(weights * exp(-rates * m))`` approximates 1/m."""

    rates: np.ndarray
    weights: np.ndarray


def build_exponential_sum(num_products: int, tolerance: float) -> ExponentialSum:
    """Approximate 1/m within a relative ``tolerance`` for m from 2 to ``2 * num_products + 1``.

    Applies the trapezoidal rule to the integral of exp(-m s) over s > 0, after the
    double-exponential substitution of Takahasi and Mori (1974).
    """
    max_denominator = 2 * num_products + 1
    log_precision = -np.log(tolerance)
    step = np.pi**2 / (1.1 * log_precision + 5)
    grid = np.arange(
        -np.log(log_precision),
        np.log(1 + log_precision * max_denominator / 2) + step,
        step,
    )
    rates = np.exp(grid - np.exp(-grid)) / max_denominator
    return ExponentialSum(rates, step * rates * (1 + np.exp(-grid)))


def _sums(
    probs: np.ndarray, rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute log P(no purchase), log G and H_0 to H_n for lists along the last axis."""
    g_factors_minus_one = probs[..., None] * np.expm1(-rates)
    h = probs[..., None] * np.exp(-rates) / (1 + g_factors_minus_one)
    with np.errstate(divide="ignore"):
        log_p_none = np.log1p(-probs).sum(axis=-1)
    h = np.concatenate([np.zeros_like(h[..., :1, :]), h.cumsum(axis=-2)], axis=-2)
    return log_p_none, np.log1p(g_factors_minus_one).sum(axis=-2), h


def _compute_expected_f1(
    log_g: np.ndarray, h: np.ndarray, first_k: int, terms: ExponentialSum
):
    """Compute E[2 TP / (c + T)] for each k, with c = k and c = k + 1 along the last axis."""
    prefix_sizes = first_k + np.arange(h.shape[-2])
    scale = 2 * terms.weights * np.exp(log_g)
    scales = np.stack([scale, scale * np.exp(-terms.rates)], axis=-1)
    return np.minimum((h * np.exp(-np.outer(prefix_sizes, terms.rates))) @ scales, 1.0)


def _build_curves_array(
    offsets: np.ndarray, values: np.ndarray, log_p_none: np.ndarray
) -> pa.Array:
    offsets = pa.array(offsets, pa.int32())
    curves = [pa.ListArray.from_arrays(offsets, pa.array(curve)) for curve in values.T]
    return pa.StructArray.from_arrays(
        [*curves, pa.array(np.exp(log_p_none))], ["alone", "beside_none", "p_none"]
    )


def _allocate_curves(prob_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = np.append(0, np.cumsum(prob_lists.value_lengths().to_numpy() + 1))
    return offsets, np.empty((offsets[-1], 2)), np.empty(len(prob_lists))


def compute_f1_curves(probs: Column, tolerance: float = EXACT_TOLERANCE) -> Column:
    """Compute the expected F1 of prefixes of length 0 to n for a full ranked probability list.

    ``alone`` is the expected F1 of each prefix. ``beside_none`` is the expected F1 when None is
    also predicted, excluding None's own contribution. ``p_none`` is the probability of no purchase.
    """

    @arrow_udf(_CURVES_TYPE)
    def f1_curves(prob_lists: pa.Array) -> pa.Array:
        lengths = prob_lists.value_lengths().to_numpy()
        flat_probs = prob_lists.flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        offsets, values, log_p_none = _allocate_curves(prob_lists)
        for length in np.unique(lengths).tolist():
            terms = build_exponential_sum(length, tolerance)
            group_rows = np.flatnonzero(lengths == length)
            batch_size = max(1, _PRODUCTS_PER_STEP // length)
            for rows in np.split(
                group_rows, range(batch_size, len(group_rows), batch_size)
            ):
                batch_probs = flat_probs[starts[rows, None] + np.arange(length)]
                log_p_none[rows], log_g, h = _sums(batch_probs, terms.rates)
                out_idx = offsets[rows, None] + np.arange(length + 1)
                values[out_idx] = _compute_expected_f1(log_g, h, 0, terms)
        return _build_curves_array(offsets, values, log_p_none)

    return f1_curves(probs)


def summarize_slice(probs: Column, tolerance: float = EXACT_TOLERANCE) -> Column:
    """Reduce a list slice to a few hundred partial sums, which add elementwise across slices."""
    rates = build_exponential_sum(_MAX_SLICED_LIST_LENGTH, tolerance).rates

    @arrow_udf("array<double>")
    def f1_summary(slices: pa.Array) -> pa.Array:
        sums = (_sums(slice_probs.values.to_numpy(), rates) for slice_probs in slices)
        summaries = [
            np.hstack([log_p_none, log_g, h[-1]]) for log_p_none, log_g, h in sums
        ]
        return pa.array(summaries, pa.list_(pa.float64()))

    return f1_summary(probs)


def compute_slice_curves(
    probs: Column,
    slice_offset: Column,
    prefix_summary: Column,
    total_summary: Column,
    tolerance: float = EXACT_TOLERANCE,
) -> Column:
    """Compute the segment of :func:`compute_f1_curves` from k = ``slice_offset`` to a slice's end.

    ``prefix_summary`` is the sum of the preceding slices' summaries, and ``total_summary`` is the
    sum over all slices.
    """
    terms = build_exponential_sum(_MAX_SLICED_LIST_LENGTH, tolerance)

    def unpack_summary(summary: pa.ListScalar) -> tuple[float, np.ndarray, np.ndarray]:
        sums = summary.values.to_numpy()
        return sums[0], *np.split(sums[1:], 2)

    @arrow_udf(_CURVES_TYPE)
    def f1_curves(
        slices: pa.Array,
        first_k: pa.Array,
        prefix_summaries: pa.Array,
        total_summaries: pa.Array,
    ) -> pa.Array:
        offsets, values, log_p_none = _allocate_curves(slices)
        for row, slice_probs in enumerate(slices):
            log_p_none[row], log_g, _ = unpack_summary(total_summaries[row])
            *_, prefix_h = unpack_summary(prefix_summaries[row])
            *_, h = _sums(slice_probs.values.to_numpy(), terms.rates)
            out_idx = slice(offsets[row], offsets[row + 1])
            values[out_idx] = _compute_expected_f1(
                log_g, prefix_h + h, first_k[row].as_py(), terms
            )
        return _build_curves_array(offsets, values, log_p_none)

    return f1_curves(probs, slice_offset, prefix_summary, total_summary)
