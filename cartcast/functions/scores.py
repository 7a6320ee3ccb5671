"""Column expressions for probabilities and classification metrics."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    log,
    shiftright,
    sort_array,
    try_divide,
    when,
)

LOG_LOSS_RANGE = (0.000001, 0.999999)


def probability_or_null(score: Column) -> Column:
    """Return the score if it is a valid probability. NaN and values outside [0, 1] become null."""
    return when(score.between(0.0, 1.0), score)


def count_non_null(values: Sequence[Column]) -> Column:
    """Count the non-null values in each row."""
    return reduce(operator.add, (value.isNotNull().cast("int") for value in values))


def row_median(values: Sequence[Column]) -> Column:
    """Return the median of a row's non-null values, or null if all are null."""
    sorted_values = sort_array(array(*values), asc=False)
    non_null_count = count_non_null(values)
    upper = get(sorted_values, shiftright(non_null_count - 1, 1))
    lower = get(sorted_values, shiftright(non_null_count, 1))
    return (lower + upper) / 2


def clip_probability(probability: Column) -> Column:
    """Clip a probability to ``LOG_LOSS_RANGE`` to keep log loss finite. Nulls are preserved."""
    low, high = LOG_LOSS_RANGE
    return (
        when(probability < low, low)
        .when(probability > high, high)
        .otherwise(probability)
    )


def log_loss(probability: Column, label: Column) -> Column:
    """Return the negative natural log of the probability assigned to the true label."""
    return -log(when(label == 1, probability).otherwise(1 - probability))


def f_beta(tp: Column, fp: Column, fn: Column, beta: float = 1.0) -> Column:
    """Compute the F-beta score. ``beta`` > 1 favours recall and ``beta`` < 1 favours precision."""
    weighted_tp = (1 + beta**2) * tp
    return try_divide(weighted_tp, weighted_tp + fp + beta**2 * fn)
