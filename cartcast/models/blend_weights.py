"""Fit blend weights that minimise the log loss of a weighted average of model probabilities.

The loss is convex in the weights. Each Newton step runs one aggregation over the labelled rows to
compute the loss, gradient and Hessian, so the collected result is small at any data size.
"""

import itertools
import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, log, when

from cartcast.functions.scores import clip_probability
from cartcast.operators.predictions import SCORE_COLUMNS
from cartcast.session import cached
from cartcast.sources.tables import create_empty_df, create_local_df

RELATIVE_TOLERANCE = 1e-6
MAX_PASSES = 200

_SCHEMA = "scorer string, weight double, row_count long, logloss double"


class _LossEvaluation(NamedTuple):
    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @property
    def excess_bound(self) -> float:
        """The duality gap: by convexity, an upper bound on how far the loss is above its minimum."""
        return self.gradient @ self.weights - self.gradient.min()


def _evaluate_loss(likelihoods: DataFrame, weights: np.ndarray) -> _LossEvaluation:
    columns = [col(name) for name in likelihoods.columns]
    blend = reduce(operator.add, map(operator.mul, columns, weights.tolist()))
    ratios = [column / blend for column in columns]
    loss, gradient, hessian = likelihoods.agg(
        -avg(log(blend)),
        array(*(-avg(ratio) for ratio in ratios)),
        array(*(array(*(avg(row * column) for column in ratios)) for row in ratios)),
    ).first()
    return _LossEvaluation(weights, loss, np.array(gradient), np.array(hessian))


def _newton_target(current: _LossEvaluation) -> np.ndarray:
    """Minimise the quadratic approximation over the simplex by trying every subset of scorers."""
    num_scorers = len(current.weights)
    linear_term = current.gradient - current.hessian @ current.weights
    candidates = list(np.eye(num_scorers))
    for size in range(2, num_scorers + 1):
        for support in map(list, itertools.combinations(range(num_scorers), size)):
            kkt_matrix = np.pad(
                current.hessian[np.ix_(support, support)], (0, 1), constant_values=1.0
            )
            kkt_matrix[-1, -1] = 0.0
            solution = np.linalg.lstsq(
                kkt_matrix, np.append(-linear_term[support], 1.0)
            )[0][:-1]
            if (solution > 0).all():
                candidates.append(
                    np.bincount(support, solution / solution.sum(), num_scorers)
                )
    return min(
        candidates,
        key=lambda weights: weights @ (linear_term + current.hessian @ weights / 2),
    )


def _minimise(
    evaluate: Callable[[np.ndarray], _LossEvaluation], num_scorers: int
) -> _LossEvaluation:
    best = evaluate(np.full(num_scorers, 1 / num_scorers))
    step_size = 1.0
    for _ in range(MAX_PASSES):
        if best.excess_bound <= RELATIVE_TOLERANCE * best.loss:
            return best
        trial = evaluate(
            (1 - step_size) * best.weights + step_size * _newton_target(best)
        )
        improved = (
            trial.loss <= best.loss
            or trial.excess_bound <= RELATIVE_TOLERANCE * best.loss
        )
        best, step_size = (trial, 1.0) if improved else (best, step_size / 2)
    raise RuntimeError(f"The blend weights did not settle within {MAX_PASSES} passes")


def fit_blend_weights(
    labelled_df: DataFrame, scorers: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Fit non-negative weights that sum to 1, using the labelled rows with no missing scores."""
    likelihood_columns = [
        when(col("y") == 1, clip_probability(col(name))).otherwise(
            1 - clip_probability(col(name))
        )
        for name in scorers
    ]
    complete_df = labelled_df.dropna(subset=list(scorers))
    with cached(complete_df.select(*likelihood_columns).toDF(*scorers)) as likelihoods:
        row_count = likelihoods.count()
        if row_count == 0:
            return create_empty_df(labelled_df.sparkSession, _SCHEMA)
        best = _minimise(partial(_evaluate_loss, likelihoods), len(scorers))
    weights = zip(scorers, best.weights.tolist(), strict=True)
    rows = [(name, weight, row_count, best.loss) for name, weight in weights]
    return create_local_df(labelled_df.sparkSession, rows, _SCHEMA)
