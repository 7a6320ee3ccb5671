"""Linear models for reorder prediction: least squares, ridge, lasso and elastic net.

The squared error of any weights depends on the data only through the R factor of its QR
decomposition, and R factors can be merged across partitions. A single uncached pass therefore
reduces any number of rows to a small square matrix, from which every model is fitted and evaluated.
Unlike Spark ML's normal equations, this stays exact when features are constant, collinear or huge.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, size, spark_partition_id

from cartcast.operators.features import FEATURES
from cartcast.operators.splits import is_held_out
from cartcast.sources.tables import create_local_df

_MERGE_TASKS = 8
_EPSILON = 1e-11

_FIT_SCHEMA = "term string, coefficient double, row_count long, objective double"
_COMPARISON_SCHEMA = (
    "model string, fit_rows long, valid_rows long, mse double, r2 double"
)


class QRSummary(NamedTuple):
    """Sufficient statistics of labelled rows: row count, positive count and R factor.

    Each input row consists of a 1 for the intercept, the features, and the label.
    """

    rows: int
    positives: int
    factor: np.ndarray

    def mse(self, coefficients: np.ndarray) -> float:
        """Return the mean squared error of ``coefficients`` (intercept, then weights)."""
        return float(
            np.square(self.factor @ np.append(coefficients, -1)).sum() / self.rows
        )

    def r2(self, coefficients: np.ndarray) -> float | None:
        """Return the coefficient of determination, or ``None`` if the labels are constant."""
        variance = self.positives * (self.rows - self.positives) / self.rows**2
        return 1 - self.mse(coefficients) / variance if variance else None


class Objective(NamedTuple):
    """``error_weight * error + l1 * sum(|w|) + l2 * sum(w**2)``, on unscaled weights.

    The error is the MSE, or the sum of squared errors if ``summed``. The intercept is unpenalised.
    """

    error_weight: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    summed: bool = False

    def mse_weight(self, summary: QRSummary) -> float:
        """Return the multiplier of the MSE term in the objective."""
        return self.error_weight * (summary.rows if self.summed else 1)

    def value(self, summary: QRSummary, coefficients: np.ndarray) -> float:
        """Evaluate the objective at ``coefficients`` (intercept, then weights)."""
        weights = coefficients[1:]
        penalty = self.l1 * np.abs(weights).sum() + self.l2 * np.square(weights).sum()
        return float(self.mse_weight(summary) * summary.mse(coefficients) + penalty)


# All penalised models use a regularisation strength of 0.005.
OBJECTIVES = {
    "linear": Objective(),
    "ridge": Objective(l2=0.005, summed=True),
    "lasso": Objective(error_weight=0.5, l1=0.005),
    "elastic_net": Objective(error_weight=0.5, l1=0.0025, l2=0.00125),
}


def _merge_factors(batches: Iterable[pa.RecordBatch]) -> dict[bool, QRSummary]:
    """Merge raw rows or partial R factors into one summary per ``side`` value."""
    summaries = {}
    for batch in batches:
        for side in pc.unique(batch["side"]).to_pylist():
            subset = batch.filter(pc.equal(batch["side"], side))
            width = subset["width"][0].as_py()
            current = summaries.get(side, QRSummary(0, 0, np.zeros((width, width))))
            new_rows = subset["factor"].flatten().to_numpy().reshape(-1, width)
            summaries[side] = QRSummary(
                current.rows + pc.sum(subset["rows"]).as_py(),
                current.positives + pc.sum(subset["positives"]).as_py(),
                np.linalg.qr(np.vstack([current.factor, new_rows]), mode="r"),
            )
    return summaries


def _factorise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for side, (rows, positives, factor) in _merge_factors(batches).items():
        counts = {"rows": [rows], "positives": [positives], "width": [len(factor)]}
        yield pa.record_batch({"side": [side], **counts, "factor": [factor.ravel()]})


def compute_qr_summaries(train: DataFrame, condition: Column) -> dict[bool, QRSummary]:
    """Compute a QR summary of a labelled model matrix for each observed value of ``condition``."""
    rows = train.select(
        condition.alias("side"),
        lit(1).cast("long").alias("rows"),
        col("y").cast("long").alias("positives"),
        (size("features") + 2).cast("long").alias("width"),
        concat(array(lit(1.0)), "features", array("y")).alias("factor"),
    )
    partial_factors = rows.mapInArrow(_factorise_partition, rows.schema)
    repartitioned = partial_factors.repartition(_MERGE_TASKS, spark_partition_id())
    return _merge_factors(
        repartitioned.mapInArrow(_factorise_partition, rows.schema)
        .toArrow()
        .to_batches()
    )


def _solve_lasso(
    design: np.ndarray, target: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise ``|target - design @ w|**2 / 2 + penalties @ |w|`` for unit-norm columns.

    A coordinate descent sweep finds the active set. A Newton step then updates it jointly, up to
    the first sign change, since coordinate descent alone converges slowly on correlated features.
    """
    gram = design.T @ design
    correlations = design.T @ target

    def loss(candidate: np.ndarray) -> float:
        return np.square(target - design @ candidate).sum() / 2 + penalties @ np.abs(
            candidate
        )

    weights = np.zeros(len(correlations))
    previous_loss = np.inf
    while loss(weights) < previous_loss * (1 - _EPSILON):
        previous_loss = loss(weights)
        for j, penalty in enumerate(penalties):
            unpenalised = weights[j] + correlations[j] - gram[j] @ weights
            weights[j] = unpenalised - np.clip(unpenalised, -penalty, penalty)
        active = weights != 0
        step = np.zeros(len(correlations))
        neg_gradient = correlations - gram @ weights - penalties * np.sign(weights)
        hessian = gram + _EPSILON * np.eye(len(correlations))
        step[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], neg_gradient[active]
        )
        shrinking = weights * step < 0
        step_size = np.min(-weights[shrinking] / step[shrinking], initial=1.0)
        weights = min(weights, weights + step_size * step, key=loss)
    return weights


def fit_linear(summary: QRSummary, objective: Objective) -> np.ndarray:
    """Return the intercept and weights minimising ``objective``. Constant features get weight 0."""
    means = summary.factor[0] / summary.factor[0, 0]
    centred = summary.factor[1:, 1:-1]
    labels = summary.factor[1:, -1]
    has_variance = np.linalg.norm(centred, axis=0) > _EPSILON * np.abs(
        summary.factor[0, 1:-1]
    )
    penalty_scale = summary.rows / objective.mse_weight(summary)

    # Apply the L2 penalty by augmenting the design matrix with one zero-target row per weight.
    ridge_rows = np.sqrt(objective.l2 * penalty_scale) * np.eye(has_variance.sum())
    design = np.vstack([centred[:, has_variance], ridge_rows])
    target = np.pad(labels, (0, len(ridge_rows)))
    norms = np.linalg.norm(design, axis=0)
    if objective.l1:
        scaled_weights = _solve_lasso(
            design / norms, target, objective.l1 * penalty_scale / 2 / norms
        )
    else:
        scaled_weights = np.linalg.lstsq(design / norms, target, rcond=_EPSILON)[0]
    weights = np.zeros(len(has_variance))
    weights[has_variance] = scaled_weights / norms
    return np.append(means[-1] - means[1:-1] @ weights, weights)


def linear_coefficients(
    train: DataFrame, objective: Objective, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit a labelled matrix of ``features`` and return one row per term (none for empty input)."""
    report = []
    for summary in compute_qr_summaries(train, lit(True)).values():
        coefficients = fit_linear(summary, objective)
        objective_value = objective.value(summary, coefficients)
        for term, coefficient in zip(
            ["intercept", *features], coefficients, strict=True
        ):
            report.append((term, coefficient, summary.rows, objective_value))
    return create_local_df(train.sparkSession, report, _FIT_SCHEMA)


def compare_linear_models(train: DataFrame) -> DataFrame:
    """Fit all four objectives on the training users and evaluate them on the held-out users."""
    summaries = compute_qr_summaries(train, is_held_out())
    report = []
    if len(summaries) == 2:
        training = summaries[False]
        validation = summaries[True]
        for name, objective in OBJECTIVES.items():
            coefficients = fit_linear(training, objective)
            report.append(
                (
                    name,
                    training.rows,
                    validation.rows,
                    validation.mse(coefficients),
                    validation.r2(coefficients),
                )
            )
    return create_local_df(train.sparkSession, report, _COMPARISON_SCHEMA)
