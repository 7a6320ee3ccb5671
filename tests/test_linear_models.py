"""Tests that linear fits and blend weights reach the minimum found by reference solvers."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from cartcast.models.blend_weights import fit_blend_weights
from cartcast.models.linear import (
    OBJECTIVES,
    compare_linear_models,
    linear_coefficients,
)
from cartcast.operators.features import FEATURES
from cartcast.plans import evaluation, learning
from cartcast.plans.candidates import model_matrix
from cartcast.plans.definitions import sql_definition
from cartcast.sources.folders import materialize
from cartcast.sources.tables import create_local_df
from tests import brute_force
from tests.compare import run_sql

# For each model, map the row count to the weights of the sum of squared errors, L1 and L2 terms.
OBJECTIVE_WEIGHTS = {
    "linear": lambda num_rows: (1 / num_rows, 0, 0),
    "ridge": lambda num_rows: (1, 0, 0.005),
    "lasso": lambda num_rows: (0.5 / num_rows, 0.005, 0),
    "elastic_net": lambda num_rows: (0.5 / num_rows, 0.0025, 0.00125),
}


def train_matrix(spark, folder):
    return materialize(model_matrix(spark, folder).where("split = 'train'"))


def to_numpy_arrays(matrix):
    pdf = matrix.toPandas()
    return np.stack(pdf.features), pdf.y.to_numpy(float)


def objective(model_name, x, y, intercept, weights):
    sse_weight, l1, l2 = OBJECTIVE_WEIGHTS[model_name](len(y))
    residuals = y - intercept - x @ weights
    return (
        sse_weight * residuals @ residuals
        + l1 * np.abs(weights).sum()
        + l2 * weights @ weights
    )


def fit_reference_model(model_name, x, y):
    """Fit by least squares, then refine by coordinate descent if there is an L1 penalty."""
    sse_weight, l1, l2 = OBJECTIVE_WEIGHTS[model_name](len(y))
    centred = x - x.mean(axis=0)
    num_features = x.shape[1]
    augmented = np.vstack([centred, np.sqrt(l2 / sse_weight) * np.eye(num_features)])
    scale = np.maximum(np.abs(x).max(axis=0), 1)
    weights = (
        np.linalg.lstsq(
            augmented / scale, np.append(y - y.mean(), np.zeros(num_features))
        )[0]
        / scale
    )
    gram = 2 * sse_weight * augmented.T @ augmented
    target = 2 * sse_weight * centred.T @ y
    for j in list(np.flatnonzero(gram.diagonal() > 1e-12)) * (5000 if l1 else 0):
        rho = target[j] - gram[j] @ weights + gram[j, j] * weights[j]
        weights[j] = np.sign(rho) * max(abs(rho) - l1, 0) / gram[j, j]
    return y.mean() - x.mean(axis=0) @ weights, weights


def assert_fits_optimal(train_df, fits=None, features=FEATURES):
    x, y = to_numpy_arrays(train_df)
    fits = fits or {
        name: linear_coefficients(train_df, spec, features)
        for name, spec in OBJECTIVES.items()
    }
    for name in OBJECTIVE_WEIGHTS:
        assert fits[name].columns == ["term", "coefficient", "row_count", "objective"]
        fit = fits[name].toPandas().set_index("term")
        weights = fit.coefficient[list(features)].to_numpy()
        loss = objective(name, x, y, fit.coefficient["intercept"], weights)
        assert set(fit.row_count) == {len(y)}
        expected_losses = [loss] * (len(features) + 1)
        assert fit.objective.tolist() == pytest.approx(
            expected_losses, rel=1e-9, abs=1e-12
        ), name
        assert (
            loss
            <= objective(name, x, y, *fit_reference_model(name, x, y)) * (1 + 1e-6)
            + 1e-12
        ), name


@pytest.mark.parametrize("folder", ["medium_folder", "odd_folder", "worked_folder"])
def test_fits_converge_to_minimum(spark, request, folder):
    assert_fits_optimal(train_matrix(spark, request.getfixturevalue(folder)))


def test_each_query_minimises_its_own_objective(spark, small_folder):
    fits = {
        name: getattr(learning, f"{name}_fit")(spark, small_folder)
        for name in OBJECTIVE_WEIGHTS
    }
    assert_fits_optimal(train_matrix(spark, small_folder), fits)


def test_fits_handle_constant_collinear_and_large_magnitude_features(
    spark, small_folder
):
    x = [col("features")[index] for index in range(len(FEATURES))]
    x[0], x[1], x[2], x[3] = lit(0.1), x[14], x[13] + 2 * x[14], lit(0.0)
    x[10], x[11] = x[10] * 1e8, x[11] * 1e8
    ill_conditioned_df = train_matrix(spark, small_folder).withColumn(
        "features", array(*x)
    )
    assert_fits_optimal(ill_conditioned_df)


def test_fits_support_custom_feature_list(spark, odd_folder):
    subset_df = train_matrix(spark, odd_folder).withColumn(
        "features", F.slice("features", -3, 3)
    )
    assert_fits_optimal(subset_df, features=FEATURES[-3:])


def test_constant_label_yields_intercept_only_fit(spark, odd_folder):
    assert_fits_optimal(train_matrix(spark, odd_folder).withColumn("y", lit(1)))


def test_model_comparison_evaluates_exact_fits_on_held_out_users(spark, medium_folder):
    train_df = train_matrix(spark, medium_folder)
    fit_data, (x, y) = to_numpy_arrays(
        train_df.where("user_id % 10 != 0")
    ), to_numpy_arrays(train_df.where("user_id % 10 = 0"))
    report = compare_linear_models(train_df).collect()
    assert [row.model for row in report] == list(OBJECTIVE_WEIGHTS)
    for row in report:
        intercept, weights = fit_reference_model(row.model, *fit_data)
        assert (row.fit_rows, row.valid_rows) == (len(fit_data[1]), len(y))
        assert row.mse == pytest.approx(
            np.mean((y - intercept - x @ weights) ** 2), rel=1e-4
        )
        assert row.r2 == pytest.approx(1 - row.mse / y.var())


@pytest.mark.parametrize(
    "query",
    [learning.lasso_fit, learning.linear_model_comparison, evaluation.blend_weight_fit],
)
def test_empty_input_returns_empty_result(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


def assert_blend_optimal(fit, scores, labels):
    fit, scores = fit.toPandas(), np.clip(scores, 0.000001, 0.999999)
    grid = [
        (a, b, 100 - a - b)
        for a, b in itertools.product(range(101), repeat=2)
        if a + b <= 100
    ]
    min_grid_loss = min(
        brute_force.log_loss(labels, scores @ weights / 100) for weights in grid
    )
    assert fit.weight.min() >= 0 and fit.weight.sum() == pytest.approx(1, abs=1e-12)
    assert set(fit.row_count) == {len(labels)}
    assert fit.logloss[0] == pytest.approx(
        brute_force.log_loss(labels, scores @ fit.weight)
    )
    assert fit.logloss[0] <= min_grid_loss * (1 + 1e-6)


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_blend_weights_match_or_beat_grid_search(spark, request, folder):
    folder = request.getfixturevalue(folder)
    labelled = run_sql(sql_definition("labelled_scores"), folder).to_pandas()
    scores = labelled[["score_a", "score_b", "score_c"]].to_numpy()
    is_valid = ((scores >= 0) & (scores <= 1)).all(axis=1)
    assert_blend_optimal(
        evaluation.blend_weight_fit(spark, folder),
        scores[is_valid],
        labelled.y[is_valid],
    )


@pytest.mark.parametrize(
    "table",
    [
        [(1.0, 0.5, 0.0, 1), (0.0, 0.5, 1.0, 0)],
        [(0.3, 0.3, 0.3, 1), (0.6, 0.6, 0.6, 0)],
        [(0.9, 0.9, 0.1, 1), (0.8, 0.8, 0.3, 0), (0.2, 0.2, 0.1, 0)],
        [(1.0, 0.0, 0.0, 1)] * 3000 + [(0.0, 1.0, 0.0, 1)],
    ],
    ids=["one is perfect", "all agree", "two agree", "one is rarely needed"],
)
def test_blend_weights_in_degenerate_cases(spark, table):
    labelled = create_local_df(spark, table, "a double, b double, c double, y int")
    values = np.array(table)
    assert_blend_optimal(
        fit_blend_weights(labelled, ["a", "b", "c"]), values[:, :3], values[:, 3]
    )
