"""Tests for expected F1 and basket selection against brute-force and hand-computed results."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cartcast.functions.f1_curves import build_exponential_sum
from cartcast.functions.scores import f_beta
from cartcast.operators.baskets import f1_optimal_baskets, threshold_baskets
from cartcast.operators.expected_f1 import best_f1_cuts, expected_f1_curve
from cartcast.operators.predictions import blend_scores
from cartcast.operators.skew import GROUP_LIMIT_SETTING
from cartcast.plans import baskets as plans
from cartcast.plans.baskets import APPROXIMATE_F1_TOLERANCE
from cartcast.session import sql_settings
from cartcast.sources.tables import create_local_df
from tests import brute_force
from tests.compare import rows


def make_predictions(spark, prob_lists):
    """Build a predictions DataFrame where order n uses list n and product IDs start at 1."""
    records = [
        (order, product, prob)
        for order, probs in enumerate(prob_lists)
        for product, prob in enumerate(probs, start=1)
    ]
    return create_local_df(
        spark, records, "order_id long, product_id long, prediction double"
    )


def curve_values(spark, prob_lists):
    curve = expected_f1_curve(make_predictions(spark, prob_lists)).collect()
    assert len(curve) == sum(2 * (len(probs) + 1) for probs in prob_lists)
    return {(order, k, with_none): value for order, k, with_none, value in curve}


def random_probability_lists(count, max_length):
    rng = random.Random(5)
    samplers = [
        lambda: rng.uniform(0.011, 1),
        lambda: rng.choice([0.02, 1 / 3, 0.5, 2 / 3, 1.0]),
    ]
    return [
        [rng.choice(samplers)() for _ in range(rng.randint(1, max_length))]
        for _ in range(count)
    ]


@pytest.fixture(params=[100_000, 3], ids=["whole", "sliced"])
def slicing(request, spark):
    with sql_settings(spark, {GROUP_LIMIT_SETTING: str(request.param)}):
        yield


@settings(database=None, derandomize=True, deadline=None)
@given(products=st.integers(1, 2**40), digits=st.floats(2, 14))
def test_exponential_sum_is_within_tolerance(products, digits):
    rates, weights = build_exponential_sum(products, 10**-digits)
    counts = np.geomspace(2, 2 * products + 1, 500).round()
    assert (
        np.abs(np.exp(-np.outer(counts, rates)) @ weights * counts - 1).max()
        < 10**-digits
    )


def test_curves_and_cutoffs_match_enumeration(spark, slicing):
    prob_lists = random_probability_lists(150, 8)
    actual = curve_values(spark, prob_lists)
    cutoffs = {
        row.order_id: row
        for row in best_f1_cuts(make_predictions(spark, prob_lists)).collect()
    }
    for order, probs in enumerate(prob_lists):
        expected = brute_force.curve_by_enumeration(probs)
        assert {key: actual[order, *key] for key in expected} == pytest.approx(
            expected, 1e-12, 0
        )
        assert (
            cutoffs[order].best_k,
            cutoffs[order].with_none,
        ) == brute_force.best_choice(expected)


@pytest.mark.parametrize("limit", ["100000", "250"])
def test_curves_for_large_orders_match_convolution(spark, limit):
    prob_lists = [
        np.random.default_rng(1).uniform(0.011, 1, 1500).tolist(),
        [0.011] * 900,
        [1.0] * 600,
    ]
    with sql_settings(spark, {GROUP_LIMIT_SETTING: limit}):
        actual = curve_values(spark, prob_lists)
    for order, probs in enumerate(prob_lists):
        for k in (0, 1, 249, 250, 251, 599, len(probs)):
            for with_none in (True, False):
                expected = brute_force.value_by_convolution(probs, k, with_none)
                assert actual[order, k, with_none] == pytest.approx(
                    expected, 1e-11, 1e-300
                )


def test_optimal_baskets_match_worked_examples(spark, slicing):
    cases = [
        ([0.1], "None"),
        ([0.5], "None 1"),
        ([0.9], "1"),
        ([0.3, 0.2], "None 1"),
        ([0.35, 0.45], "None 2 1"),
        ([0.9, 0.8, 0.1], "1 2"),
        ([1.0] * 11, "1 2 3 4 5 6 7 8 9 10 11"),
        ([1 / 3], "None"),
        ([2 / 3], "None 1"),
    ]
    excluded_probs = [0.01, 0.0, math.nan, None, 100.0]
    baskets = f1_optimal_baskets(
        make_predictions(spark, [*(case[0] for case in cases), excluded_probs])
    )
    assert rows(baskets) == [(order, basket) for order, (_, basket) in enumerate(cases)]


def test_explicit_none_probability_overrides_computed_value(spark, slicing):
    p_none_df = create_local_df(spark, [(0, 1.0)], "order_id long, p_none double")
    cutoffs = best_f1_cuts(
        make_predictions(spark, [[0.5] * 4] * 2), none_chances=p_none_df
    )
    assert rows(cutoffs, "order_id", "best_k", "with_none") == [
        (0, 0, True),
        (1, 4, False),
    ]
    assert dict(rows(cutoffs, "order_id", "p_none")) == pytest.approx(
        {0: 1.0, 1: 1 / 16}
    )


def test_approximate_cutoff_f1_is_within_twice_the_tolerance(spark):
    prob_lists = random_probability_lists(200, 5) + random_probability_lists(40, 400)
    exact_f1 = curve_values(spark, prob_lists)
    predictions_df = make_predictions(spark, prob_lists)
    best_f1 = dict(rows(best_f1_cuts(predictions_df), "order_id", "expected_f1"))
    for cutoff in best_f1_cuts(
        predictions_df, tolerance=APPROXIMATE_F1_TOLERANCE
    ).collect():
        true_value = exact_f1[cutoff.order_id, cutoff.best_k, cutoff.with_none]
        assert true_value >= best_f1[cutoff.order_id] - 2 * APPROXIMATE_F1_TOLERANCE
        assert cutoff.expected_f1 == pytest.approx(true_value, APPROXIMATE_F1_TOLERANCE)


def test_threshold_is_exclusive_and_every_order_gets_a_basket(spark):
    predictions_df = make_predictions(
        spark, [[0.3, 0.22, 0.9, 0.3], [0.22], [math.nan, None]]
    )
    baskets = threshold_baskets(predictions_df.unionAll(predictions_df))
    assert rows(baskets) == [(0, "3 1 4"), (1, "None"), (2, "None")]


def test_blend_scores_returns_median_of_valid_scores(spark):
    scores_df = create_local_df(
        spark,
        [
            (1, 1, 0.5, 0.125, 1.0, 0.25),
            (1, 2, 0.5, None, 0.0, 0.25),
            (1, 3, 0.75, math.nan, -1.0, 0.25),
            (1, 4, None, 100.0, math.inf, None),
        ],
        "order_id long, product_id long, a double, b double, c double, d double",
    )
    assert rows(
        blend_scores(scores_df, "abcd"), "product_id", "scores_used", "prediction"
    ) == [
        (1, 4, 0.375),
        (2, 3, 0.25),
        (3, 2, 0.5),
        (4, 0, None),
    ]


def test_f_beta(spark):
    counts = lit(2), lit(1), lit(3)
    assert rows(spark.range(1).select(f_beta(*counts), f_beta(*counts, 2.0))) == [
        (0.5, 10 / 23)
    ]


def test_approximate_query_selects_near_optimal_cutoffs(spark, small_folder):
    curve = plans.expected_f1_curve(spark, small_folder).toPandas()
    cutoffs = plans.approx_f1_cut(spark, small_folder).toPandas()
    assert list(cutoffs) == [
        "order_id",
        "kept_products",
        "chosen_k",
        "with_none",
        "estimated_f1",
    ]
    chosen = cutoffs.merge(curve.rename(columns={"k": "chosen_k"})).set_index(
        "order_id"
    )
    assert (
        (curve.groupby("order_id").expected_f1.max() - chosen.expected_f1)
        .le(0.002)
        .all()
    )
    assert (chosen.estimated_f1 - chosen.expected_f1).abs().le(0.001).all()
