"""Tests for feature values on the worked example and invariants of the feature build."""

import math

import pytest
from pyspark.sql.functions import col, lit, rand, when

from cartcast.functions.numeric import circular_hour_distance, finite_or_null, pair_key
from cartcast.models.matrix import model_matrix
from cartcast.operators.backtest import backtest_candidates
from cartcast.operators.features import FEATURES, candidate_features
from cartcast.operators.label_codes import decode, encode, fit_label_codes
from cartcast.operators.splits import random_row_split
from cartcast.plans import candidates, history
from cartcast.sources.tables import InputTables, read_history, read_input_tables
from tests.compare import assert_same_table, rows


def test_product_features_include_products_without_orders(spark, worked_folder):
    assert rows(history.product_features(spark, worked_folder)) == [
        (1, 10, 1, 6, 5, 5 / 6),
        (2, 10, 1, 5, 3, 0.6),
        (3, 20, 2, 2, 0, 0.0),
        (4, 20, 2, 1, 0, 0.0),
        (5, 30, 2, 0, 0, 0.0),
    ]


def test_user_features_count_target_order_and_skip_users_without_history(
    spark, worked_folder
):
    assert rows(history.user_features(spark, worked_folder)) == [
        (1, 7, 11, 4, 7.0, 11 / 7),
        (2, 4, 3, 2, 0.0, 0.75),
    ]


def test_candidate_features_match_worked_example(spark, worked_folder):
    user_product_cols = [name for name in FEATURES if name.startswith("up_")]
    features = candidates.candidate_features(spark, worked_folder)
    key_cols = ["order_id", "product_id", "y"]
    assert rows(
        features, *key_cols, *user_product_cols, "days_since_ratio", "order_streak"
    ) == [
        (107, 1, 1, 6, 6 / 7, 8 / 6, 1, 2, False, 17 / 7, 5),
        (107, 2, 0, 3, 3 / 7, 5 / 3, 1, 2, False, 17 / 7, 2),
        (107, 3, 0, 1, 1 / 7, 2.0, 5, 8, True, 17 / 7, -4),
        (107, 4, 1, 1, 1 / 7, 1.0, 6, 7, True, 17 / 7, None),
        (204, 2, None, 2, 2 / 4, 1.0, 1, 4, True, None, 2),
        (204, 3, None, 1, 1 / 4, 2.0, 3, 8, True, None, -1),
    ]


def test_model_matrix_imputes_zero_for_streak_and_minus_one_for_other_features(
    spark, worked_folder
):
    matrix = model_matrix(candidates.candidate_features(spark, worked_folder))
    vectors = {(row.order_id, row.product_id): row.features for row in matrix.collect()}
    assert vectors[107, 4][FEATURES.index("order_streak")] == 0
    assert vectors[204, 2][FEATURES.index("days_since_ratio")] == -1


def test_train_lines_affect_labels_without_leaking_into_features(spark, odd_folder):
    tables = read_input_tables(spark, odd_folder)
    shifted = tables.train_lines.withColumn("product_id", col("product_id") + 1)
    before = candidate_features(tables)
    after = candidate_features(tables._replace(train_lines=shifted))
    assert_same_table(before.drop("y"), after.drop("y"))
    assert rows(before, "order_id", "product_id", "y") != rows(
        after, "order_id", "product_id", "y"
    )


def test_features_are_independent_of_row_order_and_partitioning(spark, odd_folder):
    tables = read_input_tables(spark, odd_folder)
    shuffled = InputTables(
        *(df.repartition(5).sortWithinPartitions(rand(1)) for df in tables)
    )
    assert_same_table(candidate_features(shuffled), candidate_features(tables))


def test_backtest_order_affects_labels_without_leaking_into_features(
    spark, worked_folder
):
    orders, lines = read_history(spark, worked_folder)
    is_backtest_order = col("order_id") == 105
    modified_lines = lines.withColumn(
        "product_id",
        col("product_id") + when(col("order_id").isin(105, 106), 2).otherwise(0),
    )
    before = backtest_candidates(orders, lines).where(is_backtest_order)
    after = backtest_candidates(orders, modified_lines).where(is_backtest_order)
    assert rows(before.drop("y")) == rows(after.drop("y"))
    assert rows(before, "product_id", "y") == [(1, 1), (2, 1), (3, 0), (4, 0)]
    assert rows(after, "product_id", "y") == [(1, 0), (2, 0), (3, 1), (4, 1)]


def test_random_split_samples_ten_percent_per_label_regardless_of_partitioning(
    spark, medium_folder
):
    split_df = candidates.random_row_split(spark, medium_folder)
    for _, subsets in split_df.toPandas().groupby("y").subset:
        assert abs((subsets == "fit").sum() - len(subsets) / 10) <= 1.5 * math.sqrt(
            len(subsets)
        )
    assert_same_table(
        random_row_split(split_df.drop("subset").repartition(7)), split_df
    )


@pytest.mark.parametrize(
    ("user", "product", "key"),
    [
        (3, 99_999, 399_999),
        (3, 100_000, None),
        (3, -1, None),
        (92_233_720_368_547, 75_807, 2**63 - 1),
        (92_233_720_368_547, 75_808, None),
        (-92_233_720_368_548, 24_192, -(2**63)),
    ],
)
def test_pair_key_is_null_when_it_would_collide_or_overflow(spark, user, product, key):
    assert rows(spark.range(1).select(pair_key(lit(user), lit(product)))) == [(key,)]


def test_scalar_helpers(spark):
    hour_pairs = [(1, 23), (23, 1), (0, 12), (0, 24)]
    distances = [
        circular_hour_distance(lit(start), lit(end)) for start, end in hour_pairs
    ]
    cleaned = [
        finite_or_null(lit(value)) for value in (math.nan, math.inf, -math.inf, 2.5)
    ]
    assert rows(spark.range(1).select(*distances, *cleaned)) == [
        (2, 2, 12, 0, None, None, None, 2.5)
    ]


def test_label_encoding_uses_code_point_order_at_any_cardinality(spark, tiny_groups):
    labels = [
        "prior",
        "prior ",
        "PRIOR",
        "",
        "é",
        "\uffee",
        "\U0001f34e",
        *map(str, range(20)),
    ]
    df = spark.createDataFrame([(label,) for label in labels * 2], "name string")
    codes = fit_label_codes(df, "name")
    decoded_df = decode(encode(df, "name", codes), "again", codes).distinct()
    assert rows(decoded_df) == [
        (code, label, label) for code, label in enumerate(sorted(labels))
    ]
