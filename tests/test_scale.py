"""Tests that query plans stay parallel and efficient when inputs are too large to broadcast."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, when

from cartcast.operators import skew
from cartcast.operators.baskets import threshold_baskets
from cartcast.operators.features import candidate_features
from cartcast.operators.users import bought_pairs, user_features
from cartcast.plans.catalog import all_queries
from cartcast.plans.inputs import read_predictions
from cartcast.session import sql_settings
from cartcast.sources.feature_store import FeatureStore
from cartcast.sources.tables import InputTables, read_history
from tests.compare import assert_same_table, rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# AQE skew join settings, scaled down for test data and overriding the package's session defaults.
SMALL_SKEW_LIMITS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 300 unsorted rows, about a third of them with key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    return spark.range(300, numPartitions=5).select(
        key.alias("key"), F.hash("id").alias("at")
    )


def test_hot_keys_are_split_into_ordered_slices_within_size_limit(
    lopsided, tiny_groups
):
    groups = skew.ordered_groups(
        lopsided, ["key"], ["at"], skew.find_hot_keys(lopsided, ["key"])
    )
    sliced = groups.sliced.toPandas().sort_values("at")
    assert set(sliced.key) == {0}
    assert sliced.slice.is_monotonic_increasing
    assert sliced.slice.value_counts().max() == 7
    assert len(sliced) + groups.ordinary.count() == 300


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_sliced_running_totals_match_window_sum(
    lopsided, tiny_groups, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    duplicated = lopsided.unionAll(lopsided)
    groups = skew.ordered_groups(
        duplicated, ["key"], ["at"], skew.find_hot_keys(duplicated, ["key"]), True
    )
    expected = lopsided.withColumn(
        "sum", F.sum("at").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_table(groups.running_totals(sum=col("at")), expected)


def test_feature_build_uses_skew_joins_for_order_user_and_product_keys(spark, capsys):
    bucket = col("id") % 3
    lines = spark.range(60_000, numPartitions=8).select(
        when(bucket == 0, 0).otherwise(col("id")).alias("order_id"),
        when(bucket == 1, 0).otherwise(col("id")).alias("product_id"),
        lit(1).alias("add_to_cart_order"),
        lit(1).alias("reordered"),
    )
    orders = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS order_id",
        "id DIV 3 AS user_id",
        "IF(id % 3 = 2, 'train', 'prior') AS eval_set",
        "INT(id % 3) AS order_number",
        "0 AS order_dow",
        "0 AS order_hour_of_day",
        "1D AS days_since_prior_order",
    )
    products = spark.range(60_000).selectExpr(
        "id AS product_id", "1 aisle_id", "1 department_id"
    )
    with sql_settings(spark, NO_BROADCASTS | SMALL_SKEW_LIMITS):
        plan = executed_plan(
            candidate_features(InputTables(orders, lines, lines, products)), capsys
        )
    skew_join_keys = set(re.findall(r"Join\(skew=true\) \[(\w+)#\w+\]", plan))
    assert skew_join_keys == {"order_id", "user_id", "product_id"}


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("candidate_features", 2),
        ("order_streaks", 1),
        ("reorder_rate_by_streak", 1),
        ("reordered_flag_audit", 1),
    ],
)
def test_plans_avoid_redundant_scans_and_slow_operators(
    spark, small_folder, capsys, name, scans
):
    with sql_settings(spark, NO_BROADCASTS):
        plan = executed_plan(all_queries()[name](spark, small_folder), capsys)
    assert len(re.findall(r"FileScan.*prior_lines", plan)) == scans
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop|SortAggregate", plan)


@pytest.mark.parametrize(
    "name",
    "basket_f1 basket_rule_comparison threshold_sweep score_calibration template_baskets".split(),
)
def test_scores_are_filtered_by_semi_join_before_any_shuffle(
    spark, small_folder, capsys, name
):
    all_queries()[name](spark, small_folder).explain()
    *fragments_above_scans, _ = re.split(
        r"FileScan.*score_a.*", capsys.readouterr().out
    )
    assert fragments_above_scans
    for fragment in fragments_above_scans:
        assert "LeftSemi" in fragment.rpartition("Exchange")[2]


def test_users_without_target_order_are_filtered_before_joining_lines(
    spark, small_folder, capsys
):
    with sql_settings(spark, NO_BROADCASTS):
        plan = executed_plan(
            all_queries()["candidate_features"](spark, small_folder), capsys
        )
    joins = re.findall(r"Join \[(\w+)#\w+\], \[.*\], (\w+)", plan)
    assert joins[joins.index(("user_id", "LeftSemi")) - 1] == ("order_id", "Inner")


def test_threshold_baskets_use_one_scan_and_one_shuffle(spark, small_folder, capsys):
    plan = executed_plan(
        threshold_baskets(read_predictions(spark, small_folder)), capsys
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_recent_order_limit_is_applied_before_shuffle(spark, small_folder, capsys):
    plan = executed_plan(all_queries()["order_streaks"](spark, small_folder), capsys)
    assert re.search(r"WindowGroupLimit .* 6, Partial", plan)


def test_best_f1_cut_uses_one_shuffle_and_one_python_eval(spark, small_folder, capsys):
    plan = executed_plan(all_queries()["best_f1_cut"](spark, small_folder), capsys)
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)


@pytest.mark.parametrize("summary", [bought_pairs, user_features])
@pytest.mark.parametrize(
    ("count", "join"), [(100, "BroadcastHash"), (400_000, "SortMerge")]
)
def test_orders_table_is_broadcast_only_when_small(
    spark, tmp_path, capsys, summary, count, join
):
    ids = np.random.default_rng(0).integers(1 << 62, size=count)
    folder = tmp_path / "a 100% shop"
    folder.mkdir()
    for table, id_col in [("user_orders", "user_id"), ("prior_lines", "product_id")]:
        pd.DataFrame({"order_id": ids, id_col: ids}).to_parquet(
            folder / f"{table}.parquet"
        )
    summary(*read_history(spark, str(folder))).explain()
    assert re.findall(r"(\w+)Join \[order_id", capsys.readouterr().out) == [join]


def test_candidates_of_non_skewed_users_are_not_shuffled(spark, small_folder, capsys):
    plan = executed_plan(
        all_queries()["candidate_features"](spark, small_folder), capsys
    )
    assert not re.search(r"hashpartitioning\((user|order)_id#\w+, product_id", plan)


def test_isolating_skewed_users_does_not_change_features(spark, odd_folder):
    expected = all_queries()["candidate_features"](spark, odd_folder).toArrow()
    with sql_settings(spark, {skew.GROUP_LIMIT_SETTING: "7"}):
        assert_same_table(
            all_queries()["candidate_features"](spark, odd_folder), expected
        )


def test_deduplication_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    ids = np.arange(20_000)
    for table, id_col, cardinality in [
        ("user_orders", "user_id", 99),
        ("prior_lines", "product_id", 100),
    ]:
        pd.DataFrame({"order_id": ids, id_col: ids % cardinality}).to_parquet(
            tmp_path / f"{table}.parquet"
        )
    num_tasks = spark.sparkContext.defaultParallelism + 20
    input_bytes = sum(file.stat().st_size for file in tmp_path.iterdir())
    monkeypatch.setattr(skew, "TASK_FILE_BYTES", input_bytes // num_tasks + 1)
    pairs = bought_pairs(*read_history(spark, str(tmp_path)))
    assert len(pairs.inputFiles()) == num_tasks
    assert rows(pairs) == [
        (user, product) for user in range(99) for product in range(100)
    ]
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def broadcast_keys(spark, folder, query_name, capsys, monkeypatch):
    """Return the first key of each broadcast join in a query plan, treating all files as large."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_FILE_BYTES", 0)
    all_queries()[query_name](spark, folder).explain()
    return set(re.findall(r"BroadcastHashJoin \[(\w+)", capsys.readouterr().out))


def test_large_build_does_not_broadcast_orders_or_carts(
    spark, small_folder, capsys, monkeypatch
):
    join_keys = broadcast_keys(
        spark, small_folder, "candidate_features", capsys, monkeypatch
    )
    assert join_keys <= {"product_id"}


def test_feature_store_write_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    num_tasks = spark.sparkContext.defaultParallelism + 20
    store = FeatureStore(spark, str(tmp_path))
    monkeypatch.setattr(
        skew, "_file_sizes", lambda df: [skew.TASK_FILE_BYTES] * num_tasks
    )
    store.write(
        spark.range(2_000).selectExpr("id % 500 order_id", "'test' split").distinct()
    )
    stored_pdf = store.read().withColumn("file", input_file_name()).toPandas()
    assert (len(stored_pdf), stored_pdf.file.nunique()) == (500, num_tasks)
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


@pytest.mark.parametrize("name", ["random_row_split", "user_holdout_split"])
def test_large_label_or_pair_table_is_not_broadcast(
    spark, small_folder, capsys, monkeypatch, name
):
    assert not broadcast_keys(spark, small_folder, name, capsys, monkeypatch)


@pytest.mark.parametrize(
    "name", ["labelled_candidates", "random_row_split", "user_holdout_split"]
)
def test_labelling_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch, name
):
    ids = np.arange(2_000)
    num_tasks = spark.sparkContext.defaultParallelism + 20
    orders = pd.DataFrame({"order_id": ids, "user_id": ids // 2})
    lines = pd.DataFrame({"order_id": ids, "product_id": ids // 2})
    orders.assign(eval_set=["prior", "train"] * 1_000).to_parquet(
        tmp_path / "user_orders.parquet"
    )
    lines[::2].to_parquet(tmp_path / "prior_lines.parquet")
    lines[1::4].to_parquet(tmp_path / "train_lines.parquet")
    expected = all_queries()[name](spark, str(tmp_path)).toArrow()

    monkeypatch.setattr(
        skew, "_file_sizes", lambda df: [skew.TASK_FILE_BYTES] * num_tasks
    )
    labelled = all_queries()[name](spark, str(tmp_path))
    assert len(labelled.inputFiles()) == num_tasks
    assert labelled.agg(F.count("*"), F.sum("y")).first() == (1_000, 500)
    assert_same_table(labelled, expected)
