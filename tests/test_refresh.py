"""Tests that incremental refreshes are idempotent and independent of file arrival order."""

import pytest

from cartcast.jobs.refresh import (
    refresh_product_features,
    refresh_streaks,
    upsert_orders,
)
from cartcast.operators.relational import PAIR_KEY
from cartcast.operators.streaks import order_streaks, streak_changes
from cartcast.plans.definitions import sql_definition
from cartcast.sources.schemas import STREAKS
from cartcast.sources.stored_table import StoredTable
from cartcast.sources.tables import read_history, read_table, read_tables
from tests.compare import assert_same_table, run_sql


@pytest.fixture
def batches(spark, odd_folder):
    """Return two halves of the files, each mixing early and late exports, then a full replay."""
    files = read_table(spark, odd_folder, "csv_files")
    return [files.filter("file_id % 2 = 1"), files.filter("file_id % 2 = 0"), files]


def count_rows_in_last_write(spark, folder):
    return spark.read.parquet(str(max((folder / "table").iterdir()))).count()


def test_upsert_keeps_latest_version_in_any_arrival_order(
    spark, odd_folder, batches, tmp_path
):
    orders = read_table(spark, odd_folder, "user_orders")
    results = [upsert_orders(orders, batch, str(tmp_path)) for batch in batches]
    for result in results[1:]:
        assert_same_table(result, run_sql(sql_definition("orders_upsert"), odd_folder))
    assert count_rows_in_last_write(spark, tmp_path) == 0


def test_product_feature_refresh_matches_full_rebuild(
    spark, odd_folder, batches, tmp_path
):
    tables = read_tables(spark, odd_folder, "products", "prior_lines")
    results = [
        refresh_product_features(*tables, batch, str(tmp_path)) for batch in batches
    ]
    for result in results[1:]:
        assert_same_table(
            result, run_sql(sql_definition("product_features_refresh"), odd_folder)
        )
    assert count_rows_in_last_write(spark, tmp_path) == 0


def test_streak_refresh_matches_full_rebuild(spark, odd_folder, batches, tmp_path):
    history = read_history(spark, odd_folder)
    change_counts = [
        refresh_streaks(*history, batch, str(tmp_path)).count() for batch in batches
    ]
    stored_df = StoredTable(spark, f"{tmp_path}/table", STREAKS, PAIR_KEY).read()
    expected = run_sql(sql_definition("order_streak_refresh"), odd_folder)
    assert_same_table(streak_changes(order_streaks(*history), stored_df), expected)
    assert [count > 0 for count in change_counts] == [True, True, False]
