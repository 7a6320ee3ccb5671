"""End-to-end tests for the batch jobs, mostly run through the CLI."""

import re
from unittest.mock import Mock

import pandas as pd
import pytest

from cartcast.cli import main
from cartcast.jobs.features import ensure_features, summarize_store
from cartcast.jobs.history_table import write_order_history
from cartcast.plans.definitions import sql_definition
from cartcast.sources.feature_store import FeatureStore
from cartcast.sources.schemas import ORDERS
from cartcast.sources.tables import read_history, read_input_tables, read_table
from tests.compare import rows, run_sql


def read_csv_rows(folder):
    """Read all CSV files in a folder into one pandas DataFrame, without using Spark."""
    parts = [
        pd.read_csv(path, dtype=str, keep_default_na=False)
        for path in folder.glob("*.csv")
    ]
    return pd.concat(parts)


def read_submission(folder):
    return sorted(read_csv_rows(folder / "submission.csv").values.tolist())


def assert_csv_matches_reference(output_folder, query_name, input_folder):
    expected = run_sql(sql_definition(query_name), input_folder).to_pandas().astype(str)
    actual = read_csv_rows(output_folder)
    assert list(actual.columns) == list(expected.columns)
    assert sorted(actual.values.tolist()) == sorted(expected.values.tolist())


def test_feature_store_is_reused_only_when_complete(spark, worked_folder, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    load_tables = Mock(return_value=read_input_tables(spark, worked_folder))
    spark.range(50).toDF("order_id").write.parquet(store.split_folder("train"))
    with pytest.raises(FileNotFoundError):
        store.read()

    assert [ensure_features(store, load_tables) for _ in range(2)] == [False, True]
    assert load_tables.call_count == 1
    (tmp_path / "features/split=test/_SUCCESS").unlink()
    assert not ensure_features(store, load_tables)
    assert not ensure_features(store, load_tables, rebuild=True)
    assert rows(summarize_store(store)) == [
        ("test", 2, 1, 2, None),
        ("train", 4, 1, 3, 2),
    ]


def test_feature_store_with_empty_splits_is_complete(spark, empty_folder, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    ensure_features(store, lambda: read_input_tables(spark, empty_folder))
    assert rows(summarize_store(store)) == [
        ("test", 0, 0, 0, None),
        ("train", 0, 0, 0, 0),
    ]


def test_basket_exports_overwrite_previous_submission(spark, odd_folder, tmp_path):
    for command in ("f1-baskets", "threshold-baskets"):
        main([command, f"{odd_folder}/model_scores.parquet", str(tmp_path)])
        assert_csv_matches_reference(
            tmp_path / "submission.csv", command.replace("-", "_"), odd_folder
        )


def test_order_history_is_sorted_within_each_file(spark, odd_folder, tmp_path):
    history_df = write_order_history(*read_history(spark, odd_folder), str(tmp_path))
    sort_cols = ["user_id", "order_number", "add_to_cart_order"]
    parts = [
        pd.read_parquet(path, columns=sort_cols)
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert sum(map(len, parts)) == history_df.count() > 0
    for part in parts:
        assert part.equals(
            part.sort_values(sort_cols, na_position="first", ignore_index=True)
        )
