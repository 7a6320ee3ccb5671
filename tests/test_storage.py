"""Tests for versioned table storage and scratch directories."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from cartcast.session import run_concurrently, sql_settings
from cartcast.sources.buckets import BUCKET_SIZE_SETTING
from cartcast.sources.folders import (
    ensure_shared_folder,
    exists,
    materialize,
    scratch_scope,
)
from cartcast.sources.schemas import BASKETS
from cartcast.sources.stored_table import StoredTable
from cartcast.sources.tables import create_local_df
from tests.compare import rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path), BASKETS, ["order_id"], merge_every=3, retained=1
    )


def write(table, baskets, version=None):
    """Write baskets to the table, treating a null basket as a delete for its key."""
    changes_df = create_local_df(table.spark, baskets.items(), BASKETS)
    table.write(changes_df, version, deleted=col("products").isNull())


def test_upserts_and_deletes_apply_in_order_across_compactions(table):
    assert not table.exists() and rows(table.read()) == []
    expected = {}
    for step in range(14):
        previous_rows = sorted(expected.items())
        changes = {step % 4: str(step), (step + 2) % 5: None, 10 + step: "new"}
        write(table, changes)
        expected = {
            key: products for key, products in (expected | changes).items() if products
        }
        assert rows(table.read()) == sorted(expected.items())
    assert rows(table.read(before=13)) == previous_rows

    active_files = table.read().inputFiles() + table.read(before=12).inputFiles()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == len(
        [9, 3, 1, 1]
    )
    assert table.expired_folders()
    assert not any(
        folder in file for folder in table.expired_folders() for file in active_files
    )


def test_folder_count_stays_bounded_over_many_writes(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path), BASKETS, merge_every=6, retained=2)
    df = spark.range(1, numPartitions=1).selectExpr("id AS order_id", "'x' AS products")
    for version in [*range(216), 215]:
        log_table.write(df, version)
        assert len(list(tmp_path.iterdir())) < 30
    assert (log_table.read().count(), log_table.read(before=215).count()) == (216, 215)


def test_writer_preserves_folders_from_previous_run(table, tmp_path):
    write(replace(table), {0: "earlier"})
    (previous_run_folder,) = tmp_path.iterdir()
    for step in range(1, 6):
        write(table, {step: "later"})
    assert table.expired_folders() == [str(previous_run_folder)]


def test_interrupted_compaction_does_not_lose_data(table, tmp_path):
    for step in range(9):
        write(table, {step: "kept"})
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert rows(table.read()) == [(step, "kept") for step in range(9)]
    write(replace(table), {8: "again"}, version=8)
    assert rows(table.read()) == [*((step, "kept") for step in range(8)), (8, "again")]


def test_lookup_prunes_buckets_by_key(spark, table):
    table = replace(table, lookup_by="order_id")
    with sql_settings(spark, {BUCKET_SIZE_SETTING: "2000"}):
        write(table, {key: f"first {key}" for key in range(3000)})
        write(
            table,
            {key: None if key % 2 else f"second {key}" for key in range(0, 3000, 3)},
        )
    result_df = table.lookup(
        create_local_df(spark, [(3,), (4,), (6,), (6,), (-1,)], "order_id int")
    )
    assert rows(result_df) == [(4, "first 4"), (6, "second 6")]
    assert len(result_df.inputFiles()) < len(table.read().inputFiles()) / 3


def test_failed_write_preserves_previous_version(spark, table):
    write(table, {1: "kept"})
    failing_df = spark.range(4, numPartitions=2).select(
        col("id").alias("order_id"),
        when(col("id") < 3, "lost").otherwise(raise_error("stop")).alias("products"),
    )
    with pytest.raises(SparkRuntimeException):
        table.write(failing_df)
    assert rows(table.read()) == [(1, "kept")]
    write(table, {2: "next"})
    assert rows(table.read()) == [(1, "kept"), (2, "next")]


def test_retried_version_overwrites_previous_attempt(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path), BASKETS, merge_every=2)
    for version, products in [(0, "a"), (1, "b"), (1, "c"), (2, "d"), (2, "e")]:
        write(log_table, {1: products}, version)
    assert rows(log_table.read()) == [(1, "a"), (1, "c"), (1, "e")]


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = ensure_shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_folder in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file(_=None):
        return materialize(spark.range(1)).inputFiles()[0]

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file, range(2)),
        ]
        assert all(exists(spark, file) for file in scoped_files)
    assert exists(spark, unscoped_file) and not any(
        exists(spark, file) for file in scoped_files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_shared_folder(mock_spark)
