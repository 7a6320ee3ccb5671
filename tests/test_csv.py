"""Tests for CSV tables and CSV file ingestion. All malformed input is synthetic."""

import gzip
import zlib
from uuid import uuid4

import pytest

from cartcast.jobs.loads import ingest_files
from cartcast.sources.deliveries import (
    accepted_records,
    build_load_audit,
    parse_records,
)
from cartcast.sources.folders import arrow_url
from cartcast.sources.schemas import DELIVERED_FILES, ORDERS, PRODUCTS
from cartcast.sources.stored_table import StoredTable
from cartcast.sources.tables import read_table, create_local_df
from tests.compare import rows
from tests.shops import export_timestamp

HEADER = "product_id,product_name,aisle_id,department_id"


def make_delivered_files(spark, *contents, kind="products"):
    files = [
        (file_id, kind, export_timestamp(0), text)
        for file_id, text in enumerate(contents)
    ]
    return create_local_df(spark, files, DELIVERED_FILES)


def accepted(spark, *contents, kind="products"):
    records = accepted_records(
        parse_records(make_delivered_files(spark, *contents, kind=kind), kind)
    )
    return rows(records.drop("exported_at"))


def test_parsing_preserves_product_names(spark):
    long_name = 'a ""long"", name ' * 20_000
    cases = {
        " Padded ": " Padded ",
        '"Figs, Dried"': "Figs, Dried",
        '"9"" Tray"': '9" Tray',
        '""""': '"',
        "Half\\": "Half\\",
        "抹茶\u2028Crème": "抹茶\u2028Crème",
        "None": "None",
        "": None,
        '""': None,
        f'"{long_name}"': long_name.replace('""', '"'),
    }
    text = "\n".join([HEADER, *(f'1,{field},"2",' for field in cases)])
    assert accepted(spark, text) == [
        (0, line_no, 1, name, 2, None)
        for line_no, name in enumerate(cases.values(), start=2)
    ]


def test_malformed_records_are_rejected(spark):
    bad_ids = ["", "-1", "+1", "1.0", " 1", "1e3", "١", str(2**63), "product_id"]
    bad_lines = [
        "1,a,2",
        "1,a,2,3,",
        '1,"a,2,3',
        '1,a"b,2,3',
        '1,"a"b,2,3',
        " ",
        "1,a,2,3\r\r",
    ]
    lines = [
        HEADER,
        *(f"{bad_id},a,2,3" for bad_id in bad_ids),
        *bad_lines,
        f"00{2**63 - 1},a,2,3",
    ]
    assert accepted(spark, "\n".join(lines)) == [(0, len(lines), 2**63 - 1, "a", 2, 3)]


def test_columns_are_resolved_from_each_file_header(spark):
    assert accepted(
        spark,
        '\ufeffaisle_id,note,"product_id",department_id,product_name,aisle_id\r\n'
        "\r\n2,x,1,3,a,9\r\n",
        "product_id,product_name,aisle_id\n1,a,2",
        "Product_Id,product_name,aisle_id,department_id\n1,a,2,3",
        f"\n{HEADER}\n1,a,2,3",
    ) == [(0, 3, 1, "a", 2, 3)]


def test_days_since_prior_order_must_be_empty_or_plain_decimal(spark):
    header = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day"
    gaps = ["", "7", "7.50", "7.", ".5", "NaN", "-0.0"]
    lines = [
        f"{header},days_since_prior_order",
        *(f"1,1,prior ,1,9,99,{gap}" for gap in gaps),
    ]
    records = accepted(
        spark, "\n".join([*lines, f"1,1,prior,{2**31},0,0,1"]), kind="orders"
    )
    assert [record[-1] for record in records] == [None, 7.0, 7.5]


def test_load_audit_includes_files_without_records(spark):
    files = make_delivered_files(
        spark, None, "", HEADER, f"{HEADER}\n1,a,2,3\n\nbad\n1,a,2,3\nbad"
    )
    assert rows(build_load_audit(files).drop("file_kind")) == [
        (0, 0, 0, 0, None),
        (1, 0, 0, 0, None),
        (2, 0, 0, 0, None),
        (3, 4, 2, 2, 4),
    ]


def test_ingestion_is_idempotent_after_interruption_or_rerun(
    spark, tmp_path, monkeypatch
):
    files = make_delivered_files(
        spark, f"{HEADER}\n1,a,2,3\nbad", f"{HEADER}\nworse", f"{HEADER}\n2,b,,"
    )
    original_write = StoredTable.write

    def fail_on_accepted_write(table, *args):
        if table.path.endswith("accepted"):
            raise InterruptedError
        return original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "write", fail_on_accepted_write)
        ingest_files(files.filter("file_id < 2"), "products", str(tmp_path))
    for batch in (files.filter("file_id < 2"), files, files):
        result = ingest_files(batch, "products", str(tmp_path))
    assert rows(result.accepted, "file_id", "product_id") == [(0, 1), (2, 2)]
    assert rows(result.quarantined) == [(0, 3, "bad"), (1, 2, "worse")]


def count_records_read(spark, action):
    """Run an action and return the total number of input records read by its tasks."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group := str(uuid4()), "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        jvm_sc.statusStore().lastStageAttempt(stage)
        for job in jobs
        for stage in job.stageIds
    )
    return sum(stage.inputRecords() for stage in stages)


def test_arrow_url_converts_hadoop_uri_schemes():
    urls = ["s3a://shop/a:b", "s3n://shop/c", "hdfs://shop/s3a:", "file:/shop"]
    assert list(map(arrow_url, urls)) == ["s3://shop/a:b", "s3://shop/c", *urls[2:]]
