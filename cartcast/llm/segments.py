"""Append-only segmented tables, used to add rows to the search indexes incrementally.

Each ``segment-<n>`` subfolder contains a ``rows`` Parquet table and an ``about.json`` metadata
file. The metadata is written last as a commit marker, so readers skip segments without it. A folder
supports only one writer at a time.
"""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.session import run_concurrently
from cartcast.sources.folders import (
    exists,
    list_folder_numbers,
    read_text,
    write_new_file,
)


class Segment(NamedTuple):
    """The ``rows`` appended in one ``batch`` and the ``totals`` stored in their metadata."""

    batch: str
    rows: DataFrame
    totals: list[int]


def read_segments(spark: SparkSession, folder: str) -> list[Segment]:
    """Read the committed segments in a folder, oldest first."""

    def read_segment(path: str) -> Segment:
        metadata = json.loads(read_text(spark, f"{path}/about.json"))
        rows = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{path}/rows"
        )
        return Segment(metadata["batch"], rows, metadata["totals"])

    paths = (
        f"{folder}/segment-{number}"
        for number in list_folder_numbers(spark, folder, "segment")
    )
    committed_paths = [path for path in paths if exists(spark, f"{path}/about.json")]
    return run_concurrently(spark, read_segment, committed_paths)


def add_segment(segment: Segment, folder: str, partition_col: str) -> None:
    """Write a new segment partitioned by ``partition_col``.

    This enables partition pruning for filters on that column. The rebalance hint lets Spark split
    skewed partitions across multiple tasks.
    """
    batch, rows, totals = segment
    number = 1 + max(
        list_folder_numbers(rows.sparkSession, folder, "segment"), default=0
    )
    rows.hint("rebalance", partition_col).write.parquet(
        f"{folder}/segment-{number}/rows", partitionBy=partition_col
    )
    metadata = {"batch": batch, "schema": rows.schema.jsonValue(), "totals": totals}
    write_new_file(
        rows.sparkSession, f"{folder}/segment-{number}/about.json", json.dumps(metadata)
    )
