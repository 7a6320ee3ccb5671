"""Read the input tables, each stored at ``<folder>/<name>.parquet`` as a file or a folder."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast.sources.schemas import TABLE_SCHEMAS


class InputTables(NamedTuple):
    """The four tables that features are built from."""

    user_orders: DataFrame
    prior_lines: DataFrame
    train_lines: DataFrame
    products: DataFrame


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_history(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the orders and prior order lines."""
    return read_tables(spark, folder, "user_orders", "prior_lines")


def read_input_tables(spark: SparkSession, folder: str) -> InputTables:
    """Read the orders, order lines and product catalogue from a folder."""
    return InputTables(*read_tables(spark, folder, *InputTables._fields))


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, whose rows are visible to the optimizer and need no task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty local relation, so the optimizer can eliminate joins against it."""
    return create_local_df(spark, [], schema)
