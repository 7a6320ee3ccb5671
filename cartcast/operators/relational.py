"""Relational DataFrame helpers used throughout the package."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

LINE_KEY = ["order_id", "product_id"]
PAIR_KEY = ["user_id", "product_id"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark applies the group limit in each task before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. A
    generator acts as an optimization barrier, even when it yields a single row.
    """
    computed_struct = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(computed_struct)))


def with_exchange_reuse(df: DataFrame) -> DataFrame:
    """Let multiple branches of a query plan reuse the shuffle exchanges upstream of ``df``.

    Catalyst prunes columns per branch, so the subplans differ and each repeats the upstream scans
    and joins. A filter that references every column keeps them identical, and any row with a
    non-null key passes it.
    """
    return df.dropna(how="all")
