"""Skew handling for joins and ordered operations on tables with hot keys.

Sums and counts need no special handling, because Spark partially aggregates them before the
shuffle. Ranking or collecting a group sends the whole group to one task. Groups above a row limit
are therefore sorted across the cluster and split into consecutive slices, so that only one subtotal
per slice has to be combined.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from cartcast.session import sql_settings
from cartcast.sources.folders import materialize, size_in_bytes
from cartcast.sources.tables import create_local_df

GROUP_LIMIT_SETTING = "spark.cartcast.maxGroupRows"
DEFAULT_GROUP_LIMIT = 50_000
MAX_BROADCAST_KEYS = 100_000
MAX_BROADCAST_FILE_BYTES = 4 << 20

# About a million order lines on disk. Inputs of up to ``FEW_TASKS`` tasks use Spark's partitioning.
TASK_FILE_BYTES = 4 << 20
FEW_TASKS = 16

_EXACT_TYPES = ("bigint", "int", "string", "binary")


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task should process together."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def repartition_for_skew_join(frame: DataFrame) -> DataFrame:
    """Repartition a join input so that adaptive query execution (AQE) can split a hot key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An aggregate grouped by the join key
    violates the first condition. Repartitioning also gives Spark its actual size, so a small
    aggregate is broadcast.

    Rows are hashed on their integer, string and binary columns. Round-robin partitioning would
    depend on the low-order bits of float sums, which may differ when a task is retried.
    """
    hash_columns = [
        name for name, data_type in frame.dtypes if data_type in _EXACT_TYPES
    ]
    return frame.repartition(xxhash64(*hash_columns))


def _file_sizes(frame: DataFrame) -> Iterator[int]:
    files = [] if frame.isStreaming else frame.inputFiles()
    return (size_in_bytes(frame.sparkSession, unquote(url)) for url in files)


def reads_large_files(frame: DataFrame) -> bool:
    """Return whether a DataFrame's input files are too large in total for a broadcast hash join.

    Spark estimates a scan's size from its columns' share of the compressed files. A table of two id
    columns takes about twenty times that in memory, so it may be broadcast despite being far too
    large.
    """
    return any(
        total > MAX_BROADCAST_FILE_BYTES for total in accumulate(_file_sizes(frame))
    )


def hint_sort_merge_if_large(frame: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast if the DataFrame reads large files."""
    return frame.hint("merge") if reads_large_files(frame) else frame


@contextmanager
def small_tasks(frame: DataFrame) -> Iterator[bool]:
    """Yield whether the input is large, and if so, use one shuffle partition per few MB of it.

    AQE coalesces partitions by compressed size. Ids compress so well that a coalesced partition
    holds many millions of rows to sort and hash, so coalescing is disabled. Skewed joins are still
    split.
    """
    num_tasks = math.ceil(sum(_file_sizes(frame)) / TASK_FILE_BYTES)
    is_large = num_tasks > max(
        FEW_TASKS, frame.sparkSession.sparkContext.defaultParallelism
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(frame.sparkSession, shuffle_settings if is_large else {}):
        yield is_large


def materialize_in_small_tasks(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame of narrow rows under :func:`small_tasks` if its input is large."""
    with small_tasks(frame) as is_large:
        return materialize(frame) if is_large else frame


def find_hot_keys(
    frame: DataFrame, keys: Sequence[str], rows: Column | int = 1
) -> DataFrame | None:
    """Return the keys whose row count exceeds the group limit, or ``None`` if there are none.

    For pre-aggregated input, ``rows`` gives the number of source rows that each row represents.
    """
    spark = frame.sparkSession
    group_sizes = frame.groupBy(*keys).agg(F.sum(lit(rows)).alias("rows"))
    hot_keys = group_sizes.filter(col("rows") > group_limit(spark)).select(*keys)
    collected_keys = hot_keys.limit(MAX_BROADCAST_KEYS + 1).collect()
    if not collected_keys:
        return None
    if len(collected_keys) > MAX_BROADCAST_KEYS:
        return materialize(hot_keys)
    return broadcast(create_local_df(spark, collected_keys, hot_keys.schema))


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows for ordered window operations, with hot groups handled separately.

    ``ordinary`` holds the groups that fit in one task. ``sliced`` holds the hot groups, if any,
    with a ``slice`` column that increases in sort order. No slice exceeds the group limit.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None

    def running_totals(self, **amounts: Column) -> DataFrame:
        """Return all rows with a cumulative sum of each amount within the group."""
        ordinary_totals = self.ordinary.withColumns(
            self._totals_within(self.keys, amounts)
        )
        if self.sliced is None:
            return ordinary_totals

        slice_key = [*self.keys, "slice"]
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        subtotals = self.sliced.groupBy(*slice_key).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        offsets = struct(
            *(
                zeroifnull(F.sum(name).over(preceding_slices)).alias(name)
                for name in amounts
            )
        )
        hot_totals = (
            self.sliced.join(
                subtotals.select(*slice_key, offsets.alias("carry")), slice_key
            )
            .withColumns(self._totals_within(slice_key, amounts))
            .withColumns({name: col(name) + col("carry")[name] for name in amounts})
        )
        return ordinary_totals.unionByName(hot_totals.drop("slice", "carry"))

    def numbered(self, name: str) -> DataFrame:
        """Return all rows with a 1-based row number within the group in column ``name``."""
        return self.running_totals(**{name: lit(1)})

    def _totals_within(
        self, keys: Sequence[str], amounts: dict[str, Column]
    ) -> dict[str, Column]:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }


def ordered_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    hot: DataFrame | None,
    distinct: bool = False,
) -> OrderedGroups:
    """Separate a DataFrame's hot groups and split them into sorted slices.

    ``hot`` comes from :func:`find_hot_keys`, run on this DataFrame or on a cheaper one whose groups
    are at least as large. ``order`` must be unique within a group, so that a retried task produces
    the same slices. ``distinct`` deduplicates rows first, with no extra shuffle for ordinary groups.
    """
    ordinary, sliced = frame, None
    if hot is not None:
        ordinary = frame.join(hot, hot.columns, "left_anti")
        hot_rows = frame.join(hot, hot.columns, "left_semi")
        if distinct:
            hot_rows = hot_rows.distinct()
        limit = lit(group_limit(frame.sparkSession))
        slice_id = call_function("div", monotonically_increasing_id(), limit)
        sliced = materialize(
            hot_rows.orderBy(*keys, *order).withColumn("slice", slice_id)
        )
    if distinct:
        ordinary = ordinary.repartition(*keys).distinct()
    return OrderedGroups(keys, order, ordinary, sliced)
