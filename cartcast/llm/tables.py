"""Utilities for corpus tables, intermediate tables, row keys and bounded sampling."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64, zeroifnull

from cartcast.llm.tasks import utf8
from cartcast.operators.relational import first_per_group
from cartcast.session import sql_settings
from cartcast.sources.folders import materialize, scratch_folder
from cartcast.sources.tables import table_path

ROW_KEY = ["row_id", "row_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SAMPLE_MARGIN = 1.25


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in a corpus folder (``documents`` by default)."""
    return spark.read.parquet(table_path(folder, table_name))


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder with shuffle file cleanup enabled."""
    with sql_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def write_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet to a new folder with shuffle file cleanup enabled."""
    with sql_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)


def write_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write ``df`` to the shared folder, bucketed by ``keys`` so joins on them don't shuffle it.

    Each shuffle partition becomes a bucket. Spark reads bucketing metadata only from the catalog,
    so the table stays registered there until it has been loaded.
    """
    spark = df.sparkSession
    table_name = f"cartcast_{uuid.uuid4().hex}"
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_buckets = min(
        int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    path = f"{scratch_folder(spark, 'buckets')}/rows"
    try:
        with sql_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.bucketBy(num_buckets, *keys).saveAsTable(
                table_name, format="parquet", path=path
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def row_key() -> list[Column]:
    """Return a document's ``ROW_KEY`` columns, which are non-null and stable across scans.

    Rows with the same id but different text get different keys.
    """
    doc_id = col("doc_id").cast("long")
    return [
        zeroifnull(doc_id).alias("row_id"),
        xxhash64(doc_id, utf8()).alias("row_hash"),
    ]


def content_hash(column_names: Sequence[str]) -> Column:
    """Hash columns of any type and name, for use as a tiebreaker when ranking rows."""
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in column_names)
    return xxhash64(*(col(name).cast("string") for name in quoted_names))


def select_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Deterministically select one full row of ``docs`` for each kept ``ROW_KEY``.

    ``keep_flags`` marks, for every row, whether its key is ``kept``. Only dropped or duplicate keys
    are joined to the corpus, so it is not shuffled when they are few enough to broadcast.
    """
    key_counts = keep_flags.groupBy(*ROW_KEY, "kept").count()
    affected_keys = checkpoint_frame(
        key_counts.filter(~col("kept") | (col("count") > 1))
    )
    keyed_docs = docs.select(*row_key(), struct("*").alias("row"))
    unique_docs = keyed_docs.join(
        affected_keys.select(*ROW_KEY), ROW_KEY, "left_anti"
    ).select("row.*")
    if (duplicate_keys := affected_keys.filter("kept").select(*ROW_KEY)).isEmpty():
        return unique_docs
    duplicates = keyed_docs.join(duplicate_keys, ROW_KEY, "left_semi")
    return unique_docs.union(
        first_per_group(duplicates, ROW_KEY, [content_hash(["row"])]).select("row.*")
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame,
    limit: int,
    keys: Sequence[str] = ("doc_id",),
    row_count: int | None = None,
) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``keys``, filtering to about that many at the scan.

    Triggers a count of ``df`` unless ``row_count`` is provided.
    """
    fraction = (
        _SAMPLE_MARGIN * limit / max(df.count() if row_count is None else row_count, 1)
    )
    sample_key = uniform(*keys)
    return (
        df.filter(sample_key < fraction).orderBy(sample_key, *df.columns).limit(limit)
    )
