"""Hash-bucketed folders with similarly sized buckets, so that lookups can prune most of them.

Buckets are named ``_bucket=<number>-of-<count>``, where the count is a power of two. Bucket IDs are
the low bits of the same hash, so one set of lookup key hashes works for any bucket count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, pmod, xxhash64

from cartcast.sources.folders import list_names, size_in_bytes

BUCKET_SIZE_SETTING = "spark.cartcast.bucketBytes"
DEFAULT_BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 1 << 16


def _bucket_id(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(col(key).cast("long")), lit(num_buckets))


def estimate_bucket_count(spark: SparkSession, folders: list[str]) -> int:
    """Estimate the number of buckets needed from the total size of the folders."""
    total_bytes = sum(size_in_bytes(spark, folder) for folder in folders)
    bucket_bytes = int(spark.conf.get(BUCKET_SIZE_SETTING, str(DEFAULT_BUCKET_BYTES)))
    return min(1 << (total_bytes // bucket_bytes).bit_length(), MAX_BUCKETS)


def write_buckets(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write a new folder bucketed by ``key``. Skewed buckets are split across several tasks."""
    bucketed = df.withColumn(
        "_bucket", format_string(f"%d-of-{num_buckets}", _bucket_id(key, num_buckets))
    )
    rebalanced = bucketed.hint("rebalance", "_bucket").sortWithinPartitions(
        "_bucket", key
    )
    rebalanced.write.parquet(folder, partitionBy="_bucket")


def collect_key_hashes(lookup_df: DataFrame, key: str) -> list[int]:
    """Collect the distinct key hashes to the driver. There are at most ``MAX_BUCKETS``."""
    return [
        row[0]
        for row in lookup_df.select(_bucket_id(key, MAX_BUCKETS)).distinct().collect()
    ]


def find_bucket_paths(
    spark: SparkSession, folder: str, get_hashes: Callable[[], list[int]]
) -> list[str]:
    """Return the bucket paths matching the key hashes, or the folder itself if not bucketed."""
    existing_buckets = {
        name for name in list_names(spark, folder) if name.startswith("_bucket=")
    }
    if not existing_buckets:
        return [folder]
    num_buckets = int(min(existing_buckets).rpartition("-")[2])
    target_buckets = {
        f"_bucket={key_hash % num_buckets}-of-{num_buckets}"
        for key_hash in get_hashes()
    }
    return [f"{folder}/{name}" for name in sorted(existing_buckets & target_buckets)]
