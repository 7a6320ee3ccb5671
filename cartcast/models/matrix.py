"""Assemble feature tables into numeric vectors for the models."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, size, xxhash64

from cartcast.operators.features import FEATURES
from cartcast.operators.relational import LINE_KEY
from cartcast.operators.splits import SEED

# Sentinels for missing values, chosen outside each feature's valid range.
MISSING_STREAK = 0.0
MISSING_VALUE = -1.0

# Smaller tasks are dominated by scheduling overhead; larger ones produce oversized cache blocks.
MIN_TASK_ROWS = 60_000
MAX_TASK_ROWS = 1_000_000

EMPTY_FINGERPRINT = "0 rows"
NO_TRAINING_DATA_MESSAGE = "There are no labelled candidates to fit on"


def _impute_feature(feature: str, keep_missing: bool) -> Column:
    sentinel = MISSING_STREAK if feature == "order_streak" else MISSING_VALUE
    return coalesce(
        col(feature).cast("double"), lit(math.nan if keep_missing else sentinel)
    )


def model_matrix(
    candidates: DataFrame,
    features: Sequence[str] = FEATURES,
    keep_missing: bool = False,
) -> DataFrame:
    """Assemble the unscaled feature columns into the array column ``features``.

    Nulls are imputed with a sentinel, or with NaN if ``keep_missing``. Only tree models accept NaN.
    """
    values = array(*(_impute_feature(feature, keep_missing) for feature in features))
    return candidates.select(
        *LINE_KEY, "user_id", "split", "y", values.alias("features")
    )


def feature_columns(matrix: DataFrame) -> list[Column]:
    """Return one column expression per feature, or an empty list if the matrix is empty."""
    first_row = matrix.select(size("features").alias("width")).first()
    return [col("features")[i] for i in range(first_row.width if first_row else 0)]


def fingerprint(matrix: DataFrame) -> str:
    """Return a checksum of a matrix's keys, labels and features, independent of row order."""
    hashes = xxhash64(*LINE_KEY, "y", "features").cast("decimal(38)")
    rows, total = matrix.agg(count("*"), F.sum(hashes)).first()
    return f"{rows} rows with hash sum {total}" if rows else EMPTY_FINGERPRINT


def row_hash() -> Column:
    """Return a hash of the candidate's key, used to seed :func:`row_uniforms`."""
    return xxhash64(lit(SEED), *(col(name).cast("long") for name in LINE_KEY))


def _splitmix64(row_hashes: np.ndarray, tree_index: int) -> np.ndarray:
    """Generate 64 pseudorandom bits per row and tree using the SplitMix64 finaliser."""
    bits = (row_hashes + tree_index).view(np.uint64)
    shifted = np.empty_like(bits)
    for shift, multiplier in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)]:
        bits ^= np.right_shift(bits, shift, out=shifted)
        bits *= multiplier
    bits ^= np.right_shift(bits, 31, out=shifted)
    return bits


def row_uniforms(row_hashes: np.ndarray, tree_index: int) -> np.ndarray:
    """Draw a uniform value per row and tree on an executor, deterministic across task retries."""
    # Converting two 32-bit halves to float is much faster than one uint64, and rounds identically.
    halves = _splitmix64(row_hashes, tree_index).astype("<u8", copy=False).view("<u4")
    return halves[1::2] * 2.0**-32 + halves[::2] * 2.0**-64


def is_sampled(row_hashes: np.ndarray, tree_index: int, fraction: float) -> np.ndarray:
    """Test :func:`row_uniforms` < ``fraction`` on an executor, skipping the float conversion."""
    return _splitmix64(row_hashes, tree_index) < int(fraction * 2.0**64)


def retain_freed_memory() -> None:
    """Make the worker's allocator retain freed memory for reuse by the next block's arrays.

    The C allocator returns freed memory to the OS, incurring page faults on the next allocation,
    unless a larger array has been freed before.
    """
    np.empty(30 << 20, np.uint8)


def feature_array(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of feature arrays to a (rows, features) matrix on an executor."""
    return pc.list_flatten(features).to_numpy().reshape(len(features), -1)


def task_count(
    spark: SparkSession, num_rows: int, min_task_rows: int = MIN_TASK_ROWS
) -> int:
    """Choose the number of training data partitions for a tree learner's many short passes."""
    if num_rows == 0:
        raise ValueError(NO_TRAINING_DATA_MESSAGE)
    num_tasks = min(
        math.ceil(num_rows / min_task_rows), spark.sparkContext.defaultParallelism
    )
    return max(num_tasks, math.ceil(num_rows / MAX_TASK_ROWS))
