"""Deterministic splits of candidates into training and validation sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, when, xxhash64

SEED = 2017
USER_FOLDS = 10


def filter_by_split(candidates: DataFrame, split: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows of a candidate table."""
    return candidates.filter(col("split") == split)


def candidate_uniform(*seeds: int) -> Column:
    """Hash the seeds and the candidate key to a uniform value in [0, 1).

    Unlike ``rand``, the value does not depend on row order, partitioning or task retries.
    """
    key_hash = xxhash64(*map(lit, seeds), "order_id", "product_id")
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def user_fold(folds: int = USER_FOLDS) -> Column:
    """Return the user's fold, from 0 to ``folds - 1`` even for a negative id."""
    return pmod("user_id", lit(folds)).cast("int")


def is_held_out(folds: int = USER_FOLDS) -> Column:
    """Return whether the row belongs to a user held out for validation."""
    return user_fold(folds) == 0


def random_row_split(
    candidates: DataFrame, fit_fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Add ``subset``: ``fit`` with probability ``fit_fraction``, and ``valid`` otherwise."""
    subset = when(candidate_uniform(seed) < fit_fraction, "fit").otherwise("valid")
    return candidates.withColumn("subset", subset)


def user_holdout_split(candidates: DataFrame, folds: int = USER_FOLDS) -> DataFrame:
    """Add ``subset``: ``valid`` for all rows of the held-out users, and ``fit`` for the rest."""
    return candidates.withColumn(
        "subset", when(is_held_out(folds), "valid").otherwise("fit")
    )
