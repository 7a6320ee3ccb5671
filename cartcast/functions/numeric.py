"""Safe arithmetic expressions that never raise an error or return NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, try_divide, when

HOURS_PER_DAY = 24
PAIR_KEY_BASE = 100_000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def circular_hour_distance(hour: Column, other_hour: Column) -> Column:
    """Return the shortest distance between hours on a 24-hour clock, e.g. 2 for 23 and 1."""
    abs_diff = F.abs(hour.cast("long") - other_hour)
    return least(abs_diff, HOURS_PER_DAY - abs_diff).try_cast("int")


def pair_key(user_id: Column, product_id: Column) -> Column:
    """Pack user and product IDs into one BIGINT key, or return null if it would not be unique."""
    packed = user_id.cast("decimal(20, 0)") * PAIR_KEY_BASE + product_id
    return when(product_id.between(0, PAIR_KEY_BASE - 1), packed.try_cast("long"))
