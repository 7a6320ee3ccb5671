"""Compute purchase streaks with bitmasks.

A set of a user's recent orders is encoded as an integer bitmask, with the latest order in the
least significant bit. Masks merge with ``bit_or``, so they can be built by a regular partial
aggregation that ignores duplicate order lines and needs no sort.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bitwise_not, call_function, lit, when

MAX_WINDOW = 62


def order_bit(recency: Column) -> Column:
    """Return the single-bit mask for the order with this recency rank, where 1 is the latest."""
    return call_function("shiftleft", lit(1).cast("long"), (recency - 1).cast("int"))


def contains_order(mask: Column, recency: Column) -> Column:
    """Check whether the mask contains the order with this recency rank."""
    return mask.bitwiseAND(order_bit(recency)) != 0


def _newer_orders_mask(mask: Column) -> Column:
    """Return a mask of orders newer than the latest one in ``mask``, or all orders if it is 0."""
    return (mask - 1).bitwiseAND(bitwise_not(mask))


def signed_streak(purchased: Column, filled: Column) -> Column:
    """Count the latest consecutive orders with (positive) or without (negative) a product.

    ``purchased`` is the mask of orders containing the product, and ``filled`` is the mask of
    non-empty orders. Orders outside ``filled`` neither break nor extend a streak. Returns null if
    ``purchased`` is 0.
    """
    skip_streak = bit_count(filled.bitwiseAND(_newer_orders_mask(purchased)))
    purchase_streak = bit_count(
        purchased.bitwiseAND(_newer_orders_mask(filled.bitwiseXOR(purchased)))
    )
    return when(purchased != 0, purchase_streak - skip_streak)
