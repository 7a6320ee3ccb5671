"""Operators on orders and order lines, the purchase history that all features derive from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    sort_array,
    struct,
    when,
)

from cartcast.functions.numeric import finite_or_null
from cartcast.operators.relational import top_per_group
from cartcast.operators.skew import reads_large_files

TARGET_SPLITS = ("train", "test")

# Five prior orders plus the target order.
RECENT_WINDOW = 6


def newest_first() -> list[Column]:
    """Return sort keys for a user's orders, newest first, with ``order_id`` as the tiebreaker."""
    return [desc("order_number"), desc("order_id")]


def strict_sequence() -> Column:
    """Return a strictly increasing key for a user's orders, even with duplicate order numbers."""
    return col("order_number").cast("decimal(10)") * (1 << 32) * (1 << 32) + col(
        "order_id"
    )


def filter_to_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep the rows whose ``order_id`` appears in ``orders``."""
    return df.join(orders.select("order_id"), "order_id", "left_semi")


def with_finite_gap(orders: DataFrame) -> DataFrame:
    """The orders, with a NaN or infinite ``days_since_prior_order`` turned into null."""
    return orders.withColumn(
        "days_since_prior_order", finite_or_null(col("days_since_prior_order"))
    )


def orders_in_split(orders: DataFrame, split: str) -> DataFrame:
    """Return the orders whose ``eval_set`` equals ``split`` (case- and whitespace-sensitive)."""
    return orders.filter(col("eval_set") == split)


def target_orders(orders: DataFrame) -> DataFrame:
    """Return the orders to predict, with ``train`` or ``test`` in the ``split`` column."""
    targets = orders.filter(col("eval_set").isin(*TARGET_SPLITS))
    return with_finite_gap(targets).withColumnRenamed("eval_set", "split")


def purchase_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join lines to their orders. Duplicate lines are preserved."""
    if reads_large_files(orders) and reads_large_files(lines):
        orders = orders.hint("merge")
    return lines.join(orders, "order_id")


def lines_with_headers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join lines to their orders. Order columns are null for orphaned lines."""
    return lines.join(with_finite_gap(orders), "order_id", "left")


def cart_totals(lines: DataFrame) -> DataFrame:
    """Return the line count, reorder count and ``has_reorder`` flag of each non-empty order."""
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("reordered").alias("reorders"),
        bool_or(col("reordered") == 1).alias("has_reorder"),
    )


def filled_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the orders that have at least one line."""
    return orders.join(lines.select("order_id").distinct(), "order_id")


def recent_orders(orders: DataFrame, window: int = RECENT_WINDOW) -> DataFrame:
    """Return each user's latest ``window`` orders, with ``recency`` 1 for the newest."""
    return top_per_group(orders, ["user_id"], newest_first(), window, "recency")


def recent_order_lines(
    orders: DataFrame, lines: DataFrame, window: int = RECENT_WINDOW
) -> DataFrame:
    """Return the deduplicated lines of each user's latest orders."""
    # Deduplicating on order_id would reuse the join's partitioning and prevent skew splitting.
    return (
        purchase_history(recent_orders(orders, window), lines)
        .dropDuplicates(["user_id", "recency", "product_id"])
        .select(
            "user_id",
            "recency",
            "order_id",
            "order_number",
            "product_id",
            "add_to_cart_order",
        )
    )


def recent_baskets(
    orders: DataFrame, lines: DataFrame, window: int = RECENT_WINDOW
) -> DataFrame:
    """Return each user's latest orders with their products in add-to-cart order."""
    header_columns = ["user_id", "recency", "order_id", "order_number"]
    items = (
        recent_orders(orders, window)
        .select(*header_columns)
        .unionByName(
            recent_order_lines(orders, lines, window), allowMissingColumns=True
        )
    )
    item = when(
        col("product_id").isNotNull(), struct("add_to_cart_order", "product_id")
    )
    return items.groupBy(*header_columns).agg(
        sort_array(collect_list(item)).product_id.alias("cart")
    )


def weekday_hour_reorders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute volume, basket size and reorder rate for each weekday and hour with purchases."""
    totals = (
        orders.join(cart_totals(lines), "order_id")
        .groupBy("order_dow", "order_hour_of_day")
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("reorders").alias("reorders"),
        )
    )
    return totals.withColumns(
        {
            "average_basket": col("line_count") / col("order_count"),
            "reorder_rate": col("reorders") / col("line_count"),
        }
    ).drop("reorders")
