"""Aggregates per user and per user-product pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, max_by, sort_array

from cartcast.functions.numeric import finite_or_null, pair_key
from cartcast.operators.history import purchase_history
from cartcast.operators.relational import PAIR_KEY
from cartcast.operators.skew import materialize_in_small_tasks, hint_sort_merge_if_large


def user_cadence(orders: DataFrame) -> DataFrame:
    """Compute each user's order count, mean gap in days and latest order, including targets."""
    return orders.groupBy("user_id").agg(
        count("*").alias("nb_orders"),
        avg(finite_or_null(col("days_since_prior_order"))).alias(
            "average_days_between_orders"
        ),
        F.max("order_number").alias("last_order_number"),
        max_by("order_id", "order_number").alias("last_order_id"),
    )


def bought_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs in the purchase history."""
    return materialize_in_small_tasks(
        purchase_history(orders, lines).select(*PAIR_KEY).distinct()
    )


def pair_totals(
    history: DataFrame, *extra_aggs: Column, sequence: Column | str = "order_number"
) -> DataFrame:
    """Aggregate line count, cart position sum, last purchase and ``extra_aggs`` per pair.

    The last purchase is the one with the highest ``sequence``, which must be unique across a user's
    orders.
    """
    return history.groupBy(*PAIR_KEY).agg(
        count("*").alias("nb_orders"),
        F.sum("add_to_cart_order").alias("sum_pos_in_cart"),
        F.max("order_number").alias("last_order_number"),
        max_by("order_hour_of_day", sequence).alias("last_hour"),
        max_by("order_dow", sequence).alias("last_dow"),
        *extra_aggs,
    )


def user_product_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the purchase count, last order and cart position sum per user and product."""
    last_order = max_by("order_id", "order_number").alias("last_order_id")
    return pair_totals(purchase_history(orders, lines), last_order).select(
        *PAIR_KEY,
        pair_key(col("user_id"), col("product_id")).alias("pair_key"),
        "nb_orders",
        "last_order_id",
        "sum_pos_in_cart",
    )


def user_totals(orders: DataFrame, pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll :func:`pair_totals` up into the five user features, plus any ``extra_aggs``."""
    item_totals = pairs.groupBy("user_id").agg(
        F.sum("nb_orders").alias("user_total_items"),
        count("*").alias("total_distinct_items"),
        *extra_aggs,
    )
    cadence = hint_sort_merge_if_large(user_cadence(orders))
    return cadence.join(item_totals, "user_id").select(
        "user_id",
        col("nb_orders").alias("user_total_orders"),
        *item_totals.columns[1:],
        col("average_days_between_orders").alias("user_average_days_between_orders"),
        (col("user_total_items") / col("nb_orders")).alias("user_average_basket"),
    )


def user_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute order count, cadence, item counts and mean basket size for users with purchases."""
    return user_totals(orders, pair_totals(purchase_history(orders, lines)))


def user_product_sets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Collect the sorted ids of all products that each user has bought.

    Pairs are deduplicated across the cluster first, so a task collects no more than the list it
    returns, regardless of how many lines the user has.
    """
    return (
        bought_pairs(orders, lines)
        .groupBy("user_id")
        .agg(
            sort_array(collect_list("product_id")).alias("all_products"),
            count("*").alias("total_distinct_items"),
        )
    )
