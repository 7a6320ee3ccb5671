"""Basket selection rules and basket formatting.

Each rule returns a DataFrame of items with ``order_id``, ``product_id`` and a ``position`` sort
key. A null product represents the None item ("no reorder"). Baskets are kept as one row per item,
so they remain distributed until :func:`format_baskets` aggregates them into strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from cartcast.functions.scores import probability_or_null
from cartcast.operators.expected_f1 import f1_basket_items
from cartcast.operators.history import filled_orders, newest_first, orders_in_split
from cartcast.operators.predictions import PROBABILITY_FLOOR, filter_above_floor
from cartcast.operators.relational import (
    LINE_KEY,
    PAIR_KEY,
    first_per_group,
    with_computed,
)
from cartcast.operators.skew import repartition_for_skew_join
from cartcast.operators.users import bought_pairs

NONE = "None"

# The threshold rule selects every product with a probability above this value.
BASKET_THRESHOLD = 0.22


def threshold_items(
    predictions: DataFrame, threshold: float = BASKET_THRESHOLD
) -> DataFrame:
    """Return products strictly above the threshold, positioned by descending probability."""
    return filter_above_floor(predictions, threshold).select(
        *LINE_KEY, (-col("prediction")).alias("position")
    )


def _position_by_product_id(items: DataFrame) -> DataFrame:
    return items.select(*LINE_KEY, col("product_id").alias("position"))


def reordered_items(train_lines: DataFrame) -> DataFrame:
    """Return the ground truth: the products actually reordered in each order."""
    return _position_by_product_id(train_lines.filter(col("reordered") == 1))


def all_history_items(
    targets: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return a baseline prediction of every product the user bought in the given orders."""
    return _position_by_product_id(targets.join(bought_pairs(orders, lines), "user_id"))


def last_order_items(
    targets: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return a baseline prediction that repeats the user's latest non-empty order."""
    latest_orders = first_per_group(
        filled_orders(orders, lines), ["user_id"], newest_first()
    )
    return all_history_items(targets, latest_orders, lines)


def _format_products(item: Column) -> Column:
    sorted_ids = sort_array(collect_set(item)).product_id
    return array_join(
        sorted_ids.cast("array<string>"), " ", null_replacement=NONE
    ).alias("products")


def format_baskets(items: DataFrame) -> DataFrame:
    """Aggregate each order's distinct items into a space-separated ``products`` string.

    Only the selected items are collected, so aggregation state is proportional to the output.
    """
    return items.groupBy("order_id").agg(
        _format_products(struct("position", "product_id"))
    )


def fill_empty_baskets(baskets: DataFrame, targets: DataFrame) -> DataFrame:
    """Left join baskets onto the target orders, filling missing baskets with ``"None"``."""
    return targets.join(baskets, "order_id", "left").fillna(NONE, "products")


def f1_optimal_baskets(
    predictions: DataFrame, floor: float = PROBABILITY_FLOOR
) -> DataFrame:
    """Return the basket maximizing expected F1 for each order with a prediction above the floor."""
    return format_baskets(f1_basket_items(predictions, floor))


def threshold_baskets(
    predictions: DataFrame, threshold: float = BASKET_THRESHOLD
) -> DataFrame:
    """Return each scored order's products above the threshold, or ``"None"`` if there are none."""
    prediction = col("prediction")
    item = when(
        probability_or_null(prediction) > threshold, struct(-prediction, "product_id")
    )
    computed = with_computed(
        predictions.select(*LINE_KEY, prediction), prediction=prediction
    )
    return (
        computed.groupBy("order_id")
        .agg(_format_products(item))
        .replace("", NONE, "products")
    )


def actual_reorder_baskets(
    orders: DataFrame, lines: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Return each train order's ground-truth basket and candidate recall over its full cart."""
    train_orders = orders_in_split(orders, "train").select("order_id", "user_id")
    cart_items = train_lines.select(*LINE_KEY).distinct().join(train_orders, "order_id")
    matched_pairs = bought_pairs(orders, lines).join(
        cart_items.select(*PAIR_KEY).distinct(), PAIR_KEY
    )
    coverage = (
        cart_items.join(
            repartition_for_skew_join(
                matched_pairs.withColumn("is_candidate", lit(True))
            ),
            PAIR_KEY,
            "left",
        )
        .groupBy("order_id")
        .agg(count("*").alias("bought"), count("is_candidate").alias("reachable"))
    )
    return (
        fill_empty_baskets(
            format_baskets(reordered_items(train_lines)),
            train_orders.select("order_id"),
        )
        .join(coverage, "order_id", "left")
        .fillna(0, ["bought", "reachable"])
        .withColumn("candidate_recall", try_divide("reachable", "bought"))
    )
