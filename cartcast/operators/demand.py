"""Order-level and product-level aggregates of predictions and purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    product,
    sqrt,
)

from cartcast.operators.expected_f1 import f1_basket_items
from cartcast.operators.history import purchase_history
from cartcast.operators.predictions import PROBABILITY_FLOOR, filter_above_floor
from cartcast.operators.relational import LINE_KEY

# 2**13 registers give a standard error of 1.15% in at most 8 KB per product.
BUYER_SKETCH_BITS = 13


def none_probability(
    predictions: DataFrame, floor: float = PROBABILITY_FLOOR
) -> DataFrame:
    """Aggregate predictions above the floor per order: count, expected reorders, P(no reorder)."""
    return (
        filter_above_floor(predictions, floor)
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").cast("int").alias("kept_products"),
            F.sum("prediction").alias("expected_reorders"),
            product(1 - col("prediction")).alias("p_none"),
        )
    )


def product_demand_forecast(
    predictions: DataFrame, floor: float = PROBABILITY_FLOOR
) -> DataFrame:
    """Return each product's expected demand, its standard deviation and predicted basket count.

    The floor only applies to basket selection; low probabilities still count toward demand.
    """
    probability = col("prediction")
    demand = (
        predictions.filter(probability.isNotNull())
        .select(*LINE_KEY, probability)
        .distinct()
        .groupBy("product_id")
        .agg(
            count("*").alias("scored_orders"),
            F.sum(probability).alias("expected_orders"),
            sqrt(F.sum(probability * (1 - probability))).alias("std_orders"),
        )
    )
    basket_counts = (
        f1_basket_items(predictions, floor)
        .groupBy("product_id")
        .agg(count("*").alias("basket_orders"))
    )
    return demand.join(basket_counts, "product_id", "left").fillna(0, "basket_orders")


def approx_product_buyers(
    orders: DataFrame, lines: DataFrame, sketch_bits: int = BUYER_SKETCH_BITS
) -> DataFrame:
    """Return each product's exact line count and a HyperLogLog estimate of its distinct buyers."""
    buyer_count = hll_sketch_estimate(hll_sketch_agg("user_id", sketch_bits))
    return (
        purchase_history(orders, lines)
        .groupBy("product_id")
        .agg(count("*").alias("line_count"), buyer_count.alias("buyers"))
    )
