"""Tune the fixed basket threshold on the train orders, in steps of one percent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    rint,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from cartcast.operators.baskets import reordered_items
from cartcast.operators.expected_f1 import TIE_TOLERANCE
from cartcast.operators.history import filter_to_orders, orders_in_split
from cartcast.operators.relational import LINE_KEY, first_per_group
from cartcast.operators.splits import USER_FOLDS, user_fold

HIGHEST_THRESHOLD_PCT = 99


def _highest_threshold_passed(prediction: Column) -> Column:
    """Return the highest threshold percentage that the prediction strictly exceeds, or 0."""
    nearest_pct = rint(prediction * 100).cast("int")
    passed_pct = when(prediction > nearest_pct / 100.0, nearest_pct).otherwise(
        nearest_pct - 1
    )
    return least(greatest(passed_pct, lit(0)), lit(HIGHEST_THRESHOLD_PCT))


def _level_counts(
    predictions: DataFrame, train_orders: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Count products and reorders per order and ``level``, the highest threshold passed.

    Every train order also has a row at the highest level, which carries its ``fold``.
    """
    scored = filter_to_orders(predictions, train_orders).select(
        *LINE_KEY,
        _highest_threshold_passed(col("prediction")).alias("level"),
        lit(0).alias("reordered"),
    )
    actual = reordered_items(train_lines).select(
        *LINE_KEY, lit(0).alias("level"), lit(1).alias("reordered")
    )
    return (
        scored.unionByName(actual)
        .groupBy(*LINE_KEY)
        .agg(F.max("level").alias("level"), F.max("reordered").alias("reordered"))
        .unionByName(train_orders.withColumn("level", lit(HIGHEST_THRESHOLD_PCT)), True)
        .groupBy("order_id", "level")
        .agg(
            count("product_id").alias("products"),
            count_if(col("reordered") == 1).alias("reordered"),
            F.max("fold").alias("fold"),
        )
    )


def _fold_totals(
    predictions: DataFrame, orders: DataFrame, train_lines: DataFrame, folds: int
) -> DataFrame:
    """Aggregate basket metrics over the train orders, per fold and threshold.

    An order's basket changes only at its own levels, of which there are at most 100 regardless of
    its product count. F1 is computed once per interval between two levels, and intervals are
    exploded into individual thresholds only after aggregating across orders.
    """
    train_orders = orders_in_split(orders, "train").select(
        "order_id", user_fold(folds).alias("fold")
    )
    order_window = Window.partitionBy("order_id")
    level_desc_window = order_window.orderBy(desc("level"))
    intervals = _level_counts(predictions, train_orders, train_lines).select(
        F.max("fold").over(order_window).alias("fold"),
        (lead("level", default=0).over(level_desc_window) + 1).alias("lowest"),
        col("level").alias("highest"),
        F.sum("products").over(level_desc_window).alias("predicted"),
        F.sum("reordered").over(level_desc_window).alias("tp"),
        F.sum("reordered").over(order_window).alias("actual"),
    )
    predicted = col("predicted")
    actual = col("actual")
    f1 = when(predicted > 0, 2 * col("tp") / (predicted + actual)).otherwise(
        (actual == 0).cast("double")
    )
    aggregations = {
        "orders": count("*"),
        "f1_sum": F.sum(f1),
        "predicted_products": F.sum(predicted),
        "none_baskets": count_if(predicted == 0),
    }
    return (
        intervals.filter(col("fold").isNotNull() & (col("highest") > 0))
        .groupBy("fold", "lowest", "highest")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("threshold_pct", explode(sequence("lowest", "highest")))
        .groupBy("fold", "threshold_pct")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )


def threshold_sweep(
    predictions: DataFrame, orders: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Compute mean F1, predicted products and ``None`` baskets per threshold from 1% to 99%."""
    thresholds = orders.sparkSession.range(
        1, HIGHEST_THRESHOLD_PCT + 1, numPartitions=1
    )
    return (
        thresholds.select(col("id").cast("int").alias("threshold_pct"))
        .join(
            _fold_totals(predictions, orders, train_lines, folds=1),
            "threshold_pct",
            "left",
        )
        .select(
            "threshold_pct",
            (col("f1_sum") / col("orders")).alias("mean_f1"),
            zeroifnull("predicted_products").alias("predicted_products"),
            zeroifnull("none_baskets").alias("none_baskets"),
        )
    )


def threshold_cross_validation(
    predictions: DataFrame,
    orders: DataFrame,
    train_lines: DataFrame,
    folds: int = USER_FOLDS,
) -> DataFrame:
    """Evaluate each user fold at the threshold with the best F1 on the other folds.

    Ties go to the lowest threshold. The threshold and scores are null if no other fold has orders.
    """
    threshold_window = Window.partitionBy("threshold_pct")
    fit_f1 = try_divide(
        F.sum("f1_sum").over(threshold_window) - col("f1_sum"),
        F.sum("orders").over(threshold_window) - col("orders"),
    )
    is_best = (
        col("fit_f1")
        >= F.max("fit_f1").over(Window.partitionBy("fold")) - TIE_TOLERANCE
    )
    scored = (
        _fold_totals(predictions, orders, train_lines, folds)
        .withColumn("fit_f1", fit_f1)
        .withColumn("is_best", is_best)
    )
    return first_per_group(scored, ["fold"], [desc("is_best"), "threshold_pct"]).select(
        "fold",
        col("orders").alias("valid_orders"),
        when(col("is_best"), col("threshold_pct")).alias("threshold_pct"),
        "fit_f1",
        when(col("is_best"), col("f1_sum") / col("orders")).alias("valid_f1"),
    )
