"""Blend the scores of several models into one ranked prediction per order and product.

A predictions DataFrame has the columns ``order_id``, ``product_id`` and ``prediction``. It may
contain exact duplicates: each operator deduplicates within a shuffle that it already requires.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, sort_array, struct

from cartcast.functions.scores import count_non_null, row_median, probability_or_null
from cartcast.operators.relational import LINE_KEY, with_computed
from cartcast.operators.skew import OrderedGroups, find_hot_keys, ordered_groups

SCORE_COLUMNS = ("score_a", "score_b", "score_c")

# Products at or below this probability are filtered out before basket selection.
PROBABILITY_FLOOR = 0.01


def with_blend(scores: DataFrame, columns: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Add the median (``prediction``) and count (``scores_used``) of each row's valid scores."""
    probabilities = [probability_or_null(col(column)) for column in columns]
    blend_columns = {
        "scores_used": count_non_null(probabilities),
        "prediction": row_median(probabilities),
    }
    return scores.withColumns(blend_columns)


def blend_scores(
    scores: DataFrame, columns: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Return one blended prediction per order and product, null if it has no valid score."""
    return (
        with_blend(scores, columns)
        .select(*LINE_KEY, "scores_used", "prediction")
        .distinct()
    )


def filter_above_floor(predictions: DataFrame, floor: float) -> DataFrame:
    """Keep the predictions that are valid probabilities strictly above the floor."""
    prediction = col("prediction")
    computed = with_computed(
        predictions.select(*LINE_KEY, prediction), prediction=prediction
    )
    return computed.filter(probability_or_null(prediction) > floor)


def shortlists(predictions: DataFrame, floor: float = PROBABILITY_FLOOR) -> DataFrame:
    """Collect each order's products above the floor into ``kept_ids`` and ``kept_probabilities``.

    Both are sorted by descending probability, then ascending id. Only output items are collected.
    """
    item = struct((-col("prediction")).alias("place"), "product_id", "prediction")
    ranked = sort_array(collect_set(item))
    array_columns = ranked.product_id.alias("kept_ids"), ranked.prediction.alias(
        "kept_probabilities"
    )
    return (
        filter_above_floor(predictions, floor).groupBy("order_id").agg(*array_columns)
    )


class HotOrders(NamedTuple):
    """Keys of the orders with too many predictions for one task, or None if there are none."""

    keys: DataFrame | None


def find_hot_orders(predictions: DataFrame) -> HotOrders:
    """Find hot orders in one pass. The result is reusable for ranking the table or any subset."""
    return HotOrders(find_hot_keys(predictions, ["order_id"]))


def ranked_lists(
    predictions: DataFrame, floor: float, hot: HotOrders | None = None
) -> OrderedGroups:
    """Rank each order's distinct products above the floor by descending probability, then id."""
    sort_keys = [desc("prediction"), "product_id"]
    hot = hot or find_hot_orders(predictions)
    filtered = filter_above_floor(predictions, floor)
    return ordered_groups(filtered, ["order_id"], sort_keys, hot.keys, distinct=True)


def ranked_candidates(
    predictions: DataFrame,
    floor: float = PROBABILITY_FLOOR,
    hot: HotOrders | None = None,
) -> DataFrame:
    """Return each order's recommendations with a 1-based rank in ``place`` and no length limit."""
    ranked = ranked_lists(predictions, floor, hot).numbered("place")
    return ranked.withColumn("place", col("place").cast("int"))
