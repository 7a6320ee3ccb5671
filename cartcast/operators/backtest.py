"""More labelled candidates, made by replaying past orders as if they were still to come."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cartcast.functions.streak_bits import order_bit, signed_streak
from cartcast.operators.history import RECENT_WINDOW, newest_first, purchase_history
from cartcast.operators.relational import PAIR_KEY, top_per_group
from cartcast.operators.skew import (
    find_hot_keys,
    ordered_groups,
    repartition_for_skew_join,
)
from cartcast.sources.folders import materialize


def _non_empty_order_sequence(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return non-empty orders, ranked per user among all orders and among the non-empty ones."""
    non_empty_ids = lines.select("order_id").distinct().withColumn("filled", lit(1))
    flagged = orders.select("user_id", "order_id", "order_number").join(
        non_empty_ids, "order_id", "left"
    )
    sort_keys = ["order_number", "order_id"]
    return (
        ordered_groups(
            flagged, ["user_id"], sort_keys, find_hot_keys(orders, ["user_id"])
        )
        .running_totals(place=lit(1), filled_place=zeroifnull("filled"))
        .filter(col("filled") == 1)
        .drop("filled")
    )


def _aggregate_as_of(steps_back: int) -> Column:
    """Aggregate a user-product pair's lines into its label and features as of one target order."""
    target = get("targets", steps_back - 1)
    orders_ago = target.place - col("place")
    bit = order_bit(target.filled_place - col("filled_place"))
    purchase_mask = bit_or(when(orders_ago.between(1, RECENT_WINDOW - 1), bit))
    last_order_number = F.max(when(orders_ago > 0, col("order_number")))
    return struct(
        F.max(target.order_id).alias("order_id"),
        "product_id",
        "user_id",
        lit(steps_back).alias("steps_back"),
        F.max((orders_ago == 0).cast("int")).alias("y"),
        F.max(target.place).alias("user_total_orders"),
        count_if(orders_ago > 0).alias("up_orders"),
        (F.max(target.place) - last_order_number).alias("up_orders_since_last"),
        signed_streak(purchase_mask, filled=lit(2**RECENT_WINDOW - 1)).alias(
            "order_streak"
        ),
    )


def backtest_candidates(
    orders: DataFrame, lines: DataFrame, steps: int = 3
) -> DataFrame:
    """Build candidates with point-in-time features for each user's last ``steps`` non-empty orders.

    To avoid leakage, the target order's lines are used only for ``y`` and later orders are ignored.
    All targets of a user-product pair share one aggregation, so no lines are duplicated.
    """
    order_sequence = materialize(_non_empty_order_sequence(orders, lines))
    target = struct("steps_back", "order_id", "place", "filled_place")
    user_targets = (
        top_per_group(order_sequence, ["user_id"], newest_first(), steps, "steps_back")
        .groupBy("user_id")
        .agg(sort_array(collect_list(target)).alias("targets"))
    )
    return (
        purchase_history(
            order_sequence.join(repartition_for_skew_join(user_targets), "user_id"),
            lines,
        )
        .groupBy(*PAIR_KEY)
        .agg(array(*map(_aggregate_as_of, range(1, steps + 1))).alias("replays"))
        .select(inline("replays"))
        .filter(col("up_orders") > 0)
    )
