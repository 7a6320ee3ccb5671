"""Streaks of consecutive orders in which a user bought or skipped a product.

An order without lines counts toward the recent-order window, but it neither breaks nor extends a
streak. Duplicate lines count once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    row_number,
    size,
    when,
    zeroifnull,
)

from cartcast.functions.streak_bits import (
    MAX_WINDOW,
    contains_order,
    order_bit,
    signed_streak,
)
from cartcast.operators.candidates import with_label
from cartcast.operators.history import (
    RECENT_WINDOW,
    filled_orders,
    newest_first,
    orders_in_split,
    purchase_history,
    recent_orders,
)
from cartcast.operators.relational import PAIR_KEY, with_exchange_reuse
from cartcast.operators.skew import (
    find_hot_keys,
    ordered_groups,
    repartition_for_skew_join,
)


def recent_order_bits(orders: DataFrame, window: int = RECENT_WINDOW) -> DataFrame:
    """Return each user's latest orders, with each order's bit flag in ``order_bit``."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must hold 1 to {MAX_WINDOW} orders, not {window}")
    return recent_orders(orders, window).select(
        "user_id",
        "order_id",
        "order_number",
        order_bit(col("recency")).alias("order_bit"),
    )


def with_order_bits(orders: DataFrame, may_be_hot: bool = True) -> DataFrame:
    """Add an ``order_bit`` column, which is null for orders older than the recent window.

    With ``may_be_hot``, recent orders are computed separately and joined back to handle user skew.
    Joining on ``order_id`` alone would be correct, but a later join to the lines would then reuse
    this join's partitioning, and AQE could no longer split a skewed order there.
    """
    if not may_be_hot:
        user_window = Window.partitionBy("user_id").orderBy(*newest_first())
        recency = col("recency")
        ranked = orders.withColumn("recency", row_number().over(user_window))
        bit = when(recency <= RECENT_WINDOW, order_bit(recency))
        return ranked.withColumn("order_bit", bit).drop("recency")
    return orders.join(
        recent_order_bits(orders), ["user_id", "order_id", "order_number"], "left"
    )


def _order_bitmasks(orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build bitmasks of each pair's recent purchases and each user's recent non-empty orders."""
    history = purchase_history(orders, lines)
    pairs = with_exchange_reuse(
        history.groupBy(*PAIR_KEY).agg(bit_or("order_bit").alias("bought"))
    )
    return pairs, pairs.groupBy("user_id").agg(bit_or("bought").alias("filled"))


def order_streaks(
    orders: DataFrame, lines: DataFrame, window: int = RECENT_WINDOW
) -> DataFrame:
    """Compute the signed streak of every product that a user bought in their latest orders.

    +3 means that the last three orders contained the product, and -2 that the last two did not.
    """
    pairs, users = _order_bitmasks(recent_order_bits(orders, window), lines)
    streak = signed_streak(col("bought"), col("filled"))
    return pairs.join(repartition_for_skew_join(users), "user_id").select(
        *PAIR_KEY, streak.alias("order_streak")
    )


def reorder_rate_by_streak(
    orders: DataFrame, lines: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Compute the reorder rate of train candidates per streak value; 0 means no streak."""
    pairs, users = _order_bitmasks(with_order_bits(orders), lines)
    train_orders = orders_in_split(orders, "train").select("order_id", "user_id")
    candidates = pairs.join(
        repartition_for_skew_join(
            train_orders.join(repartition_for_skew_join(users), "user_id")
        ),
        "user_id",
    )
    streak = signed_streak(col("bought"), col("filled"))
    return (
        with_label(candidates, train_lines)
        .groupBy(zeroifnull(streak).alias("order_streak"))
        .agg(count("*").alias("candidates"), F.sum("y").alias("positives"))
        .withColumn("positive_rate", col("positives") / col("candidates"))
    )


def preview_streaks(streaks: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first rows of a streak table, ordered by user and product id."""
    return streaks.orderBy(*PAIR_KEY).limit(num_rows)


def streak_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two streak tables and return the inserts, updates and deletes."""
    before = col("old_streak")
    after = col("new_streak")
    change_type = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        old.withColumnRenamed("order_streak", "old_streak")
        .join(new.withColumnRenamed("order_streak", "new_streak"), PAIR_KEY, "full")
        .filter(~before.eqNullSafe(after))
        .select(*PAIR_KEY, change_type.alias("outcome"), before, after)
    )


def _recent_purchases(orders: DataFrame, lines: DataFrame, window: int) -> DataFrame:
    """Return each pair's purchase bitmask and recent non-empty order numbers, newest first."""
    user_window = Window.partitionBy("user_id").orderBy(*newest_first())
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_orders = filled_orders(recent_order_bits(orders, window), lines).select(
        "user_id",
        "order_id",
        order_bit(row_number().over(user_window)).alias("order_bit"),
        collect_list("order_number").over(unbounded_window).alias("order_numbers"),
    )
    return (
        purchase_history(ranked_orders, lines)
        .groupBy(*PAIR_KEY, "order_numbers")
        .agg(bit_or("order_bit").alias("bought"))
    )


def _presence(recency: Column) -> Column:
    """Return 1 if the order contains the product, -1 if not, and null if there is no such order."""
    sign = when(contains_order(col("bought"), recency), 1).otherwise(-1)
    return when(recency <= size("order_numbers"), sign)


def presence_grid(
    orders: DataFrame, lines: DataFrame, window: int = RECENT_WINDOW
) -> DataFrame:
    """Return a row per user and recently bought product, with a 1/-1 column per recent order."""
    presence_columns = [
        _presence(lit(n)).alias(f"recent_{n}") for n in range(1, window + 1)
    ]
    return _recent_purchases(orders, lines, window).select(*PAIR_KEY, *presence_columns)


def presence_changes(
    orders: DataFrame, lines: DataFrame, window: int = RECENT_WINDOW
) -> DataFrame:
    """Return the presence grid in long form; ``presence_change`` is 2 at a run's start, else 0."""
    exploded = _recent_purchases(orders, lines, window).select(
        "*", posexplode("order_numbers").alias("newer_orders", "order_number")
    )
    current = _presence(col("newer_orders") + 1)
    previous = _presence(col("newer_orders") + 2)
    return exploded.select(
        *PAIR_KEY,
        "order_number",
        current.alias("presence"),
        coalesce(F.abs(current - previous), lit(2)).alias("presence_change"),
    )


def lifetime_purchase_runs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute lifetime purchase counts, run statistics and the signed streak per user and product.

    Uses gaps and islands: orders and a product's purchases are both numbered newest first. The
    difference is the number of newer orders that skipped the product, so it is constant in a run.
    """
    hot_users = find_hot_keys(orders, ["user_id"])
    non_empty = filled_orders(
        orders.select("user_id", "order_id", "order_number"), lines
    )
    ranked_orders = ordered_groups(
        non_empty, ["user_id"], newest_first(), hot_users
    ).numbered("recency")
    purchases = purchase_history(ranked_orders, lines).select(*PAIR_KEY, "recency")
    runs = (
        ordered_groups(purchases, PAIR_KEY, ["recency"], hot_users, distinct=True)
        .numbered("purchase")
        .groupBy(*PAIR_KEY, (col("recency") - col("purchase")).alias("skips_since"))
        .agg(count("*").alias("length"))
    )
    current_run_length = F.max(when(col("skips_since") == 0, col("length")))
    return runs.groupBy(*PAIR_KEY).agg(
        F.sum("length").alias("purchase_orders"),
        count("*").alias("runs"),
        F.max("length").alias("longest_run"),
        coalesce(current_run_length, -F.min("skips_since")).alias("current_streak"),
    )
