"""Build the 21 user, order, product and user-product features of each candidate."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    try_divide,
    when,
)

from cartcast.functions.numeric import circular_hour_distance
from cartcast.functions.streak_bits import signed_streak
from cartcast.operators.candidates import with_train_label
from cartcast.operators.history import (
    TARGET_SPLITS,
    filter_to_orders,
    orders_in_split,
    purchase_history,
    target_orders,
)
from cartcast.operators.products import product_features
from cartcast.operators.relational import LINE_KEY, with_exchange_reuse, union_all
from cartcast.operators.skew import (
    find_hot_keys,
    reads_large_files,
    repartition_for_skew_join,
    hint_sort_merge_if_large,
)
from cartcast.operators.streaks import with_order_bits
from cartcast.operators.users import pair_totals, user_totals
from cartcast.sources.folders import materialize
from cartcast.sources.tables import InputTables

# Feature names, in model input order.
FEATURES = (
    "user_total_orders",
    "user_total_items",
    "total_distinct_items",
    "user_average_days_between_orders",
    "user_average_basket",
    "order_hour_of_day",
    "days_since_prior_order",
    "days_since_ratio",
    "aisle_id",
    "department_id",
    "product_orders",
    "product_reorders",
    "product_reorder_rate",
    "up_orders",
    "up_orders_ratio",
    "up_average_pos_in_cart",
    "up_orders_since_last",
    "up_delta_hour_vs_last",
    "dow",
    "up_same_dow_as_last_order",
    "order_streak",
)
CANDIDATE_COLUMNS = ("split", *LINE_KEY, "user_id", "y", *FEATURES)

# When estimating a user's row count, a cart with at most this many lines counts as one row.
LARGE_CART_THRESHOLD = 64


def _pair_features() -> dict[str, Column]:
    """Build the ``up_`` features from user-product totals, user order count and target order."""
    return {
        "up_orders": col("nb_orders"),
        "up_orders_ratio": col("nb_orders") / col("user_total_orders"),
        "up_average_pos_in_cart": col("sum_pos_in_cart") / col("nb_orders"),
        "up_orders_since_last": col("user_total_orders") - col("last_order_number"),
        "up_delta_hour_vs_last": circular_hour_distance(
            col("order_hour_of_day"), col("last_hour")
        ),
        "up_same_dow_as_last_order": col("order_dow") == col("last_dow"),
    }


def _filter_to_target_users(headers: DataFrame, orders: DataFrame) -> DataFrame:
    target_users = hint_sort_merge_if_large(target_orders(orders).select("user_id"))
    return headers.join(target_users, "user_id", "left_semi")


def candidate_pair_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute user-product frequency, recency and timing features for each candidate."""
    order_counts = orders.groupBy("user_id").agg(count("*").alias("user_total_orders"))
    targets = target_orders(orders).join(
        repartition_for_skew_join(order_counts), "user_id"
    )
    history = purchase_history(_filter_to_target_users(orders, orders), lines)
    candidates = pair_totals(history).join(
        repartition_for_skew_join(targets), "user_id"
    )
    features = [feature.alias(name) for name, feature in _pair_features().items()]
    return candidates.select(*LINE_KEY, "user_id", *features)


def _find_hot_users(tables: InputTables) -> DataFrame | None:
    """Find target users whose orders and large-cart lines together exceed the group size limit."""
    orders = tables.user_orders
    lines = union_all(
        df.select("order_id") for df in (tables.prior_lines, tables.train_lines)
    )
    large_carts = materialize(
        lines.groupBy("order_id").count().filter(col("count") > LARGE_CART_THRESHOLD)
    )
    user_sizes = (
        orders.join(large_carts, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum(coalesce("count", lit(1))).alias("size"),
            bool_or(col("eval_set").isin(*TARGET_SPLITS)).alias("has_target"),
        )
    )
    return find_hot_keys(user_sizes.filter("has_target"), ["user_id"], col("size"))


def _build_candidates(
    tables: InputTables,
    history: DataFrame,
    targets: DataFrame,
    sequence: Column | str,
    product_features_df: DataFrame,
) -> DataFrame:
    """Join targets to user-product pairs. Wide user rows are joined last to avoid a reshuffle."""
    pairs = with_exchange_reuse(
        pair_totals(history, bit_or("order_bit").alias("bought"), sequence=sequence)
    )
    users = user_totals(tables.user_orders, pairs, bit_or("bought").alias("filled"))
    targets = repartition_for_skew_join(
        hint_sort_merge_if_large(targets).join(
            repartition_for_skew_join(users), "user_id"
        )
    )
    if reads_large_files(tables.user_orders):
        targets = targets.hint("merge")
    return pairs.join(
        repartition_for_skew_join(product_features_df), "product_id", "left"
    ).join(targets, "user_id")


def _colocated_candidates(
    tables: InputTables, sequence: Column | str, product_features_df: DataFrame
) -> DataFrame:
    """The labelled candidates of users who fit a task, all drawn from one shuffle by user."""
    orders = tables.user_orders
    headers = _filter_to_target_users(with_order_bits(orders, may_be_hot=False), orders)
    history = purchase_history(headers, tables.prior_lines).repartition("user_id")
    train_lines = filter_to_orders(
        tables.train_lines, hint_sort_merge_if_large(orders_in_split(orders, "train"))
    )
    carts = train_lines.groupBy("order_id").agg(collect_set("product_id").alias("cart"))
    targets = target_orders(orders).join(
        hint_sort_merge_if_large(carts), "order_id", "left"
    )
    label = when(array_contains("cart", col("product_id")), 1).otherwise(0)
    candidates = _build_candidates(
        tables, history, targets, sequence, product_features_df
    )
    return candidates.withColumn("y", when(col("split") == "train", label)).drop("cart")


def _skew_safe_candidates(
    tables: InputTables, sequence: Column | str, product_features_df: DataFrame
) -> DataFrame:
    """The labelled candidates of users of any size, whose lines never meet in one task."""
    orders = tables.user_orders
    history = purchase_history(
        _filter_to_target_users(with_order_bits(orders), orders), tables.prior_lines
    )
    candidates = _build_candidates(
        tables, history, target_orders(orders), sequence, product_features_df
    )
    return with_train_label(candidates, tables.train_lines)


def candidate_features(
    tables: InputTables,
    sequence: Column | str = "order_number",
    product_features_df: DataFrame | None = None,
) -> DataFrame:
    """Return all train and test candidates with their labels and features.

    Features may be null: days since the prior order for a first order, product features for a
    product missing from the catalogue, or the streak of a product not bought recently. Train lines
    only contribute the label ``y``.

    Recent orders are assigned their bits before the join to the lines, so the user, user-product
    and streak features share one join and one aggregation. Users without a target order are
    excluded from both, and an initial pass isolates hot users that are too large for one task.
    ``sequence`` sorts a user's orders chronologically. If ``tables`` holds only a subset of users,
    pass ``product_features_df`` computed over all users.
    """
    if product_features_df is None:
        product_features_df = product_features(tables.products, tables.prior_lines)
    if (hot_users := _find_hot_users(tables)) is None:
        candidates = _colocated_candidates(tables, sequence, product_features_df)
    else:
        hot_user_orders = materialize(
            tables.user_orders.join(hot_users, "user_id", "left_semi")
        )
        regular_user_orders = tables.user_orders.join(hot_users, "user_id", "left_anti")
        regular_candidates = _colocated_candidates(
            tables._replace(user_orders=regular_user_orders),
            sequence,
            product_features_df,
        )
        hot_candidates = _skew_safe_candidates(
            tables._replace(user_orders=hot_user_orders), sequence, product_features_df
        )
        candidates = regular_candidates.unionByName(hot_candidates)
    derived_features = {
        **_pair_features(),
        "days_since_ratio": try_divide(
            "days_since_prior_order", "user_average_days_between_orders"
        ),
        "dow": col("order_dow"),
        "order_streak": signed_streak(col("bought"), col("filled")),
    }
    return candidates.withColumns(derived_features).select(*CANDIDATE_COLUMNS)


def refresh_product_features(
    candidates: DataFrame, product_features_df: DataFrame
) -> DataFrame:
    """Replace the candidates' product features with newer :func:`product_features` output."""
    base_candidates = candidates.drop(
        *(name for name in product_features_df.columns if name != "product_id")
    )
    return base_candidates.join(
        repartition_for_skew_join(product_features_df), "product_id", "left"
    ).select(*candidates.columns)


def with_extra_features(
    candidates: DataFrame, extras: Iterable[DataFrame]
) -> DataFrame:
    """Left join feature tables with one row per user, product, order or a combination of these."""
    for extra in extras:
        join_keys = [name for name in ("user_id", *LINE_KEY) if name in extra.columns]
        conflicting_columns = (
            set(extra.columns).intersection(candidates.columns).difference(join_keys)
        )
        if conflicting_columns or not join_keys:
            raise ValueError(
                f"Extra features need a key and new names, not {extra.columns}"
            )
        columns = [
            *candidates.columns,
            *(name for name in extra.columns if name not in join_keys),
        ]
        candidates = candidates.join(
            repartition_for_skew_join(extra), join_keys, "left"
        ).select(*columns)
    return candidates
