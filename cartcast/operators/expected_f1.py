"""Select the basket that maximizes expected F1 for each order.

Purchases are assumed to be independent, each with its predicted probability. The true basket is
the set of purchased products, or the single item None if that set is empty. The optimal prediction
is then always the top k products by probability, with or without None, so an order with n products
has 2(n + 1) choices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cartcast.functions.f1_curves import (
    EXACT_TOLERANCE,
    compute_f1_curves,
    compute_slice_curves,
    summarize_slice,
)
from cartcast.operators.history import cart_totals, filter_to_orders
from cartcast.operators.predictions import (
    PROBABILITY_FLOOR,
    HotOrders,
    find_hot_orders,
    ranked_lists,
)
from cartcast.operators.skew import OrderedGroups, repartition_for_skew_join
from cartcast.sources.folders import materialize

# Choices this close to the maximum count as ties, so floating-point error cannot pick the winner.
TIE_TOLERANCE = 1e-9

_SLICE_KEY = ["order_id", "slice"]


def _collect_ranked_lists(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each group's ``product_ids`` and probabilities (``chances``) in rank order."""
    entry = struct((-col("prediction")).alias("negated"), "product_id")
    lists = ranked.groupBy(*keys).agg(sort_array(collect_list(entry)).alias("entries"))
    return lists.select(
        *keys,
        col("entries.product_id").alias("product_ids"),
        transform("entries", lambda item: -item.negated).alias("chances"),
    )


def _whole_list_curves(ranked: DataFrame, tolerance: float) -> DataFrame:
    return _collect_ranked_lists(ranked, ["order_id"]).select(
        "order_id",
        "product_ids",
        lit(0).alias("ahead"),
        size("product_ids").alias("kept_products"),
        compute_f1_curves(col("chances"), tolerance).alias("curves"),
    )


def _sliced_list_curves(ranked: DataFrame, tolerance: float) -> DataFrame:
    """Compute F1 curves for lists too long for one task by combining per-slice summaries."""
    slices = _collect_ranked_lists(ranked, _SLICE_KEY)
    terms = slices.select(
        *_SLICE_KEY,
        size("chances").alias("length"),
        posexplode(summarize_slice(col("chances"), tolerance)).alias("term", "amount"),
    )
    full_window = Window.partitionBy("order_id", "term")
    preceding_window = full_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = struct(
        "term",
        zeroifnull(F.sum("amount").over(preceding_window)).alias("earlier"),
        F.sum("amount").over(full_window).alias("whole"),
    )
    slice_context = (
        terms.select(
            *_SLICE_KEY,
            zeroifnull(F.sum("length").over(preceding_window))
            .cast("int")
            .alias("ahead"),
            F.sum("length").over(full_window).cast("int").alias("kept_products"),
            sums.alias("sums"),
        )
        .groupBy(*_SLICE_KEY, "ahead", "kept_products")
        .agg(sort_array(collect_list("sums")).alias("sums"))
    )
    curve_args = map(col, ["chances", "ahead", "sums.earlier", "sums.whole"])
    curves = compute_slice_curves(*curve_args, tolerance).alias("curves")
    return slices.join(slice_context, _SLICE_KEY).select(
        "order_id", "product_ids", "ahead", "kept_products", curves
    )


def _with_choices(lists: DataFrame, none_chances: DataFrame | None = None) -> DataFrame:
    """Add ``choices``, an array of each choice's expected F1 in tie-breaking order."""
    if none_chances is None:
        lists = lists.withColumn("p_none", col("curves.p_none"))
    else:
        lists = lists.join(
            none_chances.select("order_id", "p_none"), "order_id", "left"
        )
        lists = lists.withColumn("p_none", coalesce("p_none", "curves.p_none"))
    f1_with_none = transform(
        "curves.beside_none",
        lambda partial_f1, index: partial_f1
        + 2 * col("p_none") / (col("ahead") + index + 2),
    )
    return lists.withColumn("choices", concat(f1_with_none, "curves.alone"))


def _choice_at(index: Column) -> tuple[Column, Column]:
    """Decode an index into ``choices`` as ``(k, with_none)``."""
    curve_length = size("product_ids") + 1
    return (col("ahead") + index % curve_length).cast("int"), index < curve_length


def _first_optimal_choice(max_f1: Column) -> Column:
    """Return the row's first choice tied with ``max_f1``, as a struct that sorts by preference."""
    thresholds = array_repeat(max_f1 - TIE_TOLERANCE, size("choices"))
    is_tied = zip_with(
        "choices", thresholds, lambda value, threshold: value >= threshold
    )

    def build_choice(index: Column) -> Column:
        k, with_none = _choice_at(index)
        value = get("choices", index)
        choice = struct(
            (~with_none).alias("omits_none"), k.alias("k"), value.alias("value")
        )
        return when(index >= 0, choice)

    return transform(
        array(array_position(is_tied, True).cast("int") - 1), build_choice
    )[0]


def _with_best_cut(
    ranked: OrderedGroups, none_chances: DataFrame | None, tolerance: float
) -> DataFrame:
    """Add ``cut``, the order's optimal choice, to every list or list slice."""
    lists = _with_choices(_whole_list_curves(ranked.ordinary, tolerance), none_chances)
    lists = lists.withColumn("cut", _first_optimal_choice(array_max("choices")))
    if ranked.sliced is None:
        return lists

    slices = materialize(
        _with_choices(_sliced_list_curves(ranked.sliced, tolerance), none_chances)
    )
    max_f1_by_order = slices.groupBy("order_id").agg(
        F.max(array_max("choices")).alias("peak")
    )
    best_cuts = (
        slices.join(repartition_for_skew_join(max_f1_by_order), "order_id")
        .groupBy("order_id")
        .agg(F.min(_first_optimal_choice(col("peak"))).alias("cut"))
    )
    return lists.unionByName(
        slices.join(repartition_for_skew_join(best_cuts), "order_id")
    )


def expected_f1_curve(
    predictions: DataFrame,
    floor: float = PROBABILITY_FLOOR,
    none_chances: DataFrame | None = None,
    hot: HotOrders | None = None,
) -> DataFrame:
    """Return the expected F1 of every choice for each order with a product above the floor."""
    ranked = ranked_lists(predictions, floor, hot)
    lists = _whole_list_curves(ranked.ordinary, EXACT_TOLERANCE)
    if ranked.sliced is not None:
        lists = lists.unionByName(_sliced_list_curves(ranked.sliced, EXACT_TOLERANCE))

    def build_curve_point(value: Column, index: Column) -> Column:
        k, with_none = _choice_at(index)
        return struct(
            k.alias("k"), with_none.alias("with_none"), value.alias("expected_f1")
        )

    # The curves of adjacent slices share a boundary point; filter out the duplicate.
    return (
        _with_choices(lists, none_chances)
        .select("order_id", "ahead", inline(transform("choices", build_curve_point)))
        .filter((col("k") > col("ahead")) | (col("k") == 0))
        .drop("ahead")
    )


def best_f1_cuts(
    predictions: DataFrame,
    floor: float = PROBABILITY_FLOOR,
    none_chances: DataFrame | None = None,
    tolerance: float = EXACT_TOLERANCE,
    hot: HotOrders | None = None,
) -> DataFrame:
    """Return each order's optimal choice. Ties prefer including None, then the smaller basket.

    ``none_chances`` (``order_id``, ``p_none``) overrides the probability of no reorder.
    ``tolerance`` is the relative error allowed in each expected F1. A larger tolerance reduces
    computation, and the selected basket is within twice the tolerance of the optimum.
    """
    ranked = ranked_lists(predictions, floor, hot)
    first_slices = _with_best_cut(ranked, none_chances, tolerance).filter("ahead = 0")
    return first_slices.select(
        "order_id",
        "kept_products",
        "p_none",
        col("cut.k").alias("best_k"),
        (~col("cut.omits_none")).alias("with_none"),
        col("cut.value").alias("expected_f1"),
    )


def f1_basket_items(
    predictions: DataFrame,
    floor: float = PROBABILITY_FLOOR,
    none_chances: DataFrame | None = None,
    hot: HotOrders | None = None,
) -> DataFrame:
    """Return each order's F1-optimal basket items. None is a null product at ``position`` 0."""
    selected_ids = F.slice(
        "product_ids", 1, greatest(col("cut.k") - col("ahead"), lit(0))
    )
    starts_with_none = ~col("cut.omits_none") & (col("ahead") == 0)
    items = _with_best_cut(
        ranked_lists(predictions, floor, hot), none_chances, EXACT_TOLERANCE
    ).select(
        "order_id",
        "ahead",
        when(starts_with_none, 0).otherwise(1).alias("first_step"),
        posexplode(array_prepend(selected_ids, lit(None).cast("long"))).alias(
            "step", "product_id"
        ),
    )
    return items.filter(col("step") >= col("first_step")).select(
        "order_id", "product_id", (col("ahead") + col("step")).alias("position")
    )


def f1_items_of_orders(predictions: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter predictions to the given orders, then return their F1-optimal basket items."""
    return f1_basket_items(
        filter_to_orders(predictions, orders), hot=find_hot_orders(predictions)
    )


def own_none_chances(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate each order's ``p_none`` as the fraction of its user's past orders with no reorder.

    First orders are excluded from the fraction because they cannot contain a reorder. Users with
    no other non-empty order produce no rows.
    """
    no_reorder_rates = (
        orders.filter(col("order_number") > 1)
        .join(cart_totals(lines), "order_id")
        .groupBy("user_id")
        .agg(avg((~col("has_reorder")).cast("int")).alias("p_none"))
    )
    return orders.join(repartition_for_skew_join(no_reorder_rates), "user_id").select(
        "order_id", "p_none"
    )
