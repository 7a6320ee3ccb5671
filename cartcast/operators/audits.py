"""Data quality checks for the inputs of the feature build."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from cartcast.functions.numeric import finite_or_null
from cartcast.operators.history import TARGET_SPLITS, orders_in_split, purchase_history
from cartcast.operators.relational import (
    LINE_KEY,
    PAIR_KEY,
    with_exchange_reuse,
    union_all,
)
from cartcast.operators.skew import repartition_for_skew_join
from cartcast.operators.users import bought_pairs
from cartcast.sources.tables import InputTables


def _count_violations(
    rows: DataFrame, table_name: str, **violations: Column
) -> DataFrame:
    """Return one report row per check, with its total violation count."""
    checks = [
        struct(
            lit(table_name).alias("table_name"),
            lit(check).alias("check_name"),
            zeroifnull(F.sum(violation_expr.cast("long"))).alias("violations"),
        )
        for check, violation_expr in violations.items()
    ]
    return rows.agg(array(*checks).alias("checks")).select(inline("checks"))


def _order_checks(orders: DataFrame, lines: DataFrame) -> DataFrame:
    eval_set = col("eval_set")
    gap = finite_or_null(col("days_since_prior_order"))
    has_valid_time = col("order_dow").between(0, 6) & col("order_hour_of_day").between(
        0, 23
    )
    row_checks = {
        "unknown_eval_set": ~eval_set.isin("prior", *TARGET_SPLITS),
        "clock_out_of_range": ~has_valid_time,
        "missing_gap": (col("order_number") > 1) & gap.isNull(),
        "empty_order": (eval_set == "prior") & col("count").isNull(),
    }
    is_sequential = (
        (F.min("order_number") == 1)
        & (F.max("order_number") == count("*"))
        & (count_distinct("order_number") == count("*"))
    )
    user_stats = (
        orders.join(lines.groupBy("order_id").count(), "order_id", "left")
        .groupBy("user_id")
        .agg(
            *(
                count_if(is_violation).alias(check)
                for check, is_violation in row_checks.items()
            ),
            is_sequential.alias("numbered_from_one"),
            count_if(eval_set.isin(*TARGET_SPLITS)).alias("targets"),
            count("count").alias("filled_orders"),
        )
    )
    return _count_violations(
        user_stats,
        "user_orders",
        **{check: col(check) for check in row_checks},
        broken_numbering=~col("numbered_from_one"),
        not_one_target=col("targets") != 1,
        target_without_history=when(col("filled_orders") == 0, col("targets")),
    )


def _line_checks(tables: InputTables, table_name: str) -> DataFrame:
    lines = getattr(tables, table_name)
    line_count = col("count")

    def find_orphan_keys(key: str, reference: DataFrame) -> DataFrame:
        return lines.groupBy(key).count().join(reference, key, "left_anti")

    return union_all(
        [
            _count_violations(
                lines.groupBy(*LINE_KEY).count(),
                table_name,
                repeated_line=line_count - 1,
            ),
            _count_violations(
                find_orphan_keys("order_id", tables.user_orders),
                table_name,
                unknown_order=line_count,
            ),
            _count_violations(
                find_orphan_keys("product_id", tables.products),
                table_name,
                unknown_product=line_count,
            ),
        ]
    )


def input_integrity_report(tables: InputTables) -> DataFrame:
    """Count the violations of thirteen key, range and referential integrity checks."""
    return union_all(
        [
            _order_checks(tables.user_orders, tables.prior_lines),
            _line_checks(tables, "prior_lines"),
            _line_checks(tables, "train_lines"),
        ]
    )


def reordered_flag_audit(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines whose ``reordered`` flag is inconsistent with the user's earlier orders."""
    history = with_exchange_reuse(
        purchase_history(orders, lines).select(
            *LINE_KEY, "user_id", "order_number", "reordered"
        )
    )
    first_purchases = history.groupBy(*PAIR_KEY).agg(
        F.min("order_number").alias("first_order_number")
    )
    expected = (col("order_number") > col("first_order_number")).cast("int")
    # A plain != would push null filters down into one branch and prevent exchange reuse.
    return (
        history.join(repartition_for_skew_join(first_purchases), PAIR_KEY)
        .filter(~expected.eqNullSafe(col("reordered")))
        .select(
            *LINE_KEY,
            "user_id",
            "order_number",
            "first_order_number",
            "reordered",
            expected.alias("expected_flag"),
        )
        .dropDuplicates(LINE_KEY)
    )


def submission_template_check(
    template: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile the template with the test orders, giving each a status and candidate count."""
    candidate_counts = (
        bought_pairs(orders, lines)
        .groupBy("user_id")
        .agg(count("*").alias("candidates"))
    )
    test_orders = (
        orders_in_split(orders, "test")
        .join(repartition_for_skew_join(candidate_counts), "user_id", "left")
        .select("order_id", zeroifnull("candidates").alias("candidates"))
    )
    status = (
        when(col("candidates").isNull(), "not_a_test_order")
        .when(col("listed").isNull(), "not_in_template")
        .when(col("candidates") == 0, "no_history")
        .otherwise("ok")
    )
    return (
        template.select("order_id", lit(True).alias("listed"))
        .join(test_orders, "order_id", "full")
        .select("order_id", status.alias("status"), "candidates")
    )
