"""Incrementally refresh stored tables from delivered files.

Each job takes the baseline tables, a set of delivered files and a dedicated folder. The first run
stores the result computed from the baseline tables. Every run appends the files' records to those
already ingested and writes only the changed rows. Files can therefore arrive in any order, across
any number of runs, and applying a file is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from cartcast.jobs.loads import ingest_files
from cartcast.operators.history import with_finite_gap
from cartcast.operators.products import product_stats, with_reorder_rate
from cartcast.operators.relational import LINE_KEY, PAIR_KEY, union_all
from cartcast.operators.sieve import filter_by_keys
from cartcast.operators.skew import repartition_for_skew_join
from cartcast.operators.streaks import order_streaks, streak_changes
from cartcast.session import run_concurrently
from cartcast.sources.deliveries import ORIGIN_COLUMNS, get_latest_records
from cartcast.sources.folders import materialize
from cartcast.sources.schemas import RECORD_ORIGIN
from cartcast.sources.stored_table import StoredTable


def _initialize_and_ingest(
    baseline: DataFrame,
    keys: Sequence[str],
    files: DataFrame,
    kinds: Sequence[str],
    folder: str,
) -> tuple[StoredTable, list[DataFrame]]:
    """Initialize the table from the baseline if needed, and ingest each file kind concurrently."""
    table = StoredTable(files.sparkSession, f"{folder}/table", baseline.schema, keys)

    def make_ingest_step(kind: str) -> Callable[[], DataFrame]:
        return lambda: ingest_files(files, kind, f"{folder}/deliveries").accepted

    steps = [make_ingest_step(kind) for kind in kinds]
    if not table.exists():
        steps.append(lambda: table.write(baseline))
    return (
        table,
        run_concurrently(table.spark, lambda step: step(), steps)[: len(kinds)],
    )


def _filter_by_files(records: DataFrame, files: DataFrame) -> DataFrame:
    return records.join(files.select("file_id"), "file_id", "left_semi")


def upsert_orders(orders: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Upsert delivered orders into the stored table and return all orders with their ``outcome``.

    The latest version of an order replaces the entire row. Orders are never deleted.
    """
    baseline = with_finite_gap(orders).withColumns(
        {"outcome": lit("kept"), "origin": lit(None).cast(RECORD_ORIGIN)}
    )
    table, (delivered,) = _initialize_and_ingest(
        baseline, ["order_id"], files, ["orders"], folder
    )
    stored = table.read().select(
        "order_id",
        col("outcome").alias("stored_as"),
        col("origin").alias("stored_origin"),
    )
    outcome = when(col("stored_as").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    table.write(
        get_latest_records(_filter_by_files(delivered, files), "orders")
        .withColumn("origin", struct(*ORIGIN_COLUMNS))
        .join(stored, "order_id", "left")
        .filter(col("stored_origin").isNull() | (col("origin") > col("stored_origin")))
        .withColumn("outcome", outcome)
    )
    return table.read().drop("origin")


def _compute_line_deltas(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return per-product line and reorder deltas: delivered rows minus replaced baseline rows."""
    latest_lines = get_latest_records(delivered, "order_lines")
    replaced = lines.join(
        repartition_for_skew_join(delivered.select(*LINE_KEY).distinct()), LINE_KEY
    )
    signed_lines = union_all(
        df.select("product_id", "reordered", lit(sign).cast("long").alias("sign"))
        for df, sign in [(latest_lines, 1), (replaced, -1)]
    )
    return signed_lines.groupBy("product_id").agg(
        F.sum("sign").alias("orders_change"),
        F.sum(col("sign") * col("reordered")).alias("reorders_change"),
    )


def _select_catalog_attributes(products: DataFrame) -> DataFrame:
    catalog = products.select("product_id", "aisle_id", "department_id").fillna(0)
    return catalog.withColumn("catalogued", lit(True))


def _compute_product_updates(
    stored: DataFrame, catalog: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Apply all delivered catalog attributes and line deltas, and return the rows that changed."""
    before = col("before")

    def resolve_attribute(name: str, default: int | bool) -> Column:
        return coalesce(name, before[name], lit(default))

    def recompute_count(count_col: str, delta_col: str) -> Column:
        return zeroifnull(before[count_col] - before[delta_col]) + zeroifnull(delta_col)

    updated_columns = {
        "aisle_id": resolve_attribute("aisle_id", 0),
        "department_id": resolve_attribute("department_id", 0),
        "catalogued": resolve_attribute("catalogued", False),
        "product_orders": recompute_count("product_orders", "orders_change"),
        "product_reorders": recompute_count("product_reorders", "reorders_change"),
        "orders_change": zeroifnull("orders_change"),
        "reorders_change": zeroifnull("reorders_change"),
    }
    row = struct(*stored.columns)
    updated = (
        catalog.join(deltas, "product_id", "full")
        .join(stored.select("product_id", row.alias("before")), "product_id", "left")
        .withColumns(updated_columns)
    )
    return with_reorder_rate(updated).filter(~row.eqNullSafe(before))


def refresh_product_features(
    products: DataFrame, lines: DataFrame, files: DataFrame, folder: str
) -> DataFrame:
    """Apply delivered products and lines to the stored product features and return the result.

    ``orders_change`` and ``reorders_change`` are relative to the baseline lines. Counts are also
    stored for uncatalogued products, so they are correct if such a product is delivered later.
    """
    zero_delta = lit(0).cast("long")
    baseline = (
        _select_catalog_attributes(products)
        .join(product_stats(lines), "product_id", "full")
        .fillna(0)
        .fillna(False, "catalogued")
        .withColumns({"orders_change": zero_delta, "reorders_change": zero_delta})
    )
    table, (new_products, new_lines) = _initialize_and_ingest(
        baseline, ["product_id"], files, ["products", "order_lines"], folder
    )
    catalog = _select_catalog_attributes(get_latest_records(new_products, "products"))
    table.write(
        _compute_product_updates(
            table.read(), catalog, _compute_line_deltas(lines, new_lines)
        )
    )
    return table.read().filter("catalogued").drop("catalogued")


def apply_streak_changes(
    table: StoredTable, changes: DataFrame, version: int | None = None
) -> None:
    """Apply rows from :func:`streak_changes` to a stored streak table."""
    updates = changes.withColumnRenamed("new_streak", "order_streak")
    table.write(updates, version, deleted=col("outcome") == "deleted")


def find_affected_users(
    records: Sequence[DataFrame], orders: Sequence[DataFrame]
) -> DataFrame:
    """Return the users who own any version of an order referenced by ``records``."""
    order_ids = materialize(
        union_all(df.select("order_id") for df in records).distinct()
    )
    owners = union_all(df.select("order_id", "user_id") for df in orders)
    return materialize(
        filter_by_keys(owners, order_ids, ["order_id"]).select("user_id").distinct()
    )


def refresh_streaks(
    orders: DataFrame, lines: DataFrame, files: DataFrame, folder: str
) -> DataFrame:
    """Recompute the stored streaks of users affected by the files and return the changes.

    A file affects every current or previous owner of an order that it references.
    """
    table, (new_orders, new_lines) = _initialize_and_ingest(
        order_streaks(orders, lines), PAIR_KEY, files, ["orders", "order_lines"], folder
    )
    records = [_filter_by_files(df, files) for df in (new_orders, new_lines)]
    user_ids = find_affected_users(records, [orders, new_orders])

    unchanged_orders = orders.join(
        new_orders.select("order_id").distinct(), "order_id", "left_anti"
    )
    merged_orders = union_all(
        df.select("user_id", "order_id", "order_number")
        for df in (unchanged_orders, get_latest_records(new_orders, "orders"))
    )
    merged_lines = union_all(df.select(*LINE_KEY) for df in (lines, new_lines))
    user_orders = repartition_for_skew_join(
        merged_orders.join(user_ids, "user_id", "left_semi")
    )
    old_streaks = table.read().join(user_ids, "user_id", "left_semi")
    changes = materialize(
        streak_changes(old_streaks, order_streaks(user_orders, merged_lines))
    )
    apply_streak_changes(table, changes)
    return changes
