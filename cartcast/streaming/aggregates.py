"""Streaming aggregations that reuse the batch operators, backed by Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from cartcast.operators.products import product_stats
from cartcast.operators.users import user_cadence
from cartcast.sources.deliveries import (
    ORIGIN_COLUMNS,
    accepted_records,
    parse_records,
    rejected_records,
)
from cartcast.sources.schemas import ORDERS, QUARANTINE
from cartcast.sources.stored_table import StoredTable
from cartcast.streaming.runner import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    maintain_aggregate,
    start_foreach_batch,
)


def maintain_product_stats(
    lines: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Update each product's line count, reorder count and reorder rate as order lines arrive."""
    return maintain_aggregate(product_stats(lines), ["product_id"], folder, trigger)


def maintain_user_cadence(
    orders: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Update each user's order count, mean interval and latest order, in any arrival order."""
    return maintain_aggregate(user_cadence(orders), ["user_id"], folder, trigger)


def maintain_order_versions(
    files: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Maintain the latest version of each delivered order, with a version count in ``versions``.

    Versions are ordered by export time, not arrival. Malformed records go to ``<folder>/quarantine``.
    """
    parsed = parse_records(files, "orders")
    value_columns = [name for name in ORDERS.names if name != "order_id"]
    latest_orders = (
        accepted_records(parsed)
        .groupBy("order_id")
        .agg(
            F.max(struct(*ORIGIN_COLUMNS, *value_columns)).alias("newest"),
            count("*").alias("versions"),
        )
        .select(
            "order_id",
            *(f"newest.{name}" for name in value_columns),
            "newest.file_id",
            "versions",
        )
    )
    orders = maintain_aggregate(latest_orders, ["order_id"], folder, trigger)
    quarantine = StoredTable(files.sparkSession, f"{folder}/quarantine", QUARANTINE)
    quarantine_query = start_foreach_batch(
        rejected_records(parsed),
        quarantine.write,
        f"{folder}/quarantine_checkpoint",
        trigger,
    )
    return LiveTable(orders.table, [*orders.queries, quarantine_query])
