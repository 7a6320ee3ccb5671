"""Join streaming order lines to their orders.

The join runs as a batch join within each micro-batch. A stream-stream join would send all lines of
an order to one task, whereas a batch join lets adaptive query execution (AQE) split a skewed order
or broadcast a small batch.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from cartcast.operators.history import purchase_history
from cartcast.operators.relational import LINE_KEY, PAIR_KEY
from cartcast.session import cached
from cartcast.sources.folders import materialize
from cartcast.sources.schemas import ORDER_LINES
from cartcast.sources.stored_table import StoredTable
from cartcast.streaming.runner import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    start_foreach_batch,
)

_ORDER_HEADER_COLUMNS = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
]


def maintain_history_lines(
    orders: DataFrame, lines: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Append each distinct order line once, as soon as both the line and its order have arrived.

    Both inputs are streams. Rows are deduplicated against earlier batches. Order headers are stored,
    and a line that arrives before its header is buffered in ``early_lines`` until it can be joined.
    """
    orders = orders.select(*_ORDER_HEADER_COLUMNS)
    table_by_order = partial(StoredTable, lines.sparkSession, lookup_by="order_id")
    history = table_by_order(f"{folder}/table", purchase_history(orders, lines).schema)
    headers = table_by_order(f"{folder}/headers", orders.schema)
    early_lines = table_by_order(f"{folder}/early_lines", ORDER_LINES, LINE_KEY)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.dropDuplicates(LINE_KEY))
        existing_headers = headers.lookup(incoming, before=batch_id)
        unseen_headers = incoming.filter("product_id IS NULL").join(
            existing_headers, "order_id", "left_anti"
        )
        new_headers = headers.write(unseen_headers, batch_id)
        all_headers = existing_headers.unionByName(new_headers)

        incoming_lines = incoming.filter("product_id IS NOT NULL").select(
            *ORDER_LINES.names
        )
        unmatched_lines = incoming_lines.join(all_headers, "order_id", "left_anti")
        released_lines = early_lines.lookup(new_headers, before=batch_id)
        buffer_changes = unmatched_lines.withColumn("released", lit(False)).unionByName(
            released_lines.withColumn("released", lit(True))
        )
        early_lines.write(buffer_changes, batch_id, deleted=col("released"))

        existing_lines = history.lookup(incoming_lines, before=batch_id)
        new_lines = incoming_lines.join(
            existing_lines, LINE_KEY, "left_anti"
        ).unionByName(released_lines)
        history.write(
            purchase_history(all_headers, new_lines.dropDuplicates(LINE_KEY)), batch_id
        )

    stream = lines.unionByName(orders, allowMissingColumns=True)
    return LiveTable(
        history,
        [start_foreach_batch(stream, join_batch, f"{folder}/checkpoint", trigger)],
    )


def _merge_pair_stats(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy(*PAIR_KEY).agg(
        F.sum("nb_orders").alias("nb_orders"),
        max_by("last_order_id", "last_order_number").alias("last_order_id"),
        F.max("last_order_number").alias("last_order_number"),
        F.sum("sum_pos_in_cart").alias("sum_pos_in_cart"),
    )


def _compute_pair_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return _merge_pair_stats(
        purchase_history(orders, lines).select(
            *PAIR_KEY,
            lit(1).alias("nb_orders"),
            col("order_id").alias("last_order_id"),
            col("order_number").alias("last_order_number"),
            col("add_to_cart_order").alias("sum_pos_in_cart"),
        )
    )


def maintain_user_product_stats(
    orders: StoredTable, lines: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Update each user-product pair's order count, last order and sum of cart positions.

    ``orders`` is a lookup table on ``order_id`` and ``lines`` is a stream. Each batch's aggregates
    are merged with the stored rows for the same pairs, and only those rows are upserted.
    """
    schema = _compute_pair_stats(orders.read(before=0), lines).schema
    table = StoredTable(
        lines.sparkSession, f"{folder}/table", schema, PAIR_KEY, "user_id"
    )

    def upsert_stats(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch_stats = materialize(_compute_pair_stats(orders.lookup(batch), batch))
        old_stats = table.lookup(batch_stats, before=batch_id).join(
            batch_stats, PAIR_KEY, "left_semi"
        )
        table.write(_merge_pair_stats(batch_stats.unionByName(old_stats)), batch_id)

    return LiveTable(
        table,
        [start_foreach_batch(lines, upsert_stats, f"{folder}/checkpoint", trigger)],
    )
