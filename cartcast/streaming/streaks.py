"""Incrementally update purchase streaks over a sliding window of each user's recent orders."""

from functools import partial

from pyspark.sql import DataFrame

from cartcast.jobs.refresh import apply_streak_changes
from cartcast.operators.history import RECENT_WINDOW, recent_orders
from cartcast.operators.relational import PAIR_KEY
from cartcast.operators.streaks import order_streaks, streak_changes
from cartcast.session import cached
from cartcast.sources.schemas import STREAKS
from cartcast.sources.stored_table import StoredTable
from cartcast.streaming.runner import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    start_foreach_batch,
)


def maintain_order_streaks(
    orders: DataFrame,
    lines: StoredTable,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    window: int = RECENT_WINDOW,
) -> LiveTable:
    """Recompute the streaks of the users in each micro-batch of ``orders``.

    ``lines`` is a lookup table on ``order_id``. State holds only each user's latest ``window``
    orders. A late order is ranked by order number, and dropped if it falls outside the window.
    """
    orders = orders.select("user_id", "order_id", "order_number")
    table_by_user = partial(StoredTable, orders.sparkSession, lookup_by="user_id")
    windows = table_by_user(
        f"{folder}/windows", recent_orders(orders).schema, ["user_id", "recency"]
    )
    streaks = table_by_user(f"{folder}/table", STREAKS, PAIR_KEY)

    def update_streaks(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            old_orders = windows.lookup(batch, before=batch_id).drop("recency")
            current_orders = windows.write(
                recent_orders(batch.unionByName(old_orders), window), batch_id
            )
        old_streaks = streaks.lookup(current_orders, before=batch_id)
        changes = streak_changes(
            old_streaks,
            order_streaks(current_orders, lines.lookup(current_orders), window),
        )
        apply_streak_changes(streaks, changes, batch_id)

    return LiveTable(
        streaks,
        [start_foreach_batch(orders, update_streaks, f"{folder}/checkpoint", trigger)],
    )
