"""Diff a feature store's target orders after a refresh or rebuild.

The diff is used to review a submission: it shows which orders were added or removed, and which have
changed candidates, labels or streaks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, struct, when, zeroifnull

from cartcast.operators.relational import LINE_KEY
from cartcast.operators.skew import materialize_in_small_tasks
from cartcast.sources.feature_store import FeatureStore, Snapshot

_OLD, _NEW = "old", "new"


def _find_possibly_changed_users(before: Snapshot, after: Snapshot) -> DataFrame | None:
    """Return the users that may differ between snapshots of one full build; ``None`` if any may."""
    patches = [snapshot for snapshot in (before, after) if snapshot.base]
    if not patches or (before.base or before) != (after.base or after):
        return None
    return max(patches, key=lambda patch: patch.number).table("users")


def _column_changed(name: str) -> Column:
    return ~col(_OLD)[name].eqNullSafe(col(_NEW)[name])


def diff_target_orders(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return one row per target order ``added``, ``removed`` or ``updated`` between two snapshots.

    Each row has the order's old and new user and split, the number of added and removed candidates,
    and the number of retained candidates whose label or streak changed. If the snapshots differ
    only by a patch, only rows for the patched users are compared.
    """
    users = _find_possibly_changed_users(before, after)
    old = col(_OLD)
    new = col(_NEW)

    def prepare_join_side(
        df: DataFrame, alias: str, keys: list[str], *columns: str
    ) -> DataFrame:
        filtered = df if users is None else df.join(users, "user_id", "left_semi")
        return filtered.select(*keys, struct(*columns).alias(alias))

    def select_candidates(snapshot: Snapshot, alias: str) -> DataFrame:
        return prepare_join_side(
            snapshot.features(), alias, LINE_KEY, "y", "order_streak"
        )

    def select_orders(snapshot: Snapshot, alias: str) -> DataFrame:
        return prepare_join_side(
            snapshot.targets(), alias, ["order_id"], "user_id", "split"
        )

    in_both = old.isNotNull() & new.isNotNull()
    change_conditions = {
        "candidates_added": old.isNull(),
        "candidates_removed": new.isNull(),
        "labels_changed": in_both & _column_changed("y"),
        "streaks_changed": in_both & _column_changed("order_streak"),
    }
    change_counts = materialize_in_small_tasks(
        select_candidates(before, _OLD)
        .join(select_candidates(after, _NEW), LINE_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .groupBy("order_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )
    change_type = (
        when(in_both, "updated").when(old.isNull(), "added").otherwise("removed")
    )
    return (
        select_orders(before, _OLD)
        .join(select_orders(after, _NEW), "order_id", "full")
        .join(change_counts, "order_id", "left")
        .filter(~old.eqNullSafe(new) | col("candidates_added").isNotNull())
        .select(
            "order_id",
            change_type.alias("change"),
            old["user_id"].alias("old_user_id"),
            new["user_id"].alias("new_user_id"),
            old["split"].alias("old_split"),
            new["split"].alias("new_split"),
            *(zeroifnull(name).alias(name) for name in change_conditions),
        )
    )


def get_latest_changes(store: FeatureStore) -> DataFrame:
    """Run :func:`diff_target_orders` on the previous and current snapshots; empty for the first."""
    current = store.snapshot()
    earlier = [
        snapshot for snapshot in store.history() if snapshot.number < current.number
    ]
    return diff_target_orders(earlier[-1] if earlier else current, current)
