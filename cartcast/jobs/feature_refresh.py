"""Incrementally refresh a feature store, at a cost that scales with the delivered data.

Each build tracks the files it has processed. A refresh considers only records from new files: it
recomputes features for the affected users, adjusts product counts for the added and replaced order
lines, and writes a patch. The base tables are scanned for those users' rows, but only matching rows
are shuffled or written. Once the patch grows too large, it is compacted into a full build.
A delivery that affects a large fraction of users triggers a full rebuild from the merged tables.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartcast.jobs.features import (
    ExtraFeatures,
    describe_extra_features,
    ensure_features,
    select_target_orders,
)
from cartcast.jobs.loads import ingest_files
from cartcast.jobs.refresh import find_affected_users
from cartcast.operators.features import (
    CANDIDATE_COLUMNS,
    candidate_features,
    with_extra_features,
    refresh_product_features,
)
from cartcast.operators.history import strict_sequence
from cartcast.operators.products import (
    with_product_stats,
    product_stats,
    with_reorder_rate,
)
from cartcast.operators.relational import LINE_KEY, union_all
from cartcast.operators.sieve import split_by_bloom_filter, filter_by_keys
from cartcast.operators.skew import hint_sort_merge_if_large
from cartcast.session import run_concurrently
from cartcast.sources.deliveries import LAYOUTS, get_latest_records
from cartcast.sources.feature_store import FeatureStore, Snapshot
from cartcast.sources.folders import materialize, scratch_scope
from cartcast.sources.tables import InputTables, create_empty_df

logger = logging.getLogger(__name__)

# Maximum number of users in a patch, as a fraction of the target orders in its base build.
MAX_PATCH_FRACTION = 0.25

# Above this ratio of affected users to target orders, filtering moves more data than a rebuild.
REBUILD_FRACTION = 1 / 3

_COUNT_COLUMNS = ["product_orders", "product_reorders"]


class _AcceptedRecords(NamedTuple):
    """Accepted records for each file kind."""

    orders: DataFrame
    order_lines: DataFrame
    products: DataFrame

    def files(self) -> DataFrame:
        return union_all(records.select("file_id") for records in self).distinct()

    def joined(self, files: DataFrame, how: str) -> Self:
        return _AcceptedRecords(
            *(records.join(files, "file_id", how) for records in self)
        )


def _merged(base: DataFrame, updates: DataFrame, kind: str) -> DataFrame:
    """Upsert the latest update per key into ``base``, replacing all existing rows for that key."""
    latest = materialize(get_latest_records(updates, kind).select(*base.columns))
    unchanged = base.join(
        hint_sort_merge_if_large(latest), list(LAYOUTS[kind].key), "left_anti"
    )
    return unchanged.unionByName(latest)


def _merge_by_order(base: DataFrame, updates: DataFrame, kind: str) -> DataFrame:
    """Upsert orders or lines, joining and materializing only Bloom filter matches on order_id."""
    possible_matches, unmatched = split_by_bloom_filter(base, updates, "order_id")
    return unmatched.unionByName(materialize(_merged(possible_matches, updates, kind)))


def _merge_shop(tables: InputTables, records: _AcceptedRecords) -> InputTables:
    return tables._replace(
        user_orders=_merge_by_order(tables.user_orders, records.orders, "orders"),
        prior_lines=_merge_by_order(
            tables.prior_lines, records.order_lines, "order_lines"
        ),
    )


def _merge_shop_for_users(
    users: DataFrame, tables: InputTables, records: _AcceptedRecords
) -> InputTables:
    """Upsert orders and lines for the given users, filtering out the rest before any shuffle."""
    orders = _merged(
        filter_by_keys(tables.user_orders, users, ["user_id"]), records.orders, "orders"
    )
    orders = materialize(orders.join(users, "user_id", "left_semi"))
    line_tables = tables.prior_lines, records.order_lines, tables.train_lines
    *merge_inputs, train_lines = (
        filter_by_keys(df, orders, ["order_id"]) for df in line_tables
    )
    return tables._replace(
        user_orders=orders,
        prior_lines=materialize(_merged(*merge_inputs, "order_lines")),
        train_lines=materialize(train_lines),
    )


def _update_product_counts(
    counts: DataFrame, lines: DataFrame, processed: DataFrame, new: DataFrame
) -> DataFrame:
    """Apply the delta from ``new`` records to product counts that already include ``processed``."""
    keys = materialize(new.select(*LINE_KEY).distinct())
    lines, processed = (filter_by_keys(df, keys, LINE_KEY) for df in (lines, processed))
    replaced_counts = product_stats(_merged(lines, processed, "order_lines"))
    added_counts = product_stats(
        get_latest_records(processed.unionByName(new), "order_lines")
    )
    retractions = replaced_counts.withColumns(
        {name: -col(name) for name in _COUNT_COLUMNS}
    )
    grouped = union_all([counts, retractions, added_counts]).groupBy("product_id")
    return with_reorder_rate(
        grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def _validate_extra_features(
    snapshot: Snapshot, extra_features: Sequence[ExtraFeatures]
) -> None:
    extra_cols = [
        name
        for name in snapshot.own_features().columns
        if name not in CANDIDATE_COLUMNS
    ]
    if extra_cols and not extra_features:
        raise ValueError(
            f"{snapshot.path} holds {', '.join(extra_cols)}: pass their extra_features too"
        )


def _rebuild_store(
    store: FeatureStore,
    tables: InputTables,
    records: _AcceptedRecords,
    extra_features: Sequence[ExtraFeatures],
) -> None:
    merged = _merge_shop(tables, records)
    counts = materialize(product_stats(merged.prior_lines))
    product_features = materialize(with_product_stats(merged.products, counts))
    features = candidate_features(merged, strict_sequence(), product_features)
    store.write(
        with_extra_features(features, [builder(merged) for builder in extra_features]),
        store.snapshot().origin | describe_extra_features(extra_features),
        files=records.files(),
        counts=counts,
        targets=select_target_orders(merged.user_orders),
    )


def _refresh_incrementally(
    store: FeatureStore,
    tables: InputTables,
    records: _AcceptedRecords,
    new_files: DataFrame,
    extra_features: Sequence[ExtraFeatures],
) -> None:
    snapshot = store.snapshot()
    tables = tables._replace(
        products=_merged(tables.products, records.products, "products")
    )
    new, processed = (
        records.joined(new_files, how) for how in ("left_semi", "left_anti")
    )
    affected_users = find_affected_users(
        [new.orders, new.order_lines], [tables.user_orders, records.orders]
    )
    logger.info(
        "Building the features of %d users anew",
        affected_count := affected_users.count(),
    )

    def exclude_affected(df: DataFrame) -> DataFrame:
        return df.join(affected_users, "user_id", "left_anti")

    base = snapshot.base or snapshot
    target_count = base.targets().count()
    patch_users = (
        affected_users.union(exclude_affected(snapshot.table("users")))
        if snapshot.base
        else affected_users
    )
    is_patch = (
        not extra_features and patch_users.count() <= MAX_PATCH_FRACTION * target_count
    )
    if not is_patch and affected_count > REBUILD_FRACTION * target_count:
        logger.info("They are so many that all other users are built along with them")
        _rebuild_store(store, tables, records, extra_features)
        return

    counts = snapshot.table("counts") or product_stats(tables.prior_lines)
    counts = materialize(
        _update_product_counts(
            counts, tables.prior_lines, processed.order_lines, new.order_lines
        )
    )
    product_features = materialize(with_product_stats(tables.products, counts))
    affected_inputs = _merge_shop_for_users(affected_users, tables, records)
    updated_features = candidate_features(
        affected_inputs, strict_sequence(), product_features
    )
    targets = select_target_orders(affected_inputs.user_orders)

    aux_tables = {"files": records.files(), "counts": counts}
    if is_patch:
        if snapshot.base:
            updated_features = updated_features.unionByName(
                exclude_affected(snapshot.own_features())
            )
            targets = targets.unionByName(exclude_affected(snapshot.table("targets")))
        aux_tables |= {
            "targets": targets,
            "users": patch_users,
            "figures": product_features,
        }
        store.write(updated_features, snapshot.origin, base, **aux_tables)
        return

    unaffected = exclude_affected(snapshot.features().select(*CANDIDATE_COLUMNS))
    features = updated_features.unionByName(
        refresh_product_features(unaffected, product_features)
    )
    if extra_features:
        merged = _merge_shop(tables, records)
        features = with_extra_features(
            features, [builder(merged) for builder in extra_features]
        )
    aux_tables["targets"] = targets.unionByName(exclude_affected(snapshot.targets()))
    store.write(
        features,
        snapshot.origin | describe_extra_features(extra_features),
        **aux_tables,
    )


def refresh_features(
    tables: InputTables,
    files: DataFrame,
    folder: str,
    extra_features: Sequence[ExtraFeatures] = (),
) -> DataFrame:
    """Refresh the feature store to match a full build on the merged tables, and return its rows.

    ``tables`` holds the original inputs, before any deliveries. Files may arrive in any order and
    across any number of runs. Both splits and the target orders are updated atomically, and only
    if there are new records.

    If the store was built with ``extra_features``, pass them again here. They may depend on any
    row, so they are recomputed from the complete merged tables and a full build is written.
    """
    spark = files.sparkSession
    store = FeatureStore(files.sparkSession, folder)
    ensure_features(store, lambda: tables, extra_features=extra_features)
    _validate_extra_features(store.snapshot(), extra_features)

    def ingest(kind: str) -> DataFrame:
        return ingest_files(files, kind, f"{folder}/deliveries").accepted

    records = _AcceptedRecords(
        *run_concurrently(spark, ingest, _AcceptedRecords._fields)
    )
    processed_files = store.snapshot().table("files") or create_empty_df(
        spark, "file_id long"
    )
    with scratch_scope(spark):
        new_files = materialize(
            records.files().join(processed_files, "file_id", "left_anti")
        )
        if not new_files.isEmpty():
            _refresh_incrementally(store, tables, records, new_files, extra_features)
    return store.read()
