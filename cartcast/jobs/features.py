"""Build the feature store from CSV tables, or reuse a complete one."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from cartcast.operators.features import candidate_features, with_extra_features
from cartcast.operators.history import TARGET_SPLITS, target_orders
from cartcast.operators.relational import union_all
from cartcast.session import run_concurrently
from cartcast.sources.csv_tables import Inputs, csv_paths, read_csv_table
from cartcast.sources.feature_store import FeatureStore
from cartcast.sources.folders import materialize, scratch_scope
from cartcast.sources.origins import describe_files, describe_function
from cartcast.sources.tables import InputTables

logger = logging.getLogger(__name__)

# Builds a DataFrame of custom features, keyed by any of user_id, product_id and order_id.
ExtraFeatures = Callable[[InputTables], DataFrame]


def load_csv_shop(spark: SparkSession, inputs: Inputs) -> InputTables:
    """Parse the four CSV tables once into columnar scratch tables and log their row counts."""

    def load_table(name: str) -> DataFrame:
        df = materialize(read_csv_table(spark, inputs, name))
        logger.info("%s: %d rows of %s", name, df.count(), ", ".join(df.columns))
        return df

    return InputTables(*run_concurrently(spark, load_table, InputTables._fields))


def select_target_orders(orders: DataFrame) -> DataFrame:
    """Select the target orders, with only the columns persisted in the feature store."""
    return target_orders(orders).select("order_id", "user_id", "split")


def describe_inputs(spark: SparkSession, inputs: Inputs) -> dict[str, str]:
    """Return a fingerprint of the source files for each input table."""
    paths = [csv_paths(inputs)[name] for name in InputTables._fields]
    return dict(
        zip(
            InputTables._fields,
            run_concurrently(spark, partial(describe_files, spark), paths),
        )
    )


def describe_extra_features(extra_features: Sequence[ExtraFeatures]) -> dict[str, str]:
    """Return the lineage metadata entry for a build's custom features."""
    return {"extra_features": ", ".join(map(describe_function, extra_features))}


def ensure_features(
    store: FeatureStore,
    load_tables: Callable[[], InputTables],
    rebuild: bool = False,
    extra_features: Sequence[ExtraFeatures] = (),
    fingerprint_inputs: Callable[[], dict[str, str]] = dict,
) -> bool:
    """Build the feature store if needed, and return whether the existing one was reused.

    ``load_tables`` and ``fingerprint_inputs`` are only called when building, so reusing a complete
    store needs no inputs. Inputs are fingerprinted first, so that changes made during the build
    can be detected later.
    """
    if store.is_complete() and not rebuild:
        logger.info("Reusing the features in %s", store.path)
        return True
    logger.info("Building the features in %s", store.folder)
    lineage = fingerprint_inputs() | describe_extra_features(extra_features)
    with scratch_scope(store.spark):
        tables = load_tables()
        extra_feature_tables = [builder(tables) for builder in extra_features]
        features = with_extra_features(candidate_features(tables), extra_feature_tables)
        store.write(features, lineage, targets=select_target_orders(tables.user_orders))
    return False


def find_changed_inputs(
    store: FeatureStore, inputs: Inputs, extra_features: Sequence[ExtraFeatures] = ()
) -> list[str]:
    """List the inputs (tables or ``extra_features``) changed since a complete store was built.

    Files are compared by name, size and modification time, without reading their contents. Inputs
    missing from the store's lineage metadata count as changed.
    """
    current = describe_inputs(store.spark, inputs) | describe_extra_features(
        extra_features
    )
    recorded = store.snapshot().origin
    return [
        name
        for name, fingerprint in current.items()
        if recorded.get(name) != fingerprint
    ]


def build_feature_store(
    spark: SparkSession,
    inputs: Inputs,
    output_folder: str,
    rebuild: bool = False,
    extra_features: Sequence[ExtraFeatures] = (),
    check_inputs: bool = False,
) -> FeatureStore:
    """Build the train and test features from CSV tables, unless they are stored already.

    A complete store is reused without checking for input changes, unless ``check_inputs`` is set.
    """
    store = FeatureStore(spark, output_folder)
    if check_inputs and not rebuild and store.is_complete():
        changed = find_changed_inputs(store, inputs, extra_features)
        logger.info(
            "Changed since the features were built: %s", ", ".join(changed) or "nothing"
        )
        rebuild = bool(changed)
    load, fingerprint = (
        partial(func, spark, inputs) for func in (load_csv_shop, describe_inputs)
    )
    ensure_features(store, load, rebuild, extra_features, fingerprint)
    return store


def summarize_store(store: FeatureStore) -> DataFrame:
    """Count candidates, target orders, candidates with a streak and positive labels per split."""
    return union_all(
        store.read(split).agg(
            lit(split).alias("split"),
            count("*").alias("candidates"),
            count_distinct("order_id").alias("target_orders"),
            count("order_streak").alias("with_streak"),
            when(lit(split == "train"), count_if(col("y") == 1)).alias("positives"),
        )
        for split in TARGET_SPLITS
    )
