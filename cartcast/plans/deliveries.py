"""Queries that ingest delivered CSV files and refresh the downstream tables."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import refresh
from cartcast.jobs.feature_refresh import refresh_features
from cartcast.jobs.loads import ingest_files
from cartcast.jobs.store_changes import get_latest_changes
from cartcast.jobs.submission import submit_from_store
from cartcast.models.recipes import BOOSTING_ROUNDS, Recipe
from cartcast.sources.deliveries import build_load_audit
from cartcast.sources.feature_store import FeatureStore
from cartcast.sources.folders import scratch_folder
from cartcast.sources.tables import read_input_tables, read_table, read_tables


def _load_delivery(
    spark: SparkSession, folder: str, kind: str, store: str | None
) -> DataFrame:
    files = read_table(spark, folder, "csv_files")
    load_result = ingest_files(files, kind, store or scratch_folder(spark, "load"))
    return load_result.accepted.drop("exported_at")


def orders_csv_load(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Load the delivered order files and return the valid records."""
    return _load_delivery(spark, folder, "orders", store)


def order_lines_csv_load(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Load the delivered order-line files and return the valid records."""
    return _load_delivery(spark, folder, "order_lines", store)


def products_csv_load(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Load the delivered product catalogue files and return the valid records."""
    return _load_delivery(spark, folder, "products", store)


def csv_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total and rejected records in each delivered file."""
    return build_load_audit(read_table(spark, folder, "csv_files"))


def orders_upsert(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Upsert all deliveries into the orders, marking each order as kept, updated or inserted."""
    tables = read_tables(spark, folder, "user_orders", "csv_files")
    return refresh.upsert_orders(*tables, store or scratch_folder(spark, "orders"))


def product_features_refresh(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Apply all deliveries and return the product features with their count deltas."""
    tables = read_tables(spark, folder, "products", "prior_lines", "csv_files")
    return refresh.refresh_product_features(
        *tables, store or scratch_folder(spark, "products")
    )


def order_streak_refresh(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Apply the deliveries and return the inserted, updated and deleted streaks."""
    tables = read_tables(spark, folder, "user_orders", "prior_lines", "csv_files")
    return refresh.refresh_streaks(*tables, store or scratch_folder(spark, "streaks"))


def feature_store_refresh(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Apply all deliveries to the feature store and return the train and test features."""
    tables = read_input_tables(spark, folder)
    files = read_table(spark, folder, "csv_files")
    return refresh_features(tables, files, store or scratch_folder(spark, "features"))


def refreshed_target_orders(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Refresh the feature store and return its train and test orders."""
    store = store or scratch_folder(spark, "features")
    feature_store_refresh(spark, folder, store)
    return FeatureStore(spark, store).snapshot().candidate_counts()


def refreshed_target_changes(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return the train and test orders added, removed or changed by the latest deliveries."""
    store = store or scratch_folder(spark, "features")
    feature_store_refresh(spark, folder, store)
    return get_latest_changes(FeatureStore(spark, store))


def refreshed_store_submission(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Refresh the feature store and return each current test order's basket and shortlist."""
    store = store or scratch_folder(spark, "submission")
    feature_store_refresh(spark, folder, store)
    return submit_from_store(
        spark, store, store, Recipe().with_rounds(rounds)
    ).explained()
