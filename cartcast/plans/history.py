"""Query plans for product, user and order history statistics."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.history_table import write_order_history
from cartcast.operators import (
    demand,
    grouped,
    history,
    per_user,
    products,
    streaks,
    users,
)
from cartcast.sources.folders import scratch_folder
from cartcast.sources.tables import read_history, read_table, read_tables


def product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count, reorder count and reorder rate of every ordered product."""
    return products.product_stats(read_table(spark, folder, "prior_lines"))


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return product statistics for the full catalogue, with zeros for products never ordered."""
    return products.product_features(
        *read_tables(spark, folder, "products", "prior_lines")
    )


def aisle_reorder_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reorder rate of each aisle and of its department."""
    return products.aisle_reorder_rates(
        *read_tables(spark, folder, "products", "prior_lines")
    )


def top_reordered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most reordered products in each department."""
    return products.top_reordered_products(
        *read_tables(spark, folder, "products", "prior_lines")
    )


def approx_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate number of distinct buyers of each product."""
    return demand.approx_product_buyers(*read_history(spark, folder))


def user_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's order frequency and latest order."""
    return users.user_cadence(read_table(spark, folder, "user_orders"))


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five user features for every user with a purchase history."""
    return users.user_features(*read_history(spark, folder))


def user_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each user's purchased products into a sorted array."""
    return users.user_product_sets(*read_history(spark, folder))


def user_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchase count, last order and cart position sum per user and product."""
    return users.user_product_stats(*read_history(spark, folder))


def purchase_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first purchase, last purchase and longest gap per user and product in pandas."""
    return per_user.purchase_rhythms(*read_history(spark, folder))


def smoothed_reorder_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's position and running reorder rate by user, order and product.

    All three groupings use the same function.
    """
    return grouped.smoothed_reorder_rates(*read_history(spark, folder))


def order_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Join prior lines to their order headers, write them as sorted files and read them back."""
    return write_order_history(
        *read_history(spark, folder), scratch_folder(spark, "history")
    )


def weekday_hour_reorders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count, basket size and reorder rate by weekday and hour."""
    return history.weekday_hour_reorders(*read_history(spark, folder))


def recent_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of each user's last six orders."""
    return history.recent_order_lines(*read_history(spark, folder))


def recent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's last six orders, with each basket as an array."""
    return history.recent_baskets(*read_history(spark, folder))


def order_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the consecutive recent orders in which each user bought or skipped each product."""
    return streaks.order_streaks(*read_history(spark, folder))


def presence_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which of a user's recent orders contain each product."""
    return streaks.presence_grid(*read_history(spark, folder))


def presence_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recent orders in which a user started or stopped buying each product."""
    return streaks.presence_changes(*read_history(spark, folder))


def lifetime_purchase_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchase streaks per user and product over the full order history."""
    return streaks.lifetime_purchase_runs(*read_history(spark, folder))
