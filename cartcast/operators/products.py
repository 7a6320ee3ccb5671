"""Order and reorder statistics for products, aisles and departments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from cartcast.functions.numeric import rate
from cartcast.operators.relational import with_exchange_reuse, top_per_group
from cartcast.operators.skew import repartition_for_skew_join


def with_reorder_rate(counts: DataFrame) -> DataFrame:
    """Add the fraction of a product's lines that are reorders, or 0 if it has no lines."""
    return counts.withColumn(
        "product_reorder_rate", rate("product_reorders", "product_orders")
    )


def product_stats(lines: DataFrame) -> DataFrame:
    """Compute order and reorder statistics for every product in ``lines``, catalogued or not."""
    counts = lines.groupBy("product_id").agg(
        count("*").alias("product_orders"), F.sum("reordered").alias("product_reorders")
    )
    return with_reorder_rate(counts)


def with_product_stats(products: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join :func:`product_stats` onto the product hierarchy, filling nulls with 0."""
    product_hierarchy = products.select("product_id", "aisle_id", "department_id")
    return product_hierarchy.join(stats, "product_id", "left").fillna(0)


def product_features(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each catalogue product's aisle, department and statistics, filling nulls with 0."""
    return with_product_stats(products, product_stats(lines))


def aisle_reorder_rates(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each aisle's counts and reorder rate, along with its department's reorder rate."""
    aisles = with_exchange_reuse(
        product_features(products, lines)
        .groupBy("department_id", "aisle_id")
        .agg(
            count("*").alias("product_count"),
            count_if(col("product_orders") == 0).alias("never_ordered"),
            F.sum("product_orders").alias("line_count"),
            F.sum("product_reorders").alias("reorders"),
        )
    )
    department_rates = aisles.groupBy("department_id").agg(
        rate(F.sum("reorders"), F.sum("line_count")).alias("department_reorder_rate")
    )
    aisle_rates = aisles.withColumn("reorder_rate", rate("reorders", "line_count"))
    return aisle_rates.join(
        repartition_for_skew_join(department_rates), "department_id"
    )


def top_reordered_products(
    products: DataFrame, lines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each department's ``top_n`` most reordered products, breaking ties by lowest id."""
    purchased_products = products.fillna(0, "department_id").join(
        product_stats(lines), "product_id"
    )
    sort_keys = [desc("product_reorders"), "product_id"]
    return top_per_group(
        purchased_products, ["department_id"], sort_keys, top_n, "place"
    ).select(
        "department_id",
        "place",
        "product_id",
        "product_name",
        "product_reorders",
        "product_reorder_rate",
    )
