"""Data profiles and quality checks for validating a run."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import audits, label_codes, profiles
from cartcast.plans.candidates import candidate_features
from cartcast.sources.tables import (
    InputTables,
    read_history,
    read_input_tables,
    read_table,
    table_path,
)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the size, types, missing values and distinct values of the four raw input tables."""
    raw_tables = {
        name: spark.read.parquet(table_path(folder, name))
        for name in InputTables._fields
    }
    return profiles.table_profile(raw_tables)


def input_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each input constraint that the feature build relies on."""
    return audits.input_integrity_report(read_input_tables(spark, folder))


def reordered_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find prior lines whose reorder flag contradicts the user's earlier orders."""
    return audits.reordered_flag_audit(*read_history(spark, folder))


def eval_set_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode each order's ``eval_set`` and return the code with its decoded label."""
    orders = read_table(spark, folder, "user_orders")
    codes = label_codes.fit_label_codes(orders, "eval_set")
    encoded = label_codes.encode(orders, "eval_set", codes)
    return label_codes.decode(encoded, "decoded", codes).select(
        "order_id", "code", "decoded"
    )


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feature's missing values, range, moments and label correlation by split."""
    return profiles.feature_profile(candidate_features(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of every feature in both splits."""
    return profiles.approx_feature_quantiles(candidate_features(spark, folder))
