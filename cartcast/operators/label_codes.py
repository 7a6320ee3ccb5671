"""Label encoding: map string labels to integer codes and back."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartcast.operators.skew import find_hot_keys, ordered_groups
from cartcast.session import cached
from cartcast.sources.folders import materialize


def fit_label_codes(df: DataFrame, column: str) -> DataFrame:
    """Map each distinct non-null value (``label``) to a 0-based ``code`` in code point order.

    The result is materialized so that Spark knows whether it is small enough to broadcast.
    """
    distinct_labels = df.select(
        lit(column).alias("source"), col(column).alias("label")
    ).distinct()
    with cached(distinct_labels.dropna()) as labels:
        ranked = ordered_groups(
            labels, ["source"], ["label"], find_hot_keys(labels, ["source"])
        )
        code = (col("place") - 1).cast("int")
        return materialize(ranked.numbered("place").select("label", code.alias("code")))


def encode(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Add the ``code`` for each row's label, or null if the label is not in ``codes``."""
    return df.join(codes.withColumnRenamed("label", column), column, "left")


def decode(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Look up the label for each row's ``code`` and add it as ``column``."""
    return df.join(codes.withColumnRenamed("label", column), "code", "left")
