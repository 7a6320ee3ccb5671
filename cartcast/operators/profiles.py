"""Column-level profiling of the input tables and features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    get,
    inline,
    isnan,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cartcast.operators.features import FEATURES
from cartcast.operators.relational import union_all

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 4000


def _column_profile(table_name: str, table: DataFrame) -> DataFrame:
    column_stats = []
    for position, (name, data_type) in enumerate(table.dtypes, start=1):
        value = col(name)
        if data_type in ("float", "double"):
            value = when(~isnan(value), value)
        column_stats.append(
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(position).alias("column_position"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(value.isNull()).alias("missing_count"),
                count_distinct(value).alias("distinct_count"),
            )
        )
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, missing count and exact distinct count, in one scan per table."""
    return union_all(_column_profile(name, table) for name, table in tables.items())


def _feature_values() -> list[Column]:
    return [col(feature).cast("double") for feature in FEATURES]


def _feature_name() -> Column:
    return get(lit(list(FEATURES)), "feature_index").alias("feature")


def feature_profile(candidates: DataFrame) -> DataFrame:
    """Compute each feature's range, moments and label correlation per split, ignoring nulls."""
    value = col("value")
    label = when(value.isNotNull(), col("y"))
    both_vary = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = try_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    metrics = {
        "row_count": count("*"),
        "missing_count": count_if(value.isNull()),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": avg(value),
        "std_value": stddev_pop(value),
        "label_correlation": when(both_vary, correlation),
    }
    exploded_features = posexplode(array(*_feature_values())).alias(
        "feature_index", "value"
    )
    return (
        candidates.select("split", "y", exploded_features)
        .groupBy("split", "feature_index")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("split", _feature_name(), *metrics)
    )


def approx_feature_quantiles(
    candidates: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate each feature's percentiles per split from mergeable sketches built in one pass."""
    fractions, accuracy = lit([pct / 100 for pct in percentiles]), lit(accuracy)
    sketches = [
        struct(
            count(value).alias("value_count"),
            percentile_approx(value, fractions, accuracy).alias("quantiles"),
        )
        for value in _feature_values()
    ]
    by_percentile = map_from_arrays(lit(list(percentiles)), "sketch.quantiles")
    return (
        candidates.groupBy("split")
        .agg(array(*sketches).alias("sketches"))
        .select("split", posexplode("sketches").alias("feature_index", "sketch"))
        .select("*", explode(by_percentile).alias("pct", "quantile_value"))
        .select("split", _feature_name(), "pct", "sketch.value_count", "quantile_value")
    )
