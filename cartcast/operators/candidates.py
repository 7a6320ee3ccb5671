"""Candidate generation: pair each target order with every product its user previously bought."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cartcast.operators.history import target_orders
from cartcast.operators.relational import LINE_KEY
from cartcast.operators.skew import materialize_in_small_tasks, hint_sort_merge_if_large
from cartcast.operators.users import bought_pairs


def with_label(pairs: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Add the label ``y``: 1 if the order contains the product, otherwise 0."""
    positives = train_lines.select(*LINE_KEY).distinct().withColumn("y", lit(1))
    return pairs.join(hint_sort_merge_if_large(positives), LINE_KEY, "left").fillna(
        0, "y"
    )


def with_train_label(candidates: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Add the label ``y`` to train candidates. It is null for test, whose carts are unknown."""
    train_label = when(col("split") == "train", col("y"))
    return with_label(candidates, train_lines).withColumn("y", train_label)


def labelled_candidates(
    orders: DataFrame, lines: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Return all candidates with their split and label. Products new to the user are excluded."""
    candidates = hint_sort_merge_if_large(bought_pairs(orders, lines)).join(
        target_orders(orders), "user_id"
    )
    labelled = with_train_label(
        candidates.select(*LINE_KEY, "user_id", "split"), train_lines
    )
    return materialize_in_small_tasks(labelled)
