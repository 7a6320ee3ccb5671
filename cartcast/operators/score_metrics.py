"""Evaluate predicted probabilities against the labels of the train orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit, try_divide

from cartcast.functions.scores import clip_probability, log_loss, probability_or_null
from cartcast.operators.candidates import with_label
from cartcast.operators.history import filter_to_orders, orders_in_split
from cartcast.operators.predictions import SCORE_COLUMNS
from cartcast.operators.relational import LINE_KEY
from cartcast.operators.skew import find_hot_keys, ordered_groups
from cartcast.sources.folders import materialize


def labelled_scores(
    scores: DataFrame,
    orders: DataFrame,
    train_lines: DataFrame,
    columns: Sequence[str] = SCORE_COLUMNS,
) -> DataFrame:
    """Return deduplicated scores of train orders with label ``y``. Invalid scores become null."""
    train_scores = filter_to_orders(scores, orders_in_split(orders, "train"))
    deduplicated = train_scores.groupBy(*LINE_KEY).agg(
        *(F.max(probability_or_null(col(column))).alias(column) for column in columns)
    )
    return with_label(deduplicated, train_lines)


def score_quality(labelled: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Compute log loss, Brier score and exact AUC for each score column, ignoring null scores.

    Rows are first counted per distinct score. AUC is then computed from a cumulative sum in score
    order, which is split into slices when a column has many distinct scores.
    """
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    score_counts = materialize(
        labelled.unpivot("y", list(score_columns), "scorer", "score")
        .filter(score.isNotNull())
        .groupBy("scorer", "score")
        .agg(F.sum("y").alias("positives"), F.sum(1 - col("y")).alias("negatives"))
    )
    sorted_counts = ordered_groups(
        score_counts, ["scorer"], ["score"], find_hot_keys(score_counts, ["scorer"])
    )
    row_count = F.sum(positives + negatives)
    loss = positives * log_loss(clip_probability(score), lit(1))
    loss += negatives * log_loss(clip_probability(score), lit(0))
    squared_error = positives * (1 - score) ** 2 + negatives * score**2
    concordant_pairs = positives * (col("negatives_so_far") - negatives / 2)
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = (
        sorted_counts.running_totals(negatives_so_far=negatives)
        .groupBy("scorer")
        .agg(
            row_count.alias("row_count"),
            F.sum(positives).alias("positives"),
            (F.sum(loss) / row_count).alias("logloss"),
            (F.sum(squared_error) / row_count).alias("brier"),
            try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
        )
    )
    scorer_names = labelled.sparkSession.tvf.explode(lit(list(score_columns))).toDF(
        "scorer"
    )
    return scorer_names.join(metrics, "scorer", "left").fillna(
        0, ["row_count", "positives"]
    )


def score_calibration(labelled: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare mean prediction with observed purchase rate in equal-width bins of ``prediction``."""
    score_bin = least(floor(col("prediction") * num_bins), lit(num_bins - 1)).cast(
        "int"
    )
    return (
        labelled.filter(col("prediction").isNotNull())
        .groupBy(score_bin.alias("score_bin"))
        .agg(
            count("*").alias("row_count"),
            F.sum("y").alias("positives"),
            avg("prediction").alias("mean_prediction"),
            avg("y").alias("observed_rate"),
        )
    )
