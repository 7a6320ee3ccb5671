"""Queries that evaluate the supplied probabilities and the resulting baskets on train orders."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.calibration import calibrate_scores, fit_calibration
from cartcast.models.blend_weights import fit_blend_weights
from cartcast.operators import basket_metrics, baskets, score_metrics, thresholds
from cartcast.operators.expected_f1 import f1_items_of_orders
from cartcast.operators.history import filter_to_orders, orders_in_split
from cartcast.operators.predictions import SCORE_COLUMNS, with_blend
from cartcast.plans.inputs import read_labelled_scores, read_outcomes, read_predictions
from cartcast.sources.folders import scratch_folder
from cartcast.sources.tables import read_table, read_tables


def actual_reorder_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each train order's actual reorders and the candidate coverage of its cart."""
    tables = read_tables(spark, folder, "user_orders", "prior_lines", "train_lines")
    return baskets.actual_reorder_baskets(*tables)


def basket_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute true positives and F1 for each train order's F1-optimal basket."""
    orders, train_lines = read_outcomes(spark, folder)
    basket_items = f1_items_of_orders(
        read_predictions(spark, folder), orders_in_split(orders, "train")
    )
    return basket_metrics.score_baskets(basket_items, orders, train_lines, {"f1": 1.0})


def basket_fbeta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute true positives, F0.5, F1 and F2 for each train order's fixed-threshold basket."""
    orders, train_lines = read_outcomes(spark, folder)
    predictions = filter_to_orders(
        read_predictions(spark, folder), orders_in_split(orders, "train")
    )
    basket_items = baskets.threshold_items(predictions)
    betas = {"f_half": 0.5, "f1": 1.0, "f2": 2.0}
    return basket_metrics.score_baskets(basket_items, orders, train_lines, betas)


def basket_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean F1 of both basket rules and three baselines."""
    tables = read_tables(spark, folder, "user_orders", "prior_lines", "train_lines")
    return basket_metrics.basket_rule_comparison(
        read_predictions(spark, folder), *tables
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean F1 of the threshold rule in steps of one percent."""
    predictions = read_predictions(spark, folder)
    return thresholds.threshold_sweep(predictions, *read_outcomes(spark, folder))


def threshold_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run 10-fold cross-validation by user and return each fold's tuned threshold and F1."""
    predictions = read_predictions(spark, folder)
    return thresholds.threshold_cross_validation(
        predictions, *read_outcomes(spark, folder)
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log loss, squared error and AUC for each recommender and for their median."""
    blended = with_blend(read_labelled_scores(spark, folder))
    score_columns = [*SCORE_COLUMNS, "median"]
    return score_metrics.score_quality(
        blended.withColumnRenamed("prediction", "median"), score_columns
    )


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the blended probabilities with the observed purchase rates."""
    return score_metrics.score_calibration(
        with_blend(read_labelled_scores(spark, folder))
    )


def recalibrated_scores(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Fit a calibration on the train labels and apply it to every blended probability."""
    store = store or scratch_folder(spark, "calibration")
    fit_calibration(read_labelled_scores(spark, folder), store)
    return calibrate_scores(read_table(spark, folder, "model_scores"), store)


def blend_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the recommender blend weights that minimize log loss."""
    return fit_blend_weights(read_labelled_scores(spark, folder))
