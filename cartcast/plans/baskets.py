"""Queries that select baskets from the probabilities supplied by external recommenders."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.exports import export_f1_baskets, export_threshold_baskets
from cartcast.operators import baskets, demand, expected_f1, predictions
from cartcast.plans.inputs import read_predictions
from cartcast.sources.folders import scratch_folder
from cartcast.sources.tables import read_history, read_table

# Approximating to within 0.1% takes about a quarter of the computation needed for exact values.
APPROXIMATE_F1_TOLERANCE = 1e-3


def blend_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median of the valid scores for each order and product."""
    return predictions.blend_scores(read_table(spark, folder, "model_scores"))


def ranked_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each order's products above the minimum probability, most likely first."""
    return predictions.ranked_candidates(read_predictions(spark, folder))


def none_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's no-reorder probability and expected number of reorders."""
    return demand.none_probability(read_predictions(spark, folder))


def expected_f1_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected F1 per order and basket size, with and without None."""
    return expected_f1.expected_f1_curve(read_predictions(spark, folder))


def best_f1_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Select each order's optimal basket size and whether to include None."""
    return expected_f1.best_f1_cuts(read_predictions(spark, folder)).drop("p_none")


def best_f1_cut_own_none(spark: SparkSession, folder: str) -> DataFrame:
    """Select the optimal cutoff using the no-reorder probability from the user's history."""
    none_probabilities = expected_f1.own_none_chances(*read_history(spark, folder))
    cuts = expected_f1.best_f1_cuts(
        read_predictions(spark, folder), none_chances=none_probabilities
    )
    return cuts.drop("kept_products")


def approx_f1_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Select a cheaper, approximate cutoff whose expected F1 is at most 0.002 below the optimum."""
    predictions_df = read_predictions(spark, folder)
    cuts = expected_f1.best_f1_cuts(
        predictions_df, tolerance=APPROXIMATE_F1_TOLERANCE
    ).drop("p_none")
    return cuts.withColumnsRenamed(
        {"best_k": "chosen_k", "expected_f1": "estimated_f1"}
    )


def f1_basket_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the F1-optimal baskets with one row per item, for joining to other tables."""
    return expected_f1.f1_basket_items(read_predictions(spark, folder))


def f1_basket_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the F1-optimal baskets as a submission file and read it back."""
    scores = read_table(spark, folder, "model_scores")
    return export_f1_baskets(scores, scratch_folder(spark, "baskets"))


def threshold_basket_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fixed-threshold baskets as a submission file and read it back."""
    scores = read_table(spark, folder, "model_scores")
    return export_threshold_baskets(scores, scratch_folder(spark, "baskets"))


def template_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the F1-optimal basket per order in the submission template; ``None`` if unscored."""
    template = read_table(spark, folder, "submission_template").select("order_id")
    basket_items = expected_f1.f1_items_of_orders(
        read_predictions(spark, folder), template
    )
    return baskets.fill_empty_baskets(baskets.format_baskets(basket_items), template)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the expected purchases of each product in the upcoming orders."""
    return demand.product_demand_forecast(read_predictions(spark, folder))
