"""Input readers shared by several query plans."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators.predictions import with_blend
from cartcast.operators.score_metrics import labelled_scores
from cartcast.sources.tables import read_table, read_tables


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the supplied model scores and add their median as ``prediction``."""
    return with_blend(read_table(spark, folder, "model_scores"))


def read_outcomes(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the orders and the ground-truth lines of the train orders."""
    return read_tables(spark, folder, "user_orders", "train_lines")


def read_labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the supplied model scores for the train orders, with their labels."""
    return labelled_scores(
        read_table(spark, folder, "model_scores"), *read_outcomes(spark, folder)
    )
