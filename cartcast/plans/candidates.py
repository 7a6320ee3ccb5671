"""Queries for candidate generation, candidate features and training/validation splits."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.models import matrix
from cartcast.operators import backtest, candidates, features, history, splits, streaks
from cartcast.sources.tables import read_history, read_input_tables, read_table


def target_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train and test orders."""
    return history.target_orders(read_table(spark, folder, "user_orders"))


def labelled_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each target order with every product its user has bought, and label the train rows."""
    train_lines = read_table(spark, folder, "train_lines")
    return candidates.labelled_candidates(*read_history(spark, folder), train_lines)


def candidate_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six user-product history features for each candidate."""
    return features.candidate_pair_features(*read_history(spark, folder))


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return all candidates with their label and 21 features."""
    return features.candidate_features(read_input_tables(spark, folder))


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each candidate's features into one array with no missing values."""
    return matrix.model_matrix(candidate_features(spark, folder))


def random_row_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the train candidates deterministically: 10% for fitting, the rest for validation."""
    train = splits.filter_by_split(labelled_candidates(spark, folder), "train")
    return splits.random_row_split(train).drop("user_id", "split")


def user_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the train candidates, holding out every tenth user for validation."""
    train = splits.filter_by_split(labelled_candidates(spark, folder), "train")
    return splits.user_holdout_split(train).drop("split")


def backtest_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Build point-in-time labelled candidates for each user's last three prior orders."""
    return backtest.backtest_candidates(*read_history(spark, folder))


def reorder_rate_by_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the candidate reorder rate per streak value."""
    train_lines = read_table(spark, folder, "train_lines")
    return streaks.reorder_rate_by_streak(*read_history(spark, folder), train_lines)
