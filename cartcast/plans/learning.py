"""Query plans that train and evaluate models on the candidate features."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartcast.jobs.early_stopping import choose_rounds
from cartcast.jobs.features import ensure_features
from cartcast.jobs.submission import evaluate_on_holdout
from cartcast.jobs.training import (
    explain_stored_scores,
    run_scoring,
    run_training,
    train_booster,
)
from cartcast.jobs.trials import compare_with_blend, search_settings
from cartcast.models import boosting, forest, linear, neighbours, tree_records
from cartcast.models.forest_store import ensure_forest
from cartcast.models.recipes import BOOSTERS, BOOSTING_ROUNDS, Recipe
from cartcast.operators.features import FEATURES
from cartcast.operators.relational import LINE_KEY
from cartcast.operators.splits import is_held_out, filter_by_split
from cartcast.plans.candidates import model_matrix
from cartcast.sources.feature_store import FeatureStore
from cartcast.sources.folders import materialize, scratch_folder
from cartcast.sources.tables import read_input_tables

logger = logging.getLogger(__name__)


def _train_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return filter_by_split(model_matrix(spark, folder), "train")


def _fit(train: DataFrame, rounds: int, *booster_names: str) -> boosting.Boosters:
    settings = {name: replace(BOOSTERS[name], rounds=rounds) for name in booster_names}
    return boosting.fit_boosters(train, settings)


def _ensure_feature_store(spark: SparkSession, folder: str, store: str | None) -> str:
    """Build the features if needed, in ``store`` or a scratch folder, and return that folder."""
    store = store or scratch_folder(spark, "learning")
    ensure_features(
        FeatureStore(spark, store), lambda: read_input_tables(spark, folder)
    )
    return store


def _fit_and_dump_trees(
    spark: SparkSession, store: str, booster: str, rounds: int
) -> DataFrame:
    """Train and save a booster, score the test candidates and return its tree nodes.

    Training starts from zero log-odds, so the leaf values alone determine each probability.
    """
    settings = replace(BOOSTERS[booster], rounds=rounds, start_at_mean=False)
    trees = train_booster(
        FeatureStore(spark, store).read("train"), settings, store, booster
    )
    if not trees.isEmpty():
        run_scoring(spark, store)
    return trees.drop("gains")


def _held_out_scores(
    spark: SparkSession, folder: str, booster: str, rounds: int
) -> DataFrame:
    matrix = materialize(model_matrix(spark, folder))
    is_training_row = (col("split") == "train") & ~is_held_out()
    models = _fit(matrix.filter(is_training_row), rounds, booster)
    scores = boosting.score_candidates(models, matrix.filter(~is_training_row))
    probability = col(f"{booster}_score").alias("probability")
    return scores.select(*LINE_KEY, "split", "y", probability).replace(
        "train", "valid", "split"
    )


def boosted_plain_scores(
    spark: SparkSession, folder: str, rounds: int = BOOSTING_ROUNDS
) -> DataFrame:
    """Predict probabilities for held-out users and test orders with the plain booster."""
    return _held_out_scores(spark, folder, "plain", rounds)


def boosted_subsampled_scores(
    spark: SparkSession, folder: str, rounds: int = BOOSTING_ROUNDS
) -> DataFrame:
    """Predict probabilities for held-out users and test orders with the subsampled booster."""
    return _held_out_scores(spark, folder, "subsampled", rounds)


def training_logloss_curve(
    spark: SparkSession, folder: str, rounds: int = BOOSTING_ROUNDS
) -> DataFrame:
    """Return the subsampled booster's training log loss after every ten trees."""
    models = _fit(materialize(_train_matrix(spark, folder)), rounds, "subsampled")
    return boosting.logloss_curve(spark, models["subsampled"])


def boosted_feature_importance(
    spark: SparkSession, folder: str, rounds: int = BOOSTING_ROUNDS
) -> DataFrame:
    """Return the feature importances of each booster."""
    models = _fit(materialize(_train_matrix(spark, folder)), rounds, *BOOSTERS)
    return boosting.feature_importance(spark, models)


def stored_model_scoring(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Train, save and reload both boosters, then score the test candidates."""
    store = _ensure_feature_store(spark, folder, store)
    run_training(spark, store, Recipe(keep_missing=False).with_rounds(rounds))
    return run_scoring(spark, store)


def score_contributions(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Return the feature contributions to each test candidate's score, per booster."""
    store = _ensure_feature_store(spark, folder, store)
    run_training(spark, store, Recipe().with_rounds(rounds))
    return explain_stored_scores(spark, store)


def early_stopping_curve(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Return each booster's validation loss up to early stopping, with the best iteration."""
    store = _ensure_feature_store(spark, folder, store)
    train = FeatureStore(spark, store).read("train")
    return choose_rounds(train, store, Recipe().with_rounds(rounds)).curve


def penalised_booster_trees(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Train and save the subsampled booster, score the test candidates and return its nodes."""
    return _fit_and_dump_trees(
        spark, _ensure_feature_store(spark, folder, store), "subsampled", rounds
    )


def symmetric_booster_trees(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Train and save the plain booster, score test candidates and return its splits and leaves."""
    return _fit_and_dump_trees(
        spark, _ensure_feature_store(spark, folder, store), "plain", rounds
    )


def missing_value_routes(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Report, per feature, how missing values relate to the label and which branch they take.

    Branch directions come from the subsampled booster's trees.
    """
    store = _ensure_feature_store(spark, folder, store)
    train = FeatureStore(spark, store).read("train")
    settings = replace(BOOSTERS["subsampled"], rounds=rounds)
    trees = train_booster(train, settings, f"{store}/trials/missing_values")
    return tree_records.missing_value_routes(trees, train, FEATURES)


def booster_blend_comparison(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Compare the validation loss of both boosters, their blend and a constant baseline."""
    store = _ensure_feature_store(spark, folder, store)
    return compare_with_blend(spark, store, Recipe().with_rounds(rounds))


def booster_settings_search(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Grid-search the subsampled booster's depth, bins and rounds, keeping the best model.

    Returns the validation loss of every combination.
    """
    store = _ensure_feature_store(spark, folder, store)
    param_grid = [
        replace(BOOSTERS["subsampled"], rounds=rounds, max_depth=depth, max_bins=bins)
        for depth in (3, 6)
        for bins in (32, 256)
    ]
    loss_columns = ["fit_logloss", "valid_logloss", "base_logloss"]
    return search_settings(spark, store, param_grid, keep_missing=False).select(
        "max_depth",
        "max_bins",
        "rounds",
        "fit_rows",
        "valid_rows",
        *loss_columns,
        "chosen",
    )


def holdout_basket_evaluation(
    spark: SparkSession, folder: str, rounds: int = BOOSTING_ROUNDS
) -> DataFrame:
    """Return the F1 score of the end-to-end pipeline on held-out users."""
    return evaluate_on_holdout(
        read_input_tables(spark, folder), Recipe().with_rounds(rounds)
    )


def linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordinary least squares coefficients."""
    return linear.linear_coefficients(
        _train_matrix(spark, folder), linear.OBJECTIVES["linear"]
    )


def ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ridge (L2 penalty) coefficients."""
    return linear.linear_coefficients(
        _train_matrix(spark, folder), linear.OBJECTIVES["ridge"]
    )


def lasso_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sparse lasso (L1 penalty) coefficients."""
    return linear.linear_coefficients(
        _train_matrix(spark, folder), linear.OBJECTIVES["lasso"]
    )


def elastic_net_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the elastic net coefficients, with L1 and L2 penalties weighted equally."""
    objective = linear.OBJECTIVES["elastic_net"]
    return linear.linear_coefficients(_train_matrix(spark, folder), objective)


def linear_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the error of the four linear models on held-out users."""
    return linear.compare_linear_models(_train_matrix(spark, folder))


def forest_oob_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every candidate with a random forest regressor, out-of-bag for the train rows."""
    matrix = materialize(model_matrix(spark, folder))
    train = filter_by_split(matrix, "train")
    trees = forest.no_trees(spark) if matrix.isEmpty() else forest.fit_forest(train)
    scores = materialize(forest.out_of_bag_scores(trees, matrix))
    logger.info("Out-of-bag R squared: %s", forest.out_of_bag_r2(scores))
    return scores


def forest_tree_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and depth of each fully grown tree in the random forest."""
    train = materialize(_train_matrix(spark, folder))
    trees = forest.no_trees(spark) if train.isEmpty() else forest.fit_forest(train)
    return forest.tree_shapes(trees)


def stored_forest_scores(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Save the random forest in batches of trees, then score the test candidates with it."""
    store = _ensure_feature_store(spark, folder, store)
    snapshot = FeatureStore(spark, store).snapshot()
    scores = ensure_forest(snapshot.features("train"), store).scores(
        snapshot.features("test")
    )
    return scores.drop("split", "y")


def forest_feature_importance(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return the feature importances of the saved random forest."""
    store = _ensure_feature_store(spark, folder, store)
    return ensure_forest(
        FeatureStore(spark, store).read("train"), store
    ).feature_importance()


def knn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test candidate's five nearest train neighbours and their mean label."""
    matrix = materialize(model_matrix(spark, folder))
    train = filter_by_split(matrix, "train")
    test = filter_by_split(matrix, "test")
    return neighbours.nearest_neighbour_scores(train, test)
