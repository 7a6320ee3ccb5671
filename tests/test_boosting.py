"""Tests for booster training and scoring, using few boosting rounds to keep them fast."""

import pytest
from pyspark.sql.functions import col
from cartcast.models import boosting
from cartcast.models.matrix import model_matrix
from cartcast.models.recipes import Recipe
from cartcast.operators.features import FEATURES
from cartcast.plans import deliveries, learning
from cartcast.plans.candidates import candidate_features
from cartcast.sources.feature_store import FeatureStore
from tests import brute_force
from tests.compare import assert_same_table, run_sql
from tests.shops import make_edge_case_tables, drop_held_out_labels, write_tables

ROUNDS = 20
RECIPE = Recipe().with_rounds(ROUNDS)


@pytest.fixture(scope="module")
def features(spark, medium_folder, tmp_path_factory):
    store = FeatureStore(spark, str(tmp_path_factory.mktemp("boosting")))
    store.write(candidate_features(spark, medium_folder))
    return store


@pytest.fixture(scope="module")
def boosters(features):
    return boosting.fit_boosters(RECIPE.matrix(features.read("train")), RECIPE.boosters)


@pytest.mark.parametrize(
    "query", [learning.boosted_plain_scores, learning.boosted_subsampled_scores]
)
def test_boosters_outperform_baselines_on_held_out_users(
    spark, medium_folder, features, query
):
    candidates = features.read().toPandas()
    train = candidates[(candidates.split == "train") & (candidates.user_id % 10 != 0)]
    scores = query(spark, medium_folder, ROUNDS).toPandas()
    assert len(scores) == len(candidates) - len(train)
    assert scores.probability.between(0, 1).all()
    assert scores.y.isna().eq(scores.split == "test").all()

    valid = scores[scores.split == "valid"].merge(candidates.drop(columns="split"))
    baseline_auc = brute_force.auc(valid.y, valid.up_orders_ratio)
    baseline_loss = brute_force.log_loss(valid.y, train.y.mean())
    assert brute_force.auc(valid.y, valid.probability) > baseline_auc
    assert brute_force.log_loss(valid.y, valid.probability) < 0.9 * baseline_loss


def test_loss_curve_ends_at_log_loss_of_predictions(spark, features, boosters):
    train_df = RECIPE.matrix(features.read("train"))
    scores = boosting.score_candidates(boosters, train_df).toPandas()
    first, last = sorted(
        boosting.logloss_curve(spark, boosters["subsampled"]).collect()
    )
    assert (first.rounds, last.rounds, last.row_count) == (10, 20, len(scores))
    assert last.logloss == pytest.approx(
        brute_force.log_loss(scores.y, scores.subsampled_score)
    )
    assert last.base_logloss == pytest.approx(
        brute_force.log_loss(scores.y, scores.y.mean())
    )
    assert last.logloss < first.logloss < first.base_logloss


def test_feature_importance_identifies_informative_features(spark, features):
    label = ((col("dow") > 2) & (col("department_id") > 4)).cast("int")
    train_df = model_matrix(features.read("train").fillna(0).withColumn("y", label))
    models = boosting.fit_boosters(train_df, RECIPE.with_rounds(2).boosters)
    importance = boosting.feature_importance(spark, models).toPandas()
    top_features = importance[importance.place <= 2]
    assert len(importance) == 2 * len(FEATURES)
    assert set(top_features.feature) == {"dow", "department_id"}
    assert top_features.groupby("model").importance.sum().tolist() == pytest.approx(
        [1, 1]
    )


def test_recipe_json_overrides_only_specified_settings():
    recipe = Recipe.from_json('{"boosters": {"subsampled": {"max_bins": 256}}}')
    settings = recipe.boosters["subsampled"]
    assert (settings.max_bins, settings.row_share, recipe.features) == (
        256,
        0.76,
        FEATURES,
    )
    assert Recipe.from_json(recipe.to_json()) == recipe
    with pytest.raises(TypeError, match="depth"):
        Recipe.from_json('{"boosters": {"plain": {"depth": 3}}}')


@pytest.mark.parametrize(
    ("query", "predicted"),
    [
        (learning.boosted_subsampled_scores, ["order_id", "product_id", "probability"]),
        (learning.holdout_basket_evaluation, ["order_id", "products"]),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, odd_folder, tmp_path, query, predicted
):
    masked_folder = write_tables(
        tmp_path, drop_held_out_labels(make_edge_case_tables())
    )
    original, masked = (
        query(spark, folder, 2).toArrow() for folder in (odd_folder, masked_folder)
    )
    assert_same_table(original.select(predicted), masked.select(predicted))
    with pytest.raises(AssertionError):
        assert_same_table(original, masked)


def test_pipeline_outperforms_last_order_baseline(spark, medium_folder):
    evaluation = learning.holdout_basket_evaluation(
        spark, medium_folder, ROUNDS
    ).toPandas()
    last_carts_sql = """
        SELECT t.order_id, list(product_id::VARCHAR) FILTER (product_id IS NOT NULL) AS cart
        FROM user_orders t
        LEFT JOIN (
            SELECT * FROM user_orders JOIN prior_lines USING (order_id)
            QUALIFY order_number = max(order_number) OVER (PARTITION BY user_id)
        ) USING (user_id)
        WHERE t.eval_set = 'train' AND user_id % 10 = 0
        GROUP BY t.order_id
    """
    carts = {
        row["order_id"]: row["cart"]
        for row in run_sql(last_carts_sql, medium_folder).to_pylist()
    }
    assert sorted(evaluation.order_id) == sorted(carts)
    for row in evaluation.itertuples():
        actual = set(row.actual.split())
        assert row.f1 == brute_force.f1(set(row.products.split()), actual)
        assert row.last_order_f1 == brute_force.f1(
            set(carts[row.order_id] or []), actual
        )
    assert evaluation.f1.mean() > evaluation.last_order_f1.mean() + 0.05


def test_full_training_set_queries_handle_edge_case_rows(spark, odd_folder):
    split_counts = candidate_features(spark, odd_folder).toPandas().split.value_counts()
    scores = learning.stored_model_scoring(spark, odd_folder, rounds=2).toPandas()
    assert len(scores) == split_counts["test"]
    assert scores.eval("prediction == (plain_score + subsampled_score) / 2").all()

    (point,) = learning.training_logloss_curve(spark, odd_folder, rounds=10).collect()
    assert (
        point.row_count == split_counts["train"] and point.logloss < point.base_logloss
    )

    importance = learning.boosted_feature_importance(
        spark, odd_folder, rounds=2
    ).toPandas()
    assert importance.groupby("model").importance.sum().tolist() == pytest.approx(
        [1, 1]
    )


@pytest.mark.parametrize(
    ("query", "types"),
    [
        (learning.boosted_plain_scores, "bigint bigint string int double"),
        (learning.training_logloss_curve, "int double bigint double"),
        (learning.boosted_feature_importance, "string string double int"),
        (learning.stored_model_scoring, "bigint bigint bigint double double double"),
        (learning.holdout_basket_evaluation, "bigint string string double double"),
        (
            learning.booster_settings_search,
            "int int int bigint bigint double double double boolean",
        ),
        (
            learning.penalised_booster_trees,
            "int array<int> array<string> array<double> array<boolean> array<double> array<double> "
            "array<double> bigint double",
        ),
        (
            learning.symmetric_booster_trees,
            "int array<string> array<double> array<bigint> array<double> bigint double",
        ),
        (learning.booster_blend_comparison, "string bigint double double"),
        (
            deliveries.refreshed_store_submission,
            "bigint bigint bigint array<bigint> array<double> string",
        ),
        (
            learning.missing_value_routes,
            "string bigint double double bigint bigint bigint",
        ),
        (learning.forest_tree_shapes, "bigint bigint bigint bigint bigint bigint"),
        (learning.forest_oob_scores, "bigint bigint string int int double"),
    ],
)
def test_empty_tables_return_no_rows(spark, empty_folder, query, types):
    result_df = query(spark, empty_folder)
    assert result_df.collect() == []
    assert [data_type for _, data_type in result_df.dtypes] == types.split()


def test_scoring_without_training_labels_raises(features):
    matrix_df = model_matrix(features.read("test"))
    with pytest.raises(Exception, match="no labelled candidates"):
        boosting.score_candidates(
            boosting.fit_boosters(matrix_df.limit(0)), matrix_df
        ).collect()
