"""Tests for gradient-boosted trees, with brute-force reference implementations."""

import pickle
from dataclasses import replace
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from cartcast.models import boosting, gradient_passes, matrix
from cartcast.models.bins import MIN_THRESHOLD, fit_bins
from cartcast.models.matrix import model_matrix
from cartcast.models.recipes import BOOSTERS, BoosterSettings, Recipe
from cartcast.models.trees import SymmetricTree
from cartcast.operators.features import FEATURES
from cartcast.plans import learning
from cartcast.sources.feature_store import FeatureStore
from tests import brute_force

FEATURE_NAMES = ("a", "b", "c", "d")
PENALISED = replace(
    BOOSTERS["subsampled"], feature_share=1.0, start_at_mean=False, rounds=3
)
SYMMETRIC = replace(BOOSTERS["plain"], start_at_mean=False, rounds=3)


def make_labelled_df(spark, pdf):
    keyed_pdf = pdf.assign(order_id=pdf.index, product_id=1, user_id=1, split="train")
    return spark.createDataFrame(keyed_pdf).replace(float("nan"), None).cache()


@pytest.fixture(scope="module")
def noisy(spark):
    """Nullable integer features with a noisy label based on a, b, c and whether a is missing."""
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.integers(-1, 7, (3_000, 4)), columns=FEATURE_NAMES).astype(
        float
    )
    pdf = pdf.mask(rng.random(pdf.shape) < [0.2, 0.1, 0, 0])
    margins = (pdf.a > 2) * 2.0 + pdf.a.isna() * 2 - (pdf.b > pdf.c) * 1.5 - 0.5
    return make_labelled_df(
        spark, pdf.assign(y=(rng.logistic(size=3_000) < margins).astype(int))
    )


def logistic(margins):
    return 1 / (1 + np.exp(-margins))


def soft_threshold(gradient, settings):
    return np.sign(gradient) * max(abs(gradient) - settings.l1, 0)


def quality(pdf, settings):
    return soft_threshold(pdf.g.sum(), settings) ** 2 / (pdf.h.sum() + settings.l2)


def leaf_value(pdf, settings):
    return (
        -settings.learning_rate
        * soft_threshold(pdf.g.sum(), settings)
        / (pdf.h.sum() + settings.l2)
    )


def candidate_splits(pdf):
    return [
        (name, value)
        for name in FEATURE_NAMES
        for value in [-np.inf, *pdf[name].dropna().unique()]
    ]


def goes_right(pdf, feature, threshold, missing_right=False):
    return (pdf[feature] > threshold) | (pdf[feature].isna() & missing_right)


def rows_by_node(tree, pdf):
    node_rows = {1: pdf}
    for node, *split in zip(
        tree.nodes, tree.features, tree.thresholds, tree.missing_right
    ):
        if split[0] is not None:
            right = goes_right(node_rows[node], *split)
            node_rows[2 * node], node_rows[2 * node + 1] = (
                node_rows[node][~right],
                node_rows[node][right],
            )
    assert sorted(node_rows) == tree.nodes
    return node_rows


def leaf_numbers(splits, pdf):
    return sum(goes_right(pdf, *split) * 2**level for level, split in enumerate(splits))


def predict_tree(tree, pdf):
    if "nodes" not in tree:
        return np.take(
            tree.leaf_values, leaf_numbers(zip(tree.features, tree.thresholds), pdf)
        )
    node_rows = rows_by_node(tree, pdf)
    predictions = pd.Series(0.0, pdf.index)
    for node, value in zip(tree.nodes, tree.leaf_values):
        predictions[node_rows[node].index] += value or 0
    return predictions


def replay_boosting(trees_df, pdf):
    """Yield each tree with the rows' gradients before it, then check its row count and log loss."""
    margins = np.zeros(len(pdf))
    for tree in sorted(trees_df.collect()):
        probs = logistic(margins)
        yield tree, pdf.assign(g=probs - pdf.y, h=probs * (1 - probs))
        margins = margins + predict_tree(tree, pdf)
        assert tree.row_count == len(pdf)
        assert tree.logloss == pytest.approx(
            brute_force.log_loss(pdf.y, logistic(margins))
        )


def best_gain(pdf, splits, settings):
    gains = [0]
    for split, missing_right in product(splits, [False, True]):
        right = goes_right(pdf, *split, missing_right)
        children = pdf[~right], pdf[right]
        if min(child.h.sum() for child in children) >= settings.min_leaf_weight:
            gains.append(
                sum(quality(child, settings) for child in children)
                - quality(pdf, settings)
            )
    return max(gains)


@pytest.mark.parametrize("keep_missing", [True, False])
def test_missing_values_differ_from_minus_one_only_with_keep_missing(
    spark, keep_missing
):
    values = pd.Series([np.nan, -1, -1, 0, 5] * 400)
    train_df = make_labelled_df(
        spark, pd.DataFrame({"a": values, "y": values.isna().astype(int)})
    )
    settings = {
        name: replace(base, learning_rate=1, max_depth=2)
        for name, base in BOOSTERS.items()
    }
    recipe = Recipe(settings, ("a",), keep_missing).with_rounds(2)
    boosters = boosting.fit_boosters(recipe.matrix(train_df), recipe.boosters)
    scores = boosting.score_candidates(boosters, recipe.matrix(train_df)).toPandas()
    for name in boosters:
        assert ((scores[f"{name}_score"] - scores.y).abs() < 0.1).all() == keep_missing


def test_bins_use_exact_quantiles_or_distinct_values(spark, tiny_groups):
    pdf = pd.DataFrame(
        {"a": np.arange(400.0), "b": [7.0] * 398 + [8, np.inf], "c": np.nan}
    )
    matrix_df = model_matrix(
        make_labelled_df(spark, pdf.assign(y=0)), FEATURE_NAMES[:3], keep_missing=True
    )
    bins = fit_bins(matrix_df, 4)
    assert bins.thresholds == [
        [MIN_THRESHOLD, 99, 199, 299],
        [MIN_THRESHOLD, 7],
        [MIN_THRESHOLD],
    ]
    codes = bins.codes(
        np.array([[99, 7.5, np.nan], [99.5, -9, 3], [np.nan, np.inf, np.nan]])
    )
    assert codes.T.tolist() == [[1, 2, 0], [2, 1, 1], [0, 2, 0]]
    assert fit_bins(matrix_df, 256).codes(np.array([[399, 0, 0]]))[0] == 256


@pytest.mark.parametrize(
    "change", [{"rounds": 0}, {"max_depth": 13}, {"row_share": 0}, {"l1": -1}]
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError, match="A booster's"):
        BoosterSettings(**change)


@pytest.mark.parametrize(
    "query", [learning.penalised_booster_trees, learning.symmetric_booster_trees]
)
def test_exported_trees_reproduce_stored_scores(
    spark, odd_folder, tmp_path, caplog, query
):
    with caplog.at_level("INFO", "cartcast"):
        trees_df = query(spark, odd_folder, str(tmp_path), rounds=10)
    store = FeatureStore(spark, str(tmp_path))
    dtypes = dict.fromkeys(FEATURES, float)
    train, test = (
        store.read(split).toPandas().astype(dtypes) for split in ("train", "test")
    )
    trees = [tree for tree, _ in replay_boosting(trees_df, train)]
    assert [tree.tree for tree in trees] == list(range(1, 11))
    assert f"after 10 trees: {trees[-1].logloss:.6f}" in caplog.text

    scored = test.merge(pd.read_parquet(tmp_path / "scores"))
    expected = logistic(sum(predict_tree(tree, scored) for tree in trees))
    assert len(scored) == len(test) and scored.prediction.tolist() == pytest.approx(
        list(expected)
    )


def test_blend_log_loss_is_below_mean_booster_log_loss(spark, small_folder):
    report = learning.booster_blend_comparison(
        spark, small_folder, rounds=10
    ).toPandas()
    losses = report.set_index("model").logloss
    assert report.valid_rows.nunique() == 1 and losses.idxmax() == "constant"
    assert losses["blend"] < (losses["plain"] + losses["subsampled"]) / 2


def test_cached_blocks_hold_only_margins_when_shared_folder_is_mounted(
    noisy, monkeypatch
):
    matrix_df = model_matrix(noisy, FEATURE_NAMES).coalesce(1)
    bytes_per_row = []
    histograms = []
    booster = boosting.Booster(SYMMETRIC, fit_bins(matrix_df, 32), 3_000, 0.5)
    for qualify_path in (
        gradient_passes.qualified,
        lambda spark, path: f"hdfs://cluster{path}",
    ):
        monkeypatch.setattr(gradient_passes, "qualified", qualify_path)
        passes = gradient_passes.GradientPasses(
            matrix_df, booster.bins, booster.margins
        )
        histograms.append(
            passes.histograms(SymmetricTree(), np.array([0]), seed=0, row_share=0.5)
        )
        bytes_per_row.append(len(pickle.dumps(passes._cached[-1].collect())) // 3_000)
        passes.close()
        assert not Path(urlparse(passes._folder).path).exists()
    assert (
        bytes_per_row == [8, 21]
        and histograms[0].any()
        and (histograms[0] == histograms[1]).all()
    )
