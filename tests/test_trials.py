"""Tests for booster hyperparameter trials, feature set trials and probability calibration."""

from dataclasses import replace

import numpy as np
import pytest

from cartcast.cli import main
from cartcast.models.boosting import fit_boosters, score_candidates
from cartcast.models.matrix import model_matrix
from cartcast.operators.expected_f1 import f1_basket_items
from cartcast.plans import evaluation
from cartcast.plans.definitions import sql_definition
from cartcast.session import sql_settings
from cartcast.sources.tables import read_table
from tests.compare import assert_same_table, rows, run_sql


def best_rising_fit(sums, counts):
    """Compute weighted isotonic regression using the max-min formula over interval means."""
    sums = np.cumsum([0, *sums])
    counts = np.cumsum([0, *counts])
    fitted = np.zeros(len(sums) - 1)
    for start in range(len(fitted)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


@pytest.mark.parametrize("folder", ["medium_folder", "odd_folder"])
def test_calibration_matches_reference_isotonic_regression(
    spark, request, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    labelled_scores = run_sql(sql_definition("labelled_scores"), folder).to_pandas()
    label_stats = labelled_scores.groupby("prediction").y.agg(["sum", "count"])
    blended_scores = (
        run_sql(sql_definition("blend_scores"), folder)
        .drop(["scores_used"])
        .drop_null()
    )
    expected = np.interp(
        blended_scores["prediction"],
        label_stats.index,
        best_rising_fit(*label_stats.to_numpy().T),
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        calibrated_df = evaluation.recalibrated_scores(spark, folder, str(tmp_path))
    assert_same_table(
        calibrated_df, blended_scores.append_column("calibrated", [expected])
    )
