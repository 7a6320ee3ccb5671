"""Tests that the random forest learns the signal without inflating its out-of-bag scores."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, when
from cartcast.operators.features import FEATURES
from cartcast.operators.skew import GROUP_LIMIT_SETTING
from cartcast.plans import learning
from tests.compare import rows


def make_synthetic_matrix(spark, label_fn, features=FEATURES):
    """Build a matrix of pseudorandom digits, labelled by `label_fn`, with a 25% test split."""
    digits = [
        pmod(F.hash("id", lit(name)), lit(10)).cast("double") for name in features
    ]
    return spark.range(4000).select(
        col("id").alias("order_id"),
        lit(1).alias("product_id"),
        when(col("id") % 4 == 0, "test").otherwise("train").alias("split"),
        label_fn(digits).cast("int").alias("y"),
        array(*digits).alias("features"),
    )


def test_forest_bootstraps_trees_independently_and_predicts_reorders(
    spark, medium_folder, caplog
):
    with caplog.at_level("INFO", "cartcast"):
        scores = learning.forest_oob_scores(spark, medium_folder)
    train = scores.where("split = 'train'").toPandas()
    oob_rate = np.exp(-1)
    assert train.trees_used.mean() == pytest.approx(100 * oob_rate, rel=0.01)
    assert train.trees_used.var() == pytest.approx(
        100 * oob_rate * (1 - oob_rate), rel=0.05
    )
    assert train.prediction.between(0, 1).all()
    r2 = 1 - ((train.prediction - train.y) ** 2).mean() / train.y.var(ddof=0)
    assert r2 > 0.25
    assert float(
        caplog.text.split("Out-of-bag R squared: ")[1].split()[0]
    ) == pytest.approx(r2)
