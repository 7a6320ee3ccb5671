"""Calibrate blended probabilities to match observed purchase rates.

Uses isotonic regression, the non-decreasing mapping that minimizes squared error. The model is
saved as ``calibration`` in the job's folder, so new scores can be calibrated without labels.
"""

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from cartcast.operators.predictions import SCORE_COLUMNS, blend_scores, with_blend
from cartcast.operators.relational import LINE_KEY
from cartcast.sources.folders import materialize, scratch_scope
from cartcast.sources.tables import create_local_df

_IDENTITY_CALIBRATION = [(0.0, 0.0, 1), (1.0, 1.0, 1)]


def fit_calibration(
    labelled_scores: DataFrame,
    output_folder: str,
    columns: Sequence[str] = SCORE_COLUMNS,
) -> None:
    """Fit and save a calibration model, or the identity mapping if there are no labelled scores.

    Rows are aggregated by distinct probability, and probability ranges are pooled in parallel.
    Only the remaining steps are collected.
    """
    spark = labelled_scores.sparkSession
    blended = with_blend(labelled_scores, columns).dropna(subset="prediction")
    regression = IsotonicRegression(
        featuresCol="prediction",
        labelCol="rate",
        weightCol="rows",
        predictionCol="calibrated",
    )
    with scratch_scope(spark):
        observed_rates = materialize(
            blended.groupBy("prediction").agg(
                avg("y").alias("rate"), count("*").alias("rows")
            )
        )
        if observed_rates.isEmpty():
            observed_rates = create_local_df(
                spark, _IDENTITY_CALIBRATION, observed_rates.schema
            )
        regression.fit(observed_rates).write().overwrite().save(
            f"{output_folder}/calibration"
        )


def calibrate_scores(
    scores: DataFrame, output_folder: str, columns: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Write each blended ``prediction`` and its ``calibrated`` value to ``calibrated_scores``.

    The model interpolates linearly between fitted probabilities and is constant outside their
    range. The basket jobs can read the output with ``calibrated`` as their score column.
    """
    model = IsotonicRegressionModel.load(f"{output_folder}/calibration")
    blended = blend_scores(scores, columns).select(*LINE_KEY, "prediction").dropna()
    calibrated = model.transform(blended)
    path = f"{output_folder}/calibrated_scores"
    calibrated.write.parquet(path, mode="overwrite")
    return scores.sparkSession.read.schema(calibrated.schema).parquet(path)
