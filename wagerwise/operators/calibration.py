"""Turn scores into probabilities that match what was observed."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame, score: str = "churn_score", label: str = "churned") -> IsotonicRegressionModel | None:
    """The never-falling function of the score with the least squared error, or None without labelled scores.

    Equal scores share one value, values between fitted scores lie on straight lines,
    and beyond the ends the value of the end holds.  Spark pools rows in parallel by
    ranges of the score; only the levels that are left meet in one place.
    """
    known = scored.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label")).dropna()
    if known.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="label").fit(known)


def calibrate(scored: DataFrame, model: IsotonicRegressionModel | None, score: str = "churn_score") -> DataFrame:
    """``scored`` with ``calibrated_probability``: null without a score or a fitted calibration."""
    if model is None:
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    asked = scored.withColumn("_score", F.coalesce(F.col(score).cast("double"), F.lit(0.0)))
    model = model.copy().setFeaturesCol("_score").setPredictionCol("_calibrated")
    value = F.when(F.col(score).isNotNull(), F.col("_calibrated"))
    return model.transform(asked).withColumn("calibrated_probability", value).drop("_score", "_calibrated")
