"""Churn classifiers and scoring from saved artifacts.

Three estimators are fitted on the balanced training set: L2-regularised
logistic regression, a random forest and gradient-boosted trees.  Each is a
``PipelineModel`` (assembler + classifier), so a saved model carries its own
feature order.  Fitted preparation statistics (medians, category codes,
scaling) are small tables saved beside the model; scoring applies them as
literals and never refits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwise.functions.columns import risk_tier
from wagerwise.functions.constants import CATEGORICAL_FEATURES, LABEL, MODEL_FEATURES, NUMERIC_FEATURES, SEED
from wagerwise.operators import prepare as P
from wagerwise.operators.boosting import TreeBoosting
from wagerwise.operators.forest import RandomForest

def logistic_regression(n_rows: int, max_iter: int = 1000) -> LogisticRegression:
    """L2 logistic regression minimising 0.5|w|^2 + sum of log losses (C = 1).

    MLlib minimises mean loss + regParam/2 |w|^2, so regParam = 1/n gives the
    same minimiser; standardisation is off so the penalty is on the raw
    coefficients, and the intercept is not penalised.
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=1.0 / max(n_rows, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-12,
    )


def random_forest(num_trees: int = 200, max_depth: int = 10, seed: int = SEED) -> RandomForest:
    return RandomForest(trees=num_trees, depth=max_depth, seed=seed)


def gradient_boosting(rounds: int = 200, max_depth: int = 5, step: float = 0.1, seed: int = SEED) -> TreeBoosting:
    return TreeBoosting(rounds=rounds, depth=max_depth, step=step, seed=seed)


#: Makes the estimator of each model, given the number of training rows.
ESTIMATORS: dict[str, Callable[[int], Estimator]] = {
    "logistic_regression": logistic_regression,
    "random_forest": lambda n_rows: random_forest(),
    "gradient_boosting": lambda n_rows: gradient_boosting(),
}

MODEL_ORDER = tuple(ESTIMATORS)


def _with_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def fit(estimator, train: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    """Fit assembler + estimator on the training rows."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(_with_label(train))


def predict(model: PipelineModel, rows: DataFrame, cut: float = 0.5) -> DataFrame:
    """Rows with ``churn_probability`` (class 1) and ``churn_predicted``."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    keep = [c for c in rows.columns]
    return scored.select(
        *keep,
        prob.alias("churn_probability"),
        (prob > cut).cast("int").alias("churn_predicted"),
    )


def coefficients(model: PipelineModel, features: Sequence[str] = MODEL_FEATURES) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    coefs = list(lr.coefficients.toArray())
    return list(zip(features, [float(c) for c in coefs])) + [("(intercept)", float(lr.intercept))]


def importances(model: PipelineModel, features: Sequence[str] = MODEL_FEATURES) -> list[tuple[str, float]]:
    """Normalised tree importance, or absolute coefficient for a linear model."""
    clf = model.stages[-1]
    if hasattr(clf, "featureImportances"):
        values = list(clf.featureImportances.toArray())
    else:
        values = [abs(c) for c in clf.coefficients.toArray()]
    return list(zip(features, [float(v) for v in values]))


@dataclass
class Artifacts:
    """Everything needed to score: the model and fitted preparation statistics."""

    model: PipelineModel
    medians: DataFrame
    categories: DataFrame
    repair_medians: DataFrame
    scaler: DataFrame
    features: tuple[str, ...] = MODEL_FEATURES

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        for name in ("medians", "categories", "repair_medians", "scaler"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")
        spark = self.medians.sparkSession
        spark.createDataFrame(
            [(i, f) for i, f in enumerate(self.features)], "position int, feature string"
        ).write.mode("overwrite").parquet(f"{path}/feature_order")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Artifacts":
        order = [r["feature"] for r in spark.read.parquet(f"{path}/feature_order").orderBy("position").collect()]
        return cls(
            model=PipelineModel.load(f"{path}/model"),
            medians=spark.read.parquet(f"{path}/medians"),
            categories=spark.read.parquet(f"{path}/categories"),
            repair_medians=spark.read.parquet(f"{path}/repair_medians"),
            scaler=spark.read.parquet(f"{path}/scaler"),
            features=tuple(order),
        )


def prepare_for_scoring(features: DataFrame, art: Artifacts) -> DataFrame:
    """Apply saved medians, codes, infinity repair and scaling to feature rows."""
    cols = P.feature_columns(features)
    x = P.apply_medians(cols, art.medians, NUMERIC_FEATURES)
    x = P.apply_categories(x, art.categories, CATEGORICAL_FEATURES)
    finite = x.select(
        *[
            F.when(F.abs(F.col(c).cast("double")) == F.lit(float("inf")), F.lit(None).cast("double"))
            .otherwise(F.col(c).cast("double"))
            .alias(c)
            if c in art.features
            else F.col(c)
            for c in x.columns
        ]
    )
    x = P.apply_medians(finite, art.repair_medians, art.features)
    return P.apply_scaler(x, art.scaler, art.features)


def score(features: DataFrame, art: Artifacts, cut: float = 0.5) -> DataFrame:
    """Per customer: churned, probability (unrounded), predicted class and tier."""
    prepared = prepare_for_scoring(features, art).select("customer_id", LABEL, *art.features)
    return predict(art.model, prepared, cut).select(
        "customer_id",
        LABEL,
        "churn_probability",
        "churn_predicted",
        risk_tier("churn_probability").alias("risk_segment"),
    )


def export_view(scored: DataFrame) -> DataFrame:
    """Scored rows as exported: probability rounded half to even to 4 decimals."""
    return scored.select(
        "customer_id",
        LABEL,
        F.bround("churn_probability", 4).alias("churn_probability"),
        "churn_predicted",
        "risk_segment",
    )
