"""Test churn models on the past: train on what was known, then compare with what customers did."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.functions.constants import CATEGORICAL_FEATURES, INACTIVE_DAYS, LABEL
from wagerwise.operators import evaluation as E
from wagerwise.operators import models as M
from wagerwise.operators import prepare as P
from wagerwise.operators.oversample import oversample
from wagerwise.workspace import cut_lineage

OUTCOME = "left_later"

#: Names of the models, in the order in which they are reported.
MODEL_TITLES = tuple(name.replace("_", " ").title() for name in M.MODEL_ORDER)

_NOT_FEATURES = ("cutoff", "customer_id", "win_count", OUTCOME)

_RESULT = (
    "cutoff date, model string, train_rows bigint, test_rows bigint, left_rate double, "
    "precision double, recall double, roc_auc double"
)


def prepare_past(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Fill, code and scale both sets with statistics of the training rows; returns the features too.

    A feature without any training value is 0 in both sets.
    """
    features = [c for c in train.columns if c not in _NOT_FEATURES]
    numbers = [c for c in features if c not in CATEGORICAL_FEATURES]
    texts = [c for c in features if c in CATEGORICAL_FEATURES]
    medians, categories = P.fit_medians(train, numbers), P.fit_categories(train, texts)

    def filled(rows: DataFrame) -> DataFrame:
        # One customer has a row at each cutoff, so the cutoff is part of a row's identity.
        rows = rows.withColumn("customer_id", F.xxhash64("cutoff", "customer_id")).withColumnRenamed(OUTCOME, LABEL)
        coded = P.apply_categories(P.apply_medians(rows, medians, numbers), categories, texts)
        return coded.select("customer_id", LABEL, *features).na.fill(0.0, numbers)

    train, test = filled(train), filled(test)
    scaler = P.fit_scaler(train, features)
    return cut_lineage(P.apply_scaler(train, scaler, features)), cut_lineage(P.apply_scaler(test, scaler, features)), features


def backtest(snapshots: DataFrame, models: Sequence[str] = MODEL_TITLES, days: int = INACTIVE_DAYS) -> DataFrame:
    """Quality of the named models at each cutoff, trained on cutoffs at least ``days`` days earlier.

    By then the outcomes of the training rows were known.  Cutoffs without such rows
    are not tested.  Only the named models are fitted, and none if all training rows
    have one outcome: their measures are null.
    """
    unknown = set(models) - set(MODEL_TITLES)
    if unknown:
        raise ValueError(f"unknown models {sorted(unknown)}; choose from {list(MODEL_TITLES)}")
    rows = cut_lineage(snapshots)
    counted = rows.groupBy("cutoff").agg(F.count(F.lit(1)).alias("n"), F.sum(OUTCOME).alias("left")).collect()
    counts = {r["cutoff"]: (r["n"], r["left"]) for r in counted}
    results = []
    for cutoff in sorted(counts):
        past = [c for c in counts if (cutoff - c).days >= days]
        if not past:
            continue
        n, left = (sum(counts[c][i] for c in past) for i in (0, 1))
        measures = {}
        if 0 < left < n:
            train, test, features = prepare_past(
                rows.where(F.col("cutoff").isin(past)), rows.where(F.col("cutoff") == F.lit(cutoff))
            )
            balanced = cut_lineage(oversample(train, features=features))
            size, scored = balanced.count(), None
            for order, name in enumerate(models):
                estimator = M.ESTIMATORS[name.lower().replace(" ", "_")](size)
                part = M.predict(M.fit(estimator, balanced, features), test).select(
                    F.lit(name).alias("model"), F.lit(order).alias("model_order"), LABEL, F.col("churn_probability").alias("score")
                )
                scored = part if scored is None else scored.unionByName(part)
            if scored is not None:
                measures = {r["model"]: r for r in E.model_comparison(cut_lineage(scored)).collect()}
        tested, gone = counts[cutoff]
        for name in models:
            found = measures.get(name)
            quality = [found[c] for c in ("precision", "recall", "roc_auc")] if found else [None] * 3
            results.append((cutoff, name, n, tested, gone / tested, *quality))
    return snapshots.sparkSession.createDataFrame(results, _RESULT)
