"""Allowed-error laws of the approximate jobs, checked against exact answers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagerwise.functions.constants import MODEL_FEATURES, NUMERIC_FEATURES
from wagerwise.operators.oversample import nearest_neighbours
from wagerwise.plans import model_jobs, report_jobs
from wagerwise.plans.common import features


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_monthly_bettors_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {r["month"]: r["active_customers"] for r in report_jobs.monthly_activity_trend(spark, d).collect()}
    approx = {r["month"]: r["approx_active_customers"] for r in report_jobs.approx_monthly_bettors(spark, d).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_approximate_medians_are_near_middle_values(spark, sf001):
    feats = features(spark, sf001).toPandas()
    filled = model_jobs.approx_median_impute(spark, sf001).toPandas().set_index("customer_id")
    for c in NUMERIC_FEATURES:
        values = feats[c].dropna().astype(float).to_numpy()
        missing = feats.loc[feats[c].isna(), "customer_id"]
        if len(values) == 0 or len(missing) == 0:
            continue
        m = filled.loc[missing.iloc[0], c]
        assert np.isclose(values, m).any()
        assert (values < m).mean() <= 0.51 and (values > m).mean() <= 0.51


def test_models_rank_held_out_customers_at_scale(spark, data_root):
    """On a test set of at least 500 customers every model reaches AUC 0.65."""
    d = os.path.join(data_root, "sf0.1")
    metrics = model_jobs.churn_model_training(spark, d).collect()
    test_rows = model_jobs.holdout_predictions(spark, d).count()
    assert test_rows >= 500
    for m in metrics:
        assert m["roc_auc"] >= 0.65, m
    for name in ("train_random_forest", "train_gradient_boosting"):
        preds = getattr(model_jobs, name)(spark, d)
        bad = preds.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count()
        flip = preds.where((F.col("churn_probability") > 0.5) != (F.col("churn_predicted") == 1)).count()
        assert bad == 0 and flip == 0


def test_approximate_neighbours_are_near_ones_at_scale(spark, data_root):
    """At least 95% of the neighbours that new rows may use are among the true 10 nearest."""
    scaled = model_jobs._prepared(spark, os.path.join(data_root, "sf0.1")).scaled
    minority = scaled.where("split = 'train' and churned = 1")
    points = minority.select(F.col("customer_id").alias("id"), F.array(*MODEL_FEATURES).alias("v"))
    rows = points.collect()
    ids, v = np.array([r["id"] for r in rows]), np.array([r["v"] for r in rows])
    square = (v**2).sum(axis=1)
    distance = square[:, None] + square - 2 * v @ v.T
    np.fill_diagonal(distance, np.inf)
    true = dict(zip(ids.tolist(), map(set, ids[np.argsort(distance, axis=1)[:, :10]].tolist())))
    found = nearest_neighbours(points, 10, exact=False).collect()
    assert len(found) == len(rows)
    assert np.mean([x["nid"] in true[r["id"]] for r in found for x in r["nbrs"][:5]]) >= 0.95
