"""Laws of the model stage: neighbour search, balancing, logistic fit, reloading."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagerwise.functions.constants import MODEL_FEATURES
from wagerwise.operators import models as M
from wagerwise.operators.oversample import nearest_neighbours, oversample
from wagerwise.plans import model_jobs as MJ


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return MJ._prepared(spark, sf001)


@pytest.fixture(scope="module")
def train_pdf(prepared):
    return prepared.scaled.where("split = 'train'").toPandas()


def _brute_force(pdf, label):
    mino = pdf[pdf.churned == label]
    x = mino[list(MODEL_FEATURES)].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    return mino.customer_id.to_numpy(), x, d


@pytest.mark.parametrize("block", [4096, 7])
def test_exact_neighbours_match_brute_force(prepared, train_pdf, block, monkeypatch):
    import wagerwise.operators.oversample as OV

    monkeypatch.setattr(OV, "BLOCK", block)
    ids, _, d = _brute_force(train_pdf, 1)
    pts = prepared.scaled.where("split = 'train' AND churned = 1").select(
        F.col("customer_id").alias("id"), F.array(*[F.col(c) for c in MODEL_FEATURES]).alias("v")
    )
    got = {r["id"]: [x["d"] for x in r["nbrs"]] for r in nearest_neighbours(pts, 5, exact=True).collect()}
    for i, cid in enumerate(ids):
        assert np.allclose(got[cid], np.sort(d[i])[:5])


def test_neighbour_search_asks_cells_in_portions(spark, monkeypatch):
    import wagerwise.operators.oversample as OV

    monkeypatch.setattr(OV, "BLOCK", 5)
    monkeypatch.setattr(OV, "PORTION", 3)
    points = spark.range(60).select("id", F.array(F.pow(F.col("id").cast("double"), 1.5)).alias("v"))
    x = np.arange(60) ** 1.5
    for r in nearest_neighbours(points, 3).collect():
        assert np.allclose([n["d"] for n in r["nbrs"]], np.sort(np.abs(x - x[r["id"]]))[1:4])


def test_approximate_neighbours_are_mostly_among_the_ten_nearest(prepared, train_pdf):
    ids, _, d = _brute_force(train_pdf, 1)
    pts = prepared.scaled.where("split = 'train' AND churned = 1").select(
        F.col("customer_id").alias("id"), F.array(*[F.col(c) for c in MODEL_FEATURES]).alias("v")
    )
    got = {r["id"]: [x["nid"] for x in r["nbrs"]][:5] for r in nearest_neighbours(pts, 10, exact=False).collect()}
    hits = total = 0
    for i, cid in enumerate(ids):
        nearest = set(ids[np.argsort(d[i])[:10]])
        hits += sum(n in nearest for n in got[cid])
        total += len(got[cid])
    assert hits / total >= 0.95


@pytest.mark.parametrize("exact", [True, False])
def test_oversampling_balances_with_points_between_minority_parents(prepared, train_pdf, exact):
    train = prepared.scaled.where("split = 'train'")
    out = oversample(train, k=5 if exact else 10, exact=exact, pick_from=5).toPandas()
    counts = out.churned.value_counts()
    assert counts[0] == counts[1]
    orig = out[out.row_kind == "original"].drop(columns="row_kind").sort_values("customer_id")
    base = train_pdf.drop(columns="split").sort_values("customer_id")[orig.columns]
    assert np.allclose(orig[list(MODEL_FEATURES)].to_numpy(), base[list(MODEL_FEATURES)].to_numpy())
    syn = out[out.row_kind == "synthetic"]
    assert syn.customer_id.isna().all() and (syn.churned == 1).all()
    ids, x, d = _brute_force(train_pdf, 1)
    # Every synthetic row lies on a segment between two minority rows.
    s = syn[list(MODEL_FEATURES)].to_numpy()
    for row in s[:50]:
        dist_to_x = np.linalg.norm(x - row, axis=1)
        i = int(np.argmin(dist_to_x))
        seg = x - x[i]
        t = np.clip((seg @ (row - x[i])) / np.maximum((seg ** 2).sum(1), 1e-300), 0, 1)
        resid = np.linalg.norm(x[i] + t[:, None] * seg - row, axis=1)
        assert resid.min() < 1e-8


def test_logistic_regression_matches_the_exact_minimiser(spark, prepared):
    train = prepared.scaled.where("split = 'train'")
    balanced = oversample(train, k=5, exact=True).cache()
    n = balanced.count()
    model = M.fit(M.logistic_regression(n), balanced)
    got = dict(M.coefficients(model))
    pdf = balanced.toPandas()
    x = np.column_stack([pdf[list(MODEL_FEATURES)].to_numpy(), np.ones(len(pdf))])
    y = pdf.churned.to_numpy().astype(float)
    w = np.zeros(x.shape[1])
    penal = np.ones(x.shape[1])
    penal[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        grad = x.T @ (p - y) + penal * w
        hess = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penal)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    expected = dict(zip(list(MODEL_FEATURES) + ["(intercept)"], w))
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-4, (k, got[k], v)
    balanced.unpersist()


def test_saved_model_scores_identically_after_reload(spark, sf001):
    rows = MJ.model_save_load(spark, sf001).collect()
    assert len(rows) == MJ.written_features(spark, sf001).count()
    assert all(abs(r["probability_before"] - r["probability_after"]) <= 1e-12 for r in rows)


def test_training_job_metrics_and_predictions(spark, sf001):
    metrics = MJ.churn_model_training(spark, sf001).collect()
    assert [m["model"] for m in metrics] == list(M.MODEL_ORDER)
    assert sum(m["is_best"] for m in metrics) == 1
    best = max(metrics, key=lambda m: (m["roc_auc"], -m["model_order"]))
    assert best["is_best"]
    hold = {r["customer_id"]: r for r in MJ.holdout_predictions(spark, sf001).collect()}
    full = {r["customer_id"]: r for r in MJ.full_predictions(spark, sf001).collect()}
    for cid, r in hold.items():
        assert full[cid]["churn_probability"] == r["churn_probability"]
        assert 0.0 <= r["churn_probability"] <= 1.0
    imp = MJ.feature_importance(spark, sf001).collect()
    assert [r["rank"] for r in imp] == list(range(1, 16))
    assert len({r["feature"] for r in imp}) == 15
    assert all(a["importance"] >= b["importance"] >= 0 for a, b in zip(imp, imp[1:]))
