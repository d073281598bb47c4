"""Category codes, neighbours for some rows, models by name, and scoring in another process."""

import datetime as dt
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagerwise.operators import backtest as B
from wagerwise.operators import models as M
from wagerwise.operators import prepare as P
from wagerwise.operators.oversample import nearest_neighbours
from wagerwise.plans import model_jobs as MJ
from wagerwise.workspace import output_path


@pytest.mark.parametrize("listed", [0, 5_000])
def test_categories_are_coded_in_text_order_however_many(spark, monkeypatch, listed):
    monkeypatch.setattr(P, "LISTED_CATEGORIES", listed)
    values = [None, "nan", " NY", "AZ", "ny", "é", "𝕏", "￿", *[f"v{i}" for i in range(300)]]
    df = spark.createDataFrame([(i, v, "same") for i, v in enumerate(values)], "customer_id long, a string, b string")
    fitted = P.fit_categories(df, ["a", "b"])
    order = {v: i for i, v in enumerate(sorted({v or "nan" for v in values}))}
    assert {(r["column_name"], r["value"]): r["code"] for r in fitted.collect()} == {("a", v): i for v, i in order.items()} | {("b", "same"): 0}
    other = df.union(spark.createDataFrame([(-1, "unseen", "unseen")], df.schema))
    got = {r["customer_id"]: (r["a"], r["b"]) for r in P.apply_categories(other, fitted, ["a", "b"]).collect()}
    assert got == {i: (order[v or "nan"], 0) for i, v in enumerate(values)} | {-1: (len(order), 1)}


def test_neighbours_of_some_rows_only(spark, monkeypatch):
    monkeypatch.setattr("wagerwise.operators.oversample.BLOCK", 20)
    x = np.random.default_rng(1).normal(size=(300, 3)).round(1)
    points = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "id long, v array<double>")
    found = nearest_neighbours(points, 4, queries=points.where("id < 30")).collect()
    assert sorted(r["id"] for r in found) == list(range(30))
    for r in found:
        away = np.sqrt(((x - x[r["id"]]) ** 2).sum(1))
        away[r["id"]] = np.inf
        assert np.allclose([n["d"] for n in r["nbrs"]], np.sort(away)[:4])
    assert nearest_neighbours(points.limit(1), 4).count() == 0


def _snapshots(spark, cutoffs, outcome):
    """Customers with an outcome that follows from their inactivity, some values missing."""
    rows = [
        (cutoff, i, float(i % 40) if i % 9 else None, ["NY", "NJ", None][i % 3], i, outcome(i))
        for cutoff in cutoffs for i in range(200)
    ]
    return spark.createDataFrame(rows, "cutoff date, customer_id long, days_since_last_bet double, state string, win_count int, left_later int")


def test_backtest_trains_only_the_named_models_on_settled_outcomes(spark, monkeypatch):
    def refuse(n_rows):
        raise AssertionError("not asked for")

    monkeypatch.setitem(M.ESTIMATORS, "random_forest", refuse)
    monkeypatch.setitem(M.ESTIMATORS, "gradient_boosting", refuse)
    days = [dt.date(2026, 1, 1), dt.date(2026, 2, 14), dt.date(2026, 2, 15)]
    got = B.backtest(_snapshots(spark, days, lambda i: int(i % 40 > 25)), ["Logistic Regression"]).collect()
    # 45 days lie between the first and the last, 44 between the first and the second.
    assert [(r["cutoff"], r["model"], r["train_rows"], r["test_rows"]) for r in got] == [(days[2], "Logistic Regression", 200, 200)]
    assert got[0]["roc_auc"] > 0.9 and got[0]["left_rate"] == pytest.approx(0.35)
    one_class = B.backtest(_snapshots(spark, days, lambda i: 0)).collect()
    assert [(r["model"], r["precision"], r["recall"], r["roc_auc"]) for r in one_class] == [(t, None, None, None) for t in B.MODEL_TITLES]
    with pytest.raises(ValueError):
        B.backtest(_snapshots(spark, days, lambda i: 0), ["Oracle"])


def test_another_process_scores_with_the_saved_model(spark, sf001):
    before = {r["customer_id"]: r["probability_before"] for r in MJ.model_save_load(spark, sf001).collect()}
    path = output_path(spark, "scored-elsewhere")
    table = MJ._root(spark, sf001, "customer_features")
    code = (
        "import sys; from pyspark.sql import SparkSession; from wagerwise.plans.model_jobs import score_saved; "
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate(); score_saved(s, *sys.argv[1:])"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code, MJ._train(spark, sf001).artifacts_path, table, path], check=True, cwd=root, timeout=300)
    after = {r["customer_id"]: r["churn_probability"] for r in spark.read.parquet(path).collect()}
    assert after.keys() == before.keys()
    assert all(abs(after[c] - before[c]) <= 1e-12 for c in before)
