"""Laws of the jobs whose output has no single reference statement."""

import numpy as np
from pyspark.sql import functions as F

from wagerwise.functions.constants import MODEL_FEATURES
from wagerwise.plans import batch, model_jobs
from wagerwise.plans.common import features


def test_training_rows_are_centred_and_unit_scaled(spark, sf001):
    scaled = model_jobs.standard_scale(spark, sf001).where("split = 'train'").toPandas()
    for c in MODEL_FEATURES:
        x = scaled[c].to_numpy()
        assert abs(x.mean()) < 1e-9
        assert np.isclose(x.std(), 1.0) or np.allclose(x, 0.0)


def test_label_balance_per_stage(spark, sf001):
    rows = {(r["stage"], r["churned"]): r for r in model_jobs.churn_distribution(spark, sf001).collect()}
    labelled = features(spark, sf001).where(F.col("churned").isNotNull()).count()
    all_n = rows[("all", 0)]["customers"] + rows[("all", 1)]["customers"]
    assert all_n == labelled
    test_n = rows[("test", 0)]["customers"] + rows[("test", 1)]["customers"]
    assert test_n == int(np.ceil(0.2 * labelled))
    train_n = rows[("train", 0)]["customers"] + rows[("train", 1)]["customers"]
    assert train_n + test_n == labelled
    assert rows[("balanced", 0)]["customers"] == rows[("balanced", 1)]["customers"]
    assert rows[("balanced", 0)]["customers"] == max(rows[("train", 0)]["customers"], rows[("train", 1)]["customers"])
    assert all(abs(r["share"] - 0.5) < 1e-12 for k, r in rows.items() if k[0] == "balanced")


def test_csv_export_counts_rows_of_each_dataset(spark, sf001):
    got = {r["dataset"]: r["rows"] for r in batch.csv_export(spark, sf001).collect()}
    feats = model_jobs.written_features(spark, sf001).count()
    assert got["customer_features"] == feats == got["full_predictions"] == got["customers"]
    assert got["holdout_predictions"] == model_jobs.holdout_predictions(spark, sf001).count()
    assert got["events"] > 0 and got["transactions"] > 0


def test_batch_run_stages(spark, sf0001):
    data_only = {r["table_name"]: r["rows"] for r in batch.retention_batch_run(spark, sf0001, data_only=True).collect()}
    assert set(data_only) == {"odds_events", "customer_features"}
    both_flags = {
        r["table_name"]: r["rows"]
        for r in batch.retention_batch_run(spark, sf0001, data_only=True, model_only=True).collect()
    }
    assert set(both_flags) == {"model_metrics", "holdout_predictions", "full_predictions"}
    assert both_flags["model_metrics"] == 3
    assert both_flags["full_predictions"] == data_only["customer_features"]
