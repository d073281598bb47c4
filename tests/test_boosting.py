"""Boosted trees: the same trees as MLlib's, whatever the number of rows and tasks, and saved as they are."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from wagerwise.operators import models as M

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    noisy = F.col("a") + F.col("b") * F.col("c") + F.randn(4) > 0
    columns = [F.randn(1).alias("a"), F.randn(2).alias("b"), F.floor(F.rand(3) * 4).cast("double").alias("c")]
    return spark.range(0, 4000, 1, 4).select("id", *columns).withColumn("churned", noisy.cast("int")).localCheckpoint()


def _scores(model, rows):
    return np.array([r[0] for r in M.predict(model, rows).orderBy("id").select("churn_probability").collect()])


def test_trees_equal_those_of_mllib(rows):
    known = GBTClassifier(featuresCol="features", labelCol="label", maxIter=2, maxDepth=3, stepSize=0.1)
    expected = M.fit(known, rows, FEATURES)
    model = M.fit(M.gradient_boosting(2, 3), rows, FEATURES)
    assert np.allclose(_scores(model, rows), _scores(expected, rows), atol=1e-9)
    assert np.allclose(model.stages[-1].featureImportances.toArray(), expected.stages[-1].featureImportances.toArray())


def test_boosting_needs_one_short_job_per_level(spark, rows, monkeypatch):
    import wagerwise.operators.boosting as B

    # Rows are kept in few blocks, and their history is cut now and then.
    monkeypatch.setattr(B, "HISTORY", 2)
    monkeypatch.setattr(B, "TASK_ROWS", 1000)
    spark.sparkContext.setJobGroup("boosting", "count jobs")
    several = M.fit(M.gradient_boosting(6, 3), rows, FEATURES)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))
    spark.sparkContext.setJobGroup("", "")
    assert 0 < jobs <= 6 * 3 + 10
    monkeypatch.undo()
    assert np.allclose(_scores(several, rows), _scores(M.fit(M.gradient_boosting(6, 3), rows, FEATURES), rows))


def test_saved_trees_score_the_same(rows, tmp_path):
    model = M.fit(M.gradient_boosting(3, 2), rows, FEATURES)
    model.write().overwrite().save(str(tmp_path / "model"))
    assert (_scores(PipelineModel.load(str(tmp_path / "model")), rows) == _scores(model, rows)).all()


def test_one_class_is_certain(rows):
    one = rows.where("churned = 1")
    assert (_scores(M.fit(M.gradient_boosting(3, 2), one, FEATURES), one) > 0.8).all()
