"""Random forest: as good as MLlib's, few jobs whatever the number of trees, and saved as it is."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from wagerwise.operators import models as M

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    noisy = F.col("a") + F.col("b") * F.col("c") + F.randn(4) > 0
    columns = [F.randn(i).alias(name) for i, name in enumerate(["a", "b", "d"])] + [F.floor(F.rand(3) * 4).cast("double").alias("c")]
    return spark.range(0, 12000, 1, 4).select("id", *columns).withColumn("churned", noisy.cast("int")).localCheckpoint()


def _scores(model, rows):
    return np.array([r[0] for r in M.predict(model, rows).orderBy("id").select("churn_probability").collect()])


def test_forest_agrees_with_that_of_mllib(rows):
    train, test = rows.where("id % 4 > 0"), rows.where("id % 4 = 0")
    known = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=5, featureSubsetStrategy="sqrt", seed=1)
    expected, model = M.fit(known, train, FEATURES), M.fit(M.random_forest(100, 5), train, FEATURES)
    # The noise is normal, so the true probability of each row is known.
    a, b, c = np.array(test.orderBy("id").select("a", "b", "c").collect()).T
    truth = np.array([(1 + math.erf(x / math.sqrt(2))) / 2 for x in a + b * c])
    error = lambda scores: np.abs(scores - truth).mean()
    assert error(_scores(model, test)) < error(_scores(expected, test)) + 0.005
    assert np.allclose(model.stages[-1].featureImportances.toArray(), expected.stages[-1].featureImportances.toArray(), atol=0.05)


def test_all_trees_grow_in_one_job_per_level(spark, rows):
    spark.sparkContext.setJobGroup("forest", "count jobs")
    M.fit(M.random_forest(60, 6), rows, FEATURES)
    stages = {
        stage
        for job in spark.sparkContext.statusTracker().getJobIdsForGroup("forest")
        for stage in spark.sparkContext.statusTracker().getJobInfo(job).stageIds
    }
    spark.sparkContext.setJobGroup("", "")
    # Two stages add up and split a level; one more spreads the rows.
    assert 0 < len(stages) <= 3 * 6 + 8


def test_one_deep_tree_learns_its_rows(rows):
    few = rows.limit(200).localCheckpoint()
    truth = np.array([r[0] for r in few.orderBy("id").select("churned").collect()])
    assert ((_scores(M.fit(M.random_forest(50, 10), few, FEATURES), few) > 0.5) == truth).mean() > 0.97


def test_saved_forest_scores_the_same(rows, tmp_path):
    model = M.fit(M.random_forest(5, 4), rows, FEATURES)
    model.write().overwrite().save(str(tmp_path / "model"))
    assert (_scores(PipelineModel.load(str(tmp_path / "model")), rows) == _scores(model, rows)).all()


def test_one_class_is_certain(rows):
    one = rows.where("churned = 1")
    assert (_scores(M.fit(M.random_forest(3, 2), one, FEATURES), one) == 1).all()
