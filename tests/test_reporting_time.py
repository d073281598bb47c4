"""The reporting time of a batch run."""

import datetime as dt

from pyspark.sql import functions as F

from wagerwise.functions.constants import AS_OF
from wagerwise.plans import batch, model_jobs


def test_recency_follows_the_reporting_time(spark, sf0001):
    def recency():
        return spark.read.parquet(path).agg(F.max("days_since_last_bet"), F.count("*")).first()

    path = model_jobs._root(spark, sf0001, "customer_features")
    model_jobs.forget(spark, sf0001)
    model_jobs.written_features(spark, sf0001)
    usual = recency()
    batch.retention_batch_run(spark, sf0001, data_only=True, as_of=AS_OF + dt.timedelta(days=10))
    later = recency()
    assert later[0] == usual[0] + 10 and later[1] == usual[1]
    model_jobs.written_features(spark, sf0001)
    assert recency() == usual
