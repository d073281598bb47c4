"""Register the current tables as temporary views for ad-hoc Spark SQL.

Analysts can then write the retention reports, or their own, in SQL:

    register_views(spark, "/data/landed")
    spark.sql("SELECT preferred_sport, count(*) FROM customers GROUP BY 1").show()
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wagerwise.operators.ledger import typed_customers, typed_transactions
from wagerwise.plans.common import features, ledger, profiles
from wagerwise.plans.odds_jobs import odds_events


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create ``customers``, ``transactions``, ``odds_events`` and ``customer_features`` views."""
    views = {
        "customers": typed_customers(profiles(spark, data_dir)),
        "transactions": typed_transactions(ledger(spark, data_dir)),
        "odds_events": odds_events(spark, data_dir),
        "customer_features": features(spark, data_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
