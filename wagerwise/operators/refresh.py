"""Incremental refresh of the customer feature table from a batch of bets.

Only customers named by the batch are recomputed: their current ledger rows
are selected with a semi join on the touched customer ids, aggregated, joined
to their profiles, attributes and labels, and appended as a new refresh
partition.  The result equals a full rebuild over the merged ledger.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwise.functions.constants import AS_OF
from wagerwise.operators.aggregates import FEATURE_COLUMNS, customer_features
from wagerwise.operators.upsert import latest_refresh, read_refreshed, write_refresh
from wagerwise.workspace import cut_lineage


def build_features(
    spark: SparkSession,
    path: str,
    profiles: DataFrame,
    ledger: DataFrame,
    attributes: DataFrame,
    labels: DataFrame,
    as_of: _dt.datetime = AS_OF,
) -> None:
    """Full build of the refresh-partitioned feature table."""
    write_refresh(customer_features(profiles, ledger, attributes, labels, as_of), path, 0)


def refresh_features(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    profiles: DataFrame,
    merged_ledger: DataFrame,
    attributes: DataFrame,
    labels: DataFrame,
    as_of: _dt.datetime = AS_OF,
) -> int:
    """Recompute the customers named in ``batch`` and append them; returns their count."""
    touched = cut_lineage(batch.select("customer_id").where(F.col("customer_id").isNotNull()).distinct())
    n = touched.count()
    if n == 0:
        return 0
    rows = customer_features(
        profiles.join(touched, "customer_id", "left_semi"),
        merged_ledger.join(touched, "customer_id", "left_semi"),
        attributes.join(touched, "customer_id", "left_semi"),
        labels.join(touched, "customer_id", "left_semi"),
        as_of,
    )
    write_refresh(cut_lineage(rows), path, latest_refresh(spark, path) + 1)
    return n


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return read_refreshed(spark, path, "customer_id", FEATURE_COLUMNS)
