"""Inactivity alerts kept current from the bet stream."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagerwise.functions.constants import AS_OF
from wagerwise.operators.pauses import inactivity_alerts, long_pauses
from wagerwise.operators.upsert import current_rows, upsert
from wagerwise.streaming.deltas import logged_changes, logged_ledger
from wagerwise.streaming.wagers import run_batches, wager_stream


def apply_pause_batch(spark: SparkSession, ledger_path: str, pauses_path: str, batch: DataFrame, epoch: int) -> None:
    """Add a batch of deliveries to the ledger and work out the pauses of the customers whose bets it changes.

    Pauses follow from the merged ledger alone, so late bets move or withdraw them,
    and a batch applied again after a failure gives the same rows.
    """
    effective, replaced = logged_changes(spark, ledger_path, batch, epoch)
    changed = effective.select("customer_id").unionByName(replaced.select("customer_id")).distinct()
    bets = logged_ledger(spark, ledger_path, epoch).select("customer_id", "bet_date").join(changed, "customer_id", "left_semi")
    # Customers whose only bets moved to someone else keep a row without a last bet.
    rows = changed.join(long_pauses(bets), "customer_id", "left")
    upsert(spark, pauses_path, rows.withColumn("epoch", F.lit(epoch)), "customer_id", "epoch")


def start_inactivity_alerts(
    spark: SparkSession,
    landing_dir: str,
    ledger_path: str,
    pauses_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep long pauses up to date from landing bet deliveries; ``read_alerts`` turns them into alerts."""

    def handle(batch: DataFrame, epoch: int) -> None:
        apply_pause_batch(spark, ledger_path, pauses_path, batch, epoch)

    return run_batches(wager_stream(spark, landing_dir, files_per_batch), handle, checkpoint, available_now)


def read_alerts(spark: SparkSession, pauses_path: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Alerts as of a time: an open pause becomes one once it is long enough, without a new bet arriving."""
    return inactivity_alerts(current_rows(spark, pauses_path), as_of)
