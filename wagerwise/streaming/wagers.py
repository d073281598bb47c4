"""Streaming ingestion of bet deliveries and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wagerwise.operators.ledger import LEDGER_COLUMNS
from wagerwise.operators.upsert import current_rows, upsert
from wagerwise.sources.tables import SCHEMAS
from wagerwise.streaming import deltas as D


def wager_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Bet deliveries landing as Parquet files, read with the declared schema."""
    return (
        spark.readStream.schema(SCHEMAS["wagers"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def merge_ledger_batch(spark: SparkSession, ledger_path: str, batch: DataFrame) -> None:
    """Upsert one batch of deliveries into the current ledger table."""
    upsert(
        spark, ledger_path, batch.select(*LEDGER_COLUMNS), "transaction_id", "loaded_at", sort_by=["customer_id"], landed=True
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The maintained current ledger table."""
    return current_rows(spark, ledger_path).select(*LEDGER_COLUMNS)


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Hand each micro-batch to ``handler``, resuming from ``checkpoint`` after a stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_ledger_ingest(
    spark: SparkSession,
    landing_dir: str,
    ledger_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep the current ledger table up to date from landing bet deliveries."""

    def handle(batch: DataFrame, _epoch: int) -> None:
        merge_ledger_batch(spark, ledger_path, batch)

    return run_batches(wager_stream(spark, landing_dir, files_per_batch), handle, checkpoint, available_now)


def start_customer_aggregates(
    spark: SparkSession,
    landing_dir: str,
    ledger_path: str,
    aggregates_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Per-customer bet aggregates kept current, corrections retracting old versions.

    Each micro-batch is folded into per-customer state by signed deltas of the
    deliveries that become current and the versions they replace
    (``streaming.deltas``); the ledger is never re-aggregated as a whole.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        D.apply_customer_batch(
            spark, ledger_path, f"{aggregates_path}/state", f"{aggregates_path}/sports", batch, epoch
        )

    return run_batches(wager_stream(spark, landing_dir, files_per_batch), handle, checkpoint, available_now)


def read_customer_aggregates(spark: SparkSession, aggregates_path: str) -> DataFrame:
    return D.read_customer_state(spark, f"{aggregates_path}/state")


def start_monthly_activity(
    spark: SparkSession,
    landing_dir: str,
    ledger_path: str,
    monthly_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Monthly activity kept current; late bets and corrections land in their month.

    Each micro-batch moves the monthly sums by signed deltas and keeps
    per-(month, customer) row counts for the distinct-customer figure.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        D.apply_month_batch(spark, ledger_path, f"{monthly_path}/state", f"{monthly_path}/members", batch, epoch)

    return run_batches(wager_stream(spark, landing_dir, files_per_batch), handle, checkpoint, available_now)


def read_monthly_activity(spark: SparkSession, monthly_path: str) -> DataFrame:
    return D.read_month_state(spark, f"{monthly_path}/state")
