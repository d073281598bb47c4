"""Streaming upkeep of the odds_events table as odds responses land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wagerwise.operators.upsert import current_rows, upsert
from wagerwise.sources import odds as O
from wagerwise.sources.tables import SCHEMAS
from wagerwise.workspace import cut_lineage


def odds_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["odds_responses"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def start_latest_prices(
    spark: SparkSession,
    landing_dir: str,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Each event keeps its newest flat snapshot; unusable responses are quarantined.

    Snapshots are upserted by event id with (requested_at, response_id,
    position) as the version, so a late, older snapshot never replaces a newer
    one.
    """

    def handle(batch: DataFrame, _epoch: int) -> None:
        batch = cut_lineage(batch)
        bad = O.quarantine(batch)
        upsert(spark, quarantine_path, bad.withColumn("_v", F.lit(0)), "response_id", "_v")
        flat = O.flatten(O.scan_events(batch)).withColumn(
            "_order", F.struct("requested_at", "response_id", "position")
        )
        upsert(spark, events_path, flat.drop("requested_at", "response_id", "position"), "event_id", "_order")

    return (
        odds_stream(spark, landing_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        if available_now
        else odds_stream(spark, landing_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="30 seconds")
        .start()
    )


def read_latest_prices(spark: SparkSession, events_path: str) -> DataFrame:
    """The maintained odds_events table in its published shape."""
    money = T.DecimalType(6, 2)
    stored = current_rows(spark, events_path)
    return stored.select(
        "event_id",
        "sport",
        "home_team",
        "away_team",
        O.iso_utc(F.col("commence_time")).alias("commence_time"),
        "bookmaker",
        F.round("home_odds", 2).cast(money).alias("home_odds"),
        F.round("away_odds", 2).cast(money).alias("away_odds"),
        F.round("draw_odds", 2).cast(money).alias("draw_odds"),
    )
