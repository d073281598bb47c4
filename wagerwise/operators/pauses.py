"""Customers who stop betting for long, and alerts about them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.functions.columns import ts_literal, whole_days
from wagerwise.functions.constants import AS_OF

#: A customer counts as inactive after more than so many whole days without a bet.
QUIET_DAYS = 45


def long_pauses(ledger: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Per customer: the last bet, and each pause between bets of more than ``quiet_days`` days.

    ``pauses`` holds (last_bet_date, returned_at) of pauses that ended with a bet.
    Bets reduce to the first and last of each day before anything is put in order.
    """
    days = ledger.groupBy("customer_id", F.to_date("bet_date").alias("day")).agg(
        F.min("bet_date").alias("first"), F.max("bet_date").alias("last")
    )
    back = F.lead("first").over(Window.partitionBy("customer_id").orderBy("day"))
    days = days.withColumn("back", back)
    long = F.when(whole_days("last", F.col("back")) > quiet_days, _pause(F.col("last"), F.col("back")))
    return days.groupBy("customer_id").agg(F.max("last").alias("last_bet_date"), F.collect_list(long).alias("pauses"))


def _pause(start: Column, end: Column) -> Column:
    return F.struct(start.alias("last_bet_date"), end.alias("returned_at"))


def inactivity_alerts(customers: DataFrame, as_of: _dt.datetime = AS_OF, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """One alert per pause of more than ``quiet_days`` days in ``long_pauses``, the one still open at ``as_of`` included.

    ``alert_at`` is when the pause became too long and ``returned_at`` when a bet
    ended it, null while it lasts.
    """
    open_pause = _pause(F.col("last_bet_date"), F.lit(None).cast("timestamp_ntz"))
    pauses = customers.where("last_bet_date is not null").select(
        "customer_id", F.explode(F.concat("pauses", F.array(open_pause))).alias("p")
    )
    return pauses.select("customer_id", "p.*").where(
        whole_days("last_bet_date", F.coalesce("returned_at", ts_literal(as_of))) > quiet_days
    ).select(
        "customer_id",
        "last_bet_date",
        (F.col("last_bet_date") + F.make_dt_interval(F.lit(quiet_days + 1))).alias("alert_at"),
        "returned_at",
    )
