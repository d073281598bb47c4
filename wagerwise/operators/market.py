"""Bets against the market: the feed price at the moment a bet was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.operators.ranking import last_values

#: Sides a bet can back; the feed quotes ``<side>_odds`` for each.
SIDES = ("home", "away", "draw")


def quoted_bets(ledger: DataFrame, quotes: DataFrame, chunk: str = "hour") -> DataFrame:
    """Each bet with the price its event was last quoted at, up to the time of the bet.

    ``quotes`` are flat feed rows with ``requested_at``; of several at one time the
    greater (response_id, position) counts.  The latest quote decides even if it
    has no price for the side backed: such bets, those on events not yet quoted
    and those without odds give no row.

    Bets and quotes are merged in time order and the last quote is carried
    forward, so bets are never paired with all quotes of their event.  Busy events
    are split into time chunks (``chunk`` is a ``date_trunc`` unit).
    """
    money = "decimal(6,2)"
    bets = ledger.where(F.col("event_id").isNotNull() & F.col("odds").isNotNull() & F.col("side").isin(*SIDES))
    asked = bets.select(
        "event_id",
        F.col("bet_date").alias("time"),
        F.struct("transaction_id", "customer_id", "side", "odds").alias("bet"),
    )
    told = quotes.where(F.col("event_id").isNotNull()).select(
        "event_id",
        F.col("requested_at").alias("time"),
        "response_id",
        "position",
        F.struct("requested_at", *[f"{side}_odds" for side in SIDES]).alias("quote"),
    )
    # At equal times quotes come first: rows that ask sort last.
    merged = told.withColumn("asks", F.lit(0)).unionByName(
        asked.withColumn("asks", F.lit(1)), allowMissingColumns=True
    )
    order = ["time", "asks", "response_id", "position"]
    carried = last_values(merged, ["event_id"], F.date_trunc(chunk, "time"), order, "quote")
    price = F.lit(None).cast("double")
    for side in SIDES:
        price = F.when(F.col("bet.side") == side, F.col(f"quote.{side}_odds")).otherwise(price)
    quoted = F.round(price, 2).try_cast(money)
    return (
        carried.where("asks = 1")
        .select(
            "bet.transaction_id",
            "bet.customer_id",
            "event_id",
            "bet.side",
            "bet.odds",
            quoted.alias("quoted_odds"),
            F.col("quote.requested_at").alias("quoted_at"),
        )
        .where("quoted_odds > 0")
        .withColumn("odds_difference", (F.col("odds") - F.col("quoted_odds")).cast("decimal(7,2)"))
    )
