"""Per-customer bet measures and the 31-column customer feature table.

Every measure comes out of ONE ``groupBy("customer_id")`` over the ledger, so
the ledger is shuffled once.  All aggregate functions used here (count, sum,
min, max, ``max_by`` and a bounded ``collect_set`` of sport texts) have a
partial step, so a customer holding a large share of the rows is combined on
the map side before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerwise.functions.columns import mean_of, safe_ratio, ts_literal, whole_days
from wagerwise.functions.constants import AS_OF, PROFILE_COLUMNS

BET_AGGREGATE_COLUMNS = (
    "total_bets",
    "total_staked",
    "avg_stake",
    "max_stake",
    "total_pnl",
    "win_count",
    "unique_sports",
    "last_bet_date",
    "first_bet_date",
    "avg_odds",
)

FEATURE_COLUMNS = (
    *PROFILE_COLUMNS,
    *BET_AGGREGATE_COLUMNS,
    "final_balance",
    "win_rate",
    "days_since_last_bet",
    "active_days_span",
    "bet_frequency",
    "min_balance",
    "max_balance",
    "support_tickets",
    "promo_bets_pct",
    "responsible_gambling_flags",
    "churned",
)


def customer_measures(
    ledger: DataFrame,
    as_of: _dt.datetime | Column = AS_OF,
    keys: Sequence[str] = ("customer_id",),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """All per-customer bet measures from one aggregate over the ledger.

    Counts and sums ignore nulls and give 0 when every value is null; means,
    maxima and balances are null without values.  The final balance is that of
    the last bet (by bet_date, then transaction_id) that reports one.

    ``keys`` may group by more than the customer, ``as_of`` may be one of those
    keys, and ``extra`` names further aggregates of the same pass.
    """
    extra = extra or {}
    as_of = as_of if isinstance(as_of, Column) else ts_literal(as_of)
    zero_money = F.lit(0).cast("decimal(20,2)")
    balance_key = F.when(
        F.col("balance_after").isNotNull(), F.struct(F.col("bet_date"), F.col("transaction_id"))
    )
    agg = ledger.groupBy(*keys).agg(
        F.count("stake").alias("total_bets"),
        F.coalesce(F.sum("stake"), zero_money).cast("decimal(20,2)").alias("total_staked"),
        mean_of(F.col("stake")).alias("avg_stake"),
        F.max("stake").alias("max_stake"),
        F.coalesce(F.sum("pnl"), zero_money).cast("decimal(20,2)").alias("total_pnl"),
        F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("win_count"),
        F.size(F.collect_set("sport")).cast("bigint").alias("unique_sports"),
        F.max("bet_date").alias("last_bet_date"),
        F.min("bet_date").alias("first_bet_date"),
        mean_of(F.col("odds")).alias("avg_odds"),
        F.max_by("balance_after", balance_key).alias("final_balance"),
        F.min("balance_after").alias("min_balance"),
        F.max("balance_after").alias("max_balance"),
        *[column.alias(name) for name, column in extra.items()],
    )
    span = whole_days("first_bet_date", F.col("last_bet_date"))
    return agg.select(
        *keys,
        *BET_AGGREGATE_COLUMNS,
        "final_balance",
        safe_ratio(F.col("win_count"), F.col("total_bets")).alias("win_rate"),
        whole_days("last_bet_date", as_of).alias("days_since_last_bet"),
        span.alias("active_days_span"),
        safe_ratio(F.col("total_bets"), F.greatest(span, F.lit(1))).alias("bet_frequency"),
        "min_balance",
        "max_balance",
        *extra,
    )


def bet_aggregates(ledger: DataFrame) -> DataFrame:
    """Per customer: counts, stake sum / mean / max, P&L, wins, sports, dates, mean odds."""
    return customer_measures(ledger).select("customer_id", *BET_AGGREGATE_COLUMNS)


def final_balance(ledger: DataFrame) -> DataFrame:
    """Per customer: balance of the latest bet that reports one."""
    return customer_measures(ledger).select("customer_id", "final_balance")


def balance_range(ledger: DataFrame) -> DataFrame:
    """Per customer: lowest and highest reported balance."""
    return customer_measures(ledger).select("customer_id", "min_balance", "max_balance")


def recency(ledger: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per customer: whole days since the last bet and from first bet to last."""
    return customer_measures(ledger, as_of).select(
        "customer_id", "days_since_last_bet", "active_days_span"
    )


def bet_rates(ledger: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per customer: share of bets won and bets per day of active span."""
    return customer_measures(ledger, as_of).select("customer_id", "win_rate", "bet_frequency")


def customer_features(
    profiles: DataFrame,
    ledger: DataFrame,
    attributes: DataFrame,
    labels: DataFrame,
    as_of: _dt.datetime = AS_OF,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The 31-column feature table: one row per current profile.

    Measures are aggregated before the join (the profile key is unique), so
    the join is one-to-one and carries no ledger skew.  Customers without bets
    get null measures, counts included; orphan bets give no row.  ``extra``
    names further ledger aggregates to append as columns.
    """
    measures = customer_measures(ledger, as_of, extra=extra)
    attrs = attributes.select(
        "customer_id", "support_tickets", "promo_bets_pct", "responsible_gambling_flags"
    )
    lab = labels.select("customer_id", "churned")
    return (
        profiles.select(*PROFILE_COLUMNS)
        .join(measures, "customer_id", "left")
        .join(attrs, "customer_id", "left")
        .join(lab, "customer_id", "left")
        .select(*FEATURE_COLUMNS, *(extra or {}))
    )
