"""Retention reports over customers and the ledger.

These answer the analyst's questions: who has gone quiet after losing money,
how activity moves month by month, which preferred sports lose customers, and
how much monthly stake is at risk.  Customers are current profiles and bets are
the current ledger.  Each report aggregates the ledger per customer first and
only then joins the (unique-keyed) profiles, so joins are one-to-one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerwise.functions.columns import mean_of, month_label, ts_literal, whole_days
from wagerwise.functions.constants import AS_OF, BIG_LOSS, INACTIVE_DAYS, PROFILE_COLUMNS


def round_ratio(num: Column, den: Column, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` of two counts, rounded half up; null where ``den`` is 0.

    Whole numbers decide the rounding, once, so 0.0625 rounds to 0.063 and
    953/1009 = 0.94449... to 0.944.
    """
    twice = num.cast("bigint") * F.lit(2 * scale * 10**digits) + den.cast("bigint")
    whole = F.when(den != 0, den.cast("bigint") * 2)
    return ((twice - twice % whole) / whole) / F.lit(float(10**digits))


def _ledger_rollup(ledger: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per-customer SQL-style measures: nulls stay null, bets counted by id."""
    return ledger.groupBy("customer_id").agg(
        F.count("transaction_id").alias("total_bets"),
        F.sum("stake").alias("total_staked"),
        mean_of(F.col("stake")).alias("avg_stake"),
        F.max("stake").alias("max_stake"),
        F.sum("pnl").alias("total_pnl"),
        F.sum("won").cast("bigint").alias("win_count"),
        F.size(F.collect_set("sport")).cast("bigint").alias("unique_sports"),
        F.max("bet_date").alias("last_bet_date"),
        F.min("bet_date").alias("first_bet_date"),
        mean_of(F.col("odds")).alias("avg_odds"),
        F.sum("stake").alias("_stake_sum"),
        F.size(F.collect_set(month_label("bet_date"))).alias("_months"),
    ).withColumn("days_inactive", whole_days("last_bet_date", ts_literal(as_of)))


def activity_summary(profiles: DataFrame, ledger: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every customer's profile with bet totals, win rate, sports and inactivity.

    Customers without bets keep their row with 0 bets and 0 sports.
    """
    per = _ledger_rollup(ledger, as_of)
    joined = profiles.select(*PROFILE_COLUMNS).join(per, "customer_id", "left")
    return joined.select(
        *PROFILE_COLUMNS,
        F.coalesce(F.col("total_bets"), F.lit(0)).cast("bigint").alias("total_bets"),
        F.col("total_staked").cast("decimal(20,2)").alias("total_staked"),
        "avg_stake",
        "max_stake",
        F.col("total_pnl").cast("decimal(20,2)").alias("total_pnl"),
        "win_count",
        round_ratio(F.col("win_count"), F.col("total_bets"), 3).alias("win_rate"),
        F.coalesce(F.col("unique_sports"), F.lit(0)).cast("bigint").alias("unique_sports"),
        "last_bet_date",
        "first_bet_date",
        F.col("days_inactive").alias("days_since_last_bet"),
        "avg_odds",
    )


def high_risk_customers(
    profiles: DataFrame,
    ledger: DataFrame,
    as_of: _dt.datetime = AS_OF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Customers inactive more than ``inactive_days`` with a negative total P&L.

    Biggest loss first, then customer id.
    """
    per = _ledger_rollup(ledger, as_of).where(
        (F.col("days_inactive") > inactive_days) & (F.col("total_pnl") < 0)
    )
    return (
        per.join(profiles.select("customer_id", "preferred_sport"), "customer_id")
        .select(
            "customer_id",
            "preferred_sport",
            F.col("total_pnl").cast("decimal(20,2)").alias("total_pnl"),
            "days_inactive",
            F.col("total_bets").cast("bigint").alias("total_bets"),
        )
        .orderBy(F.col("total_pnl").asc(), F.col("customer_id").asc())
    )


def monthly_activity(ledger: DataFrame) -> DataFrame:
    """Activity per calendar month: distinct bettors, bets, stake and P&L.

    Grouping by month leaves few groups, but every aggregate has a partial
    step, and the distinct count is planned as a (month, customer) shuffle, so
    no month is ever gathered whole into one task.
    """
    return (
        ledger.groupBy(month_label("bet_date").alias("month"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count("transaction_id").alias("total_bets"),
            F.sum("stake").cast("decimal(20,2)").alias("total_staked"),
            F.sum("pnl").cast("decimal(20,2)").alias("total_pnl"),
        )
        .orderBy("month")
    )


def monthly_betting(ledger: DataFrame) -> DataFrame:
    """Per month: bets with a stake, total staked (0 if none), distinct bettors."""
    return (
        ledger.groupBy(month_label("bet_date").alias("month"))
        .agg(
            F.count("stake").alias("total_bets"),
            F.coalesce(F.sum("stake"), F.lit(0)).cast("decimal(20,2)").alias("total_staked"),
            F.count_distinct("customer_id").alias("unique_bettors"),
        )
        .orderBy("month")
    )


def approx_monthly_bettors(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bettors per month (HyperLogLog++, ``rsd`` relative error).

    One pass and a fixed-size sketch per month, for dashboards over very large
    ledgers.  The month set is exact.
    """
    return (
        ledger.groupBy(month_label("bet_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_active_customers"))
        .orderBy("month")
    )


def churn_rate_by_sport(
    profiles: DataFrame,
    ledger: DataFrame,
    as_of: _dt.datetime = AS_OF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Per preferred sport, among customers who bet: share inactive over the limit."""
    last = ledger.groupBy("customer_id").agg(F.max("bet_date").alias("_last"))
    flagged = last.join(profiles.select("customer_id", "preferred_sport"), "customer_id").select(
        "preferred_sport",
        (whole_days("_last", ts_literal(as_of)) > inactive_days).alias("_inactive"),
    )
    agg = flagged.groupBy("preferred_sport").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("_inactive")).alias("at_risk"),
    )
    return agg.select(
        "preferred_sport",
        "total_customers",
        "at_risk",
        round_ratio(F.col("at_risk"), F.col("total_customers"), 1, scale=100).alias("churn_pct"),
    ).orderBy(F.col("churn_pct").desc(), F.col("preferred_sport").asc_nulls_first())


def revenue_at_risk(
    profiles: DataFrame,
    ledger: DataFrame,
    as_of: _dt.datetime = AS_OF,
    inactive_days: int = INACTIVE_DAYS,
    loss_below: float = BIG_LOSS,
) -> DataFrame:
    """Summed average monthly stake of inactive customers who lost more than the limit.

    Exactly one row; null when nobody qualifies.
    """
    per = _ledger_rollup(ledger, as_of).where(
        (F.col("days_inactive") > inactive_days) & (F.col("total_pnl") < F.lit(loss_below))
    )
    qualifying = per.join(profiles.select("customer_id"), "customer_id", "left_semi")
    return qualifying.agg(
        F.sum(F.try_divide(F.col("_stake_sum").cast("double"), F.col("_months").cast("double"))).alias(
            "monthly_revenue_at_risk"
        )
    )


def label_vs_inactivity(
    profiles: DataFrame,
    ledger: DataFrame,
    labels: DataFrame,
    as_of: _dt.datetime = AS_OF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Cross-tabulate the churn label against the inactivity rule."""
    last = ledger.groupBy("customer_id").agg(F.max("bet_date").alias("_last"))
    base = (
        profiles.select("customer_id")
        .join(labels.select("customer_id", "churned"), "customer_id")
        .join(last, "customer_id", "left")
    )
    inactive = F.when(F.col("_last").isNotNull(), (whole_days("_last", ts_literal(as_of)) > inactive_days).cast("int"))
    return (
        base.select("churned", inactive.alias("inactive_over_45"))
        .groupBy("churned", "inactive_over_45")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def risk_definitions_overlap(
    features_scored: DataFrame,
    inactive_days: int = INACTIVE_DAYS,
    big_loss: float = BIG_LOSS,
    high_cut: float = 0.6,
) -> DataFrame:
    """Customers per combination of the three high-risk meanings.

    Input: feature rows with ``churn_score``; only customers who bet count.
    """
    days = F.col("days_since_last_bet")
    pnl = F.col("total_pnl")
    inactive = days > inactive_days
    flags = features_scored.where(F.col("last_bet_date").isNotNull()).select(
        F.coalesce((inactive & (pnl < 0)).cast("int"), F.lit(0)).alias("inactive_loss"),
        F.coalesce((inactive & (pnl < F.lit(big_loss))).cast("int"), F.lit(0)).alias("inactive_big_loss"),
        (F.col("churn_score") > high_cut).cast("int").alias("high_tier"),
    )
    return flags.groupBy("inactive_loss", "inactive_big_loss", "high_tier").agg(
        F.count(F.lit(1)).alias("customers")
    )
