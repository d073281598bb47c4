"""Analyses for the retention team: who drifts away, when, and whom to contact first."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.functions.columns import month_label, safe_ratio, ts_literal, whole_days
from wagerwise.functions.constants import AS_OF, SCORE_WEIGHTS
from wagerwise.operators.ledger import (
    cash_totals,
    deposits,
    known_customer_ids,
    running_balance,
    settle_bets,
)
from wagerwise.operators.ranking import global_ranks
from wagerwise.operators.scoring import fit_score_stats, score_expr, zscore
from wagerwise.workspace import cut_lineage

_MONEY = "decimal(20,2)"

#: Churn score above which a customer is at High Risk.
HIGH_RISK = 0.6


def return_after_inactivity(
    ledger: DataFrame, bettors: DataFrame, as_of: _dt.datetime = AS_OF, longest: int = 90
) -> DataFrame:
    """For each pause of 1 to ``longest`` days: how many lasted longer, and how many of those ended with a bet.

    A pause runs from a bet to the customer's next one, the last to ``as_of``; it
    counts in whole elapsed days.  Only customers with a profile count.  All
    ``longest`` rows are present, ``return_rate`` is null where no pause is longer.

    Pauses within a day are too short to count, so a customer's bets reduce to the
    first and last of each day before anything is put in order.
    """
    days = ledger.groupBy("customer_id", F.to_date("bet_date").alias("day")).agg(
        F.min("bet_date").alias("first"), F.max("bet_date").alias("last")
    )
    days = days.join(known_customer_ids(bettors), "customer_id", "left_semi")
    back = F.lead("first").over(Window.partitionBy("customer_id").orderBy("day"))
    lengths = (
        days.withColumn("back", back)
        .select(whole_days("last", F.coalesce("back", ts_literal(as_of))).alias("days"), F.col("back").isNotNull().alias("ended"))
        .where("days > 1")
        .groupBy(F.least("days", F.lit(longest + 1)).alias("days"))
        .agg(F.count(F.lit(1)).alias("spells"), F.count_if("ended").alias("returned"))
    )
    # A pause is longer than every number of days below its own: at most ``longest`` groups spread out.
    longer = (
        lengths.select(F.explode(F.sequence(F.lit(1), F.col("days").cast("int") - 1)).alias("quiet_days"), "spells", "returned")
        .groupBy("quiet_days")
        .agg(F.sum("spells").alias("spells"), F.sum("returned").alias("returned"))
    )
    every = ledger.sparkSession.range(1, longest + 1).select(F.col("id").cast("int").alias("quiet_days"))
    counts = every.join(longer, "quiet_days", "left").select(
        "quiet_days", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("spells", "returned")]
    )
    return counts.withColumn("return_rate", safe_ratio(F.col("returned"), F.col("spells")))


def retention_opportunities(
    features: DataFrame, weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS, high_risk: float = HIGH_RISK
) -> DataFrame:
    """High Risk customers by monthly stake, largest first, with the main reasons for their score.

    ``features`` is the feature table with ``active_months``, the number of months
    with a bet.  Customers flagged for responsible gambling get no offers, nor do
    those whose flag is unknown.  Reasons are up to three score features that raise
    the score most; the score's means and deviations are those of all customers.
    """
    stats = fit_score_stats(features, weights).first().asDict()
    terms = F.array(
        *[
            F.struct((-F.lit(float(w)) * zscore(name, stats)).alias("less"), F.lit(i).alias("i"), F.lit(name).alias("name"))
            for i, (name, w) in enumerate(weights)
        ]
    )
    raising = F.array_sort(F.filter(terms, lambda t: t["less"] < 0))
    listed = (
        features.withColumn("churn_score", score_expr(stats, weights))
        .where((F.col("churn_score") > high_risk) & (F.col("responsible_gambling_flags") == 0))
        .select(
            "customer_id",
            "churn_score",
            F.coalesce(safe_ratio(F.col("total_staked"), F.col("active_months")), F.lit(0.0)).alias("monthly_stake"),
            F.transform(F.slice(raising, 1, 3), lambda t: t["name"]).alias("reasons"),
            "preferred_sport",
            "bet_type_preference",
        )
    )
    return global_ranks(listed, [F.col("monthly_stake").desc(), F.col("customer_id")], "priority")


def cohort_retention(profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Share of each monthly signup cohort that bets in each month from signup on.

    Months in which nobody bet at all are not reported; every other month has a row
    for every cohort that had signed up by then, also if none of it bet.
    """
    # Read twice, for the months and for the counts: one row per customer and month.
    active = cut_lineage(ledger.select("customer_id", month_label("bet_date").alias("month")).distinct())
    cohorts = profiles.select("customer_id", month_label("signup_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    counts = active.join(cohorts, "customer_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # The months form one small array, which each cohort spreads out from its own start.
    months = active.agg(F.collect_set("month")).first()[0]
    listed = F.array(*[F.lit(m) for m in sorted(months)]) if months else F.array().cast("array<string>")
    grid = sizes.select(
        "cohort_month", F.explode(F.filter(listed, lambda m: m >= F.col("cohort_month"))).alias("month"), "customers"
    )
    number = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    return grid.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month",
        (number("month") - number("cohort_month")).alias("months_since_signup"),
        "customers",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        safe_ratio(F.coalesce("active_customers", F.lit(0)), F.col("customers")).alias("retention_rate"),
    )


def stake_to_deposit_trend(ledger: DataFrame, cash_movements: DataFrame) -> DataFrame:
    """Per customer and week: stake over deposits, and the last earlier ratio that exists.

    Weeks start on Monday.  A week has a row if it has a bet or a deposit.  The
    ratio is null in weeks without deposits, and such weeks don't hide the ratio
    before them, however long ago it was.  Bets and deposits are summed per week
    before they meet, so a customer's rows are as many as their weeks.
    """
    week = lambda c: F.date_trunc("week", F.col(c)).cast("date").alias("week_start")
    none = F.lit(None).cast(_MONEY)
    sums = (
        ledger.select("customer_id", week("bet_date"), F.col("stake").cast(_MONEY).alias("staked"), none.alias("deposited"))
        .unionByName(
            deposits(cash_movements).select(
                "customer_id", week("ts"), none.alias("staked"), F.col("amount").cast(_MONEY).alias("deposited")
            )
        )
        .groupBy("customer_id", "week_start")
        .agg(
            F.coalesce(F.sum("staked"), F.lit(0)).cast(_MONEY).alias("total_staked"),
            F.coalesce(F.sum("deposited"), F.lit(0)).cast(_MONEY).alias("total_deposits"),
        )
    )
    earlier = Window.partitionBy("customer_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn("stake_ratio", safe_ratio(F.col("total_staked"), F.col("total_deposits"))).withColumn(
        "previous_ratio", F.last("stake_ratio", ignorenulls=True).over(earlier)
    )


def settlement_reconciliation(ledger: DataFrame, cash_movements: DataFrame) -> DataFrame:
    """Per customer: recorded against settled profit or loss, and the balance that the records imply.

    Bets with both figures are checked.  ``implied_balance`` is deposits less
    withdrawals plus the profit or loss of all bets, as settled or else as recorded.
    ``lowest_balance`` is the lowest running balance: below 0, funding is missing
    from the records.  Customers with bets or movements of any kind have a row.
    """
    settled = settle_bets(ledger, keep=("customer_id",))
    both = F.col("recorded_pnl").isNotNull() & F.col("settled_pnl").isNotNull()
    error = F.col("recorded_pnl") - F.col("settled_pnl")
    money = {
        "recorded_pnl": F.when(both, F.col("recorded_pnl")),
        "settled_pnl": F.when(both, F.col("settled_pnl")),
        "pnl_error": error,
        "absolute_error": F.abs(error),
        "_pnl": F.coalesce("settled_pnl", "recorded_pnl"),
    }
    bets = settled.groupBy("customer_id").agg(
        *[F.sum(c).alias(name) for name, c in money.items()],
        F.count_if(error != 0).alias("wrong_bets"),
        F.count_if(~both).alias("unchecked_bets"),
    )
    lowest = running_balance(ledger, cash_movements).groupBy("customer_id").agg(F.min("balance").alias("lowest_balance"))
    rows = bets.join(cash_totals(cash_movements), "customer_id", "full").join(lowest, "customer_id", "left")
    amount = lambda c: F.coalesce(c, F.lit(0)).cast(_MONEY)
    return rows.select(
        "customer_id",
        *[amount(c).alias(c) for c in ("recorded_pnl", "settled_pnl", "pnl_error", "absolute_error")],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("wrong_bets", "unchecked_bets")],
        (amount("total_deposits") - amount("total_withdrawals") + amount("_pnl")).cast(_MONEY).alias("implied_balance"),
        "lowest_balance",
    )
