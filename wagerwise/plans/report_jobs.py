"""Retention report jobs over current profiles and the current ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerwise.operators import reports as R
from wagerwise.operators.scoring import with_score
from wagerwise.plans.common import (
    AS_OF_SQL,
    FEATURES_CTE,
    LEDGER_CTE,
    MONTHLY_COLUMNS,
    PROFILES_CTE,
    REPORT_COLUMNS,
    days_sql,
    features,
    ledger,
    profiles,
)
from wagerwise.sources.tables import read_table
from wagerwise.workspace import cut_lineage


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's profile with bet totals, win rate, sports and inactivity."""
    return R.activity_summary(profiles(spark, data_dir), ledger(spark, data_dir, REPORT_COLUMNS))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers inactive over 45 days with a negative P&L, biggest loss first."""
    return R.high_risk_customers(profiles(spark, data_dir), ledger(spark, data_dir, REPORT_COLUMNS))


def monthly_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers, bets, stake and P&L per calendar month."""
    return R.monthly_activity(ledger(spark, data_dir, MONTHLY_COLUMNS))


def churn_rate_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bettors inactive over 45 days per preferred sport."""
    return R.churn_rate_by_sport(profiles(spark, data_dir), ledger(spark, data_dir, MONTHLY_COLUMNS))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed average monthly stake of inactive customers with big losses."""
    return R.revenue_at_risk(profiles(spark, data_dir), ledger(spark, data_dir, REPORT_COLUMNS))


def monthly_betting_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets with a stake, stake total and distinct bettors per month."""
    return R.monthly_betting(ledger(spark, data_dir, MONTHLY_COLUMNS))


def approx_monthly_bettors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct bettors per month."""
    return R.approx_monthly_bettors(ledger(spark, data_dir, MONTHLY_COLUMNS))


def churn_label_vs_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label against the over-45-days inactivity rule."""
    return R.label_vs_inactivity(
        profiles(spark, data_dir), ledger(spark, data_dir, MONTHLY_COLUMNS), read_table(spark, data_dir, "churn_labels")
    )


def high_risk_definitions_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per combination of the three high-risk meanings."""
    return R.risk_definitions_overlap(with_score(cut_lineage(features(spark, data_dir))))


_PER_CUSTOMER_SQL = f"""{LEDGER_CTE}, {PROFILES_CTE}, per AS (
  SELECT customer_id, count(transaction_id) AS total_bets, sum(stake) AS total_staked,
    CAST(sum(stake) AS DOUBLE) / nullif(count(stake), 0) AS avg_stake, max(stake) AS max_stake,
    sum(pnl) AS total_pnl, CAST(sum(won) AS BIGINT) AS win_count,
    count(DISTINCT sport) AS unique_sports, max(bet_date) AS last_bet_date,
    min(bet_date) AS first_bet_date, CAST(sum(odds) AS DOUBLE) / nullif(count(odds), 0) AS avg_odds,
    count(DISTINCT strftime(bet_date, '%Y-%m')) AS months,
    {days_sql('max(bet_date)', AS_OF_SQL)} AS days_inactive
  FROM ledger GROUP BY customer_id
)"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""WITH {_PER_CUSTOMER_SQL}
SELECT p.customer_id, p.signup_date, p.tenure_days, p.age, p.gender, p.state, p.preferred_sport,
  p.bet_type_preference, p.deposit_method, p.used_signup_bonus,
  coalesce(x.total_bets, 0) AS total_bets, CAST(x.total_staked AS DECIMAL(20,2)) AS total_staked,
  x.avg_stake, x.max_stake, CAST(x.total_pnl AS DECIMAL(20,2)) AS total_pnl, x.win_count,
  CAST((2000 * x.win_count + x.total_bets) // (2 * x.total_bets) AS DOUBLE) / 1000 AS win_rate,
  coalesce(x.unique_sports, 0) AS unique_sports, x.last_bet_date, x.first_bet_date,
  x.days_inactive AS days_since_last_bet, x.avg_odds
FROM profiles p LEFT JOIN per x USING (customer_id)"""

HIGH_RISK_CUSTOMERS_SQL = f"""WITH {_PER_CUSTOMER_SQL}
SELECT x.customer_id, p.preferred_sport, CAST(x.total_pnl AS DECIMAL(20,2)) AS total_pnl,
  x.days_inactive, x.total_bets
FROM per x JOIN profiles p USING (customer_id)
WHERE x.days_inactive > 45 AND x.total_pnl < 0
ORDER BY x.total_pnl, x.customer_id"""

MONTHLY_ACTIVITY_TREND_SQL = f"""WITH {LEDGER_CTE}
SELECT strftime(bet_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS active_customers,
  count(transaction_id) AS total_bets, CAST(sum(stake) AS DECIMAL(20,2)) AS total_staked,
  CAST(sum(pnl) AS DECIMAL(20,2)) AS total_pnl
FROM ledger GROUP BY 1 ORDER BY 1"""

CHURN_RATE_BY_SPORT_SQL = f"""WITH {_PER_CUSTOMER_SQL}, g AS (
  SELECT p.preferred_sport, count(*) AS total_customers,
    count(*) FILTER (WHERE x.days_inactive > 45) AS at_risk
  FROM per x JOIN profiles p USING (customer_id) GROUP BY p.preferred_sport
)
SELECT preferred_sport, total_customers, at_risk,
  CAST((2000 * at_risk + total_customers) // (2 * total_customers) AS DOUBLE) / 10 AS churn_pct
FROM g ORDER BY churn_pct DESC, preferred_sport NULLS FIRST"""

REVENUE_AT_RISK_SQL = f"""WITH {_PER_CUSTOMER_SQL}
SELECT sum(CAST(x.total_staked AS DOUBLE) / x.months) AS monthly_revenue_at_risk
FROM per x JOIN profiles p USING (customer_id)
WHERE x.days_inactive > 45 AND x.total_pnl < -200"""

MONTHLY_BETTING_ACTIVITY_SQL = f"""WITH {LEDGER_CTE}
SELECT strftime(bet_date, '%Y-%m') AS month, count(stake) AS total_bets,
  CAST(coalesce(sum(stake), 0) AS DECIMAL(20,2)) AS total_staked,
  count(DISTINCT customer_id) AS unique_bettors
FROM ledger GROUP BY 1 ORDER BY 1"""

CHURN_LABEL_VS_INACTIVITY_SQL = f"""WITH {_PER_CUSTOMER_SQL}
SELECT l.churned, CASE WHEN x.customer_id IS NULL THEN NULL
    ELSE CAST(x.days_inactive > 45 AS INTEGER) END AS inactive_over_45, count(*) AS customers
FROM profiles p JOIN churn_labels l USING (customer_id) LEFT JOIN per x USING (customer_id)
GROUP BY 1, 2"""


def _score_sql(terms: list[tuple[str, float]]) -> str:
    """Fixed-weight logistic score over ``stats`` (DuckDB), null if any input is null."""
    parts = [
        f"{w} * (CAST(f.{n} AS DOUBLE) - s.{n}_mean) / greatest(coalesce(s.{n}_sd, 1), 1)"
        for n, w in terms
    ]
    return "1.0 / (1.0 + exp(-(-1.2 + " + " + ".join(parts) + ")))"


def _stats_cte() -> str:
    from wagerwise.functions.constants import SCORE_WEIGHTS

    cols = ", ".join(
        f"avg(CAST({n} AS DOUBLE)) AS {n}_mean, stddev_samp(CAST({n} AS DOUBLE)) AS {n}_sd"
        for n, _ in SCORE_WEIGHTS
    )
    return f"stats AS (SELECT {cols} FROM features)"


def _scored_cte() -> str:
    from wagerwise.functions.constants import SCORE_WEIGHTS

    return (
        f"{FEATURES_CTE}, {_stats_cte()}, scored AS (SELECT f.*, {_score_sql(list(SCORE_WEIGHTS))}"
        " AS churn_score FROM features f, stats s)"
    )


SCORED_CTE = _scored_cte()

HIGH_RISK_DEFINITIONS_OVERLAP_SQL = f"""WITH {SCORED_CTE}
SELECT coalesce(CAST(days_since_last_bet > 45 AND total_pnl < 0 AS INTEGER), 0) AS inactive_loss,
  coalesce(CAST(days_since_last_bet > 45 AND total_pnl < -200 AS INTEGER), 0) AS inactive_big_loss,
  CAST(churn_score > 0.6 AS INTEGER) AS high_tier, count(*) AS customers
FROM scored WHERE last_bet_date IS NOT NULL GROUP BY 1, 2, 3"""
