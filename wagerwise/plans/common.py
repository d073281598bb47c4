"""Inputs shared by the jobs: the current ledger, profiles and feature table."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from wagerwise.functions.constants import AS_OF
from wagerwise.operators.aggregates import customer_features
from wagerwise.operators.ledger import current_ledger, current_profiles
from wagerwise.sources.tables import read_table

# Common table expressions of the reference SQL (DuckDB dialect): the current
# ledger, the current profiles and the per-customer measures of the feature
# table.  The reference SQL of each job is built from these.
LEDGER_CTE = """ledger AS (
  SELECT * FROM wagers
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)"""

PROFILES_CTE = """profiles AS (
  SELECT * FROM bettors
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)"""

AS_OF_SQL = "TIMESTAMP '2026-07-01 00:00:00'"


def days_sql(start: str, end: str) -> str:
    """Whole elapsed days from ``start`` to ``end``, truncated toward zero."""
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


MEASURES_CTE = f"""measures AS (
  SELECT customer_id,
    count(stake) AS total_bets,
    CAST(coalesce(sum(stake), 0) AS DECIMAL(20,2)) AS total_staked,
    CAST(sum(stake) AS DOUBLE) / nullif(count(stake), 0) AS avg_stake,
    max(stake) AS max_stake,
    CAST(coalesce(sum(pnl), 0) AS DECIMAL(20,2)) AS total_pnl,
    CAST(coalesce(sum(won), 0) AS BIGINT) AS win_count,
    count(DISTINCT sport) AS unique_sports,
    max(bet_date) AS last_bet_date,
    min(bet_date) AS first_bet_date,
    CAST(sum(odds) AS DOUBLE) / nullif(count(odds), 0) AS avg_odds,
    arg_max(balance_after, (bet_date, transaction_id)) FILTER (WHERE balance_after IS NOT NULL)
      AS final_balance,
    min(balance_after) AS min_balance,
    max(balance_after) AS max_balance
  FROM ledger GROUP BY customer_id
), rates AS (
  SELECT *,
    CAST(win_count AS DOUBLE) / nullif(total_bets, 0) AS win_rate,
    {days_sql('last_bet_date', AS_OF_SQL)} AS days_since_last_bet,
    {days_sql('first_bet_date', 'last_bet_date')} AS active_days_span,
    CAST(total_bets AS DOUBLE) / greatest({days_sql('first_bet_date', 'last_bet_date')}, 1)
      AS bet_frequency
  FROM measures
)"""

FEATURES_CTE = f"""{LEDGER_CTE}, {PROFILES_CTE}, {MEASURES_CTE}, features AS (
  SELECT p.customer_id, p.signup_date, p.tenure_days, p.age, p.gender, p.state, p.preferred_sport,
    p.bet_type_preference, p.deposit_method, p.used_signup_bonus,
    r.total_bets, r.total_staked, r.avg_stake, r.max_stake, r.total_pnl, r.win_count,
    r.unique_sports, r.last_bet_date, r.first_bet_date, r.avg_odds, r.final_balance,
    r.win_rate, r.days_since_last_bet, r.active_days_span, r.bet_frequency,
    r.min_balance, r.max_balance,
    a.support_tickets, a.promo_bets_pct, a.responsible_gambling_flags, l.churned
  FROM profiles p
  LEFT JOIN rates r USING (customer_id)
  LEFT JOIN bettor_attributes a USING (customer_id)
  LEFT JOIN churn_labels l USING (customer_id)
)"""


# Ledger columns each kind of job needs (the scan reads only these).
MEASURE_COLUMNS = (
    "transaction_id", "customer_id", "bet_date", "sport", "stake", "odds", "won", "pnl", "balance_after",
)
REPORT_COLUMNS = ("transaction_id", "customer_id", "bet_date", "sport", "stake", "odds", "won", "pnl")
MONTHLY_COLUMNS = ("transaction_id", "customer_id", "bet_date", "stake", "pnl")


def ledger(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The current ledger of a data folder (optionally only some columns)."""
    wagers = read_table(spark, data_dir, "wagers")
    return current_ledger(wagers) if columns is None else current_ledger(wagers, columns)


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customer profiles of a data folder."""
    return current_profiles(read_table(spark, data_dir, "bettors"))


def features(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """The customer feature table of a data folder (not written), with ``extra`` ledger aggregates."""
    return customer_features(
        profiles(spark, data_dir),
        ledger(spark, data_dir, MEASURE_COLUMNS),
        read_table(spark, data_dir, "bettor_attributes"),
        read_table(spark, data_dir, "churn_labels"),
        as_of,
        extra,
    )
