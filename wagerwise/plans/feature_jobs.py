"""Per-customer measure jobs and the customer feature job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerwise.operators import aggregates as A
from wagerwise.plans.common import (
    FEATURES_CTE,
    LEDGER_CTE,
    MEASURE_COLUMNS,
    MEASURES_CTE,
    features,
    ledger,
)
from wagerwise.workspace import job_path, write_table


def customer_bet_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer in the ledger: counts, stake, P&L, wins, sports, dates, odds."""
    return A.bet_aggregates(ledger(spark, data_dir, MEASURE_COLUMNS))


def customer_final_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: balance of the latest bet reporting one."""
    return A.final_balance(ledger(spark, data_dir, MEASURE_COLUMNS))


def customer_balance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lowest and highest reported balance."""
    return A.balance_range(ledger(spark, data_dir, MEASURE_COLUMNS))


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: whole days since the last bet and from the first to the last."""
    return A.recency(ledger(spark, data_dir, MEASURE_COLUMNS))


def customer_bet_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: win rate and bets per day of active span."""
    return A.bet_rates(ledger(spark, data_dir, MEASURE_COLUMNS))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 31-column feature table (replacing the earlier one) and return it."""
    return write_table(features(spark, data_dir), job_path(spark, data_dir, "customer_features"))


_M = f"WITH {LEDGER_CTE}, {MEASURES_CTE}"

CUSTOMER_BET_AGGREGATES_SQL = f"""{_M}
SELECT customer_id, total_bets, total_staked, avg_stake, max_stake, total_pnl, win_count,
  unique_sports, last_bet_date, first_bet_date, avg_odds FROM rates"""

CUSTOMER_FINAL_BALANCE_SQL = f"{_M} SELECT customer_id, final_balance FROM rates"

CUSTOMER_BALANCE_RANGE_SQL = f"{_M} SELECT customer_id, min_balance, max_balance FROM rates"

CUSTOMER_RECENCY_SQL = f"{_M} SELECT customer_id, days_since_last_bet, active_days_span FROM rates"

CUSTOMER_BET_RATES_SQL = f"{_M} SELECT customer_id, win_rate, bet_frequency FROM rates"

CUSTOMER_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"
