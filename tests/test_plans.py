"""Physical-plan checks: no Python in the hot path, shuffles and scans as designed."""

import re

import pytest

from wagerwise.plans import feature_jobs, ledger_jobs, report_jobs, scoring_jobs
from wagerwise.plans.common import features
from wagerwise.plans.views import register_views


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.customer_activity_summary,
        report_jobs.high_risk_customers,
        report_jobs.monthly_activity_trend,
        report_jobs.churn_rate_by_sport,
        report_jobs.revenue_at_risk,
        ledger_jobs.wager_quarantine,
        ledger_jobs.bet_event_enrich,
        feature_jobs.customer_bet_aggregates,
        scoring_jobs.roc_auc,
    ],
)
def test_no_python_evaluation_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_feature_job_shuffles_the_ledger_once_per_key(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(features(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    by_customer = re.findall(r"Exchange hashpartitioning\(customer_id#\d+L", plan)
    by_transaction = re.findall(r"Exchange hashpartitioning\(transaction_id#\d+L", plan)
    # Profiles and ledger measures, each once by customer; the ledger once by transaction.
    assert len(by_customer) <= 2 and len(by_transaction) == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ledger_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(report_jobs.monthly_activity_trend(spark, sf0001))
    scans = [line for line in plan.splitlines() if "wagers.parquet" in line or "ReadSchema" in line]
    assert scans and not any("event_id" in line or "balance_after" in line for line in scans)


def test_no_single_partition_windows(spark, sf0001):
    for job in (ledger_jobs.running_balance, scoring_jobs.roc_curve, report_jobs.churn_rate_by_sport):
        plan = _plan(job(spark, sf0001))
        assert "SinglePartition" not in plan


def test_quarantine_splits_the_ledger(spark, sf0001):
    reasons = ledger_jobs.wager_quarantine(spark, sf0001)
    flagged = reasons.select("transaction_id").distinct().count()
    ledger_rows = ledger_jobs.wager_dedupe(spark, sf0001).count()
    assert 0 < flagged < ledger_rows


def test_registered_views_answer_sql(spark, sf0001):
    assert register_views(spark, sf0001) == ["customer_features", "customers", "odds_events", "transactions"]
    n = spark.sql("SELECT count(*) FROM transactions t JOIN customers c USING (customer_id)").first()[0]
    assert n > 0


def test_latest_version_limits_groups_before_the_shuffle(spark, sf0001):
    from wagerwise.plans.common import ledger

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ledger(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    limit_rows = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchange_rows = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(transaction_id" in line]
    # The plan prints top-down: a group limit below (after) the exchange runs map-side.
    assert exchange_rows and any(i > exchange_rows[0] for i in limit_rows)
