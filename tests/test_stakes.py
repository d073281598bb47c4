"""Stake movements, pauses and calibrated scores on small made-up ledgers."""

import datetime as dt
import uuid
from decimal import Decimal as D

import numpy as np
import pytest

from wagerwise.operators import dashboard
from wagerwise.operators.calibration import calibrate, fit_calibration
from wagerwise.operators.pauses import inactivity_alerts, long_pauses
from wagerwise.operators.scoring import fit_score_stats, score_expr
from wagerwise.operators.stakes import monthly_stake_bridge, stakes_after_losses
from wagerwise.sources.tables import SCHEMAS
from wagerwise.streaming.inactivity import apply_pause_batch, read_alerts
from wagerwise.workspace import output_path

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 10, 12)


def _bets(spark, rows):
    """Bets of (id, customer, time, stake, won)."""
    rows = [(i, c, at, None if s is None else D(s), won) for i, c, at, s, won in rows]
    return spark.createDataFrame(rows, "transaction_id long, customer_id long, bet_date timestamp_ntz, stake decimal(10,2), won int")


def test_stake_bridge_explains_every_month(spark):
    month = lambda m: dt.datetime(2026, m, 28, 23)
    bets = _bets(spark, [
        (1, 1, month(1), 10, 1), (2, 1, month(1), 5, 1), (3, 1, month(2), 25, 0),  # grows, then is lost
        (4, 2, month(1), 8, 1), (5, 2, month(2), None, 1), (6, 2, month(5), 3, 1),  # active without a stake, later returns
        (7, 3, month(5), 7, None),
    ])
    got = [tuple(r) for r in monthly_stake_bridge(bets).orderBy("month").collect()]
    # month, active, new, returning, lost; previous, new, returning, increased, decreased, lost, total
    want = [
        ("2026-01", 2, 2, 0, 0, 0, 23, 0, 0, 0, 0, 23),
        ("2026-02", 2, 0, 0, 0, 23, 0, 0, 10, 8, 0, 25),
        ("2026-03", 0, 0, 0, 2, 25, 0, 0, 0, 0, 25, 0),
        ("2026-04", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("2026-05", 2, 1, 1, 0, 0, 7, 3, 0, 0, 0, 10),
    ]
    assert got == want
    assert monthly_stake_bridge(bets.limit(0)).count() == 0


def test_stakes_after_losses_follow_bets_across_days(spark):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    bets = _bets(spark, [
        (1, 1, at(1, 9), 10, 0), (2, 1, at(1, 9), 20, 1), (3, 1, at(4), 30, 0), (4, 1, at(9), None, 0), (5, 1, at(9, 1), 50, None),
        (6, 1, at(9, 2), 60, 1),  # after an unsettled bet
        (7, 2, at(1), 5, 1),
        (8, 3, at(1), 5, 1), (9, 3, at(2), 0, 0), (10, 3, at(3), 4, 0),  # mean after wins is 0
    ])
    got = {r[0]: tuple(r)[1:] for r in stakes_after_losses(bets).collect()}
    assert got == {1: (2, 35.0, 1, 30.0, 35 / 30), 2: (0, None, 0, None, None), 3: (1, 4.0, 1, 0.0, None)}


def test_pauses_count_whole_days(spark):
    rows = [(1, START), (1, START + 45 * DAY + DAY / 2), (1, START + 91 * DAY + DAY / 2), (2, START), (2, START)]
    as_of = START + 91 * DAY + DAY / 2 + 45 * DAY
    bets = spark.createDataFrame(rows, "customer_id long, bet_date timestamp_ntz")
    got = sorted(tuple(r) for r in inactivity_alerts(long_pauses(bets), as_of).collect())
    second = START + 45 * DAY + DAY / 2
    assert got == [(1, second, second + 46 * DAY, second + 46 * DAY), (2, START, START + 46 * DAY, None)]


def test_late_bets_withdraw_alerts(spark):
    def batch(*rows):
        full = [(i, c, at, "basketball_nba", "e", "home", D(5), D(2), 1, D(5), D(9), loaded) for i, c, at, loaded in rows]
        return spark.createDataFrame(full, SCHEMAS["wagers"])

    root = output_path(spark, "test-alerts", uuid.uuid4().hex[:8])
    apply = lambda rows, epoch: apply_pause_batch(spark, f"{root}/ledger", f"{root}/pauses", rows, epoch)
    alerts = lambda: sorted((r[0], r[1], r[3]) for r in read_alerts(spark, f"{root}/pauses", START + 100 * DAY).collect())
    apply(batch((1, 1, START, START), (2, 1, START + 80 * DAY, START + 80 * DAY), (3, 2, START, START)), 0)
    assert alerts() == [(1, START, START + 80 * DAY), (2, START, None)]
    stored = set(spark.read.parquet(f"{root}/ledger").inputFiles())
    late = batch((4, 1, START + 40 * DAY, START + 81 * DAY), (3, 3, START + 99 * DAY, START + 99 * DAY))
    for _ in range(2):  # applied again, as after a failure
        apply(late, 1)
        assert alerts() == []
    # A batch adds to the stored ledger and rewrites nothing.
    assert stored < set(spark.read.parquet(f"{root}/ledger").inputFiles())


def test_calibration_is_the_best_rising_function(spark):
    example = spark.createDataFrame([(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1), (None, 1), (0.7, None), (0.1, None)], "churn_score double, churned int")
    got = {r["churn_score"]: r["calibrated_probability"] for r in calibrate(example, fit_calibration(example)).collect()}
    assert got == pytest.approx({0.2: 0, 0.4: 0.5, 0.6: 0.5, 0.8: 1, None: None, 0.7: 0.75, 0.1: 0})
    rng = np.random.default_rng(4)
    score = np.round(rng.random(300), 2)
    churned = (rng.random(300) < score).astype(int)
    table = spark.createDataFrame(list(zip(score.tolist(), churned.tolist())), "churn_score double, churned int").repartition(7)
    levels = np.unique(score)
    total, count = (np.array([f(churned[score == x]) for x in levels], float) for f in (np.sum, len))
    mean = lambda i, j: total[i : j + 1].sum() / count[i : j + 1].sum()
    n = len(levels)
    best = {x: max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k, x in enumerate(levels)}
    rows = calibrate(table, fit_calibration(table)).collect()
    assert [r["calibrated_probability"] for r in rows] == pytest.approx([best[r["churn_score"]] for r in rows])
    none = example.where("churned is null")
    assert {r["calibrated_probability"] for r in calibrate(none, fit_calibration(none)).collect()} == {None}


def test_key_factors_are_those_of_high_risk_customers(spark):
    weights = [("quiet", 2.0), ("loss", 1.0), ("flat", 3.0)]
    rows = [(float(i), float(i % 2), 1.0) for i in range(10)]
    table = spark.createDataFrame(rows, "quiet double, loss double, flat double")
    stats = fit_score_stats(table, weights)
    scored = table.withColumn("churn_score", score_expr(stats, weights))
    factors = dashboard.key_factors(scored, stats, weights).collect()
    assert [r["feature"] for r in factors][0] == "quiet" and factors[0]["direction"] == "raises risk"
    assert [r["rank"] for r in factors] == [1, 2, 3] and factors[-1]["importance"] == 0
