"""Retention analyses on small made-up ledgers."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wagerwise.functions.constants import SCORE_WEIGHTS
from wagerwise.operators import retention as R
from wagerwise.operators import snapshots as S
from wagerwise.operators.market import quoted_bets
from wagerwise.operators.ranking import global_ranks
from wagerwise.sources.tables import SCHEMAS

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 3, 2, 12)  # a Monday


def _wagers(spark, rows):
    """Rows of (id, customer, bet time, loaded time, stake, pnl); the rest is alike."""
    full = [(i, c, at, "basketball_nba", "e", "home", D(stake), D("2.00"), int(pnl > 0), D(pnl), D("100"), loaded)
            for i, c, at, loaded, stake, pnl in rows]
    return spark.createDataFrame(full, SCHEMAS["wagers"])


def _bettors(spark, rows):
    """Profile versions of (customer, signup date, state, written at)."""
    full = [(c, signup, 1, 30, "M", state, "NBA", "live", "card", 0, at) for c, signup, state, at in rows]
    return spark.createDataFrame(full, SCHEMAS["bettors"])


def test_a_bet_is_priced_by_the_last_quote_before_it(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    quotes = spark.createDataFrame(
        [
            (1, 0, at(0), "e", 1.5, 2.5, 0.0),
            (2, 0, at(30), "e", 1.7, 0.0, 0.0),
            (2, 1, at(30), "e", 1.8, 0.0, 0.0),
            (3, 0, at(40), "e", 9.9, 9.9, 9.9),
            (4, 0, at(0), "other", 5.0, 5.0, 5.0),
        ],
        "response_id long, position int, requested_at timestamp_ntz, event_id string, home_odds double, away_odds double, draw_odds double",
    )
    bets = spark.createDataFrame(
        [
            (1, 7, at(-1), "e", "home", D("1.60")),  # before any quote
            (2, 7, at(0), "e", "home", D("1.60")),  # at the time of the quote
            (3, 7, at(29), "e", "away", D("2.40")),  # carried over many hours
            (4, 7, at(30), "e", "home", D("1.80")),  # two quotes at once: the greater position
            (5, 7, at(31), "e", "away", D("2.50")),  # the last quote has no price, the older one does not stand in
            (6, 7, at(31), "e", None, D("2.50")),
            (7, 7, at(31), None, "home", D("2.50")),
            (8, 7, at(31), "e", "home", None),
            (9, 7, at(31), "unknown", "home", D("2.50")),
        ],
        "transaction_id long, customer_id long, bet_date timestamp_ntz, event_id string, side string, odds decimal(6,2)",
    )
    got = {r["transaction_id"]: (r["quoted_odds"], r["quoted_at"], r["odds_difference"]) for r in quoted_bets(bets, quotes).collect()}
    assert got == {
        2: (D("1.50"), at(0), D("0.10")),
        3: (D("2.50"), at(0), D("-0.10")),
        4: (D("1.80"), at(30), D("0.00")),
    }
    assert quoted_bets(bets, quotes.limit(0)).count() == 0


def test_snapshots_hold_what_was_known_at_each_cutoff(spark):
    first, second = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)
    bettors = _bettors(spark, [
        (1, dt.date(2026, 1, 1), "NY", dt.datetime(2026, 1, 1)),
        (1, dt.date(2026, 1, 1), "NJ", dt.datetime(2026, 3, 5)),
        (2, dt.date(2026, 1, 1), "NY", dt.datetime(2026, 3, 5)),
    ])
    day = lambda month, d: dt.datetime(2026, month, d)
    rows = [
        (1, 1, day(2, 10), day(2, 10), "10", -10),
        (1, 1, day(2, 10), day(3, 2), "10", 10),  # corrected between the cutoffs
        (2, 1, day(2, 20), day(3, 3), "30", -30),  # delivered after the first cutoff
        (3, 1, day(5, 20), day(5, 20), "5", -5),  # more than 45 days after the second
        (4, 2, day(2, 25), day(2, 25), "7", -7),  # no profile known at the first
        (5, 3, day(2, 25), day(2, 25), "7", -7),  # no profile at all
    ]
    take = lambda rows: {
        (r["cutoff"], r["customer_id"]): r.asDict()
        for r in S.outcome_snapshots(bettors, _wagers(spark, rows), (second, first)).collect()
    }
    got = take(rows + rows[:1])
    short = {k: (r["state"], r["total_staked"], r["total_pnl"], r["days_since_last_bet"], r["left_later"]) for k, r in got.items()}
    assert short == {
        (first.date(), 1): ("NY", D("10.00"), D("-10.00"), 19, 1),
        (second.date(), 1): ("NJ", D("40.00"), D("-20.00"), 40, 1),
        (second.date(), 2): ("NY", D("7.00"), D("-7.00"), 35, 1),
    }
    # Whatever arrives after the last cutoff can only change the outcome.
    late = take(rows + [(6, 1, day(2, 1), day(4, 1), "99", -99), (7, 1, day(4, 2), day(4, 2), "99", -99)])
    assert late.keys() == got.keys()
    assert {k: r.pop("left_later") for k, r in late.items()} == {(first.date(), 1): 0, (second.date(), 1): 0, (second.date(), 2): 1}
    assert late == {k: {c: v for c, v in r.items() if c != "left_later"} for k, r in got.items()}


def test_drift_is_zero_for_equal_samples_and_counts_nulls(spark):
    day = lambda month: dt.date(2026, month, 1)
    rows = [(day(m), float(v), None) for m in (2, 3) for v in range(50)]
    rows += [(day(4), None, 1.0)] * 50
    table = spark.createDataFrame(rows, "cutoff date, x double, y double")
    got = {(r["cutoff"].month, r["feature"]): r["drift"] for r in S.distribution_drift(table, ("x", "y")).collect()}
    assert got[3, "x"] == pytest.approx(0.0, abs=1e-12)
    assert got[4, "x"] > 10 and got[3, "y"] is None and got[4, "y"] is None
    assert S.distribution_drift(table.limit(0), ("x", "y")).count() == 0


def test_pauses_count_in_whole_days_and_the_last_one_stays_open(spark):
    as_of = START + 100 * DAY
    bets = [START, START, START + 45.5 * DAY, START + 45.6 * DAY]
    wagers = _wagers(spark, [(i, c, at, at, "1", -1) for i, (c, at) in enumerate([(1, b) for b in bets] + [(9, START)])])
    bettors = _bettors(spark, [(1, dt.date(2026, 1, 1), "NY", START)])
    got = {r[0]: r[1:] for r in R.return_after_inactivity(wagers, bettors, as_of).collect()}
    assert sorted(got) == list(range(1, 91))
    assert got[44] == (2, 1, 0.5) and got[45] == (1, 0, 0.0) and got[53] == (1, 0, 0.0) and got[54] == (0, 0, None)
    assert R.return_after_inactivity(wagers.limit(0), bettors, as_of).count() == 90


def test_contact_list_ranks_by_monthly_stake_and_names_reasons(spark):
    names = [n for n, _ in SCORE_WEIGHTS]
    calm = dict.fromkeys(names, 0.0)
    row = lambda i, flags, staked, months, **raised: (i, flags, D(staked), months, "NBA", "live", *(calm | raised).values())
    rows = [row(i, 0, "10", 1) for i in range(100, 140)] + [
        row(1, 0, "600", 2, days_since_last_bet=90.0, support_tickets=9.0),
        row(2, 0, "300", 1, days_since_last_bet=90.0, total_pnl=-500.0, support_tickets=9.0, promo_bets_pct=0.4),
        row(3, 1, "900", 1, days_since_last_bet=90.0),
        row(4, None, "900", 1, days_since_last_bet=90.0),
        row(5, 0, "900", 1, days_since_last_bet=90.0),
    ]
    schema = "customer_id long, responsible_gambling_flags int, total_staked decimal(20,2), active_months int, preferred_sport string, bet_type_preference string, "
    table = spark.createDataFrame(rows, schema + ", ".join(f"{n} double" for n in names))
    got = [(r["priority"], r["customer_id"], r["monthly_stake"], r["reasons"]) for r in R.retention_opportunities(table, high_risk=0.5).orderBy("priority").collect()]
    assert [g[:3] for g in got] == [(1, 5, 900.0), (2, 1, 300.0), (3, 2, 300.0)]
    assert got[2][3] == ["total_pnl", "days_since_last_bet", "support_tickets"]
    assert len(got[0][3]) <= 3


def test_global_ranks_have_no_gaps_over_many_partitions(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(40)).alias("v"), "id").repartition(7)
    got = [tuple(r) for r in global_ranks(rows, [F.col("v").desc(), F.col("id")], "place").collect()]
    assert [(v, i) for _, v, i in sorted(got)] == sorted(((v, i) for _, v, i in got), key=lambda x: (-x[0], x[1]))
    assert sorted(p for p, _, _ in got) == list(range(1, 5001))


def test_weeks_without_deposits_do_not_hide_the_earlier_ratio(spark):
    week = 7 * DAY
    wagers = _wagers(spark, [(i, 1, START + k * week, START, s, -1) for i, (k, s) in enumerate([(0, "10"), (5, "30"), (9, "20")])])
    cash = [(1, 1, START, " Deposit", D("20"), "card"), (2, 1, START + 9 * week, "deposit", D("40"), "card"),
            (3, 1, START + 12 * week, "deposit", None, "card"), (4, 1, START + 20 * week, "withdrawal", D("5"), "card")]
    movements = spark.createDataFrame(cash + cash[:1], SCHEMAS["cash_movements"])
    got = [tuple(r)[1:] for r in R.stake_to_deposit_trend(wagers, movements).orderBy("week_start").collect()]
    monday = START.date()
    assert got == [
        (monday, D("10.00"), D("20.00"), 0.5, None),
        (monday + 5 * week, D("30.00"), D("0.00"), None, 0.5),
        (monday + 9 * week, D("20.00"), D("40.00"), 0.5, 0.5),
        (monday + 12 * week, D("0.00"), D("0.00"), None, 0.5),
    ]


def test_cohorts_have_a_row_for_months_without_any_of_them(spark):
    bettors = _bettors(spark, [(1, dt.date(2025, 12, 5), "NY", START), (2, dt.date(2025, 12, 9), "NY", START), (3, dt.date(2026, 3, 1), "NY", START)])
    wagers = _wagers(spark, [(1, 1, dt.datetime(2026, 2, 1), START, "1", -1), (2, 1, dt.datetime(2026, 2, 3), START, "1", -1),
                             (3, 8, dt.datetime(2026, 3, 1), START, "1", -1)])
    got = sorted(tuple(r) for r in R.cohort_retention(bettors, wagers).collect())
    assert got == [("2025-12", "2026-02", 2, 2, 1, 0.5), ("2025-12", "2026-03", 3, 2, 0, 0.0), ("2026-03", "2026-03", 0, 1, 0, 0.0)]
    assert R.cohort_retention(bettors, wagers.limit(0)).count() == 0


def test_reconciliation_sums_errors_without_cancelling_them(spark):
    # Stakes of 10 at odds 2 settle to 10 or -10.
    wagers = _wagers(spark, [(1, 1, START, START, "10", 12), (2, 1, START, START, "10", -12), (3, 1, START, START, "10", 10)])
    wagers = wagers.withColumn("pnl", F.when(F.col("transaction_id") < 3, F.col("pnl")))
    cash = spark.createDataFrame([(1, 2, START, "bonus_credit", D("5"), "card")], SCHEMAS["cash_movements"])
    got = {r["customer_id"]: tuple(r)[1:] for r in R.settlement_reconciliation(wagers, cash).collect()}
    assert got[1] == (D("0.00"), D("0.00"), D("0.00"), D("4.00"), 2, 1, D("10.00"), D("0.00"))
    assert got[2] == (D("0.00"),) * 4 + (0, 0, D("0.00"), None)
