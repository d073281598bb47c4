"""Hand-made inputs for the cases the landed tables do not pin down."""

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wagerwise.functions.columns import risk_tier
from wagerwise.operators import aggregates as A
from wagerwise.operators import evaluation as E
from wagerwise.operators import ledger as L
from wagerwise.operators import prepare as P
from wagerwise.operators import reports as R
from wagerwise.sources.tables import SCHEMAS

AS_OF = dt.datetime(2024, 7, 1)
D = Decimal


def _wagers(spark, rows):
    full = []
    for r in rows:
        tid, cid, when, stake, odds, won, pnl, bal = r
        full.append((tid, cid, when, "basketball_nba", None, None, stake, odds, won, pnl, bal, when))
    return spark.createDataFrame(full, SCHEMAS["wagers"])


def _profiles(spark, sports):
    rows = [
        (cid, dt.date(2020, 1, 1), 100, 30, "M", "NY", sport, "live", "card", 0, dt.datetime(2020, 1, 1))
        for cid, sport in sports
    ]
    return spark.createDataFrame(rows, SCHEMAS["bettors"]).drop("updated_at")


@pytest.fixture(scope="module")
def ledger_case(spark):
    rows = [
        (1, 1, dt.datetime(2024, 3, 10), D("150"), D("2.00"), 0, D("-150"), D("850")),
        (2, 1, dt.datetime(2024, 5, 16), D("100"), D("3.00"), 0, D("-100"), D("750")),
        (3, 2, dt.datetime(2024, 5, 16, 12), D("300"), D("1.50"), 0, D("-300"), D("700")),
        (4, 3, dt.datetime(2024, 4, 1), D("200"), D("2.50"), 0, D("-200"), D("300")),
        (5, 5, dt.datetime(2024, 6, 30), D("10"), D("2.50"), 1, D("15"), D("115")),
        (6, 5, dt.datetime(2024, 6, 30), D("20"), D("1.80"), 0, D("-20"), None),
    ]
    profiles = _profiles(spark, [(1, "NFL"), (2, "NFL"), (3, "NBA"), (4, "NBA"), (5, "NBA")])
    return profiles, _wagers(spark, rows)


def test_recency_truncates_and_trailing_null_balance_is_skipped(spark, ledger_case):
    _, led = ledger_case
    m = {r["customer_id"]: r for r in A.customer_measures(led, AS_OF).collect()}
    assert m[1]["days_since_last_bet"] == 46 and m[1]["active_days_span"] == 67
    assert m[2]["days_since_last_bet"] == 45  # 45.5 days truncate to 45
    assert m[5]["active_days_span"] == 0 and m[5]["bet_frequency"] == 2.0
    assert m[5]["final_balance"] == D("115.00")  # the later bet has no balance


def test_reports_on_the_hand_made_ledger(spark, ledger_case):
    profiles, led = ledger_case
    high = [(r["customer_id"], float(r["total_pnl"]), r["days_inactive"]) for r in R.high_risk_customers(profiles, led, AS_OF).collect()]
    assert high == [(1, -250.0, 46), (3, -200.0, 91)]
    months = [(r["month"], r["active_customers"], r["total_bets"], float(r["total_staked"]), float(r["total_pnl"])) for r in R.monthly_activity(led).collect()]
    assert months == [
        ("2024-03", 1, 1, 150.0, -150.0),
        ("2024-04", 1, 1, 200.0, -200.0),
        ("2024-05", 2, 2, 400.0, -400.0),
        ("2024-06", 1, 2, 30.0, -5.0),
    ]
    by_sport = {r["preferred_sport"]: (r["total_customers"], r["at_risk"], r["churn_pct"]) for r in R.churn_rate_by_sport(profiles, led, AS_OF).collect()}
    assert by_sport == {"NFL": (2, 1, 50.0), "NBA": (2, 1, 50.0)}
    assert R.revenue_at_risk(profiles, led, AS_OF).first()[0] == pytest.approx(125.0)
    summary = {r["customer_id"]: r for r in R.activity_summary(profiles, led, AS_OF).collect()}
    assert summary[4]["total_bets"] == 0 and summary[4]["unique_sports"] == 0
    assert summary[4]["total_staked"] is None and summary[4]["days_since_last_bet"] is None


def test_revenue_at_risk_is_one_null_row_when_nobody_qualifies(spark, ledger_case):
    profiles, led = ledger_case
    rows = R.revenue_at_risk(profiles, led.where("customer_id = 5"), AS_OF).collect()
    assert len(rows) == 1 and rows[0][0] is None


def test_feature_table_without_bets_has_null_counts(spark, ledger_case):
    profiles, led = ledger_case
    attrs = spark.createDataFrame([(1, 2, 0.1, 0)], SCHEMAS["bettor_attributes"])
    labels = spark.createDataFrame([(1, 1)], SCHEMAS["churn_labels"])
    feats = {r["customer_id"]: r for r in A.customer_features(profiles, led, attrs, labels, AS_OF).collect()}
    assert len(feats) == 5
    assert feats[4]["total_bets"] is None and feats[4]["churned"] is None
    assert feats[1]["support_tickets"] == 2 and feats[1]["churned"] == 1


def test_latest_delivery_wins_whatever_the_row_order(spark):
    t0 = dt.datetime(2026, 1, 5)
    rows = [
        (7, 1, t0, "soccer_epl", None, None, D("10"), D("2.00"), 1, D("10"), D("50"), t0 + dt.timedelta(hours=5)),
        (7, 1, t0, "soccer_epl", None, None, D("10"), D("2.00"), 0, D("-10"), D("50"), t0 + dt.timedelta(minutes=1)),
        (7, 1, t0, "soccer_epl", None, None, D("10"), D("2.00"), 0, D("-10"), D("50"), t0 + dt.timedelta(minutes=1)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["wagers"]).repartition(3)
    out = L.current_ledger(df).collect()
    assert len(out) == 1 and out[0]["won"] == 1


def test_running_balance_orders_bets_before_cash_at_equal_times(spark):
    t = dt.datetime(2026, 2, 1, 10)
    led = _wagers(spark, [(1, 9, t, D("5"), D("2.00"), 0, D("-5"), None)])
    cash = spark.createDataFrame(
        [
            (100, 9, t - dt.timedelta(days=400), "deposit", D("100"), "card"),
            (101, 9, t, " Withdrawal ", D("20"), "card"),
            (101, 9, t, " Withdrawal ", D("20"), "card"),
            (102, 9, t, "bonus_credit", D("7"), "card"),
        ],
        SCHEMAS["cash_movements"],
    )
    rows = L.running_balance(led, cash).orderBy("entry_time", "entry_kind").collect()
    assert [(r["entry_kind"], float(r["balance"])) for r in rows] == [
        ("deposit", 100.0), ("bet", 95.0), ("withdrawal", 75.0)
    ]


def _response(spark, rid, events, status=200, payload=None):
    body = json.dumps(events) if payload is None else payload
    return (rid, "soccer_epl", dt.datetime(2026, 2, 1, rid), status, 100, body)


def test_numbers_parse_and_medians_interpolate(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(["1", " 2 ", "3", "10", "x", "", "NaN", "-inf"])], "customer_id long, v string")
    parsed = [r["v"] for r in df.select("customer_id", P.parse_number(F.col("v")).alias("v")).orderBy("customer_id").collect()]
    assert parsed[:7] == [1.0, 2.0, 3.0, 10.0, None, None, None] and parsed[7] == -math.inf
    vals = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "customer_id long, v double")
    med = P.fit_medians(vals, ["v"])
    assert med.first()["median"] == 2.5
    assert [r["v"] for r in P.apply_medians(vals, med, ["v"]).orderBy("customer_id").collect()][-1] == 2.5


def test_infinities_are_refilled_from_finite_values(spark):
    vals = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, math.inf, None])], "customer_id long, v double")
    repaired, _ = P.nonfinite_repair(vals, ["v"])
    assert [r["v"] for r in repaired.orderBy("customer_id").collect()] == [1.0, 2.0, 3.0, 2.0, 2.0]


def test_label_codes_sort_by_code_point_with_missing_as_nan(spark):
    df = spark.createDataFrame([(1, "NY"), (2, "AZ"), (3, None), (4, "NY"), (5, " NY")], "customer_id long, state string")
    coded, cats = P.label_encode(df, ["state"])
    assert [r["state"] for r in coded.orderBy("customer_id").collect()] == [2, 1, 3, 2, 0]
    unseen = spark.createDataFrame([(9, "TX")], "customer_id long, state string")
    assert P.apply_categories(unseen, cats, ["state"]).first()["state"] == 4


def test_split_quotas_use_largest_remainders_and_ignore_partitioning(spark):
    rows = [(i, 0) for i in range(70)] + [(100 + i, 1) for i in range(30)]
    df = spark.createDataFrame(rows, "customer_id long, churned int")
    a = P.stratified_split(df)
    counts = {(r["churned"], r["split"]): r["n"] for r in a.groupBy("churned", "split").agg(F.count("*").alias("n")).collect()}
    assert counts[(0, "test")] == 14 and counts[(1, "test")] == 6
    b = P.stratified_split(df.repartition(7).orderBy(F.rand(3)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_scaler_uses_training_population_deviation(spark):
    train = spark.createDataFrame([(1, 1.0, 4.0), (2, 3.0, 4.0)], "customer_id long, x double, c double")
    test = spark.createDataFrame([(3, 5.0, 6.0)], "customer_id long, x double, c double")
    sc = P.fit_scaler(train, ["x", "c"])
    assert [tuple(r)[1:] for r in P.apply_scaler(train, sc, ["x", "c"]).orderBy("customer_id").collect()] == [(-1.0, 0.0), (1.0, 0.0)]
    assert tuple(P.apply_scaler(test, sc, ["x", "c"]).first())[1:] == (3.0, 2.0)


def test_tiers_are_right_closed_on_the_unrounded_probability(spark):
    probs = [0.0, 0.3, 0.30004, 0.5, 0.6, 0.6, 1.0, None]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    assert [r[0] for r in df.select(risk_tier("p")).collect()] == [
        None, "Low Risk", "Medium Risk", "Medium Risk", "Medium Risk", "Medium Risk", "High Risk", None
    ]


def test_metrics_and_exact_auc_on_a_small_table(spark):
    probs = [0.0, 0.3, 0.30004, 0.5, 0.6, 0.6, 1.0]
    labels = [0, 0, 1, 0, 0, 1, 1]
    df = spark.createDataFrame(
        [("m", 1, i, y, p) for i, (p, y) in enumerate(zip(probs, labels))],
        "model string, model_order int, customer_id long, churned int, score double",
    )
    c = E.confusion_counts(df).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (2, 1, 1, 3)
    m = E.classification_metrics(df).first()
    assert m["accuracy"] == pytest.approx(5 / 7) and m["f1"] == pytest.approx(2 / 3)
    assert E.roc_auc(df).first()["roc_auc"] == pytest.approx(19 / 24)
    curve = sorted((r["fpr"], r["tpr"]) for r in E.roc_curve(df).collect())
    assert curve[0] == (0.0, 0.0) and curve[-1] == (1.0, 1.0)
    assert len(E.confusion_matrix(df.where("churned = 0")).collect()) == 4


@pytest.mark.parametrize("exact", [True, False])
@pytest.mark.parametrize("minority", [2, 3])
def test_oversampling_a_tiny_minority_still_balances(spark, exact, minority):
    from wagerwise.operators.oversample import oversample

    rows = [(i, 0, float(i), float(i % 3)) for i in range(11)] + [
        (100 + i, 1, 50.0 + i, 7.0 * i) for i in range(minority)
    ]
    train = spark.createDataFrame(rows, "customer_id long, churned int, a double, b double")
    out = oversample(train, k=5 if exact else 10, exact=exact, pick_from=5, features=["a", "b"]).collect()
    counts = {y: sum(1 for r in out if r["churned"] == y) for y in (0, 1)}
    assert counts[0] == counts[1] == 11
    for r in out:
        if r["row_kind"] == "synthetic":
            assert 50.0 <= r["a"] <= 50.0 + minority - 1


def test_upsert_keeps_the_newest_version_and_is_idempotent(spark):
    import uuid

    from wagerwise.operators.upsert import current_rows, upsert
    from wagerwise.workspace import output_path

    path = output_path(spark, "test-upsert", uuid.uuid4().hex[:8])
    t = dt.datetime(2026, 3, 1)
    first = spark.createDataFrame([(1, "a", t), (2, "b", t)], "id long, v string, at timestamp_ntz")
    newer = spark.createDataFrame([(1, "a2", t + dt.timedelta(days=1)), (3, "c", t)], "id long, v string, at timestamp_ntz")
    late_older = spark.createDataFrame([(1, "stale", t - dt.timedelta(days=1))], "id long, v string, at timestamp_ntz")
    for batch in (first, newer, late_older, newer):
        upsert(spark, path, batch, "id", "at", buckets=4)
    rows = sorted((r["id"], r["v"]) for r in current_rows(spark, path).collect())
    assert rows == [(1, "a2"), (2, "b"), (3, "c")]


def test_upsert_keeps_no_copy_of_landed_rows(spark, monkeypatch):
    import uuid

    from wagerwise.operators import upsert as U
    from wagerwise.workspace import output_path

    root = output_path(spark, "test-upsert", uuid.uuid4().hex[:8])
    for name, rows in (("first", [(1, 1), (2, 5), (3, 1)]), ("second", [(1, 2), (2, 4), (4, 1), (4, 3)])):
        spark.createDataFrame(rows, "id long, at int").write.parquet(f"{root}/{name}")
    monkeypatch.delattr(U, "cut_lineage")
    for name in ("first", "second", "second"):
        U.upsert(spark, f"{root}/table", spark.read.parquet(f"{root}/{name}"), "id", "at", buckets=2, landed=True)
    assert sorted(map(tuple, U.current_rows(spark, f"{root}/table").collect())) == [(1, 2), (2, 5), (3, 1), (4, 3)]
