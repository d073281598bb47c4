"""Jobs for the retention team: market prices of bets, past snapshots, drift, returns and contact lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwise.functions.columns import month_label
from wagerwise.functions.constants import SCORE_WEIGHTS
from wagerwise.operators import retention as R
from wagerwise.operators import snapshots as S
from wagerwise.operators import stakes
from wagerwise.operators.backtest import MODEL_TITLES, backtest
from wagerwise.operators.market import quoted_bets
from wagerwise.plans.common import AS_OF_SQL, LEDGER_CTE, PROFILES_CTE, days_sql, features, ledger, profiles
from wagerwise.plans.ledger_jobs import BET_SETTLEMENT_SQL, CASH_TOTALS_SQL, RUNNING_BALANCE_SQL
from wagerwise.plans.odds_jobs import FLAT_ODDS_CTE
from wagerwise.plans.report_jobs import SCORED_CTE
from wagerwise.sources import odds as O
from wagerwise.sources.tables import read_table
from wagerwise.workspace import cut_lineage, job_path, write_table


def bet_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bet's odds against the price its event was quoted at when it was placed."""
    bets = ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date", "event_id", "side", "odds"))
    return quoted_bets(bets, O.flatten(O.scan_events(read_table(spark, data_dir, "odds_responses"))))


BET_PRICE_AUDIT_SQL = f"""{FLAT_ODDS_CTE}, {LEDGER_CTE}, q AS (
  SELECT event_id, requested_at, home_odds, away_odds, draw_odds FROM flat
  QUALIFY row_number() OVER (PARTITION BY event_id, requested_at ORDER BY response_id DESC, position DESC) = 1
), p AS (
  SELECT b.transaction_id, b.customer_id, b.event_id, b.side, b.odds, q.requested_at AS quoted_at,
    CAST(round(CASE b.side WHEN 'home' THEN home_odds WHEN 'away' THEN away_odds WHEN 'draw' THEN draw_odds END, 2)
      AS DECIMAL(6,2)) AS quoted_odds
  FROM ledger b ASOF JOIN q ON b.event_id = q.event_id AND b.bet_date >= q.requested_at
  WHERE b.odds IS NOT NULL
)
SELECT transaction_id, customer_id, event_id, side, odds, quoted_odds, quoted_at,
  CAST(odds - quoted_odds AS DECIMAL(7,2)) AS odds_difference
FROM p WHERE quoted_odds > 0"""


def churn_outcome_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of active customers as known at past dates, and whether they then stopped betting."""
    return S.outcome_snapshots(read_table(spark, data_dir, "bettors"), read_table(spark, data_dir, "wagers"))


def _snapshots_cte() -> str:
    cutoffs = ", ".join(f"(TIMESTAMP '{c}')" for c in S.CUTOFFS)
    measures = ", ".join(f"r.{c}" for c in S.SNAPSHOT_MEASURES)
    profile = ", ".join(f"p.{c}" for c in S.SNAPSHOT_PROFILE)
    span = days_sql("min(bet_date)", "max(bet_date)")
    return f"""cutoffs(cutoff) AS (VALUES {cutoffs}), {LEDGER_CTE}, known AS (
  SELECT * FROM (
    SELECT * FROM wagers, cutoffs WHERE loaded_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY cutoff, transaction_id ORDER BY loaded_at DESC) = 1
  ) WHERE bet_date < cutoff
), r AS (
  SELECT cutoff, customer_id, count(stake) AS total_bets,
    CAST(coalesce(sum(stake), 0) AS DECIMAL(20,2)) AS total_staked,
    CAST(sum(stake) AS DOUBLE) / nullif(count(stake), 0) AS avg_stake, max(stake) AS max_stake,
    CAST(coalesce(sum(pnl), 0) AS DECIMAL(20,2)) AS total_pnl,
    CAST(coalesce(sum(won), 0) AS BIGINT) AS win_count, count(DISTINCT sport) AS unique_sports,
    CAST(sum(odds) AS DOUBLE) / nullif(count(odds), 0) AS avg_odds,
    arg_max(balance_after, (bet_date, transaction_id)) FILTER (WHERE balance_after IS NOT NULL) AS final_balance,
    CAST(coalesce(sum(won), 0) AS DOUBLE) / nullif(count(stake), 0) AS win_rate,
    {days_sql("max(bet_date)", "cutoff")} AS days_since_last_bet, {span} AS active_days_span,
    CAST(count(stake) AS DOUBLE) / greatest({span}, 1) AS bet_frequency,
    min(balance_after) AS min_balance, max(balance_after) AS max_balance
  FROM known GROUP BY cutoff, customer_id
), versions AS (
  SELECT * FROM bettors, cutoffs WHERE updated_at < cutoff
  QUALIFY row_number() OVER (PARTITION BY cutoff, customer_id ORDER BY updated_at DESC) = 1
), snapshots AS (
  SELECT CAST(r.cutoff AS DATE) AS cutoff, r.customer_id,
    CAST(date_diff('day', p.signup_date, CAST(r.cutoff AS DATE)) AS INTEGER) AS tenure_days, {profile}, {measures},
    CAST(NOT EXISTS (SELECT 1 FROM ledger l WHERE l.customer_id = r.customer_id AND l.bet_date >= r.cutoff
      AND l.bet_date < r.cutoff + INTERVAL 45 DAY) AS INTEGER) AS left_later
  FROM r JOIN versions p ON p.cutoff = r.cutoff AND p.customer_id = r.customer_id
  WHERE days_since_last_bet <= 45
)"""


SNAPSHOTS_CTE = _snapshots_cte()

CHURN_OUTCOME_SNAPSHOTS_SQL = f"WITH {SNAPSHOTS_CTE} SELECT * FROM snapshots"


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each behaviour feature's distribution since the earliest snapshot."""
    return S.distribution_drift(churn_outcome_snapshots(spark, data_dir))


def _drift_sql() -> str:
    values = " UNION ALL ".join(
        f"SELECT cutoff, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM snapshots" for c in S.DRIFT_FEATURES
    )
    return f"""WITH {SNAPSHOTS_CTE}, v AS ({values}), first AS (SELECT min(cutoff) AS c FROM v), edges AS (
  SELECT feature, list(v ORDER BY v) AS vs
  FROM v, first WHERE cutoff = c AND v IS NOT NULL GROUP BY feature
), binned AS (
  SELECT cutoff, v.feature, CASE WHEN v IS NULL THEN 10
    ELSE len(list_filter(range(1, 10), lambda k: vs[CAST(ceil(k * len(vs) / 10.0) AS BIGINT)] < v)) END AS bin
  FROM v JOIN edges USING (feature)
), totals AS (SELECT cutoff, feature, count(*) AS n FROM binned GROUP BY 1, 2), shares AS (
  SELECT t.cutoff, t.feature, b.bin, greatest(count(x.bin) / t.n, 0.0001) AS share
  FROM totals t CROSS JOIN range(11) b(bin) LEFT JOIN binned x USING (cutoff, feature, bin)
  GROUP BY t.cutoff, t.feature, b.bin, t.n
)
SELECT q.cutoff, q.feature, sum((q.share - p.share) * ln(q.share / p.share)) AS drift
FROM shares q JOIN shares p USING (feature, bin), first WHERE p.cutoff = c AND q.cutoff > c GROUP BY 1, 2"""


FEATURE_DRIFT_SQL = _drift_sql()


def churn_backtest(spark: SparkSession, data_dir: str, models: Sequence[str] = MODEL_TITLES) -> DataFrame:
    """Train the named models as of past dates and test them on what customers did next; writes the metrics."""
    return write_table(backtest(churn_outcome_snapshots(spark, data_dir), models), job_path(spark, data_dir, "churn_backtest"))


def return_after_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers came back after each length of inactivity."""
    bets = ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date"))
    return R.return_after_inactivity(bets, read_table(spark, data_dir, "bettors"))


RETURN_AFTER_INACTIVITY_SQL = f"""WITH {LEDGER_CTE}, gaps AS (
  SELECT bet_date, lead(bet_date) OVER (PARTITION BY customer_id ORDER BY bet_date) AS back
  FROM ledger WHERE customer_id IN (SELECT customer_id FROM bettors)
), spells AS (SELECT {days_sql("bet_date", f"coalesce(back, {AS_OF_SQL})")} AS days, back IS NOT NULL AS ended FROM gaps)
SELECT CAST(d AS INTEGER) AS quiet_days, count(days) AS spells, count(*) FILTER (WHERE ended) AS returned,
  count(*) FILTER (WHERE ended) / nullif(count(days), 0) AS return_rate
FROM range(1, 91) q(d) LEFT JOIN spells ON days > d GROUP BY d"""


def retention_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """High Risk customers worth contacting, by the monthly stake at risk."""
    months = {"active_months": F.size(F.collect_set(month_label("bet_date")))}
    return R.retention_opportunities(cut_lineage(features(spark, data_dir, extra=months)))


def _opportunities_sql() -> str:
    terms = ", ".join(
        f"{{'t': {w} * (CAST(f.{n} AS DOUBLE) - s.{n}_mean) / greatest(coalesce(s.{n}_sd, 1), 1), 'i': {i}, 'n': '{n}'}}"
        for i, (n, w) in enumerate(SCORE_WEIGHTS)
    )
    return f"""WITH {SCORED_CTE}, months AS (
  SELECT customer_id, CAST(coalesce(sum(stake), 0) AS DOUBLE) / count(DISTINCT strftime(bet_date, '%Y-%m')) AS monthly_stake
  FROM ledger GROUP BY customer_id
)
SELECT row_number() OVER (ORDER BY coalesce(monthly_stake, 0) DESC, f.customer_id) AS priority, f.customer_id, churn_score,
  coalesce(monthly_stake, 0) AS monthly_stake,
  list_transform(list_sort(list_transform(list_filter([{terms}], lambda x: x.t > 0),
    lambda x: {{'a': -x.t, 'i': x.i, 'n': x.n}}))[1:3], lambda x: x.n) AS reasons,
  preferred_sport, bet_type_preference
FROM scored f CROSS JOIN stats s LEFT JOIN months USING (customer_id)
WHERE churn_score > 0.6 AND responsible_gambling_flags = 0"""


RETENTION_OPPORTUNITIES_SQL = _opportunities_sql()


def deposit_to_stake_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and week, stake over deposits, with the last earlier ratio."""
    bets = ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date", "stake"))
    return R.stake_to_deposit_trend(bets, read_table(spark, data_dir, "cash_movements"))


DEPOSIT_TO_STAKE_RATIO_TREND_SQL = f"""WITH {LEDGER_CTE}, m AS (
  SELECT DISTINCT ON (movement_id) * FROM cash_movements
), e AS (
  SELECT customer_id, CAST(date_trunc('week', bet_date) AS DATE) AS week_start, stake AS s, NULL AS d FROM ledger
  UNION ALL
  SELECT customer_id, CAST(date_trunc('week', ts) AS DATE), NULL, amount FROM m WHERE lower(trim(kind)) = 'deposit'
), w AS (
  SELECT customer_id, week_start, CAST(coalesce(sum(s), 0) AS DECIMAL(20,2)) AS total_staked,
    CAST(coalesce(sum(d), 0) AS DECIMAL(20,2)) AS total_deposits
  FROM e GROUP BY 1, 2
), r AS (SELECT *, CAST(total_staked AS DOUBLE) / nullif(CAST(total_deposits AS DOUBLE), 0) AS stake_ratio FROM w)
SELECT *, last_value(stake_ratio IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY week_start
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_ratio
FROM r"""


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each signup cohort that still bets in each later month."""
    return R.cohort_retention(profiles(spark, data_dir), ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date")))


SIGNUP_COHORT_RETENTION_SQL = f"""WITH {LEDGER_CTE}, {PROFILES_CTE}, active AS (
  SELECT DISTINCT customer_id, strftime(bet_date, '%Y-%m') AS month FROM ledger
), cohorts AS (SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month FROM profiles), sizes AS (
  SELECT cohort_month, count(*) AS customers FROM cohorts GROUP BY 1
), counts AS (SELECT cohort_month, month, count(*) AS n FROM cohorts JOIN active USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, month,
  CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_since_signup,
  customers, coalesce(n, 0) AS active_customers, coalesce(n, 0) / customers AS retention_rate
FROM sizes JOIN (SELECT DISTINCT month FROM active) ON month >= cohort_month LEFT JOIN counts USING (cohort_month, month)"""


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, recorded against settled profit or loss and the implied wallet balance."""
    bets = ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date", "stake", "odds", "won", "pnl"))
    return R.settlement_reconciliation(cut_lineage(bets), read_table(spark, data_dir, "cash_movements"))


SETTLEMENT_RECONCILIATION_SQL = f"""WITH {LEDGER_CTE}, settled AS ({BET_SETTLEMENT_SQL}), b AS (
  SELECT customer_id, recorded_pnl AS r, settled_pnl AS s, r IS NOT NULL AND s IS NOT NULL AS checked
  FROM settled JOIN ledger USING (transaction_id)
), bets AS (
  SELECT customer_id, sum(r) FILTER (WHERE checked) AS recorded_pnl, sum(s) FILTER (WHERE checked) AS settled_pnl,
    sum(r - s) AS pnl_error, sum(abs(r - s)) AS absolute_error, count(*) FILTER (WHERE r <> s) AS wrong_bets,
    count(*) FILTER (WHERE NOT checked) AS unchecked_bets, sum(coalesce(s, r, 0)) AS pnl
  FROM b GROUP BY customer_id
), cash AS ({CASH_TOTALS_SQL}), low AS (SELECT customer_id, min(balance) AS lowest_balance FROM ({RUNNING_BALANCE_SQL}) GROUP BY 1)
SELECT customer_id, CAST(coalesce(recorded_pnl, 0) AS DECIMAL(20,2)), CAST(coalesce(settled_pnl, 0) AS DECIMAL(20,2)),
  CAST(coalesce(pnl_error, 0) AS DECIMAL(20,2)), CAST(coalesce(absolute_error, 0) AS DECIMAL(20,2)),
  coalesce(wrong_bets, 0), coalesce(unchecked_bets, 0),
  CAST(coalesce(total_deposits, 0) - coalesce(total_withdrawals, 0) + coalesce(pnl, 0) AS DECIMAL(20,2)), lowest_balance
FROM bets FULL JOIN cash USING (customer_id) LEFT JOIN low USING (customer_id)"""


def monthly_stake_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each month's total stake: new, returning, growing, shrinking and lost customers."""
    return stakes.monthly_stake_bridge(ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date", "stake")))


MONTHLY_STAKE_BRIDGE_SQL = f"""WITH {LEDGER_CTE}, s AS (
  SELECT customer_id, date_trunc('month', bet_date) AS m, coalesce(sum(stake), 0) AS stake FROM ledger GROUP BY 1, 2
), firsts AS (SELECT customer_id, min(m) AS first FROM s GROUP BY 1), c AS (
  SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, coalesce(a.m, b.m + INTERVAL 1 MONTH) AS m,
    a.stake AS now, b.stake AS before
  FROM s a FULL JOIN s b ON a.customer_id = b.customer_id AND a.m = b.m + INTERVAL 1 MONTH
), d AS (
  SELECT c.*, CASE WHEN now IS NULL THEN 'lost' WHEN m = first THEN 'new' WHEN before IS NULL THEN 'back' ELSE 'stays' END AS kind
  FROM c JOIN firsts USING (customer_id)
), months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM s), t AS (
  SELECT months.m, count(now) AS active, count(*) FILTER (WHERE kind = 'new') AS new, count(*) FILTER (WHERE kind = 'back') AS back,
    count(*) FILTER (WHERE kind = 'lost') AS lost, sum(before) AS s0, sum(now) FILTER (WHERE kind = 'new') AS s1,
    sum(now) FILTER (WHERE kind = 'back') AS s2, sum(greatest(now - before, 0)) FILTER (WHERE kind = 'stays') AS s3,
    sum(greatest(before - now, 0)) FILTER (WHERE kind = 'stays') AS s4, sum(before) FILTER (WHERE kind = 'lost') AS s5, sum(now) AS s6
  FROM months LEFT JOIN d ON d.m = months.m GROUP BY months.m
)
SELECT strftime(m, '%Y-%m') AS month, active, new, back, lost,
  {", ".join(f"CAST(coalesce(s{i}, 0) AS DECIMAL(20,2))" for i in range(7))}
FROM t"""


def stakes_after_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, stakes right after lost bets against those after won bets."""
    return stakes.stakes_after_losses(ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date", "stake", "won")))


STAKES_AFTER_LOSSES_SQL = f"""WITH {LEDGER_CTE}, b AS (
  SELECT customer_id, stake, lag(won) OVER (PARTITION BY customer_id ORDER BY bet_date, transaction_id) AS before FROM ledger
), t AS (
  SELECT customer_id, count(stake) FILTER (WHERE before = 0) AS n0, count(stake) FILTER (WHERE before = 1) AS n1,
    CAST(sum(stake) FILTER (WHERE before = 0) AS DOUBLE) / nullif(n0, 0) AS a0,
    CAST(sum(stake) FILTER (WHERE before = 1) AS DOUBLE) / nullif(n1, 0) AS a1
  FROM b GROUP BY customer_id
)
SELECT customer_id, n0, a0, n1, a1, a0 / nullif(a1, 0) AS chase_ratio FROM t"""
