"""Jobs that keep the ledger and profiles current and check their quality."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwise.operators import ledger as L
from wagerwise.plans.common import LEDGER_CTE, PROFILES_CTE, ledger, profiles
from wagerwise.sources.tables import read_table
from wagerwise.operators.upsert import bucket_of, current_rows, upsert, write_buckets
from wagerwise.workspace import job_path, write_table


def wager_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current ledger (one row per transaction_id) and return it.

    The table is laid out in hash buckets of transaction_id, the layout that
    later keyed merges of late deliveries rewrite bucket by bucket.
    """
    path = job_path(spark, data_dir, "ledger")
    led = ledger(spark, data_dir).withColumn("bucket", bucket_of(F.col("transaction_id")))
    write_buckets(led, path, "transaction_id", sort_by=["customer_id"])
    return current_rows(spark, path).select(*L.LEDGER_COLUMNS)


CURRENT_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"


def bettor_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed profile versions into a new current profile table; return it.

    Only the hash buckets of the customers in the batch are rewritten, and a
    version never replaces a newer stored one, so reapplying the batch (done
    here once more) changes nothing.
    """
    path = job_path(spark, data_dir, "profiles", uuid.uuid4().hex)
    landed = read_table(spark, data_dir, "bettors").select(*L.PROFILE_VERSION_COLUMNS)
    upsert(spark, path, landed, "customer_id", "updated_at")
    upsert(spark, path, landed, "customer_id", "updated_at")
    return current_rows(spark, path).select(*L.PROFILE_VERSION_COLUMNS)


CURRENT_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"


def standardize_bettors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profiles with trimmed text, canonical codes and defaults applied."""
    return L.standardize_profiles(profiles(spark, data_dir))


STANDARDIZED_PROFILES_SQL = f"""WITH {PROFILES_CTE}, t AS (
  SELECT customer_id, signup_date, tenure_days, age, updated_at, used_signup_bonus,
    nullif(trim(gender), '') AS gender, nullif(trim(state), '') AS state,
    nullif(trim(preferred_sport), '') AS preferred_sport,
    nullif(trim(bet_type_preference), '') AS bet_type_preference,
    nullif(trim(deposit_method), '') AS deposit_method
  FROM profiles
)
SELECT customer_id, signup_date,
  coalesce(tenure_days, CAST(date_diff('day', signup_date, DATE '2026-07-01') AS INTEGER)) AS tenure_days,
  CASE WHEN age BETWEEN 18 AND 120 THEN age END AS age,
  upper(gender) AS gender, upper(state) AS state,
  CASE lower(preferred_sport) WHEN 'nfl' THEN 'NFL' WHEN 'nba' THEN 'NBA' WHEN 'soccer' THEN 'Soccer'
    WHEN 'mlb' THEN 'MLB' WHEN 'nhl' THEN 'NHL' ELSE preferred_sport END AS preferred_sport,
  lower(bet_type_preference) AS bet_type_preference, lower(deposit_method) AS deposit_method,
  coalesce(used_signup_bonus, 0) AS used_signup_bonus, updated_at
FROM t"""


def typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed customers, transactions and events tables; return customers.

    Key uniqueness is audited by ``constraint_audit``, not enforced here.
    """
    from wagerwise.plans.odds_jobs import odds_events

    root = job_path(spark, data_dir, "typed")
    customers = write_table(L.typed_customers(profiles(spark, data_dir)), f"{root}/customers")
    transactions = write_table(L.typed_transactions(ledger(spark, data_dir)), f"{root}/transactions")
    events = write_table(odds_events(spark, data_dir), f"{root}/events")
    write_table(
        L.key_audit({"customers": (customers, "customer_id"), "transactions": (transactions, "transaction_id"),
                     "events": (events, "event_id")}),
        f"{root}/key_audit",
    )
    return customers


TYPED_CUSTOMERS_SQL = f"""WITH {PROFILES_CTE}
SELECT customer_id, signup_date, tenure_days, age, gender, state, preferred_sport,
  bet_type_preference, deposit_method, coalesce(used_signup_bonus, 0) AS used_signup_bonus
FROM profiles"""


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of declared keys, not-null columns and the foreign key (raw tables)."""
    return L.constraint_violations(
        read_table(spark, data_dir, "bettors"), read_table(spark, data_dir, "wagers")
    )


CONSTRAINT_AUDIT_SQL = """WITH b AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE customer_id IS NULL) AS id_nulls,
    count(DISTINCT customer_id) AS id_distinct,
    count(*) FILTER (WHERE signup_date IS NULL) AS signup_nulls FROM bettors
), w AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE transaction_id IS NULL) AS id_nulls,
    count(DISTINCT transaction_id) AS id_distinct,
    count(*) FILTER (WHERE customer_id IS NULL) AS cust_nulls,
    count(*) FILTER (WHERE bet_date IS NULL) AS date_nulls FROM wagers
), fk AS (
  SELECT count(*) AS v FROM wagers x
  WHERE x.customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bettors b WHERE b.customer_id = x.customer_id)
)
SELECT 'bettors' AS table_name, 'customer_id_not_null' AS rule, CAST(id_nulls AS BIGINT) AS violations FROM b
UNION ALL SELECT 'bettors', 'customer_id_unique', CAST(n - id_distinct - id_nulls AS BIGINT) FROM b
UNION ALL SELECT 'bettors', 'signup_date_not_null', CAST(signup_nulls AS BIGINT) FROM b
UNION ALL SELECT 'wagers', 'transaction_id_not_null', CAST(id_nulls AS BIGINT) FROM w
UNION ALL SELECT 'wagers', 'transaction_id_unique', CAST(n - id_distinct - id_nulls AS BIGINT) FROM w
UNION ALL SELECT 'wagers', 'customer_id_not_null', CAST(cust_nulls AS BIGINT) FROM w
UNION ALL SELECT 'wagers', 'bet_date_not_null', CAST(date_nulls AS BIGINT) FROM w
UNION ALL SELECT 'wagers', 'customer_id_references_bettors', CAST(v AS BIGINT) FROM fk"""


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bets whose customer id has no profile."""
    led = ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date", "stake", "loaded_at"))
    return L.orphan_bets(led, read_table(spark, data_dir, "bettors"))


ORPHAN_TRANSACTIONS_SQL = f"""WITH {LEDGER_CTE}
SELECT transaction_id, customer_id, bet_date, stake, loaded_at FROM ledger x
WHERE NOT EXISTS (SELECT 1 FROM bettors b WHERE b.customer_id = x.customer_id)"""


def bet_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled odds, implied probability and settled P&L of each current bet."""
    return L.settle_bets(ledger(spark, data_dir, ("transaction_id", "stake", "odds", "won", "pnl")))


BET_SETTLEMENT_SQL = f"""WITH {LEDGER_CTE}, s AS (
  SELECT transaction_id, stake, won, pnl,
    CASE WHEN odds IS NOT NULL THEN CAST(greatest(odds, 1.01) AS DECIMAL(6,2)) END AS settled_odds
  FROM ledger
)
SELECT transaction_id, settled_odds, 1.0 / CAST(settled_odds AS DOUBLE) AS implied_prob,
  CAST(CASE WHEN won = 1 THEN round(stake * (settled_odds - 1), 2)
            WHEN won = 0 THEN -stake END AS DECIMAL(10,2)) AS settled_pnl,
  pnl AS recorded_pnl
FROM s"""


def wager_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed validation rules per current bet.

    Each ledger row is validated once and written once, under
    ``status=clean`` or ``status=quarantined`` (with all its reasons); the
    returned reasons are read back from the quarantined part.
    """
    validated = L.validate_bets(
        ledger(spark, data_dir),
        read_table(spark, data_dir, "bettors"),
        read_table(spark, data_dir, "sport_catalog"),
    ).withColumn("status", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined"))
    path = job_path(spark, data_dir, "quarantine", "bets")
    validated.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = spark.read.parquet(path)
    return L.reasons_of(stored.where(F.col("status") == "quarantined"))


WAGER_QUARANTINE_SQL = f"""WITH {LEDGER_CTE}, sports AS (
  SELECT lower(sport_key) AS s FROM sport_catalog UNION SELECT lower(sport_code) FROM sport_catalog
), c AS (
  SELECT x.*,
    EXISTS (SELECT 1 FROM bettors b WHERE b.customer_id = x.customer_id) AS known,
    EXISTS (SELECT 1 FROM sports WHERE s = lower(trim(x.sport))) AS sport_known,
    CAST(CASE WHEN won = 1 THEN round(stake * (odds - 1), 2) WHEN won = 0 THEN -stake END
      AS DECIMAL(10,2)) AS expected
  FROM ledger x
)
SELECT transaction_id, loaded_at, 'orphan_customer' AS reason FROM c WHERE NOT known
UNION ALL SELECT transaction_id, loaded_at, 'missing_stake' FROM c WHERE stake IS NULL
UNION ALL SELECT transaction_id, loaded_at, 'missing_odds' FROM c WHERE odds IS NULL
UNION ALL SELECT transaction_id, loaded_at, 'missing_sport' FROM c WHERE sport IS NULL
UNION ALL SELECT transaction_id, loaded_at, 'odds_below_floor' FROM c WHERE odds < 1.01
UNION ALL SELECT transaction_id, loaded_at, 'unknown_sport' FROM c WHERE sport IS NOT NULL AND NOT sport_known
UNION ALL SELECT transaction_id, loaded_at, 'pnl_mismatch' FROM c
  WHERE stake IS NOT NULL AND odds IS NOT NULL AND won IN (0, 1) AND pnl IS NOT NULL AND pnl <> expected"""


def customer_cash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total deposited and withdrawn."""
    return L.cash_totals(read_table(spark, data_dir, "cash_movements"))


CASH_TOTALS_SQL = """WITH m AS (
  SELECT DISTINCT ON (movement_id) * FROM cash_movements
)
SELECT customer_id,
  CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(kind)) = 'deposit'), 0) AS DECIMAL(20,2))
    AS total_deposits,
  CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(kind)) = 'withdrawal'), 0) AS DECIMAL(20,2))
    AS total_withdrawals
FROM m GROUP BY customer_id"""


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet balance after every bet and cash movement of every customer."""
    led = ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date", "pnl"))
    return L.running_balance(led, read_table(spark, data_dir, "cash_movements"))


RUNNING_BALANCE_SQL = f"""WITH {LEDGER_CTE}, m AS (
  SELECT DISTINCT ON (movement_id) * FROM cash_movements
), e AS (
  SELECT customer_id, 'bet' AS entry_kind, transaction_id AS entry_id, bet_date AS entry_time,
    CAST(coalesce(pnl, 0) AS DECIMAL(10,2)) AS amount, 0 AS o FROM ledger
  UNION ALL
  SELECT customer_id, lower(trim(kind)), movement_id, ts,
    CAST(CASE WHEN lower(trim(kind)) = 'deposit' THEN coalesce(amount, 0)
              ELSE -coalesce(amount, 0) END AS DECIMAL(10,2)), 1
  FROM m WHERE lower(trim(kind)) IN ('deposit', 'withdrawal')
)
SELECT customer_id, entry_kind, entry_id, entry_time, amount,
  CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_time, o, entry_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS balance
FROM e"""


def bet_event_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current bet with its event's sport and the price of the side backed."""
    from wagerwise.plans.odds_jobs import odds_events

    led = ledger(spark, data_dir, ("transaction_id", "customer_id", "event_id", "side"))
    return L.enrich_bets(led, odds_events(spark, data_dir), profiles(spark, data_dir))


def customer_cash_flow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: deposits, withdrawals, bets and stake."""
    led = ledger(spark, data_dir, ("transaction_id", "customer_id", "bet_date", "stake"))
    return L.monthly_cash_flow(led, read_table(spark, data_dir, "cash_movements"))


CUSTOMER_CASH_FLOW_MONTHLY_SQL = f"""WITH {LEDGER_CTE}, m AS (
  SELECT DISTINCT ON (movement_id) * FROM cash_movements
), c AS (
  SELECT customer_id, strftime(ts, '%Y-%m') AS month,
    sum(coalesce(amount, 0)) FILTER (WHERE lower(trim(kind)) = 'deposit') AS deposits,
    sum(coalesce(amount, 0)) FILTER (WHERE lower(trim(kind)) = 'withdrawal') AS withdrawals
  FROM m WHERE lower(trim(kind)) IN ('deposit', 'withdrawal') GROUP BY 1, 2
), b AS (
  SELECT customer_id, strftime(bet_date, '%Y-%m') AS month, count(*) AS bets,
    sum(coalesce(stake, 0)) AS staked
  FROM ledger GROUP BY 1, 2
)
SELECT coalesce(c.customer_id, b.customer_id) AS customer_id, coalesce(c.month, b.month) AS month,
  CAST(coalesce(c.deposits, 0) AS DECIMAL(20,2)) AS deposits,
  CAST(coalesce(c.withdrawals, 0) AS DECIMAL(20,2)) AS withdrawals,
  coalesce(b.bets, 0) AS bets, CAST(coalesce(b.staked, 0) AS DECIMAL(20,2)) AS staked
FROM c FULL JOIN b ON c.customer_id = b.customer_id AND c.month = b.month"""
