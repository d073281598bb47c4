"""Ledger and profile hygiene: current versions, merges, validation, wallets.

The bet ledger lands as deliveries: a bet can be re-delivered unchanged or
corrected later (same ``transaction_id``, later ``loaded_at``).  Profiles land
as versions (same ``customer_id``, later ``updated_at``).  Everything
downstream works on the current version of each record.

Scale notes.  Deduplication partitions by the record key, which is near
unique, so it has no hot groups; Spark places a group limit before the shuffle
(``WindowGroupLimit``), so even a key repeated in a third of all rows reaches
the reducer as one row per map task.  Per-customer work groups by
``customer_id``, where one automated account can hold a large share of all
rows: those steps use partial aggregation or split the customer's rows by time
before any per-group ordering.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.functions.constants import AS_OF, ODDS_FLOOR, SPORT_CODES
from wagerwise.workspace import cut_lineage

LEDGER_COLUMNS = (
    "transaction_id",
    "customer_id",
    "bet_date",
    "sport",
    "event_id",
    "side",
    "stake",
    "odds",
    "won",
    "pnl",
    "balance_after",
    "loaded_at",
)

PROFILE_VERSION_COLUMNS = (
    "customer_id",
    "signup_date",
    "tenure_days",
    "age",
    "gender",
    "state",
    "preferred_sport",
    "bet_type_preference",
    "deposit_method",
    "used_signup_bonus",
    "updated_at",
)


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are identical copies, so ties are harmless.
    A ``row_number`` window partitioned by the (near-unique) key: one shuffle
    and one sort per partition, no hot group, and columns a caller does not
    use are pruned below the window.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_latest", F.row_number().over(w)).where(F.col("_latest") == 1).drop("_latest")


def current_ledger(wagers: DataFrame, columns: tuple[str, ...] | list[str] = LEDGER_COLUMNS) -> DataFrame:
    """The current ledger: one row per transaction_id, its latest delivery.

    ``columns`` selects what to keep.  Which delivery wins depends only on
    (transaction_id, loaded_at), so projecting before the aggregate is
    equivalent and lets the Parquet scan read only the needed columns (the
    packed ``max_by`` struct would otherwise keep every column alive).
    """
    keep = [c for c in LEDGER_COLUMNS if c in columns or c in ("transaction_id", "loaded_at")]
    current = latest_version(wagers.select(*keep), "transaction_id", "loaded_at")
    return current.select(*[c for c in LEDGER_COLUMNS if c in columns])


def merge_ledger(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into a stored ledger by transaction_id.

    A batch row replaces the stored row only when its ``loaded_at`` is greater;
    new ids are inserted and stored ids absent from the batch stay.  Applying
    the same batch twice gives the same table.  Only the keys present in the
    batch are compared, so the work is a union and one keyed aggregate.
    """
    return latest_version(
        stored.select(*LEDGER_COLUMNS).unionByName(batch.select(*LEDGER_COLUMNS)),
        "transaction_id",
        "loaded_at",
    )


def current_profiles(bettors: DataFrame) -> DataFrame:
    """The current profile table: one row per customer, its latest version."""
    return latest_version(bettors.select(*PROFILE_VERSION_COLUMNS), "customer_id", "updated_at")


def merge_profiles(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert profile versions into a stored current-profile table (idempotent)."""
    return latest_version(
        stored.select(*PROFILE_VERSION_COLUMNS).unionByName(batch.select(*PROFILE_VERSION_COLUMNS)),
        "customer_id",
        "updated_at",
    )


def _trimmed(c: str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")


def _clean_text(c: str) -> Column:
    trimmed = _trimmed(c)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def _canonical(c: Column, spellings: tuple[str, ...]) -> Column:
    """Map ``c`` to the listed spelling it equals ignoring case, else keep it."""
    lowered = F.lower(c)
    out = c
    for spelling in reversed(spellings):
        out = F.when(lowered == F.lit(spelling.lower()), F.lit(spelling)).otherwise(out)
    return out


def standardize_profiles(profiles: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Clean current profiles: trim, fix code case, null blanks and impossible ages.

    A missing tenure is recomputed from the signup date; a missing signup-bonus
    flag takes its declared default 0.  Idempotent.
    """
    gender = F.upper(_clean_text("gender"))
    state = F.upper(_clean_text("state"))
    sport = _canonical(_clean_text("preferred_sport"), SPORT_CODES)
    bet_type = F.lower(_clean_text("bet_type_preference"))
    deposit = F.lower(_clean_text("deposit_method"))
    age = F.when(F.col("age").between(18, 120), F.col("age"))
    tenure = F.coalesce(
        F.col("tenure_days"),
        F.datediff(F.lit(as_of.date()), F.col("signup_date")).cast("int"),
    )
    return profiles.select(
        "customer_id",
        "signup_date",
        tenure.alias("tenure_days"),
        age.alias("age"),
        gender.alias("gender"),
        state.alias("state"),
        sport.alias("preferred_sport"),
        bet_type.alias("bet_type_preference"),
        deposit.alias("deposit_method"),
        F.coalesce(F.col("used_signup_bonus"), F.lit(0)).alias("used_signup_bonus"),
        "updated_at",
    )


def typed_customers(profiles: DataFrame) -> DataFrame:
    """The declared customers table: ten typed columns, signup bonus defaulting to 0.

    Values that cannot take the declared type become null (``try_cast``)
    rather than failing the load.
    """
    declared = [
        ("customer_id", "bigint"),
        ("signup_date", "date"),
        ("tenure_days", "int"),
        ("age", "int"),
        ("gender", "string"),
        ("state", "string"),
        ("preferred_sport", "string"),
        ("bet_type_preference", "string"),
        ("deposit_method", "string"),
        ("used_signup_bonus", "int"),
    ]
    cols = []
    for name, typ in declared:
        c = F.col(name).try_cast(typ) if name in profiles.columns else F.lit(None).cast(typ)
        if name == "used_signup_bonus":
            c = F.coalesce(c, F.lit(0))
        cols.append(c.alias(name))
    return profiles.select(*cols)


def typed_transactions(ledger: DataFrame) -> DataFrame:
    """The declared transactions table: nine typed columns keyed by transaction_id."""
    return ledger.select(
        F.col("transaction_id").try_cast("bigint").alias("transaction_id"),
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        F.col("bet_date").try_cast("timestamp_ntz").alias("bet_date"),
        F.col("sport").try_cast("string").alias("sport"),
        F.col("stake").try_cast("decimal(10,2)").alias("stake"),
        F.col("odds").try_cast("decimal(6,2)").alias("odds"),
        F.col("won").try_cast("int").alias("won"),
        F.col("pnl").try_cast("decimal(10,2)").alias("pnl"),
        F.col("balance_after").try_cast("decimal(10,2)").alias("balance_after"),
    )


def key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, null keys and repeated keys (audited, not enforced)."""
    parts = []
    for name, (df, key) in tables.items():
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
                (F.count(key) - F.count_distinct(key)).alias("repeated_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def win_payout(stake: Column, odds: Column) -> Column:
    """Profit of a winning bet: stake x (odds - 1), rounded half up to cents."""
    return F.round(stake * (odds - F.lit(1)), 2).cast("decimal(10,2)")


def settle_bets(ledger: DataFrame, odds_floor: str = ODDS_FLOOR, keep: tuple[str, ...] = ()) -> DataFrame:
    """Settle each bet from its recorded stake and odds.

    Odds are floored at ``odds_floor``; implied probability is 1 / odds; a win
    pays stake x (odds - 1) rounded half up to cents, a loss costs the stake.
    ``keep`` names further ledger columns to return.
    """
    floor = F.lit(odds_floor).cast("decimal(6,2)")
    settled_odds = F.when(F.col("odds").isNotNull(), F.greatest(F.col("odds"), floor)).cast(
        "decimal(6,2)"
    )
    pnl = (
        F.when(F.col("won") == 1, win_payout(F.col("stake"), settled_odds))
        .when(F.col("won") == 0, (-F.col("stake")).cast("decimal(10,2)"))
    )
    return ledger.select(
        "transaction_id",
        *keep,
        settled_odds.alias("settled_odds"),
        F.try_divide(F.lit(1.0), settled_odds.cast("double")).alias("implied_prob"),
        pnl.alias("settled_pnl"),
        F.col("pnl").alias("recorded_pnl"),
    )


def known_customer_ids(bettors: DataFrame) -> DataFrame:
    """Distinct customer ids that have any profile version."""
    return bettors.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def orphan_bets(ledger: DataFrame, bettors: DataFrame) -> DataFrame:
    """Ledger rows whose customer id matches no profile (any version)."""
    return ledger.join(known_customer_ids(bettors), "customer_id", "left_anti").select(
        "transaction_id", "customer_id", "bet_date", "stake", "loaded_at"
    )


def validate_bets(ledger: DataFrame, bettors: DataFrame, sport_catalog: DataFrame) -> DataFrame:
    """Ledger rows with ``reasons``: the array of validation rules each one fails.

    Rules: orphan customer, missing stake / odds / sport, odds below the
    1.01 floor, a sport text matching no catalogue key or code, and a recorded
    P&L that disagrees with settlement.  Unsettled bets are valid.
    """
    known = known_customer_ids(bettors).select("customer_id", F.lit(True).alias("_known"))
    # The sport catalogue is a fixed dimension of a handful of rows.
    sports = (
        sport_catalog.select(F.explode(F.array(F.lower("sport_key"), F.lower("sport_code"))).alias("_sport"))
        .distinct()
        .select("_sport", F.lit(True).alias("_sport_known"))
    )
    checked = ledger.join(known, "customer_id", "left").join(
        F.broadcast(sports), F.lower(F.trim(F.col("sport"))) == F.col("_sport"), "left"
    )
    stake, odds, won, pnl = F.col("stake"), F.col("odds"), F.col("won"), F.col("pnl")
    settled = stake.isNotNull() & odds.isNotNull() & won.isNotNull() & pnl.isNotNull()
    expected = F.when(won == 1, win_payout(stake, odds)).when(won == 0, (-stake).cast("decimal(10,2)"))
    rules = [
        ("orphan_customer", F.col("_known").isNull()),
        ("missing_stake", stake.isNull()),
        ("missing_odds", odds.isNull()),
        ("missing_sport", F.col("sport").isNull()),
        ("odds_below_floor", odds < F.lit(ODDS_FLOOR).cast("decimal(6,2)")),
        ("unknown_sport", F.col("sport").isNotNull() & F.col("_sport_known").isNull()),
        ("pnl_mismatch", settled & (won.isin(0, 1)) & (pnl != expected)),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return checked.select(*ledger.columns, reasons.alias("reasons"))


def quarantine_reasons(ledger: DataFrame, bettors: DataFrame, sport_catalog: DataFrame) -> DataFrame:
    """One row per ledger row and failed validation rule."""
    return reasons_of(validate_bets(ledger, bettors, sport_catalog))


def reasons_of(validated: DataFrame) -> DataFrame:
    return validated.select("transaction_id", "loaded_at", F.explode("reasons").alias("reason"))


def constraint_violations(bettors: DataFrame, wagers: DataFrame) -> DataFrame:
    """Violations of the declared keys, not-null columns and foreign key, raw tables.

    One aggregate per table, one anti join for the foreign key; zero
    violations still give a row.
    """
    b = bettors.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("id_nulls"),
        F.count_distinct("customer_id").alias("id_distinct"),
        F.count_if(F.col("signup_date").isNull()).alias("signup_nulls"),
    )
    w = wagers.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("id_nulls"),
        F.count_distinct("transaction_id").alias("id_distinct"),
        F.count_if(F.col("customer_id").isNull()).alias("cust_nulls"),
        F.count_if(F.col("bet_date").isNull()).alias("date_nulls"),
    )
    fk = (
        wagers.where(F.col("customer_id").isNotNull())
        .join(known_customer_ids(bettors), "customer_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("fk"))
    )
    b_rows = b.select(
        F.expr(
            "stack(3, 'customer_id_not_null', id_nulls, "
            "'customer_id_unique', rows - id_distinct - id_nulls, "
            "'signup_date_not_null', signup_nulls) as (rule, violations)"
        )
    ).select(F.lit("bettors").alias("table_name"), "rule", "violations")
    w_rows = w.select(
        F.expr(
            "stack(4, 'transaction_id_not_null', id_nulls, "
            "'transaction_id_unique', rows - id_distinct - id_nulls, "
            "'customer_id_not_null', cust_nulls, "
            "'bet_date_not_null', date_nulls) as (rule, violations)"
        )
    ).select(F.lit("wagers").alias("table_name"), "rule", "violations")
    fk_rows = fk.select(
        F.lit("wagers").alias("table_name"),
        F.lit("customer_id_references_bettors").alias("rule"),
        F.col("fk").alias("violations"),
    )
    return (
        b_rows.unionByName(w_rows)
        .unionByName(fk_rows)
        .select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))
    )


def _movement_kind() -> Column:
    return F.lower(_trimmed("kind"))


def unique_movements(cash_movements: DataFrame) -> DataFrame:
    """Cash movements counted once per movement_id (repeats are exact copies)."""
    return cash_movements.dropDuplicates(["movement_id"])


def deposits(cash_movements: DataFrame) -> DataFrame:
    """Deposits, each movement counted once."""
    return unique_movements(cash_movements).where(_movement_kind() == "deposit")


def cash_totals(cash_movements: DataFrame) -> DataFrame:
    """Per customer: total deposited (opening deposit included) and withdrawn."""
    kind = _movement_kind()
    zero = F.lit(0).cast("decimal(10,2)")
    return (
        unique_movements(cash_movements)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(kind == "deposit", F.coalesce("amount", zero)).otherwise(zero)).alias(
                "total_deposits"
            ),
            F.sum(F.when(kind == "withdrawal", F.coalesce("amount", zero)).otherwise(zero)).alias(
                "total_withdrawals"
            ),
        )
        .select(
            "customer_id",
            F.col("total_deposits").cast("decimal(20,2)").alias("total_deposits"),
            F.col("total_withdrawals").cast("decimal(20,2)").alias("total_withdrawals"),
        )
    )


def wallet_entries(ledger: DataFrame, cash_movements: DataFrame) -> DataFrame:
    """Bets and cash movements as signed wallet entries.

    Bets carry their P&L (null as 0); deposits add and withdrawals subtract
    their amount (null as 0); other movement kinds are not wallet entries.
    ``entry_order`` puts bets before cash movements at equal times.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    bets = ledger.select(
        "customer_id",
        F.lit("bet").alias("entry_kind"),
        F.col("transaction_id").alias("entry_id"),
        F.col("bet_date").alias("entry_time"),
        F.coalesce(F.col("pnl"), zero).cast("decimal(10,2)").alias("amount"),
        F.lit(0).alias("entry_order"),
    )
    kind = _movement_kind()
    amount = F.coalesce(F.col("amount"), zero)
    cash = (
        unique_movements(cash_movements)
        .where(kind.isin("deposit", "withdrawal"))
        .select(
            "customer_id",
            kind.alias("entry_kind"),
            F.col("movement_id").alias("entry_id"),
            F.col("ts").alias("entry_time"),
            F.when(kind == "deposit", amount).otherwise(-amount).cast("decimal(10,2)").alias("amount"),
            F.lit(1).alias("entry_order"),
        )
    )
    return bets.unionByName(cash)


def running_balance(ledger: DataFrame, cash_movements: DataFrame, chunk: str = "hour") -> DataFrame:
    """Each customer's wallet balance after every bet and cash movement.

    A running sum per customer ordered by (time, bets first, id).  A customer
    can own a large share of all rows, so the ordering window never spans a
    whole customer: entries are split into time chunks (``chunk`` is a
    ``date_trunc`` unit), each chunk runs its own window, and the sum of all
    earlier chunks is added as an offset.  The offsets come from a small
    per-(customer, chunk) aggregate.
    """
    # The entries feed both the chunk windows and the chunk offsets; they are
    # materialised once (narrow rows) so the ledger is deduplicated only once.
    entries = cut_lineage(
        wallet_entries(ledger, cash_movements).withColumn("_chunk", F.date_trunc(chunk, F.col("entry_time")))
    )
    order = [F.col("entry_time"), F.col("entry_order"), F.col("entry_id")]
    within = Window.partitionBy("customer_id", "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chunk_totals = entries.groupBy("customer_id", "_chunk").agg(F.sum("amount").alias("_total"))
    before = Window.partitionBy("customer_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunk_totals.select(
        "customer_id",
        "_chunk",
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
    )
    return (
        entries.withColumn("_run", F.sum("amount").over(within))
        .join(offsets, ["customer_id", "_chunk"])
        .select(
            "customer_id",
            "entry_kind",
            "entry_id",
            "entry_time",
            "amount",
            (F.col("_offset") + F.col("_run")).cast("decimal(20,2)").alias("balance"),
        )
    )


def enrich_bets(ledger: DataFrame, odds_events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Give each bet its event's sport and the feed price of the side it backed.

    Falls back to the bettor's preferred sport when the event is unknown.
    Sports are never joined on: the event id and the customer id are the keys.
    Bets without an event id skip the event join (a null key would send them
    all to one reducer) and are unioned back.
    """
    ev = odds_events.select(
        F.col("event_id").alias("_event_id"),
        F.col("sport").alias("_event_sport"),
        "home_odds",
        "away_odds",
        "draw_odds",
    )
    prof = profiles.select("customer_id", F.col("preferred_sport").alias("_preferred"))
    side = F.col("side")
    price = (
        F.when(side == "home", F.col("home_odds"))
        .when(side == "away", F.col("away_odds"))
        .when(side == "draw", F.col("draw_odds"))
    )
    bets = ledger.select("transaction_id", "customer_id", "event_id", "side")
    with_event = bets.where(F.col("event_id").isNotNull()).join(
        ev, F.col("event_id") == F.col("_event_id"), "left"
    )
    without_event = bets.where(F.col("event_id").isNull()).select(
        "*",
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("_event_id", "string"), ("_event_sport", "string"), ("home_odds", "decimal(6,2)"),
            ("away_odds", "decimal(6,2)"), ("draw_odds", "decimal(6,2)"),
        )],
    )
    return (
        with_event.unionByName(without_event)
        .join(prof, "customer_id", "left")
        .select(
            "transaction_id",
            "customer_id",
            "event_id",
            "side",
            F.when(F.col("_event_id").isNotNull(), F.col("_event_sport"))
            .otherwise(F.col("_preferred"))
            .alias("resolved_sport"),
            F.when(F.col("_event_id").isNotNull(), price).cast("decimal(6,2)").alias("side_price"),
        )
    )


def monthly_cash_flow(ledger: DataFrame, cash_movements: DataFrame) -> DataFrame:
    """Per customer and month: deposits, withdrawals, bets and stake.

    Withdrawing more than is deposited while staking less is an early sign of
    a customer leaving.  Both inputs are reduced per (customer, month) before
    the full outer join, so each side is one partial-aggregated shuffle.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    kind = _movement_kind()
    cash = (
        unique_movements(cash_movements)
        .where(kind.isin("deposit", "withdrawal"))
        .groupBy("customer_id", F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(
            F.sum(F.when(kind == "deposit", F.coalesce("amount", zero)).otherwise(zero)).alias("deposits"),
            F.sum(F.when(kind == "withdrawal", F.coalesce("amount", zero)).otherwise(zero)).alias("withdrawals"),
        )
    )
    bets = ledger.groupBy("customer_id", F.date_format("bet_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("bets"), F.sum(F.coalesce("stake", zero)).alias("staked")
    )
    money = "decimal(20,2)"
    return cash.join(bets, ["customer_id", "month"], "full").select(
        "customer_id",
        "month",
        F.coalesce("deposits", F.lit(0)).cast(money).alias("deposits"),
        F.coalesce("withdrawals", F.lit(0)).cast(money).alias("withdrawals"),
        F.coalesce("bets", F.lit(0)).cast("bigint").alias("bets"),
        F.coalesce("staked", F.lit(0)).cast(money).alias("staked"),
    )
