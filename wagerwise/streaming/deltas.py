"""Exact incremental maintenance of ledger aggregates from delivery batches.

A batch of deliveries changes the current ledger in two ways: new or newer
versions win (``effective``) and the stored versions they replace leave
(``replaced``).  Aggregates are kept as state tables and updated from these
two small sets only, never by re-reading the ledger:

* counts and sums move by signed deltas (+ for effective, - for replaced);
* distinct sets (a customer's sports, a month's customers) are kept as
  per-member row counts, so a member leaves when its count reaches zero;
* extremes (max stake, first and last bet, balance range, final balance)
  merge with the batch's values.  A removal can only invalidate an extreme
  when a replaced row differs from its replacement in one of those fields;
  only such customers are re-aggregated from their ledger rows.

State tables are keyed upsert tables (``operators.upsert``) versioned by the
micro-batch id, so reapplying a batch after a failure gives the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerwise.functions.columns import month_label
from wagerwise.operators.ledger import LEDGER_COLUMNS
from wagerwise.operators.upsert import current_rows, read_keyed, upsert
from wagerwise.sources.tables import SCHEMAS
from wagerwise.workspace import cut_lineage

MONEY = "decimal(20,2)"
MAX_LITERAL_IDS = 10_000

#: Superseded versions that are sent to the stored rows; for more, both sides are shuffled.
BROADCAST_VERSIONS = 1_000_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _logged(spark: SparkSession, ledger_path: str, change: str, until: int) -> DataFrame:
    """Rows of one kind of change that the micro-batches before ``until`` logged."""
    rows = spark.read.schema(f"{SCHEMAS['wagers'].toDDL()}, epoch int, change string").option("basePath", ledger_path)
    return rows.parquet(f"{ledger_path}/epoch=*/change={change}").where(F.col("epoch") < until).select(*LEDGER_COLUMNS)


def _these_versions(ledger: DataFrame, versions: DataFrame, how: str) -> DataFrame:
    """Ledger rows that are (``left_semi``) or are not (``left_anti``) among ``versions``."""
    keys = versions.select(F.col("transaction_id").alias("_id"), F.col("loaded_at").alias("_at"))
    same = F.col("transaction_id").eqNullSafe(F.col("_id")) & F.col("loaded_at").eqNullSafe(F.col("_at"))
    return ledger.join(keys, same, how)


def logged_ledger(spark: SparkSession, ledger_path: str, epoch: int) -> DataFrame:
    """The current ledger after micro-batch ``epoch``."""
    effective, replaced = (_logged(spark, ledger_path, change, epoch + 1) for change in ("effective", "replaced"))
    return _these_versions(effective, replaced, "left_anti")


def newest_deliveries(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows that become current: new ids, or a later ``loaded_at`` than stored.

    ``replaces`` holds the ``loaded_at`` of the stored version that a row supersedes.
    Of stored rows only id and version are compared, so little of the ledger moves.
    """
    facts = F.struct(*[c for c in LEDGER_COLUMNS if c not in ("transaction_id", "loaded_at")])
    new = batch.select("transaction_id", "loaded_at", facts.alias("new"))
    known = stored.select("transaction_id", "loaded_at", F.lit(None).cast(new.schema["new"].dataType).alias("new"))
    versions = Window.partitionBy("transaction_id")
    # Of equal versions the stored one comes first, so a repeated delivery changes nothing.
    rank = F.row_number().over(versions.orderBy(F.col("loaded_at").desc(), F.col("new").isNotNull()))
    before = F.max(F.when(F.col("new").isNull(), F.struct("loaded_at"))).over(versions)
    ranked = known.unionByName(new).select("*", rank.alias("_rank"), before.alias("replaces"))
    return ranked.where("_rank = 1 and new is not null").select("transaction_id", "loaded_at", "new.*", "replaces")


def logged_changes(spark: SparkSession, ledger_path: str, batch: DataFrame, epoch: int) -> tuple[DataFrame, DataFrame]:
    """Log what a delivery batch changes in the ledger: its ``effective`` rows and the stored rows ``replaced``.

    The log is the ledger (``logged_ledger``): a batch adds its own folder and
    rewrites nothing.  A replayed batch (after a failure part-way through) reuses
    its folder, so its deltas are the same.
    """
    path = f"{ledger_path}/epoch={epoch}"
    effective, replaced = f"{path}/change=effective", f"{path}/change=replaced"
    if not _exists(spark, f"{replaced}/_SUCCESS"):
        first = not _exists(spark, ledger_path)
        stored = batch.select(*LEDGER_COLUMNS).where(F.lit(False)) if first else _logged(spark, ledger_path, "effective", epoch)
        newest_deliveries(stored, batch).write.mode("overwrite").parquet(effective)
        old = spark.read.parquet(effective).where("replaces is not null").select("transaction_id", "replaces.loaded_at")
        if old.count() <= BROADCAST_VERSIONS:
            old = F.broadcast(old)
        _these_versions(stored, old, "left_semi").write.mode("overwrite").parquet(replaced)
    rows = spark.read.schema(SCHEMAS["wagers"])
    return rows.parquet(effective).select(*LEDGER_COLUMNS), rows.parquet(replaced).select(*LEDGER_COLUMNS)


def _base(stored: DataFrame | None, keys: DataFrame, key: str | list[str], cols: tuple[str, ...], epoch: int) -> DataFrame | None:
    """State before micro-batch ``epoch`` for the given keys.

    Rows written by an earlier attempt of the same batch carry their previous
    values in ``_prev``; those are the base then.
    """
    if stored is None:
        return None
    rows = stored.join(keys, key, "left_semi")
    redo = F.col("_epoch") == F.lit(epoch)
    return rows.select(
        *([F.col(k) for k in ([key] if isinstance(key, str) else key)]),
        *[F.when(redo, F.col(f"_prev.{c}")).otherwise(F.col(c)).alias(c) for c in cols],
    )


def _with_prev(new: DataFrame, base: DataFrame | None, key: str | list[str], cols: tuple[str, ...], epoch: int) -> DataFrame:
    """New state rows carrying the pre-batch values (for replays) and the batch id."""
    if base is None:
        prev = F.lit(None).cast(new.select(F.struct(*cols)).schema[0].dataType)
        return new.select("*", prev.alias("_prev"), F.lit(epoch).alias("_epoch"))
    b = base.select(*([key] if isinstance(key, str) else key), F.struct(*cols).alias("_prev"))
    return new.join(b, key, "left").select(*new.columns, "_prev", F.lit(epoch).alias("_epoch"))


def _signed(effective: DataFrame, replaced: DataFrame) -> DataFrame:
    return effective.withColumn("_sign", F.lit(1)).unionByName(replaced.withColumn("_sign", F.lit(-1)))


def _signed_sum(c: str) -> Column:
    return F.sum(F.col("_sign") * F.coalesce(F.col(c), F.lit(0)))


def _signed_count(c: str) -> Column:
    return F.sum(F.when(F.col(c).isNotNull(), F.col("_sign")).otherwise(0))


CUSTOMER_STATE = (
    "customer_id", "n_rows", "n_stake", "stake_sum", "max_stake", "pnl_sum", "won_sum",
    "first_bet_date", "last_bet_date", "odds_sum", "n_odds", "final_key", "min_balance",
    "max_balance", "unique_sports",
)


def _dirty_customers(effective: DataFrame, replaced: DataFrame) -> DataFrame:
    """Customers where a replaced row differs from its replacement in an extreme field."""
    e = effective.select(
        "transaction_id", *[F.col(c).alias(f"e_{c}") for c in ("customer_id", "stake", "bet_date", "balance_after")]
    )
    changed = replaced.join(e, "transaction_id").where(
        ~F.col("stake").eqNullSafe(F.col("e_stake"))
        | ~F.col("bet_date").eqNullSafe(F.col("e_bet_date"))
        | ~F.col("balance_after").eqNullSafe(F.col("e_balance_after"))
        | ~F.col("customer_id").eqNullSafe(F.col("e_customer_id"))
    )
    return changed.select("customer_id").unionByName(changed.select(F.col("e_customer_id").alias("customer_id"))).distinct()


def _extremes(rows: DataFrame) -> DataFrame:
    """Per customer: the extreme fields over ``rows``."""
    key = F.when(F.col("balance_after").isNotNull(), F.struct("bet_date", "transaction_id", "balance_after"))
    return rows.groupBy("customer_id").agg(
        F.max("stake").alias("max_stake"),
        F.min("bet_date").alias("first_bet_date"),
        F.max("bet_date").alias("last_bet_date"),
        F.max(key).alias("final_key"),
        F.min("balance_after").alias("min_balance"),
        F.max("balance_after").alias("max_balance"),
    )


def _of_customers(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Ledger rows of the given customers; a short id list is pushed to the scan."""
    n = ids.count()
    if n <= MAX_LITERAL_IDS:
        values = [r["customer_id"] for r in ids.collect()]
        return ledger.where(F.col("customer_id").isin(values))
    return ledger.join(ids, "customer_id", "left_semi")


def _member_counts(
    spark: SparkSession, path: str, delta: DataFrame, key: list[str], epoch: int
) -> None:
    """Add signed row-count deltas to a (member -> rows) count table."""
    stored = read_keyed(spark, path)
    base = _base(stored, delta.select(*key), key, ("rows",), epoch)
    if base is not None:
        new = delta.join(base, key, "left").select(*key, (F.coalesce("rows", F.lit(0)) + F.col("_d")).alias("rows"))
    else:
        new = delta.select(*key, F.col("_d").alias("rows"))
    rows = _with_prev(new, base, key, ("rows",), epoch)
    upsert(spark, path, rows.withColumn("member", F.struct(*key)), "member", "_epoch")


def apply_customer_batch(
    spark: SparkSession, ledger_path: str, state_path: str, sports_path: str, batch: DataFrame, epoch: int
) -> None:
    """Fold one delivery batch into the per-customer aggregate state (and the ledger)."""
    effective, replaced = logged_changes(spark, ledger_path, batch, epoch)
    signed = _signed(effective, replaced)

    # Distinct sports: per (customer, sport) row counts.
    sport_delta = (
        signed.where(F.col("sport").isNotNull()).groupBy("customer_id", "sport").agg(F.sum("_sign").alias("_d"))
    )
    _member_counts(spark, sports_path, sport_delta, ["customer_id", "sport"], epoch)

    # Signed sums and counts.
    delta = signed.groupBy("customer_id").agg(
        F.sum("_sign").alias("d_rows"),
        _signed_count("stake").alias("d_stake_n"),
        _signed_sum("stake").cast(MONEY).alias("d_stake"),
        _signed_sum("pnl").cast(MONEY).alias("d_pnl"),
        _signed_sum("won").cast("bigint").alias("d_won"),
        _signed_sum("odds").cast(MONEY).alias("d_odds"),
        _signed_count("odds").alias("d_odds_n"),
    )
    touched = cut_lineage(delta.select("customer_id").distinct())
    dirty = cut_lineage(_dirty_customers(effective, replaced))
    batch_ext = _extremes(effective)
    state_cols = CUSTOMER_STATE[1:]
    base = _base(read_keyed(spark, state_path), touched, "customer_id", state_cols, epoch)
    base = cut_lineage(base) if base is not None else None
    merged = delta.join(batch_ext, "customer_id", "left")
    if base is not None:
        b = base.select("customer_id", *[F.col(c).alias(f"s_{c}") for c in state_cols])
        merged = merged.join(b, "customer_id", "left")
    else:
        for c in state_cols:
            merged = merged.withColumn(f"s_{c}", F.lit(None))
    def plus(s: str, d: str, typ: str) -> Column:
        return (F.coalesce(F.col(f"s_{s}").cast(typ), F.lit(0).cast(typ)) + F.col(d)).cast(typ)

    state = merged.select(
        "customer_id",
        plus("n_rows", "d_rows", "bigint").alias("n_rows"),
        plus("n_stake", "d_stake_n", "bigint").alias("n_stake"),
        plus("stake_sum", "d_stake", MONEY).alias("stake_sum"),
        F.greatest(F.col("s_max_stake").cast("decimal(10,2)"), F.col("max_stake")).alias("max_stake"),
        plus("pnl_sum", "d_pnl", MONEY).alias("pnl_sum"),
        plus("won_sum", "d_won", "bigint").alias("won_sum"),
        F.least(F.col("s_first_bet_date").cast("timestamp_ntz"), F.col("first_bet_date")).alias("first_bet_date"),
        F.greatest(F.col("s_last_bet_date").cast("timestamp_ntz"), F.col("last_bet_date")).alias("last_bet_date"),
        plus("odds_sum", "d_odds", MONEY).alias("odds_sum"),
        plus("n_odds", "d_odds_n", "bigint").alias("n_odds"),
        F.greatest(F.col("s_final_key").cast(batch_ext.schema["final_key"].dataType), F.col("final_key")).alias("final_key"),
        F.least(F.col("s_min_balance").cast("decimal(10,2)"), F.col("min_balance")).alias("min_balance"),
        F.greatest(F.col("s_max_balance").cast("decimal(10,2)"), F.col("max_balance")).alias("max_balance"),
    )
    # Customers whose extremes may have lost a value: recompute extremes from
    # their current rows.
    if dirty.take(1):
        fresh = _extremes(_of_customers(logged_ledger(spark, ledger_path, epoch), dirty))
        ext_cols = ["max_stake", "first_bet_date", "last_bet_date", "final_key", "min_balance", "max_balance"]
        flagged = dirty.select("customer_id", F.lit(True).alias("_dirty"))
        state = state.join(flagged, "customer_id", "left").join(
            fresh.select("customer_id", *[F.col(c).alias(f"f_{c}") for c in ext_cols]), "customer_id", "left"
        ).select(
            *[
                F.when(F.col("_dirty"), F.col(f"f_{c}")).otherwise(F.col(c)).alias(c) if c in ext_cols else F.col(c)
                for c in state.columns
            ]
        )
    sports_now = (
        read_keyed(spark, sports_path)
        .join(touched, "customer_id", "left_semi")
        .where(F.col("rows") > 0)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("unique_sports"))
    )
    state = state.join(sports_now, "customer_id", "left").select(
        *state.columns, F.coalesce("unique_sports", F.lit(0)).cast("bigint").alias("unique_sports")
    )
    upsert(spark, state_path, _with_prev(state, base, "customer_id", state_cols, epoch), "customer_id", "_epoch")


def read_customer_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The maintained per-customer aggregates in the published shape."""
    s = current_rows(spark, state_path).where(F.col("n_rows") > 0)
    return s.select(
        "customer_id",
        F.col("n_stake").alias("total_bets"),
        F.col("stake_sum").cast(MONEY).alias("total_staked"),
        F.try_divide(F.col("stake_sum").cast("double"), F.col("n_stake").cast("double")).alias("avg_stake"),
        "max_stake",
        F.col("pnl_sum").cast(MONEY).alias("total_pnl"),
        F.col("won_sum").alias("win_count"),
        "unique_sports",
        "last_bet_date",
        "first_bet_date",
        F.try_divide(F.col("odds_sum").cast("double"), F.col("n_odds").cast("double")).alias("avg_odds"),
    )


MONTH_STATE = ("month", "n_rows", "n_stake", "stake_sum", "n_pnl", "pnl_sum", "active_customers")


def apply_month_batch(
    spark: SparkSession, ledger_path: str, state_path: str, members_path: str, batch: DataFrame, epoch: int
) -> None:
    """Fold one delivery batch into the monthly activity state (and the ledger)."""
    effective, replaced = logged_changes(spark, ledger_path, batch, epoch)
    signed = _signed(effective, replaced).withColumn("month", month_label("bet_date"))
    member_delta = signed.groupBy("month", "customer_id").agg(F.sum("_sign").alias("_d"))
    _member_counts(spark, members_path, member_delta, ["month", "customer_id"], epoch)
    delta = signed.groupBy("month").agg(
        F.sum("_sign").alias("d_rows"),
        _signed_count("stake").alias("d_stake_n"),
        _signed_sum("stake").cast(MONEY).alias("d_stake"),
        _signed_count("pnl").alias("d_pnl_n"),
        _signed_sum("pnl").cast(MONEY).alias("d_pnl"),
    )
    months = cut_lineage(delta.select("month"))
    active = (
        read_keyed(spark, members_path)
        .join(months, "month", "left_semi")
        .where(F.col("rows") > 0)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    state_cols = MONTH_STATE[1:-1]
    base = _base(read_keyed(spark, state_path), months, "month", state_cols, epoch)
    base = cut_lineage(base) if base is not None else None
    merged = delta
    if base is not None:
        merged = merged.join(base.select("month", *[F.col(c).alias(f"s_{c}") for c in state_cols]), "month", "left")
    else:
        for c in state_cols:
            merged = merged.withColumn(f"s_{c}", F.lit(None))

    def plus(s: str, d: str, typ: str) -> Column:
        return (F.coalesce(F.col(f"s_{s}").cast(typ), F.lit(0).cast(typ)) + F.col(d)).cast(typ)

    state = merged.select(
        "month",
        plus("n_rows", "d_rows", "bigint").alias("n_rows"),
        plus("n_stake", "d_stake_n", "bigint").alias("n_stake"),
        plus("stake_sum", "d_stake", MONEY).alias("stake_sum"),
        plus("n_pnl", "d_pnl_n", "bigint").alias("n_pnl"),
        plus("pnl_sum", "d_pnl", MONEY).alias("pnl_sum"),
    )
    state = _with_prev(state, base, "month", state_cols, epoch)
    state = state.join(active, "month", "left").select(
        *state.columns, F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers")
    )
    upsert(spark, state_path, state, "month", "_epoch")


def read_month_state(spark: SparkSession, state_path: str) -> DataFrame:
    s = current_rows(spark, state_path).where(F.col("n_rows") > 0)
    return s.select(
        "month",
        "active_customers",
        F.col("n_rows").alias("total_bets"),
        F.when(F.col("n_stake") > 0, F.col("stake_sum")).cast(MONEY).alias("total_staked"),
        F.when(F.col("n_pnl") > 0, F.col("pnl_sum")).cast(MONEY).alias("total_pnl"),
    ).orderBy("month")
