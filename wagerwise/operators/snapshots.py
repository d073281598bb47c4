"""What was known about customers at past times, and what they did next.

A model that predicts churn must be trained on the past as it looked then.  The
ledger lands as deliveries, so a bet can be known late or be corrected later;
profiles change too.  Snapshots respect both the delivery time and the bet time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.functions.columns import ts_literal
from wagerwise.functions.constants import INACTIVE_DAYS
from wagerwise.operators.aggregates import customer_measures
from wagerwise.operators.quantiles import select_ranks
from wagerwise.workspace import cut_lineage

#: Reporting dates that snapshots are taken at by default.
CUTOFFS = tuple(_dt.datetime(2026, month, 1) for month in (2, 3, 4, 5))

SNAPSHOT_PROFILE = (
    "age",
    "gender",
    "state",
    "preferred_sport",
    "bet_type_preference",
    "deposit_method",
    "used_signup_bonus",
)

SNAPSHOT_MEASURES = (
    "total_bets",
    "total_staked",
    "avg_stake",
    "max_stake",
    "total_pnl",
    "win_count",
    "unique_sports",
    "avg_odds",
    "final_balance",
    "win_rate",
    "days_since_last_bet",
    "active_days_span",
    "bet_frequency",
    "min_balance",
    "max_balance",
)

_BET = ("customer_id", "bet_date", "sport", "stake", "odds", "won", "pnl", "balance_after")

#: Behaviour features whose distribution is watched.
DRIFT_FEATURES = (
    "days_since_last_bet",
    "total_pnl",
    "total_bets",
    "win_rate",
    "tenure_days",
    "bet_frequency",
    "final_balance",
)

#: Least share of a bin in the drift measure, so that empty bins keep it finite.
LEAST_SHARE = 0.0001


def bets_around(wagers: DataFrame, cutoffs: Sequence[_dt.datetime], days: int = INACTIVE_DAYS) -> DataFrame:
    """Per cutoff, the bets known before it and (``later`` = 1) those placed in the ``days`` after it.

    Bets before a cutoff are as delivered by then; later ones are as delivered to
    date, and keep only the customer.  One aggregate per transaction id holds the
    latest delivery of each span between cutoffs, so all cutoffs share one read
    and one shuffle of the deliveries, and repeated deliveries are combined before it.
    """
    span = F.lit(len(cutoffs))
    for i, cutoff in reversed(list(enumerate(cutoffs))):
        span = F.when(F.col("loaded_at") < ts_literal(cutoff), F.lit(i)).otherwise(span)
    versions = wagers.groupBy("transaction_id").agg(
        *[
            F.max_by(F.struct(*_BET), F.when(span == i, F.col("loaded_at"))).alias(f"v{i}")
            for i in range(len(cutoffs) + 1)
        ]
    )
    final = F.coalesce(*[F.col(f"v{i}") for i in range(len(cutoffs), -1, -1)])
    rows = []
    for i, cutoff in enumerate(cutoffs):
        known = F.coalesce(*[F.col(f"v{j}") for j in range(i, -1, -1)])
        at, end = ts_literal(cutoff), ts_literal(cutoff + _dt.timedelta(days=days))
        after = (final["bet_date"] >= at) & (final["bet_date"] < end)
        rows += [
            F.when(known["bet_date"] < at, F.struct(at.alias("cutoff"), F.lit(0).alias("later"), known.alias("bet"))),
            F.when(after, F.struct(at.alias("cutoff"), F.lit(1).alias("later"), final.alias("bet"))),
        ]
    each = versions.select("transaction_id", F.explode(F.array_compact(F.array(*rows))).alias("r"))
    return each.select(
        "transaction_id",
        "r.cutoff",
        "r.later",
        "r.bet.customer_id",
        *[F.when(F.col("r.later") == 0, F.col(f"r.bet.{c}")).alias(c) for c in _BET[1:]],
    )


def profiles_at(bettors: DataFrame, cutoffs: Sequence[_dt.datetime]) -> DataFrame:
    """Per cutoff and customer, the latest profile version written before it."""
    times = F.array(*[ts_literal(c) for c in cutoffs])
    known = bettors.select(
        "customer_id",
        "signup_date",
        *SNAPSHOT_PROFILE,
        "updated_at",
        F.explode(F.filter(times, lambda t: t > F.col("updated_at"))).alias("cutoff"),
    )
    newest = Window.partitionBy("customer_id", "cutoff").orderBy(F.col("updated_at").desc())
    return known.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "updated_at")


def outcome_snapshots(
    bettors: DataFrame,
    wagers: DataFrame,
    cutoffs: Sequence[_dt.datetime] = CUTOFFS,
    days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Features of customers active at each cutoff, with ``left_later``: no bet in the ``days`` after it.

    Active means a profile and a bet at most ``days`` whole days old, as known at
    the cutoff.  Deliveries and profile versions that arrive after a cutoff change
    nothing of its rows but ``left_later``.  Cutoffs must differ by date.
    """
    cutoffs = sorted(set(cutoffs))
    measures = customer_measures(
        bets_around(wagers, cutoffs, days),
        F.col("cutoff"),
        ("cutoff", "customer_id"),
        {"_returned": F.max("later")},
    ).where(F.col("days_since_last_bet") <= days)
    return profiles_at(bettors, cutoffs).join(measures, ["cutoff", "customer_id"]).select(
        F.col("cutoff").cast("date").alias("cutoff"),
        "customer_id",
        F.datediff("cutoff", "signup_date").alias("tenure_days"),
        *SNAPSHOT_PROFILE,
        *SNAPSHOT_MEASURES,
        (1 - F.col("_returned")).cast("int").alias("left_later"),
    )


def distribution_drift(
    snapshots: DataFrame, features: Sequence[str] = DRIFT_FEATURES, bins: int = 10, period: str = "cutoff"
) -> DataFrame:
    """How far each feature's distribution has moved from the earliest ``period``.

    The earliest period sets the edges of ``bins`` bins of about equal size; nulls
    have a bin of their own.  ``drift`` is the population stability index, the sum
    of (q - p) ln(q / p) over the bins, for shares p then and q now.  It is 0 for
    equal shares and null for a feature without a value in the earliest period.
    """
    rows = cut_lineage(snapshots.select(period, *[F.col(c).cast("double").alias(c) for c in features]))
    first = rows.agg(F.min(period)).first()[0]
    schema = f"{rows.select(period).schema[0].simpleString().replace(':', ' ')}, feature string, drift double"
    if first is None:
        return rows.sparkSession.createDataFrame([], schema)
    base = rows.where(F.col(period) == F.lit(first))
    counts = base.agg(*[F.count(c).alias(c) for c in features]).first().asDict()
    ranks = {c: [-(-k * counts[c] // bins) for k in range(1, bins)] for c in features if counts[c]}
    edges = select_ranks(base, {c: F.col(c) for c in ranks}, ranks)
    binned = []
    for c in features:
        # The bin is the number of edges below the value.
        place = F.lit(0)
        for edge in edges.get(c, []):
            place = place + (F.col(c) > F.lit(edge)).cast("int")
        binned.append(F.struct(F.lit(c).alias("feature"), F.coalesce(place, F.lit(bins)).alias("bin")))
    shares = (
        rows.select(period, F.explode(F.array(*binned)).alias("b"))
        .groupBy(period, "b.feature")
        .pivot("b.bin", list(range(bins + 1)))
        .agg(F.count(F.lit(1)))
        .na.fill(0)
    )
    total = sum((F.col(f"`{b}`") for b in range(bins + 1)), F.lit(0))
    share = F.array(*[F.greatest(F.col(f"`{b}`") / total, F.lit(LEAST_SHARE)) for b in range(bins + 1)])
    shares = shares.select(period, "feature", share.alias("q"))
    then = shares.where(F.col(period) == F.lit(first)).select("feature", F.col("q").alias("p"))
    parts = F.zip_with("p", "q", lambda p, q: (q - p) * F.log(q / p))
    drift = F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)
    return (
        shares.where(F.col(period) > F.lit(first))
        .join(then, "feature")
        .select(period, "feature", F.when(F.col("feature").isin(*ranks), drift).alias("drift"))
    )
