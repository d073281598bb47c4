"""How stakes move: from month to month across customers, and from bet to bet after losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.functions.columns import month_label, safe_ratio
from wagerwise.workspace import cut_lineage

_MONEY = "decimal(20,2)"


def monthly_stake_bridge(ledger: DataFrame) -> DataFrame:
    """What changed each month's total stake: new, returning, growing, shrinking and lost customers.

    One row per calendar month from the first bet to the last.  For every month
    ``previous + new + returning + increased - decreased - lost = total``.

    Bets reduce to one row per customer and month.  Such a row speaks for its own
    month and for the next one, where its customer may be missing, so no table of
    customers and months is ever filled up.
    """
    stakes = ledger.groupBy("customer_id", F.trunc("bet_date", "month").alias("month")).agg(
        F.coalesce(F.sum("stake"), F.lit(0)).cast(_MONEY).alias("stake")
    )
    own = Window.partitionBy("customer_id").orderBy("month")
    next_month = F.add_months("month", 1)
    stakes = stakes.select(
        "month",
        "stake",
        F.lag("month").over(own).alias("earlier"),
        F.lag("stake").over(own).alias("earlier_stake"),
        F.coalesce(F.lead("month").over(own) == next_month, F.lit(False)).alias("stays"),
    )
    first, stayed = F.col("earlier").isNull(), F.coalesce(F.add_months("earlier", 1) == F.col("month"), F.lit(False))
    change = F.col("stake") - F.col("earlier_stake")
    now = {
        "active_customers": F.lit(1),
        "new_customers": first.cast("int"),
        "returning_customers": (~first & ~stayed).cast("int"),
        "new_staked": F.when(first, F.col("stake")),
        "returning_staked": F.when(~first & ~stayed, F.col("stake")),
        "increased_staked": F.when(stayed & (change > 0), change),
        "decreased_staked": F.when(stayed & (change < 0), -change),
        "total_staked": F.col("stake"),
    }
    later = {
        "lost_customers": (~F.col("stays")).cast("int"),
        "previous_staked": F.col("stake"),
        "lost_staked": F.when(~F.col("stays"), F.col("stake")),
    }
    counts = ["active_customers", "new_customers", "returning_customers", "lost_customers"]
    amounts = ["previous_staked", "new_staked", "returning_staked", "increased_staked", "decreased_staked", "lost_staked", "total_staked"]

    def entry(month, values):
        return F.struct(
            month.alias("month"),
            *[values.get(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
            *[values.get(c, F.lit(None)).cast(_MONEY).alias(c) for c in amounts],
        )

    sums = (
        stakes.select(F.explode(F.array(entry(F.col("month"), now), entry(next_month, later))).alias("e"))
        .select("e.*")
        .groupBy("month")
        .agg(*[F.sum(c).alias(c) for c in counts + amounts])
    )
    # One row per month, read for its bounds and for its sums.
    sums = cut_lineage(sums)
    active = F.when(F.col("active_customers") > 0, F.col("month"))
    bounds = sums.agg(F.min(active).alias("first"), F.max(active).alias("last")).where("first is not null")
    months = bounds.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return months.join(sums, "month", "left").select(
        month_label("month").alias("month"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(c, F.lit(0)).cast(_MONEY).alias(c) for c in amounts],
    )


def stakes_after_losses(ledger: DataFrame) -> DataFrame:
    """Per customer, mean stakes of bets placed right after a lost and right after a won bet.

    Bets follow one another by time, then ``transaction_id``.  A bet after an unsettled
    one, or with no bet before it, counts for neither; a bet without a stake still
    is the bet before the next.  ``chase_ratio`` above 1 means higher stakes after losses.

    Each day of a customer is put in order by itself and hands on its first stake and
    last result, so a customer with a large share of all bets is shared by many tasks.
    """
    # Unsettled bets need a value of their own: null stands for no earlier bet that day.
    result = F.coalesce(F.col("won").cast("int"), F.lit(-1))
    order = ["bet_date", "transaction_id"]
    bets = ledger.select("customer_id", F.to_date("bet_date").alias("day"), *order, "stake", result.alias("result"))
    bets = bets.withColumn("before", F.lag("result").over(Window.partitionBy("customer_id", "day").orderBy(*order)))

    def sums(before: str, stake: str) -> list:
        found = []
        for name, value in (("loss", 0), ("win", 1)):
            counted = F.when(F.col(before) == value, F.col(stake))
            found += [F.count(counted).alias(f"n_{name}"), F.sum(counted).cast(_MONEY).alias(f"s_{name}")]
        return found

    days = bets.groupBy("customer_id", "day").agg(
        *sums("before", "stake"),
        F.min_by(F.struct("stake"), F.struct(*order)).alias("opening"),
        F.max_by("result", F.struct(*order)).alias("closing"),
    )
    overnight = F.lag("closing").over(Window.partitionBy("customer_id").orderBy("day"))
    days = days.withColumn("before", overnight)
    for name, value in (("loss", 0), ("win", 1)):
        stake = F.when(F.col("before") == value, F.col("opening.stake"))
        days = days.withColumns(
            {
                f"n_{name}": F.col(f"n_{name}") + stake.isNotNull().cast("int"),
                f"s_{name}": F.coalesce(f"s_{name}", F.lit(0)) + F.coalesce(stake, F.lit(0)),
            }
        )
    total = days.groupBy("customer_id").agg(*[F.sum(f"{k}_{n}").alias(f"{k}_{n}") for n in ("loss", "win") for k in "ns"])
    mean = lambda n: safe_ratio(F.col(f"s_{n}"), F.col(f"n_{n}"))
    return total.select(
        "customer_id",
        F.col("n_loss").alias("bets_after_loss"),
        mean("loss").alias("avg_stake_after_loss"),
        F.col("n_win").alias("bets_after_win"),
        mean("win").alias("avg_stake_after_win"),
        safe_ratio(mean("loss"), mean("win")).alias("chase_ratio"),
    )
