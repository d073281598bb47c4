"""Tables behind the retention dashboard.

Inputs are feature rows, optionally with a churn probability.  Each table is
a single aggregate (category dimensions are unpivoted into one
``(dimension, value)`` grouping so the feature table is scanned once).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.functions.columns import month_label, risk_tier
from wagerwise.functions.constants import CATEGORICAL_FEATURES, SCORE_WEIGHTS
from wagerwise.operators.reports import round_ratio
from wagerwise.operators.scoring import zscore

TENURE_EDGES = (90, 365, 730)
ACTIVITY_EDGES = (1, 20, 100)
INACTIVITY_EDGES = (15, 46, 91)
PNL_EDGES = (-200, 0, 200)
FREQUENCY_EDGES = (0.25, 1)
TICKET_EDGES = (1, 2, 3)


def executive_summary(scored: DataFrame, probability: str = "churn_score") -> DataFrame:
    """One row: customers, churn rate, High Risk customers and their lifetime stake."""
    high = risk_tier(probability) == "High Risk"
    return scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
        F.count_if(high).alias("high_risk_customers"),
        F.coalesce(F.sum(F.when(high, F.col("total_staked"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("high_risk_total_staked"),
    )


def risk_tier_revenue_by_sport(scored: DataFrame, probability: str = "churn_score") -> DataFrame:
    """Customers and lifetime stake per preferred sport and risk tier."""
    return (
        scored.groupBy("preferred_sport", risk_tier(probability).alias("risk_segment"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("total_staked"), F.lit(0)).cast("decimal(20,2)").alias("total_staked"),
        )
    )


def monthly_churn_trend(features: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate by month of last bet."""
    return (
        features.where(F.col("churned").isNotNull() & F.col("last_bet_date").isNotNull())
        .groupBy(month_label("last_bet_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("churned") == 1).alias("churned_customers"),
        )
        .withColumn(
            "churn_rate",
            F.col("churned_customers").cast("double") / F.col("customers").cast("double"),
        )
        .orderBy("month")
    )


def risk_segment_distribution(scored: DataFrame, probability: str = "churn_score") -> DataFrame:
    """Customers and percentage per risk tier (null tier included)."""
    counts = scored.groupBy(risk_tier(probability).alias("risk_segment")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # At most four tier rows remain, so a window over all of them is tiny.
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        "risk_segment", "customers", round_ratio(F.col("customers"), total, 1, 100).alias("pct")
    )


def unpivot_dimensions(df: DataFrame, dims: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """One row per input row and dimension: ``dimension``, ``value`` and measures."""
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    )
    return df.select(F.explode(pairs).alias("_d"), *measures).select("_d.dimension", "_d.value", "*").drop("_d")


def probability_by_segment(
    scored: DataFrame, probability: str = "churn_score", dims: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Mean churn probability for each value of each categorical feature."""
    long = unpivot_dimensions(scored, dims, [F.col(probability).alias("_p")])
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("_p").alias("mean_probability")
    )


def churn_by_segment(features: DataFrame, dims: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Churn rate for each value of each categorical feature, highest first."""
    long = unpivot_dimensions(
        features.where(F.col("churned").isNotNull()), dims, [F.col("churned").alias("_y")]
    )
    return (
        long.groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("customers"), F.avg(F.col("_y").cast("double")).alias("churn_rate"))
        .orderBy("dimension", F.col("churn_rate").desc(), F.col("value").asc_nulls_first())
    )


def band(x: Column, edges: Sequence[float], labels: Sequence[str], unknown: str = "unknown") -> Column:
    """Label of the half-open band ``[edge_i, edge_i+1)`` that ``x`` falls in."""
    expr = F.when(x.isNull(), F.lit(unknown))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(x < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def _range_labels(edges: Sequence[int]) -> list[str]:
    """Labels of the whole-number bands from 0 up; a band of one number is named by it."""
    labels, lo = [], 0
    for e in edges:
        labels.append(f"{lo}-{e - 1}" if e - 1 > lo else f"{lo}")
        lo = e
    labels.append(f"{lo}+")
    return labels


def tenure_activity_matrix(
    features: DataFrame,
    tenure_edges: Sequence[int] = TENURE_EDGES,
    activity_edges: Sequence[int] = ACTIVITY_EDGES,
) -> DataFrame:
    """Customer counts by tenure band and bet-count band."""
    tenure = band(F.col("tenure_days"), tenure_edges, _range_labels(tenure_edges))
    bets = F.coalesce(F.col("total_bets"), F.lit(0))
    activity = band(bets, activity_edges, _range_labels(activity_edges))
    return features.groupBy(tenure.alias("tenure_band"), activity.alias("activity_band")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def _pnl_labels(edges: Sequence[int]) -> list[str]:
    labels = [f"<{edges[0]}"]
    for lo, hi in zip(edges, edges[1:]):
        labels.append(f"{lo}..<{hi}")
    labels.append(f"{edges[-1]}+")
    return labels


def churn_by_driver_band(
    features: DataFrame,
    inactivity_edges: Sequence[int] = INACTIVITY_EDGES,
    pnl_edges: Sequence[int] = PNL_EDGES,
    frequency_edges: Sequence[float] = FREQUENCY_EDGES,
    ticket_edges: Sequence[int] = TICKET_EDGES,
) -> DataFrame:
    """Churn rate per band of inactivity, P&L, bet frequency and support tickets."""
    labelled = features.where(F.col("churned").isNotNull())
    inactivity = band(
        F.col("days_since_last_bet"), inactivity_edges, _range_labels(inactivity_edges)
    )
    pnl = band(F.col("total_pnl"), pnl_edges, _pnl_labels(pnl_edges))
    freq_labels = [f"<{frequency_edges[0]}"] + [
        f"{lo}..<{hi}" for lo, hi in zip(frequency_edges, frequency_edges[1:])
    ] + [f"{frequency_edges[-1]}+"]
    frequency = band(F.col("bet_frequency"), frequency_edges, freq_labels)
    tickets = band(F.col("support_tickets"), ticket_edges, _range_labels(ticket_edges))
    bands = F.array(
        F.struct(F.lit("days_since_last_bet").alias("driver"), inactivity.alias("band")),
        F.struct(F.lit("total_pnl").alias("driver"), pnl.alias("band")),
        F.struct(F.lit("bet_frequency").alias("driver"), frequency.alias("band")),
        F.struct(F.lit("support_tickets").alias("driver"), tickets.alias("band")),
    )
    return (
        labelled.select(F.explode(bands).alias("_b"), F.col("churned").cast("double").alias("_y"))
        .groupBy("_b.driver", "_b.band")
        .agg(F.count(F.lit(1)).alias("customers"), F.avg("_y").alias("churn_rate"))
    )


def key_factors(scored: DataFrame, stats: DataFrame, weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS) -> DataFrame:
    """What sets High Risk customers apart: score features by how far they move the score of those customers.

    ``importance`` is the mean part of a feature in the score (before the logistic
    function) of High Risk customers, without its sign; an average customer has 0.
    """
    fitted = stats.first().asDict()
    parts = [F.coalesce(F.avg(F.lit(float(w)) * zscore(name, fitted)), F.lit(0.0)) for name, w in weights]
    high = scored.where(risk_tier("churn_score") == "High Risk").agg(*[p.alias(name) for p, (name, _) in zip(parts, weights)])
    factors = F.array(
        *[
            F.struct((-F.abs(name)).alias("less"), F.lit(i).alias("i"), F.lit(name).alias("feature"), F.col(name).alias("part"))
            for i, (name, _) in enumerate(weights)
        ]
    )
    return high.select(F.posexplode(F.array_sort(factors)).alias("at", "f")).select(
        (F.col("at") + 1).alias("rank"),
        "f.feature",
        F.abs("f.part").alias("importance"),
        F.when(F.col("f.part") >= 0, "raises risk").otherwise("lowers risk").alias("direction"),
    )
