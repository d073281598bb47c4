"""Fixed-weight churn score and risk tiers.

The score is ``logistic(intercept + sum(weight * z))`` over standardised
behaviour features, with ``z = (x - mean) / max(sample sd, 1)``: the floor
keeps narrow columns such as win rate centred but unscaled.  The statistics are
fitted in one aggregate pass and kept as a one-row table; applying them is a
projection with the values as literals, so scoring stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wagerwise.functions.columns import risk_tier
from wagerwise.functions.constants import SCORE_INTERCEPT, SCORE_WEIGHTS


def fit_score_stats(features: DataFrame, weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS) -> DataFrame:
    """One row: mean and sample standard deviation of each weighted feature."""
    aggs = []
    for name, _ in weights:
        x = F.col(name).cast("double")
        aggs += [F.avg(x).alias(f"{name}__mean"), F.stddev_samp(x).alias(f"{name}__sd")]
    return features.agg(*aggs)


def _stats_dict(stats: DataFrame | Row | dict) -> dict:
    if isinstance(stats, DataFrame):
        stats = stats.first()
    return stats.asDict() if isinstance(stats, Row) else dict(stats)


def zscore(name: str, stats: dict) -> Column:
    mean = stats.get(f"{name}__mean")
    sd = stats.get(f"{name}__sd")
    divisor = max(sd, 1.0) if sd is not None else 1.0
    mean_lit = F.lit(mean).cast("double")
    return (F.col(name).cast("double") - mean_lit) / F.lit(float(divisor))


def score_expr(
    stats: DataFrame | Row | dict,
    weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS,
    intercept: float = SCORE_INTERCEPT,
) -> Column:
    """Logistic score Column; null when any weighted input is null."""
    s = _stats_dict(stats)
    z = F.lit(float(intercept))
    for name, w in weights:
        z = z + F.lit(float(w)) * zscore(name, s)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def heuristic_scores(features: DataFrame, stats: DataFrame | Row | dict | None = None) -> DataFrame:
    """Per customer: the fixed-weight churn score."""
    stats = fit_score_stats(features) if stats is None else stats
    return features.select("customer_id", score_expr(stats).alias("churn_score"))


def with_score(features: DataFrame, stats: DataFrame | Row | dict | None = None) -> DataFrame:
    """Feature rows with ``churn_score`` appended."""
    stats = fit_score_stats(features) if stats is None else stats
    return features.withColumn("churn_score", score_expr(stats))


def risk_segments(scored: DataFrame, probability: str = "churn_score") -> DataFrame:
    """Per customer: the score and its right-closed risk tier."""
    return scored.select("customer_id", probability, risk_tier(probability).alias("risk_segment"))
