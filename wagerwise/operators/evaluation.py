"""Model evaluation from (model, label, score) rows.

Every function takes a long table with columns ``model``, ``model_order``,
``churned`` and ``score`` and evaluates all models at once, grouped by model.
Metrics come from exact counts, and the ROC curve and AUC from exact running
sums over distinct scores (no binning, no sampling); see ``ranking``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.functions.columns import ratio_or_zero
from wagerwise.functions.constants import SCORE_INTERCEPT
from wagerwise.operators.ranking import running_sums
from wagerwise.operators.scoring import fit_score_stats, score_expr

STAND_IN_MODELS = ("heuristic", "recency_only", "pnl_only")


def stand_in_scores(features: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Long table of the three fixed-weight stand-in models over labelled customers.

    ``heuristic`` is the full score, ``recency_only`` keeps only the inactivity
    term and ``pnl_only`` only the P&L term.  Null scores are left out.
    """
    from wagerwise.functions.constants import SCORE_WEIGHTS

    stats = fit_score_stats(features) if stats is None else stats
    s = stats.first().asDict() if isinstance(stats, DataFrame) else stats
    weights = dict(SCORE_WEIGHTS)
    full = score_expr(s)
    recency = score_expr(s, [("days_since_last_bet", weights["days_since_last_bet"])], SCORE_INTERCEPT)
    pnl = score_expr(s, [("total_pnl", weights["total_pnl"])], SCORE_INTERCEPT)
    models = F.array(
        *[
            F.struct(F.lit(name).alias("model"), F.lit(i + 1).alias("model_order"), expr.alias("score"))
            for i, (name, expr) in enumerate(zip(STAND_IN_MODELS, (full, recency, pnl)))
        ]
    )
    return (
        features.where(F.col("churned").isNotNull())
        .select("customer_id", "churned", F.explode(models).alias("m"))
        .select("m.model", "m.model_order", "customer_id", "churned", "m.score")
        .where(F.col("score").isNotNull())
    )


def confusion_counts(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """Per model: TP, FP, FN, TN at ``score > cut``."""
    pred = F.col("score") > cut
    actual = F.col("churned") == 1
    return scored.groupBy("model", "model_order").agg(
        F.count_if(pred & actual).alias("tp"),
        F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & actual).alias("fn"),
        F.count_if(~pred & ~actual).alias("tn"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; 0 for an empty denominator."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return counts.select(
        "model",
        "model_order",
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def classification_metrics(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    return metrics_from_counts(confusion_counts(scored, cut))


def confusion_matrix(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """Four rows per model, zero cells included."""
    counts = confusion_counts(scored, cut)
    return counts.select(
        "model",
        F.expr(
            "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, count)"
        ),
    ).select("model", F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("bigint"))


def _score_counts(scored: DataFrame) -> DataFrame:
    """Per model and distinct score: positives and negatives, with running sums
    from the highest score down (inclusive)."""
    per_score = scored.groupBy("model", "score").agg(
        F.count_if(F.col("churned") == 1).alias("pos"),
        F.count_if(F.col("churned") == 0).alias("neg"),
    )
    # Scores are probabilities in [0, 1]; 4096 descending buckets of score.
    bucket = F.lit(4095) - F.least(F.greatest(F.floor(F.col("score") * 4096), F.lit(0)), F.lit(4095))
    return running_sums(per_score, ["model"], bucket, [F.col("score").desc()], ["pos", "neg"])


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact ROC AUC per model: share of (positive, negative) pairs ranked right,
    ties counting one half.  Null when a class is absent."""
    counts = _score_counts(scored)
    pos_above = F.col("cum_pos") - F.col("pos")
    pairs = F.col("neg").cast("decimal(38,0)") * (
        F.lit(2) * pos_above.cast("decimal(38,0)") + F.col("pos").cast("decimal(38,0)")
    )
    agg = counts.groupBy("model").agg(
        F.sum(pairs).alias("_twice_pairs"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(
        "model",
        F.try_divide(
            F.col("_twice_pairs").cast("double"),
            (F.lit(2.0) * F.col("_p").cast("double") * F.col("_n").cast("double")),
        ).alias("roc_auc"),
    ).select("model", F.when(F.col("roc_auc").isNotNull() & ~F.isnan("roc_auc"), F.col("roc_auc")).alias("roc_auc"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """Per model: (fpr, tpr) at every distinct score threshold, plus the origin."""
    counts = _score_counts(scored)
    totals = scored.groupBy("model").agg(
        F.count_if(F.col("churned") == 1).alias("_p"), F.count_if(F.col("churned") == 0).alias("_n")
    )
    points = counts.join(totals, "model").select(
        "model",
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("_n").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("_p").cast("double")).alias("tpr"),
    )
    origin = totals.select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def model_comparison(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """One row per model: model_order, accuracy, precision, recall, F1 and AUC."""
    return (
        classification_metrics(scored, cut)
        .join(roc_auc(scored), "model")
        .select("model", "model_order", "accuracy", "precision", "recall", "f1", "roc_auc")
    )


def best_model(comparison: DataFrame) -> DataFrame:
    """The model with the highest AUC; the earlier declared model wins a tie."""
    return (
        comparison.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_order").asc())
        .limit(1)
        .select("model", "roc_auc")
    )
