"""Churn scoring, evaluation and retention-dashboard jobs.

The fixed-weight score stands in for a trained model wherever a probability is
needed, so these tables do not depend on a training run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerwise.operators import dashboard as D
from wagerwise.operators import evaluation as E
from wagerwise.operators.calibration import calibrate, fit_calibration
from wagerwise.operators.scoring import fit_score_stats, heuristic_scores, risk_segments, with_score
from wagerwise.plans.common import features
from wagerwise.plans.report_jobs import SCORED_CTE, _score_sql
from wagerwise.workspace import cut_lineage, job_path, write_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows materialised once: statistics and scores both read them."""
    return cut_lineage(features(spark, data_dir))


def heuristic_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the fixed-weight churn score; statistics kept as a one-row table."""
    feats = _features(spark, data_dir)
    stats = write_table(fit_score_stats(feats), job_path(spark, data_dir, "score_stats"))
    return heuristic_scores(feats, stats)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_score(_features(spark, data_dir))


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.stand_in_scores(_features(spark, data_dir))


def risk_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: churn score and its risk tier."""
    return risk_segments(_scored(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the churn class per stand-in model (cut 0.5)."""
    return E.classification_metrics(_stand_in(spark, data_dir)).drop("model_order")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per stand-in model, ties counting one half."""
    return E.roc_auc(_stand_in(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per stand-in model at every distinct score, plus the origin."""
    return E.roc_curve(_stand_in(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted churn per stand-in model, zero cells included."""
    return E.confusion_matrix(_stand_in(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five quality metrics of each stand-in model side by side."""
    return E.model_comparison(_stand_in(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in model with the highest AUC (earlier declared wins a tie)."""
    return E.best_model(E.model_comparison(_stand_in(spark, data_dir)))


def churn_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores as probabilities that match observed churn; the calibration is saved for later scoring."""
    scored = cut_lineage(_scored(spark, data_dir).select("customer_id", "churn_score", "churned"))
    model = fit_calibration(scored)
    if model is not None:
        model.write().overwrite().save(job_path(spark, data_dir, "score_calibration"))
    return calibrate(scored.drop("churned"), model)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churn rate, High Risk customers and their lifetime stake."""
    return D.executive_summary(_scored(spark, data_dir))


def risk_tier_revenue_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and lifetime stake per preferred sport and risk tier."""
    return D.risk_tier_revenue_by_sport(_scored(spark, data_dir))


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn rate by month of last bet."""
    return D.monthly_churn_trend(features(spark, data_dir))


def risk_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percentage per risk tier."""
    return D.risk_segment_distribution(_scored(spark, data_dir))


def probability_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean churn score per value of each categorical feature."""
    return D.probability_by_segment(_scored(spark, data_dir))


def tenure_activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer counts by tenure band and bet-count band."""
    return D.tenure_activity_matrix(features(spark, data_dir))


def churn_by_driver_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per band of inactivity, P&L, bet frequency and support tickets."""
    return D.churn_by_driver_band(features(spark, data_dir))


def retention_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every dashboard table together from one feature table and score.

    The feature table is written once and each dashboard table is derived
    from that written table, so the ledger is aggregated a single time.
    Returns one row per table written with its row count.
    """
    root = job_path(spark, data_dir, "dashboard")
    feats = write_table(features(spark, data_dir), f"{root}/_features")
    stats = write_table(fit_score_stats(feats), f"{root}/score_stats")
    scored = with_score(feats, stats)
    stand_in = E.stand_in_scores(feats, stats)
    tables = {
        "executive_summary": D.executive_summary(scored),
        "monthly_churn_trend": D.monthly_churn_trend(feats),
        "risk_segment_distribution": D.risk_segment_distribution(scored),
        "probability_by_segment": D.probability_by_segment(scored),
        "tenure_activity_matrix": D.tenure_activity_matrix(feats),
        "churn_by_driver_band": D.churn_by_driver_band(feats),
        "risk_tier_revenue_by_sport": D.risk_tier_revenue_by_sport(scored),
        "model_comparison": E.model_comparison(stand_in),
        "key_factors": D.key_factors(scored, stats),
    }
    counts = []
    for name, df in tables.items():
        written = write_table(df, f"{root}/{name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


_STAND_IN_CTE = f"""{SCORED_CTE}, stand_in AS (
  SELECT 'heuristic' AS model, 1 AS model_order, churned, churn_score AS score FROM scored
  UNION ALL SELECT 'recency_only', 2, churned, {_score_sql([('days_since_last_bet', 0.8)])}
    FROM features f, stats s
  UNION ALL SELECT 'pnl_only', 3, churned, {_score_sql([('total_pnl', -0.7)])} FROM features f, stats s
), m AS (SELECT * FROM stand_in WHERE churned IS NOT NULL AND score IS NOT NULL),
counts AS (
  SELECT model, model_order,
    count(*) FILTER (WHERE score > 0.5 AND churned = 1) AS tp,
    count(*) FILTER (WHERE score > 0.5 AND churned = 0) AS fp,
    count(*) FILTER (WHERE score <= 0.5 AND churned = 1) AS fn,
    count(*) FILTER (WHERE score <= 0.5 AND churned = 0) AS tn
  FROM m GROUP BY model, model_order
), metrics AS (
  SELECT model, model_order,
    coalesce(CAST(tp + tn AS DOUBLE) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
    coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall
  FROM counts
), auc AS (
  SELECT a.model, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
    / (count(*)) AS roc_auc
  FROM m a JOIN m b ON a.model = b.model AND a.churned = 1 AND b.churned = 0
  GROUP BY a.model
)"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_STAND_IN_CTE}
SELECT model, accuracy, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM metrics"""

ROC_AUC_SQL = f"WITH {_STAND_IN_CTE} SELECT model, roc_auc FROM auc"

CONFUSION_MATRIX_SQL = f"""WITH {_STAND_IN_CTE}
SELECT model, 0 AS actual, 0 AS predicted, tn AS count FROM counts
UNION ALL SELECT model, 0, 1, fp FROM counts
UNION ALL SELECT model, 1, 0, fn FROM counts
UNION ALL SELECT model, 1, 1, tp FROM counts"""

ROC_CURVE_SQL = f"""WITH {_STAND_IN_CTE}, tot AS (
  SELECT model, count(*) FILTER (WHERE churned = 1) AS p, count(*) FILTER (WHERE churned = 0) AS n
  FROM m GROUP BY model
), th AS (SELECT DISTINCT model, score FROM m)
SELECT model, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot
UNION ALL
SELECT th.model, th.score,
  CAST((SELECT count(*) FROM m WHERE m.model = th.model AND m.churned = 0 AND m.score >= th.score)
    AS DOUBLE) / tot.n,
  CAST((SELECT count(*) FROM m WHERE m.model = th.model AND m.churned = 1 AND m.score >= th.score)
    AS DOUBLE) / tot.p
FROM th JOIN tot USING (model)"""

MODEL_COMPARISON_SQL = f"""WITH {_STAND_IN_CTE}
SELECT model, model_order, accuracy, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, roc_auc
FROM metrics JOIN auc USING (model)"""

BEST_MODEL_SQL = f"""WITH {_STAND_IN_CTE}
SELECT model, roc_auc FROM metrics JOIN auc USING (model)
ORDER BY roc_auc DESC, model_order LIMIT 1"""

_TIER = """CASE WHEN churn_score > 0 AND churn_score <= 0.3 THEN 'Low Risk'
  WHEN churn_score > 0.3 AND churn_score <= 0.6 THEN 'Medium Risk'
  WHEN churn_score > 0.6 AND churn_score <= 1 THEN 'High Risk' END"""

HEURISTIC_CHURN_SCORE_SQL = f"WITH {SCORED_CTE} SELECT customer_id, churn_score FROM scored"

RISK_SEGMENTS_SQL = f"""WITH {SCORED_CTE}
SELECT customer_id, churn_score, {_TIER} AS risk_segment FROM scored"""

EXECUTIVE_SUMMARY_SQL = f"""WITH {SCORED_CTE}
SELECT count(*) AS customers, avg(CAST(churned AS DOUBLE)) AS churn_rate,
  count(*) FILTER (WHERE {_TIER} = 'High Risk') AS high_risk_customers,
  CAST(coalesce(sum(total_staked) FILTER (WHERE {_TIER} = 'High Risk'), 0) AS DECIMAL(20,2))
    AS high_risk_total_staked
FROM scored"""

RISK_TIER_REVENUE_BY_SPORT_SQL = f"""WITH {SCORED_CTE}
SELECT preferred_sport, {_TIER} AS risk_segment, count(*) AS customers,
  CAST(coalesce(sum(total_staked), 0) AS DECIMAL(20,2)) AS total_staked
FROM scored GROUP BY 1, 2"""

RISK_SEGMENT_DISTRIBUTION_SQL = f"""WITH {SCORED_CTE}, g AS (
  SELECT {_TIER} AS risk_segment, count(*) AS customers FROM scored GROUP BY 1
)
SELECT risk_segment, customers,
  CAST((2000 * customers + sum(customers) OVER ()) // (2 * sum(customers) OVER ()) AS DOUBLE) / 10
    AS pct
FROM g"""

_DIMS = ("gender", "state", "preferred_sport", "bet_type_preference", "deposit_method")

PROBABILITY_BY_SEGMENT_SQL = f"""WITH {SCORED_CTE}, u AS (
  {' UNION ALL '.join(f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, churn_score FROM scored" for d in _DIMS)}
)
SELECT dimension, value, count(*) AS customers, avg(churn_score) AS mean_probability
FROM u GROUP BY 1, 2"""

MONTHLY_CHURN_TREND_SQL = f"""WITH {SCORED_CTE}
SELECT strftime(last_bet_date, '%Y-%m') AS month, count(*) AS customers,
  count(*) FILTER (WHERE churned = 1) AS churned_customers,
  CAST(count(*) FILTER (WHERE churned = 1) AS DOUBLE) / count(*) AS churn_rate
FROM scored WHERE churned IS NOT NULL AND last_bet_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

TENURE_ACTIVITY_MATRIX_SQL = f"""WITH {SCORED_CTE}
SELECT CASE WHEN tenure_days IS NULL THEN 'unknown' WHEN tenure_days < 90 THEN '0-89'
    WHEN tenure_days < 365 THEN '90-364' WHEN tenure_days < 730 THEN '365-729' ELSE '730+' END
    AS tenure_band,
  CASE WHEN coalesce(total_bets, 0) < 1 THEN '0' WHEN total_bets < 20 THEN '1-19'
    WHEN total_bets < 100 THEN '20-99' ELSE '100+' END AS activity_band,
  count(*) AS customers
FROM scored GROUP BY 1, 2"""

CHURN_BY_DRIVER_BAND_SQL = f"""WITH {SCORED_CTE}, l AS (SELECT * FROM scored WHERE churned IS NOT NULL),
u AS (
  SELECT 'days_since_last_bet' AS driver, CASE WHEN days_since_last_bet IS NULL THEN 'unknown'
    WHEN days_since_last_bet < 15 THEN '0-14' WHEN days_since_last_bet < 46 THEN '15-45'
    WHEN days_since_last_bet < 91 THEN '46-90' ELSE '91+' END AS band, churned FROM l
  UNION ALL SELECT 'total_pnl', CASE WHEN total_pnl IS NULL THEN 'unknown' WHEN total_pnl < -200 THEN '<-200'
    WHEN total_pnl < 0 THEN '-200..<0' WHEN total_pnl < 200 THEN '0..<200' ELSE '200+' END, churned FROM l
  UNION ALL SELECT 'bet_frequency', CASE WHEN bet_frequency IS NULL THEN 'unknown'
    WHEN bet_frequency < 0.25 THEN '<0.25' WHEN bet_frequency < 1 THEN '0.25..<1' ELSE '1+' END, churned FROM l
  UNION ALL SELECT 'support_tickets', CASE WHEN support_tickets IS NULL THEN 'unknown'
    WHEN support_tickets < 1 THEN '0' WHEN support_tickets < 2 THEN '1' WHEN support_tickets < 3 THEN '2'
    ELSE '3+' END, churned FROM l
)
SELECT driver, band, count(*) AS customers, avg(CAST(churned AS DOUBLE)) AS churn_rate
FROM u GROUP BY 1, 2"""
