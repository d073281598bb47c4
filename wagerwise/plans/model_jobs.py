"""Model stage: feature preparation, balancing, training, evaluation, scoring.

The model stage reads only the written feature table.  Each preparation step
fits small statistics tables that are saved with the selected model, so that
scoring later needs no training data and refits nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerwise.functions.constants import (
    CATEGORICAL_FEATURES,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
)
from wagerwise.operators import evaluation as E
from wagerwise.operators import models as M
from wagerwise.operators import prepare as P
from wagerwise.operators.aggregates import FEATURE_COLUMNS
from wagerwise.operators.oversample import oversample
from wagerwise.plans.common import features
from wagerwise.sources.csv_files import read_text, write_csv
from wagerwise.workspace import cut_lineage, job_path, write_table


def _root(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return job_path(spark, data_dir, "model_stage", *parts)


# Input state that the written feature table of each application and folder has seen.
_WRITTEN: dict[tuple[str, str], int] = {}


def input_state(spark: SparkSession, data_dir: str) -> int:
    """A hash of the names, sizes and times of the files behind the feature table."""
    state = 0
    for name in ("wagers", "bettors", "bettor_attributes", "churn_labels"):
        # Without its content column this source lists the files and reads no rows.
        files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet").select("path", "length", "modificationTime")
        state ^= files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0
    return state


def written_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the data stage, rewritten when its input files have changed."""
    path = _root(spark, data_dir, "customer_features")
    key, state = (spark.sparkContext.applicationId, data_dir), input_state(spark, data_dir)
    if _WRITTEN.get(key) != state:
        write_table(features(spark, data_dir), path)
        _WRITTEN[key] = state
    return spark.read.parquet(path)


@dataclass
class Prepared:
    medians: DataFrame
    categories: DataFrame
    repair_medians: DataFrame
    split: DataFrame
    scaler: DataFrame
    matrix: DataFrame  # customer_id + 25 repaired features (all customers)
    scaled: DataFrame  # labelled customers: customer_id, split, churned, 25 scaled


def prepare(spark: SparkSession, feats: DataFrame, exact: bool = True) -> Prepared:
    cols = P.feature_columns(feats)
    medians = P.fit_medians(cols, NUMERIC_FEATURES, exact)
    imputed = P.apply_medians(cols, medians, NUMERIC_FEATURES)
    coded, cats = P.label_encode(imputed, CATEGORICAL_FEATURES)
    repaired, repair_medians = P.nonfinite_repair(coded.drop(LABEL), MODEL_FEATURES, exact)
    matrix = cut_lineage(repaired)
    split = cut_lineage(P.stratified_split(cols.select("customer_id", LABEL)))
    data = matrix.join(split, "customer_id").select("customer_id", "split", LABEL, *MODEL_FEATURES)
    scaler = P.fit_scaler(data.where(F.col("split") == "train"))
    scaled = cut_lineage(P.apply_scaler(data, scaler))
    return Prepared(medians, cats, repair_medians, split, scaler, matrix, scaled)


def _prepared(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare(spark, written_features(spark, data_dir))


# Preparation queries -------------------------------------------------------


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs in fixed order with key and label."""
    return P.feature_columns(features(spark, data_dir))


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers parsed from the exported feature CSV read back as text."""
    path = _root(spark, data_dir, "features_csv")
    write_csv(written_features(spark, data_dir), path)
    return P.numeric_coerce(read_text(spark, path, list(FEATURE_COLUMNS)))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of the 20 numeric features filled with exact medians (kept as a table)."""
    cols = P.feature_columns(written_features(spark, data_dir))
    medians = write_table(P.fit_medians(cols), _root(spark, data_dir, "medians"))
    return P.apply_medians(cols, medians).select("customer_id", *NUMERIC_FEATURES)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``median_impute`` with one-pass approximate medians."""
    cols = P.feature_columns(written_features(spark, data_dir))
    medians = P.fit_medians(cols, exact=False)
    return P.apply_medians(cols, medians).select("customer_id", *NUMERIC_FEATURES)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes in sorted text order (value lists kept as a table)."""
    cols = P.feature_columns(written_features(spark, data_dir))
    cats = write_table(P.fit_categories(cols), _root(spark, data_dir, "categories"))
    return P.apply_categories(cols, cats).select("customer_id", *CATEGORICAL_FEATURES)


def nonfinite_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-feature matrix with infinities refilled by finite medians."""
    return _prepared(spark, data_dir).matrix


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled customers keeping class proportions."""
    cols = P.feature_columns(written_features(spark, data_dir))
    return P.stratified_split(cols.select("customer_id", LABEL))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features of labelled customers; training means and deviations kept as a table."""
    prep = _prepared(spark, data_dir)
    write_table(prep.scaler, _root(spark, data_dir, "scaler"))
    return prep.scaled


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced training set with exact 5-nearest-neighbour interpolation."""
    scaled = _prepared(spark, data_dir).scaled
    return oversample(scaled.where(F.col("split") == "train"), k=5, exact=True)


def lsh_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced training set with approximate neighbour search (probed cells only)."""
    scaled = _prepared(spark, data_dir).scaled
    return oversample(scaled.where(F.col("split") == "train"), k=10, exact=False, pick_from=5)


# Training ------------------------------------------------------------------


@dataclass
class TrainingData:
    inputs: int
    prepared: Prepared
    balanced: DataFrame
    rows: int
    test: DataFrame


@dataclass
class Trained:
    metrics: DataFrame
    artifacts: M.Artifacts
    artifacts_path: str
    best: str


# What each application has made of a folder's current input files.
_DATA: dict[tuple[str, str], TrainingData] = {}
_MODELS: dict[tuple[str, str], dict[str, tuple[PipelineModel, DataFrame]]] = {}
_TRAINED: dict[tuple[str, str], Trained] = {}


def _training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """The prepared, split and balanced customers of the folder's current input files."""
    key, inputs = (spark.sparkContext.applicationId, data_dir), input_state(spark, data_dir)
    if key not in _DATA or _DATA[key].inputs != inputs:
        for outdated in (_MODELS, _TRAINED):
            outdated.pop(key, None)
        prep = _prepared(spark, data_dir)
        balanced = cut_lineage(oversample(prep.scaled.where(F.col("split") == "train"), k=5, exact=True))
        _DATA[key] = TrainingData(inputs, prep, balanced, balanced.count(), prep.scaled.where(F.col("split") == "test"))
    return _DATA[key]


def _model(spark: SparkSession, data_dir: str, name: str) -> tuple[PipelineModel, DataFrame]:
    """One model and its predictions for the test rows, fitted when first asked for."""
    data = _training_data(spark, data_dir)
    models = _MODELS.setdefault((spark.sparkContext.applicationId, data_dir), {})
    if name not in models:
        model = M.fit(M.ESTIMATORS[name](data.rows), data.balanced)
        models[name] = (model, cut_lineage(M.predict(model, data.test)))
    return models[name]


def _train(spark: SparkSession, data_dir: str) -> Trained:
    """All models compared on the test rows, and the best one saved."""
    key, prep = (spark.sparkContext.applicationId, data_dir), _training_data(spark, data_dir).prepared
    if key in _TRAINED:
        return _TRAINED[key]
    long = None
    for order, name in enumerate(M.MODEL_ORDER, start=1):
        part = _model(spark, data_dir, name)[1].select(
            F.lit(name).alias("model"), F.lit(order).alias("model_order"), "customer_id", LABEL,
            F.col("churn_probability").alias("score"),
        )
        long = part if long is None else long.unionByName(part)
    comparison = E.model_comparison(long)
    best = comparison.orderBy(F.col("roc_auc").desc_nulls_last(), "model_order").first()["model"]
    metrics = comparison.withColumn("is_best", F.col("model") == F.lit(best)).orderBy("model_order")
    root = _root(spark, data_dir)
    metrics = write_table(metrics, f"{root}/model_metrics")
    art = M.Artifacts(
        _model(spark, data_dir, best)[0], prep.medians, prep.categories, prep.repair_medians, prep.scaler
    )
    art.save(f"{root}/best_model")
    _TRAINED[key] = Trained(metrics, art, f"{root}/best_model", best)
    return _TRAINED[key]


def forget(spark: SparkSession, data_dir: str) -> None:
    """Have the next job write the feature table and train the models of a folder again."""
    for known in (_WRITTEN, _DATA, _MODELS, _TRAINED):
        known.pop((spark.sparkContext.applicationId, data_dir), None)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression on the balanced training set."""
    rows = M.coefficients(_model(spark, data_dir, "logistic_regression")[0])
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _test_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _model(spark, data_dir, name)[1].select("customer_id", LABEL, "churn_probability", "churn_predicted")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest churn probability and class for each held-out customer."""
    return _test_predictions(spark, data_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted-trees churn probability and class for each held-out customer."""
    return _test_predictions(spark, data_dir, "gradient_boosting")


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job; writes metrics, model, holdout and full predictions."""
    t = _train(spark, data_dir)
    holdout_predictions(spark, data_dir)
    full_predictions(spark, data_dir)
    return t.metrics


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """The ``top`` most important features of the selected model."""
    t = _train(spark, data_dir)
    imp = M.importances(t.artifacts.model)
    ranked = sorted(enumerate(imp), key=lambda x: (-x[1][1], x[0]))[:top]
    rows = [(r + 1, name, float(v)) for r, (_, (name, v)) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected model's class, probability and tier per test customer (CSV written)."""
    t = _train(spark, data_dir)
    best = _test_predictions(spark, data_dir, t.best).withColumn("risk_segment", M.risk_tier("churn_probability"))
    out = M.export_view(best)
    feats = written_features(spark, data_dir)
    write_csv(feats.join(out.drop(LABEL), "customer_id"), _root(spark, data_dir, "holdout_predictions_csv"))
    return out


def full_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from the saved model and statistics (table written)."""
    t = _train(spark, data_dir)
    art = M.Artifacts.load(spark, t.artifacts_path)
    feats = written_features(spark, data_dir)
    scored = M.export_view(M.score(feats, art))
    table = write_table(
        feats.join(scored.drop(LABEL), "customer_id"), _root(spark, data_dir, "full_predictions")
    )
    return table.select("customer_id", LABEL, "churn_probability", "churn_predicted", "risk_segment")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities before saving, and after a new session has loaded the saved model.

    The new session knows nothing but the folders of the model and of the feature
    table; its scores come back as a table too.
    """
    t, path = _train(spark, data_dir), _root(spark, data_dir, "reloaded_scores")
    feats = written_features(spark, data_dir)
    before = M.score(feats, t.artifacts).select("customer_id", F.col("churn_probability").alias("probability_before"))
    score_saved(spark.newSession(), t.artifacts_path, _root(spark, data_dir, "customer_features"), path)
    after = spark.read.parquet(path).select("customer_id", F.col("churn_probability").alias("probability_after"))
    return before.join(after, "customer_id")


def score_saved(spark: SparkSession, model: str, feature_table: str, path: str) -> None:
    """Score a written feature table with a saved model, and write the result."""
    write_table(M.score(spark.read.parquet(feature_table), M.Artifacts.load(spark, model)), path)


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares overall, per split and after balancing."""
    split = cut_lineage(P.stratified_split(written_features(spark, data_dir).select("customer_id", LABEL)))
    counts = split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("customers"))
    every = split.groupBy(F.lit("all").alias("stage"), LABEL).agg(F.count(F.lit(1)).alias("customers"))
    # Balancing adds rows to the smaller class of the training rows until both are equal.
    train = counts.where(F.col("split") == "train")
    balanced = train.select(
        F.lit("balanced").alias("stage"), LABEL, F.max("customers").over(Window.partitionBy("split")).alias("customers")
    )
    counts = every.unionByName(counts.withColumnRenamed("split", "stage")).unionByName(balanced)
    total = F.sum("customers").over(Window.partitionBy("stage"))
    return counts.select("stage", LABEL, "customers", (F.col("customers") / total).alias("share"))


# Reference SQL (DuckDB) of the deterministic preparation steps.
def _prep_sql() -> dict[str, str]:
    from wagerwise.plans.common import FEATURES_CTE

    num = ", ".join(NUMERIC_FEATURES)
    med = ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS {c}" for c in NUMERIC_FEATURES)
    filled = ", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), m.{c}) AS {c}" for c in NUMERIC_FEATURES)
    codes = ", ".join(
        f"CAST(dense_rank() OVER (ORDER BY coalesce(f.{c}, 'nan')) - 1 AS INTEGER) AS {c}"
        for c in CATEGORICAL_FEATURES
    )
    codes_d = ", ".join(
        f"CAST(dense_rank() OVER (ORDER BY coalesce(f.{c}, 'nan')) - 1 AS DOUBLE) AS {c}"
        for c in CATEGORICAL_FEATURES
    )
    base = f"WITH {FEATURES_CTE}, m AS (SELECT {med} FROM features)"
    return {
        "feature_columns": f"WITH {FEATURES_CTE} SELECT customer_id, {num}, "
        f"{', '.join(CATEGORICAL_FEATURES)}, churned FROM features",
        "numeric_coerce": f"WITH {FEATURES_CTE} SELECT customer_id, "
        + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_FEATURES)
        + " FROM features",
        "median_impute": f"{base} SELECT f.customer_id, {filled} FROM features f, m",
        "label_encode": f"WITH {FEATURES_CTE} SELECT f.customer_id, {codes} FROM features f",
        "nonfinite_repair": f"{base} SELECT f.customer_id, {filled}, {codes_d} FROM features f, m",
        "csv_scan": f"WITH {FEATURES_CTE} SELECT * FROM features",
    }


PREPARATION_SQL = _prep_sql()
FEATURE_COLUMNS_SQL = PREPARATION_SQL["feature_columns"]
NUMERIC_COERCE_SQL = PREPARATION_SQL["numeric_coerce"]
MEDIAN_IMPUTE_SQL = PREPARATION_SQL["median_impute"]
LABEL_ENCODE_SQL = PREPARATION_SQL["label_encode"]
NONFINITE_REPAIR_SQL = PREPARATION_SQL["nonfinite_repair"]
FEATURE_CSV_SQL = PREPARATION_SQL["csv_scan"]
