"""Feature preparation for the churn models.

Order of the steps: select the model inputs, parse numbers, fill missing
numbers with exact medians, code categories, repair infinities, split
train/test by class, scale with training statistics.  Every fitted step has a
``fit_*`` that returns a small statistics table (kept for scoring) and an
``apply_*`` that is a pure projection with the statistics as literals, so
scoring never refits and stays in generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerwise.functions.constants import (
    CATEGORICAL_FEATURES,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    SEED,
)
from wagerwise.operators.quantiles import approx_quantiles, exact_quantiles
from wagerwise.operators.ranking import global_ranks, hash_bucket, running_sums
from wagerwise.workspace import cut_lineage

MISSING_CATEGORY = "nan"

#: Category values that are applied as part of an expression instead of a join.
LISTED_CATEGORIES = 5_000


def feature_columns(features: DataFrame) -> DataFrame:
    """Key, the 20 numeric and 5 categorical inputs in fixed order, and the label."""
    return features.select("customer_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL)


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^[+-]?(?i)(inf|infinity)$"


def parse_number(text: Column) -> Column:
    """Trimmed decimal text as a double; junk, empty text and NaN become null.

    Infinity is kept.
    """
    t = F.trim(text)
    return (
        F.when(t.rlike(_NUMBER), t.try_cast("double"))
        .when(t.rlike(_INFINITY), F.when(t.startswith("-"), F.lit(-math.inf)).otherwise(F.lit(math.inf)))
    )


def numeric_coerce(text_features: DataFrame) -> DataFrame:
    """Parse the 20 numeric features of an all-text feature table."""
    return text_features.select(
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        *[parse_number(F.col(c)).alias(c) for c in NUMERIC_FEATURES],
    )


def _as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select("customer_id", *[F.col(c).cast("double").alias(c) for c in cols])


def fit_medians(
    df: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES, exact: bool = True
) -> DataFrame:
    """One row per column: its median over non-null values (null if none).

    Exact medians interpolate the two middle values of an even count.  With
    ``exact=False`` the fill value is an approximate median that is an actual
    value of the column (one sketch pass, for very large tables).
    """
    spark = df.sparkSession
    exprs = {c: F.col(c).cast("double") for c in cols}
    if exact:
        q = exact_quantiles(df, exprs, [0.5])
    else:
        _, q = approx_quantiles(df, exprs, [0.5])
    rows = [(c, q[c][0]) for c in cols]
    return spark.createDataFrame(rows, "column_name string, median double")


def _stat_map(stats: DataFrame, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in stats.collect()}


def apply_medians(df: DataFrame, medians: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Replace nulls with the fitted medians; other values unchanged (as doubles)."""
    m = _stat_map(medians, "column_name", "median")
    filled = {
        c: F.coalesce(F.col(c).cast("double"), F.lit(m.get(c)).cast("double")).alias(c) for c in cols
    }
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])


def fit_categories(df: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Sorted distinct values of each categorical column (null as 'nan') with their codes from 0.

    Spark numbers the values, so a column may have any number of them.
    """
    values = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias("value")) for c in cols
    ]
    distinct = df.select(F.explode(F.array(*values)).alias("x")).select("x.*").distinct()
    ranked = global_ranks(distinct, [F.col("column_name"), F.col("value")], "n")
    # One row per column.
    first = ranked.groupBy("column_name").agg(F.min("n").alias("first"))
    coded = ranked.join(F.broadcast(first), "column_name")
    return cut_lineage(coded.select("column_name", "value", (F.col("n") - F.col("first")).cast("int").alias("code")))


def apply_categories(
    df: DataFrame, categories: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Code each categorical column 0..k-1; an unseen value gets code k.

    Up to ``LISTED_CATEGORIES`` values become part of the expressions; more are joined.
    """
    sizes = {r["column_name"]: r["count"] for r in categories.groupBy("column_name").count().collect()}
    key = lambda c: F.coalesce(F.col(c), F.lit(MISSING_CATEGORY))
    if sum(sizes.values()) > LISTED_CATEGORIES:
        columns, coded = df.columns, {}
        for i, c in enumerate(cols):
            own = categories.where(F.col("column_name") == c).select(F.col("value").alias(f"_v{i}"), F.col("code").alias(f"_c{i}"))
            df = df.join(own, key(c) == F.col(f"_v{i}"), "left")
            coded[c] = F.coalesce(f"_c{i}", F.lit(sizes.get(c, 0))).cast("int").alias(c)
        return df.select(*[coded.get(c, F.col(c)) for c in columns])
    fitted: dict[str, dict[str, int]] = {c: {} for c in cols}
    for r in categories.collect():
        fitted.setdefault(r["column_name"], {})[r["value"]] = r["code"]
    coded = {}
    for c in cols:
        pairs = fitted[c]
        lookup = F.create_map(*[x for v, k in sorted(pairs.items()) for x in (F.lit(v), F.lit(k))]) if pairs else None
        code = F.coalesce(lookup[key(c)], F.lit(len(pairs))) if lookup is not None else F.lit(0)
        coded[c] = code.cast("int").alias(c)
    return df.select(*[coded.get(c, F.col(c)) for c in df.columns])


def label_encode(df: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Fit and apply the category codes; returns (coded rows, fitted lists)."""
    cats = fit_categories(df, cols)
    return apply_categories(df, cats, cols), cats


def nonfinite_repair(
    matrix: DataFrame, cols: Sequence[str] = MODEL_FEATURES, exact: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Turn +-infinity into null and refill every null with the finite median."""
    finite = matrix.select(
        *[
            F.when(F.abs(F.col(c).cast("double")) == F.lit(math.inf), F.lit(None).cast("double"))
            .otherwise(F.col(c).cast("double"))
            .alias(c)
            if c in cols
            else F.col(c)
            for c in matrix.columns
        ]
    )
    medians = fit_medians(finite, cols, exact)
    return apply_medians(finite, medians, cols), medians


def _largest_remainder(sizes: dict[int, int], total: int) -> dict[int, int]:
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    shares = {k: total * v / n for k, v in sizes.items()}
    quota = {k: math.floor(s) for k, s in shares.items()}
    left = total - sum(quota.values())
    order = sorted(sizes, key=lambda k: (-(shares[k] - quota[k]), k))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_split(
    labelled: DataFrame, test_fraction: float = 0.2, seed: int = SEED, label: str = LABEL
) -> DataFrame:
    """Seeded train/test split that keeps the class proportions exactly.

    The test set has ceil(fraction * n) rows, shared between the classes by
    largest remainders.  Within a class, rows are ranked by a seeded hash of
    the customer id, so membership depends only on the id and the seed.  The
    rank is computed with bucketed running counts, never with a window over a
    whole class.
    """
    rows = labelled.where(F.col(label).isNotNull())
    sizes = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = math.ceil(round(test_fraction * sum(sizes.values()), 9))
    quota = _largest_remainder(sizes, total)
    h = F.xxhash64(F.col("customer_id"), F.lit(seed))
    ranked = running_sums(
        rows.select("customer_id", label, h.alias("_h"), F.lit(1).alias("_one")),
        [label],
        hash_bucket(F.col("_h")),
        [F.col("_h"), F.col("customer_id")],
        ["_one"],
        prefix="_rank",
    )
    quota_col = F.create_map(*[x for k, q in quota.items() for x in (F.lit(k), F.lit(q))])
    return ranked.select(
        "customer_id",
        label,
        F.when(F.col("_rank_one") <= quota_col[F.col(label)], F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def fit_scaler(train: DataFrame, cols: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """One row per feature: training mean and population deviation (0 counts as 1)."""
    row = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    rows = []
    for i, c in enumerate(cols):
        sd = row[f"s{i}"]
        rows.append((c, row[f"m{i}"], 1.0 if sd is None or sd == 0 else sd))
    return train.sparkSession.createDataFrame(rows, "feature string, mean double, scale double")


def apply_scaler(df: DataFrame, scaler: DataFrame, cols: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Centre and scale the features with fitted statistics."""
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scaler.collect()}
    out = {}
    for c in cols:
        mean, scale = stats[c]
        out[c] = ((F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)).alias(c)
    return df.select(*[out.get(c, F.col(c)) for c in df.columns])
