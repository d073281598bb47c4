"""Custom distributed algorithms against brute force on random data."""

import math
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wagerwise.operators import quantiles
from wagerwise.operators.ledger import latest_version
from wagerwise.operators.quantiles import exact_quantiles, select_ranks
from wagerwise.operators.ranking import hash_bucket, running_sums


def _interp(values, p):
    v = np.sort(values)
    if len(v) == 0:
        return None
    return float(np.quantile(v, p, method="linear"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    n = 3000
    heavy_ties = rng.choice([0.0, 1.0, 2.5], size=n, p=[0.7, 0.2, 0.1])
    skewed = rng.lognormal(0, 2, size=n)
    with_nulls = np.where(rng.random(n) < 0.3, np.nan, rng.normal(size=n))
    constant = np.full(n, 4.0)
    pdf = pd.DataFrame({"a": heavy_ties, "b": skewed, "c": with_nulls, "d": constant})
    df = spark.createDataFrame(pdf).select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in "abcd"])
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, {c: F.col(c) for c in "abcd"}, probs)
    for c in "abcd":
        vals = pdf[c].dropna().to_numpy()
        for p, q in zip(probs, got[c]):
            assert q == pytest.approx(_interp(vals, p), rel=1e-12, abs=1e-12), (c, p)


def test_values_at_ranks_over_the_whole_range_of_doubles(spark):
    tiny, inf = 5e-324, float("inf")
    values = [-inf, -1.7e308, -1.0, -0.5, -3 * tiny, 0.0, tiny, 2.2250738585072014e-308, 0.1, 1.0]
    values += [np.nextafter(2.0, 0), 2.0, np.nextafter(2.0, 3), 8.0, 1024.0, 1e22, 1.7976931348623157e308, inf]
    values = [float(v) for v in values]
    df = spark.createDataFrame([(v,) for v in reversed(values)] + [(None,)], "x double")
    ranks = list(range(1, len(values) + 1))
    assert select_ranks(df, {"x": F.col("x")}, {"x": ranks}) == {"x": values}


@pytest.mark.parametrize("limits", [(2.0, 3.0), (90.0, math.nan), (-math.inf, 1.0)])
def test_values_outside_the_sampled_limits_are_found(spark, monkeypatch, limits):
    monkeypatch.setattr(quantiles, "_brackets", lambda values, ranks: {(i, r): limits for i, own in ranks.items() for r in own})
    df = spark.range(101).select(F.when(F.col("id") < 100, F.col("id").cast("double")).otherwise(F.lit(math.nan)).alias("x"))
    assert select_ranks(df, {"x": F.col("x")}, {"x": [1, 50, 100]}) == {"x": [0.0, 49.0, 99.0]}


def test_exact_quantiles_of_an_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, {"x": F.col("x")}, [0.5]) == {"x": [None]}


@pytest.mark.parametrize("seed", [4, 5])
def test_bucketed_running_sums_match_cumulative_sums(spark, seed):
    rng = np.random.default_rng(seed)
    n = 5000
    pdf = pd.DataFrame(
        {
            "g": rng.integers(0, 3, size=n),
            "k": rng.permutation(n).astype("int64"),
            "v": rng.integers(-5, 6, size=n).astype("int64"),
        }
    )
    df = spark.createDataFrame(pdf).repartition(7)
    out = running_sums(df, ["g"], hash_bucket(F.xxhash64("k"), 6), [F.xxhash64("k"), F.col("k")], ["v"]).toPandas()
    h = spark.createDataFrame(pdf).select("k", F.xxhash64("k").alias("h")).toPandas()
    ref = pdf.merge(h, on="k").sort_values(["g", "h", "k"])
    ref["cum_v"] = ref.groupby("g")["v"].cumsum()
    merged = out.merge(ref[["k", "cum_v"]], on="k", suffixes=("", "_ref"))
    assert len(merged) == n and (merged["cum_v"] == merged["cum_v_ref"]).all()


def test_latest_version_matches_pandas(spark):
    rng = np.random.default_rng(6)
    n = 4000
    pdf = pd.DataFrame(
        {"key": rng.integers(0, 500, size=n), "version": rng.integers(0, 10_000, size=n), "x": rng.normal(size=n)}
    ).drop_duplicates(["key", "version"])
    got = latest_version(spark.createDataFrame(pdf).repartition(5), "key", "version").toPandas()
    ref = pdf.sort_values("version").groupby("key").tail(1)
    assert sorted(map(tuple, got.to_numpy())) == sorted(map(tuple, ref[["key", "version", "x"]].to_numpy()))
