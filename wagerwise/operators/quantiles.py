"""Exact quantiles of many columns without gathering any column in one task.

Spark's exact ``percentile`` keeps every distinct value of a column in the
memory of a single task.  Here a sample of fixed size gives two limits around
each wanted value.  One pass then counts the values below the lower limit and
those between the two, of which there are few, and so finds the value at the
rank exactly.  Should it lie outside the limits, the counts show on which side,
and another pass looks there.

The interpolated quantile p of n sorted values is taken at position (n-1)p,
between the values of ranks floor and ceil of it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.functions.constants import SEED
from wagerwise.workspace import cut_lineage

#: Rows of the sample that says where in its column a wanted value roughly lies.
SAMPLE = 50_000


def _brackets(values: DataFrame, ranks: Mapping[int, Sequence[int]]) -> dict[tuple[int, int], tuple[float, float]]:
    """Limits between which the value at each wanted rank almost surely lies; NaN is the open upper limit."""
    row = values.agg(F.count(F.lit(1)), *[F.count(f"c{i}") for i in ranks]).first()
    sample = values.sample(min(1.0, SAMPLE / max(row[0], 1)), seed=SEED).toArrow()
    limits = {}
    for n, (i, own) in zip(row[1:], ranks.items()):
        known = np.sort(sample.column(f"c{i}").drop_null().to_numpy())
        for r in own:
            if not 0 < r <= n:
                raise ValueError(f"no value has rank {r} among {n}")
            share = r / n
            slack = 5 * math.sqrt(len(known) * share * (1 - share)) + 5
            low, high = math.floor(share * len(known) - slack), math.ceil(share * len(known) + slack)
            limits[i, r] = (
                float(known[low]) if low >= 0 else -math.inf,
                float(known[high]) if high < len(known) else math.nan,
            )
    return limits


def _select(values: DataFrame, ranks: Mapping[int, Sequence[int]]) -> dict[tuple[int, int], float]:
    """For columns ``c0``, ``c1``, ... the value at each wanted rank, counting from 1; NaN comes last."""
    limits = _brackets(values, ranks) if any(ranks.values()) else {}
    found: dict[tuple[int, int], float] = {}
    while limits:
        targets = values.sparkSession.createDataFrame(
            [(*target, *between) for target, between in limits.items()], "i int, rank long, low double, high double"
        )
        listed = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"c{i}").alias("x")) for i in sorted({i for i, _ in limits})])
        each = values.select(F.explode(listed).alias("e")).select("e.*").where("x IS NOT NULL")
        # All values below the limits count as one group, the null one.
        counts = (
            each.join(F.broadcast(targets), "i")
            .where(F.col("x") <= F.col("high"))
            .groupBy("i", "rank", F.when(F.col("x") >= F.col("low"), F.col("x")).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        upto = F.sum("n").over(Window.partitionBy("i", "rank").orderBy(F.col("value").asc_nulls_first()))
        reached = counts.withColumn("upto", upto)
        hits = reached.where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank"))).collect()
        at = {(r["i"], r["rank"]): r["value"] for r in hits}
        found |= {target: value for target, value in at.items() if value is not None}
        # A value outside its limits is looked for again on the side where it must be.
        limits = {
            target: (-math.inf, low) if target in at else (high, math.nan)
            for target, (low, high) in limits.items()
            if target not in found
        }
    return found


def _columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    # Several passes follow: materialise the projected columns once (in the
    # shared checkpoint folder) instead of recomputing the input plan per pass.
    return cut_lineage(df.select(*[c.cast("double").alias(f"c{i}") for i, c in enumerate(columns.values())]))


def select_ranks(
    df: DataFrame, columns: Mapping[str, Column], ranks: Mapping[str, Sequence[int]]
) -> dict[str, list[float]]:
    """The values at given ranks of each column's sorted non-null values, counting from 1.

    A rank must not exceed the number of values.
    """
    names = list(columns)
    got = _select(_columns(df, columns), {i: ranks[c] for i, c in enumerate(names)}) if names else {}
    return {c: [got[i, r] for r in ranks[c]] for i, c in enumerate(names)}


def exact_quantiles(
    df: DataFrame, columns: Mapping[str, Column], probs: Sequence[float]
) -> dict[str, list[float | None]]:
    """Interpolated quantiles ``probs`` of each named column expression.

    Nulls are ignored; a column without values gives ``None`` quantiles.
    """
    names = list(columns)
    values = _columns(df, columns)
    counts = values.agg(*[F.count(f"c{i}") for i in range(len(names))]).first()
    spots = {i: [(n - 1) * p for p in probs] for i, n in enumerate(counts) if n}
    got = _select(values, {i: [f(at) + 1 for at in own for f in (math.floor, math.ceil)] for i, own in spots.items()})
    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in names}
    for i, own in spots.items():
        for j, at in enumerate(own):
            low, high = got[i, math.floor(at) + 1], got[i, math.ceil(at) + 1]
            result[names[i]][j] = low + (at - math.floor(at)) * (high - low) if high != low else low
    return result


def approx_quantiles(
    df: DataFrame, columns: Mapping[str, Column], probs: Sequence[float], accuracy: int = 10_000
) -> tuple[dict[str, int], dict[str, list[float | None]]]:
    """Non-null counts and approximate quantiles (actual values of the column).

    One pass with a fixed-size sketch per column; the rank error is at most
    n / accuracy.
    """
    names = list(columns)
    row = df.agg(
        *[F.count(columns[n]).alias(f"n{i}") for i, n in enumerate(names)],
        *[
            F.percentile_approx(columns[n].cast("double"), list(probs), accuracy).alias(f"q{i}")
            for i, n in enumerate(names)
        ],
    ).first()
    counts = {n: row[f"n{i}"] for i, n in enumerate(names)}
    qs = {n: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs)) for i, n in enumerate(names)}
    return counts, qs
