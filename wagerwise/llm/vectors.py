"""Embedding vectors: which ones count, and coarse cells to search them by."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that cells and codes are fitted on at most.
SAMPLE = 16_384


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose embedding is a finite vector other than zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite & F.exists(vector, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def dimensions(vectors: DataFrame) -> list[tuple[int, int]]:
    """The dimensions that occur among usable vectors, each with its number of rows."""
    return [tuple(r) for r in vectors.groupBy(F.size("vector").alias("d")).count().orderBy("d").collect()]


def sample(vectors: DataFrame, size: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of up to ``size`` rows, chosen by the hash of their id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).select("vec_id", "vector").toPandas()
    return rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)


def cluster(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` centroids of the points by Lloyd's algorithm."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        near = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        count = np.bincount(near, minlength=len(centres))
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the centre closest to each point."""
    half = (centres**2).sum(axis=1) / 2
    return np.concatenate(
        [np.zeros(0, np.int64), *(np.argmax(points[a : a + 4096] @ centres.T - half, axis=1) for a in range(0, len(points), 4096))]
    )


def to_bytes(vector: np.ndarray) -> bytes:
    """A vector in single precision where that loses nothing, else in double."""
    short = vector.astype(np.float32)
    return short.tobytes() if np.array_equal(short, vector) else vector.tobytes()


def from_bytes(rows: list[bytes], dimension: int) -> np.ndarray:
    """Vectors from ``to_bytes`` as rows of a matrix in double precision."""
    found = [np.frombuffer(r, np.float32 if len(r) == 4 * dimension else np.float64) for r in rows]
    return np.array(found, np.float64).reshape(len(found), dimension)


def tiled(rows: DataFrame, others: DataFrame, key: str, size: int) -> tuple[DataFrame, DataFrame]:
    """Split the meeting of two tables on ``key`` into tiles of at most about ``size`` rows a side.

    Adds ``i`` and ``j``: each row of one table lies in one slice of its cell and
    meets every slice of the other, so a crowded cell is many small tasks.
    """
    slices = lambda n: F.ceil(F.coalesce(F.col(n), F.lit(1)) / size)
    count = rows.groupBy("cell").agg(F.count("*").alias("rows"))
    # One row per cell, and there are never more than a quarter of SAMPLE.
    count = F.broadcast(count.join(others.groupBy("cell").agg(F.count("*").alias("others")), "cell"))
    own = lambda n: F.pmod(F.xxhash64(key), slices(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), slices(n) - 1))
    left = rows.join(count, "cell").withColumn("i", own("rows")).withColumn("j", every("others"))
    right = others.join(count, "cell").withColumn("j", own("others")).withColumn("i", every("rows"))
    right = right.drop("rows", "others")
    # Fresh names let Spark tell the sides apart where both come from one table.
    return left.drop("rows", "others"), right.select(*(F.col(c).alias(c) for c in right.columns))


def cell_count(n: int) -> int:
    """Cells for ``n`` vectors: they grow with the square root, as do the lists in them."""
    return int(min(SAMPLE // 4, max(1, 2 * n**0.5)))
