"""Joins back to per-key aggregates, and connected components, that hot keys cannot stall."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.llm.storage import stored

#: Keys with more than one row in so many are joined by broadcast; there can't be more of them than this.
HOT_KEYS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``groups``: one row per key, ``n`` of ``rows`` each.

    Keys that hold more than a thousandth of the rows are fewer than a thousand, so
    their groups are broadcast and their rows stay where they are; only the rest is
    shuffled by key.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    hot = groups.where(F.col("n") * HOT_KEYS > total)
    stay = rows.join(F.broadcast(hot), keys)
    move = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return stay.unionByName(move.join(groups.where(F.col("n") * HOT_KEYS <= total), keys))


def with_least(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The rows whose ``keys`` occur more than once, with their count ``n`` and the ``least`` value."""
    groups = rows.groupBy(*keys).agg(F.min(value).alias("least"), F.count("*").alias("n")).where("n > 1")
    return join_groups(rows, stored(groups, "groups"), keys)


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 with links (a, b), the smallest node reachable from each."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): (id, component), the smallest id of each.

    Every round links each node's neighbours to the smallest one around it, first
    the larger neighbours and then the smaller, until every component is a star.
    Rounds are written out, so lineage stays short; ids without an edge to another
    id do not appear.
    """

    def star(edges: DataFrame, kept: str) -> DataFrame:
        groups = edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        groups = stored(groups.withColumn("least", F.least("a", "least")), "stars")
        near = join_groups(edges, groups, ["a"])
        moved = near.where(kept).select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = groups.select("a", F.col("least").alias("b"))
        return moved.unionByName(own).where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(star(both, "b > a").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
        edges = stored(star(large, "true"), "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
