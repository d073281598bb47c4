"""Approximate nearest neighbours that give up on far candidates after a few dimensions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.llm import vectors as v
from wagerwise.llm.storage import stored

#: Columns that a step of the scan adds.
COLUMNS = 16

#: Rows on either side of a comparison.
TILE = 2048

#: Deviations that a partial distance may exceed the limit by.
SLACK = 2.1

#: One in so many vectors, at most, helps to find the limit of a query.
LIMIT_SHARE = 8

RESULT = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame, asked: Column, top: int = 20, probe_share: float = 0.6, min_probes: int = 64
) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each row where ``asked`` holds.

    Returns (query_id, rank, vec_id, score), nearest first and ties to the smaller
    ``vec_id``; a vector is never its own neighbour.  Vectors that are null, zero or
    hold null or non-finite components take no part, and vectors of different
    dimensions are not compared.  Other columns of ``vectors`` are ignored.

    One more dimension makes all vectors equally long, which turns the largest inner
    product into the smallest distance, and a random rotation spreads distance evenly
    over the columns.  A query probes the closest ``probe_share`` of the lists, at
    least ``min_probes``.  In a list, distances grow by blocks of columns; a candidate
    is abandoned once its partial distance is significantly beyond what the best
    ``top`` of some sampled vectors in the probed lists reach.  Queries left with
    fewer than ``top`` rows search all lists without giving up on any candidate.
    Embeddings without clusters need the default share for a recall above 0.9;
    clustered ones do with less.
    """
    found = stored(v.usable(vectors), "vectors")
    queries = stored(v.usable(vectors.where(asked)), "queries")
    parts = []
    for dimension, total in v.dimensions(found):
        same = F.size("vector") == dimension
        parts.append(_search(found.where(same), queries.where(same), dimension, total, top, probe_share, min_probes))
    return reduce(DataFrame.unionByName, parts) if parts else found.sparkSession.createDataFrame([], RESULT)


def _search(
    found: DataFrame, queries: DataFrame, dimension: int, total: int, top: int, probe_share: float, min_probes: int
) -> DataFrame:
    """``nearest_neighbours`` of ``queries`` among ``total`` vectors of one dimension."""
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = found.agg(F.max(square)).first()[0] * (1 + 1e-12)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(dimension + 1, dimension + 1)))[0]

    def rotated(x: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, longest - (x**2).sum(axis=1)))
        return np.column_stack([x, rest]) @ turn

    ids, points = v.sample(found)
    centres = v.cluster(rotated(points, False), v.cell_count(total))
    probes = min(len(centres), max(min_probes, int(np.ceil(probe_share * len(centres)))))
    some = min(len(ids), total // LIMIT_SHARE)
    ids, points = ids[:some], points[:some]
    sampled = ids, points, v.nearest(rotated(points, False), centres)
    shared = found.sparkSession.sparkContext.broadcast((sampled, centres))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                whole = np.stack(batch["vector"])
                cell = v.nearest(rotated(whole, False), shared.value[1])
                yield pd.DataFrame({"vec_id": batch["vec_id"], "cell": cell, "body": [v.to_bytes(x) for x in whole]})

    def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Which entries, sorted by query, to keep: the ``top`` of each query, nearest first."""
        order = np.lexsort((ids, -score, query))
        query = query[order]
        return order[np.arange(len(query)) - np.searchsorted(query, query) < top]

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (ids, points, home), centres = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                whole = np.stack(part["vector"])
                far = (centres**2).sum(axis=1) / 2 - rotated(whole, True) @ centres.T
                cells = np.argpartition(far, probes - 1, axis=1)[:, :probes]
                reached = np.full(len(part), -np.inf)
                if len(points) >= top:
                    probed = np.zeros(far.shape, bool)
                    np.put_along_axis(probed, cells, True, axis=1)
                    counts = probed[:, home] & (part["vec_id"].to_numpy()[:, None] != ids)
                    reached = np.partition(np.where(counts, whole @ points.T, -np.inf), -top, axis=1)[:, -top]
                body = [v.to_bytes(x) for x in whole]
                yield pd.DataFrame(
                    {"vec_id": part["vec_id"].to_numpy(), "cells": list(cells), "reached": reached, "body": body}
                )

    lists = stored(found.mapInPandas(place, "vec_id long, cell int, body binary"), "lists")
    asks = stored(queries.mapInPandas(probe, "vec_id long, cells array<int>, reached double, body binary"), "probes")

    def scan(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            ids, whole = rows["vec_id"].to_numpy(), v.from_bytes(rows["body"], dimension)
            turned = rotated(whole, False)
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                own, query = part["vec_id"].to_numpy(), v.from_bytes(part["body"], dimension)
                about = rotated(query, True)
                limit = (query**2).sum(axis=1) + longest - 2 * part["reached"].to_numpy()
                q, x = np.nonzero(own[:, None] != ids)
                far = np.zeros(len(q))
                for start in range(0, dimension + 1, COLUMNS):
                    end = min(start + COLUMNS, dimension + 1)
                    a, b = about[:, start:end], turned[:, start:end]
                    if start:
                        far += ((a[q] - b[x]) ** 2).sum(axis=1)
                    else:
                        far += ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T)[q, x]
                    slack = (1 + SLACK / end**0.5) ** 2 if end <= dimension else 1 + 1e-9
                    near = far * ((dimension + 1) / end) <= limit[q] * slack
                    q, x, far = q[near], x[near], far[near]
                score = np.einsum("ij,ij->i", query[q], whole[x])
                kept = best(q, ids[x], score)
                out.append(pd.DataFrame({"query_id": own[q[kept]], "vec_id": ids[x[kept]], "score": score[kept]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def nearest(asks: DataFrame) -> DataFrame:
        """The ``top`` nearest in the lists that each query names."""
        rows, asked = v.tiled(lists, asks.withColumn("cell", F.explode("cells")).drop("cells"), "vec_id", TILE)
        key = ["cell", "i", "j"]
        hits = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(scan, "query_id long, vec_id long, score double")
        # Rows may be repeated.
        hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        hits = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        return stored(hits.select("query_id", "rank", "vec_id", "score"), "neighbours")

    first = nearest(asks)
    if probes == len(centres) and some < top:
        return first
    full = first.where(F.col("rank") == min(top, total - 1)).select("query_id")
    short = stored(asks.join(full, asks["vec_id"] == full["query_id"], "left_anti"), "short-queries")
    if short.isEmpty():
        return first
    everywhere = F.sequence(F.lit(0), F.lit(len(centres) - 1))
    again = nearest(short.withColumns({"cells": everywhere, "reached": F.lit(float("-inf"))}))
    return first.join(full, "query_id", "left_semi").unionByName(again)
