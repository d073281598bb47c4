"""Near-duplicate embeddings by product quantisation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.llm import vectors as v
from wagerwise.llm.groups import components, join_groups, local_roots
from wagerwise.llm.storage import stored

#: Subspaces that residuals are coded in, and codes for each.
SUBSPACES, CODES = 8, 256

#: Rows on either side of a comparison.
TILE = 2048


class Quantiser:
    """Coarse cells with residual codes per subspace, fitted on unit vectors."""

    def __init__(self, points: np.ndarray, cells: int, threshold: float, sigmas: float):
        self.centres = v.cluster(points, cells)
        rest = points - self.centres[v.nearest(points, self.centres)]
        self.parts = np.array_split(np.arange(points.shape[1]), min(SUBSPACES, points.shape[1]))
        self.codebooks = [v.cluster(rest[:, p], min(CODES, len(rest))) for p in self.parts]
        self.half = (self.centres**2).sum(axis=1) / 2
        apart = np.sqrt(np.maximum(0, 2 * (self.half[:, None] + self.half - self.centres @ self.centres.T)))
        # Linked vectors are at most this far apart, in any direction.
        reach = np.sqrt(2 - 2 * threshold) * min(1, sigmas / np.sqrt(points.shape[1]))
        self.margin = reach * apart + 1e-9

    def probes(self, unit: np.ndarray) -> np.ndarray:
        """Per vector, the cells that may hold vectors linked to it, its own included."""
        score = unit @ self.centres.T - self.half
        home = score.argmax(axis=1)
        return score[np.arange(len(unit)), home][:, None] - score <= self.margin[home]

    def encode(self, unit: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Residual codes and the distance between each vector and what its codes say."""
        rest = unit - self.centres[cell]
        codes = np.stack([v.nearest(rest[:, p], b) for p, b in zip(self.parts, self.codebooks)], axis=1)
        for m, (part, book) in enumerate(zip(self.parts, self.codebooks)):
            rest[:, part] -= book[codes[:, m]]
        return codes.astype(np.uint8), np.sqrt((rest**2).sum(axis=1))

    def estimate(self, queries: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of whole queries with coded vectors, from one table per query and subspace."""
        total = np.repeat((queries @ self.centres[cell])[:, None], len(codes), axis=1)
        for m, (part, book) in enumerate(zip(self.parts, self.codebooks)):
            total += np.take(queries[:, part] @ book.T, codes[:, m], axis=1)
        return total


def link_vectors(vectors: DataFrame, threshold: float = 0.95, sigmas: float = 4.0) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``: (vec_id, n_links, component_id).

    One row per row of ``vectors`` (vec_id, embedding): the number of others linked
    directly and the smallest ``vec_id`` reachable by links.  Vectors that are null,
    zero or hold null or non-finite components link with nothing, and vectors of
    different dimensions not with each other.  Other columns are ignored.

    Equal vectors are compared once.  Each vector probes the lists of all cells that
    linked vectors are likely in: a link is missed only if it shifts the choice of
    cell by more than ``sigmas`` deviations seen from both ends (none can be missed
    if that is at least the root of the dimension).  Table look-ups of residual
    codes, with the known coding error allowed for, discard most candidates, and the
    exact cosine decides on the rest.
    """
    found = v.usable(vectors)
    found = stored(found.withColumns({"h": F.xxhash64("vector"), "g": F.xxhash64(F.reverse("vector"), F.lit(1))}), "vectors")
    alone = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(found.select("vec_id"), "vec_id", "left_anti")
    alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sizes = [d for d, _ in v.dimensions(found)]
    linked = [_link(found.where(F.size("vector") == d), d, threshold, sigmas) for d in sizes]
    return reduce(DataFrame.unionByName, linked, alone)


def _link(found: DataFrame, dimension: int, threshold: float, sigmas: float) -> DataFrame:
    """``link_vectors`` for vectors of one dimension with their hashes ``h`` and ``g``."""
    classes = found.groupBy("h", "g").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.min_by("vector", "vec_id").alias("vector")
    )
    classes = stored(classes, "vector-classes")
    total = classes.count()

    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    _, points = v.sample(classes.select(F.col("id").alias("vec_id"), "vector"))
    index = classes.sparkSession.sparkContext.broadcast(Quantiser(unit(points), v.cell_count(total), threshold, sigmas))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                whole = np.stack(part["vector"])
                row, cell = np.nonzero(index.value.probes(unit(whole)))
                home = v.nearest(unit(whole), index.value.centres)
                body = np.array([v.to_bytes(x) for x in whole], object)
                yield pd.DataFrame(
                    {"id": part["id"].to_numpy()[row], "n": part["n"].to_numpy()[row], "cell": cell, "home": home[row], "body": body[row]}
                )

    probes = stored(classes.select("id", "n", "vector").mapInPandas(place, "id long, n long, cell int, home int, body binary"), "probes")
    lists, queries = v.tiled(probes.where("cell = home"), probes, "id", TILE)

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"id": [], "root": [], "links": []}, dtype="int64")
        quantiser, cell = index.value, int(rows["cell"].iloc[0])
        kept, query = unit(v.from_bytes(rows["body"], dimension)), unit(v.from_bytes(asked["body"], dimension))
        codes, error = quantiser.encode(kept, np.full(len(kept), cell))
        ids, others = rows["id"].to_numpy(), asked["id"].to_numpy()
        pairs = []
        for at in range(0, len(query), 256):
            close = quantiser.estimate(query[at : at + 256], cell, codes) + error >= threshold - 1e-9
            q, x = np.nonzero(close & (others[at : at + 256, None] != ids))
            for s in range(0, len(q), 65536):
                i, j = q[s : s + 65536] + at, x[s : s + 65536]
                exact = np.einsum("ij,ij->i", query[i], kept[j]) >= threshold
                pairs.append((i[exact], j[exact]))
        q, x = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, int)]) for k in (0, 1))
        # The other end counts the link itself if it probes this one's cell.
        linked, at = np.unique(x, return_inverse=True)
        back = quantiser.probes(kept[linked])[at, asked["home"].to_numpy()[q]] if len(x) else np.zeros(0, bool)
        nodes, node = np.unique(np.concatenate([others, ids]), return_inverse=True)
        a, b = node[: len(others)][q], node[len(others) :][x]
        links = np.bincount(a, rows["n"].to_numpy()[x], len(nodes))
        links += np.bincount(b[~back], asked["n"].to_numpy()[q[~back]], len(nodes))
        used = np.flatnonzero(np.bincount(a, minlength=len(nodes)) + np.bincount(b, minlength=len(nodes)))
        return pd.DataFrame(
            {"id": nodes[used], "root": nodes[local_roots(a, b, len(nodes))[used]], "links": links[used].astype(np.int64)}
        )

    key = ["cell", "i", "j"]
    links = lists.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(compare, "id long, root long, links long")
    links = stored(links, "vector-links")
    reached = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = classes.drop("vector").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    result = result.join(reached, "id", "left").select(
        "h",
        "g",
        "n",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = join_groups(found.select("vec_id", "h", "g"), stored(result, "vectors-linked"), ["h", "g"])
    return linked.select("vec_id", "n_links", "component_id")
