"""SMOTE-style balancing of the training set with distributed neighbour search.

New minority rows are ``x + g (y - x)`` for a minority row ``x``, one of its
nearest minority neighbours ``y`` and a gap ``g`` in [0, 1).  All choices are
seeded hashes, so the result does not depend on partitioning.

Neighbours are searched cell by cell.  One pivot row for every ``BLOCK`` minority
rows splits the minority class into cells, each row belonging to the cell of its
nearest pivot, so cells keep their size as the class grows:

* approximate search (``lsh_oversample``) compares a row only with the rows of
  its ``n_probe`` nearest cells, like an inverted-file index;
* exact search (``smote_oversample``) starts from that result, whose k-th
  distance ``r`` bounds the true k-th distance, and asks every cell ``c`` that
  the triangle inequality cannot exclude: ``d(x, pivot_c) - radius_c <= r``.
  The true neighbours all lie in those cells, so the result is exact.  With
  many features the bound excludes few cells, and the work approaches a
  comparison of all pairs.  Cells are then asked ``WIDE`` blocks at a time, so
  that few copies of a row travel, and a pair costs little more than one product
  in single precision; only pairs that may lie within ``r`` are measured exactly.

Distances are computed by NumPy for bounded blocks of rows, and each block passes
on no more than the ``k`` nearest rows of every row that asks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.functions.constants import LABEL, MODEL_FEATURES, SEED
from wagerwise.operators.ranking import hash_bucket, running_sums
from wagerwise.workspace import cut_lineage

#: Rows that a block holds on average, and that one task compares with another such block.
BLOCK = 4096

#: Blocks that rows ask together once their reach is known.
WIDE = 8

#: Questions to cells that a task holds at once.
PORTION = 10_000


def _vector(cols: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def _pivots(points: DataFrame, n: int, seed: int) -> np.ndarray:
    """Deterministic pivot rows: the ones with the smallest seeded hashes, one for every ``BLOCK`` rows."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit("pivot"))
    rows = points.select("v", h.alias("_h"), "id").orderBy("_h", "id").limit(math.ceil(n / BLOCK)).collect()
    return np.array([r["v"] for r in rows])


def nearest_neighbours(
    points: DataFrame,
    k: int,
    exact: bool = True,
    n_probe: int = 6,
    seed: int = SEED,
    queries: DataFrame | None = None,
) -> DataFrame:
    """``k`` nearest other rows of every row: ``id``, ``nbrs`` array of (d, nid), nearest first.

    ``points`` has ``id`` (unique) and ``v`` (array<double>); ``queries`` are those of
    its rows that need neighbours, by default all.
    """
    n = points.count()
    queries = points if queries is None else queries
    kind = points.schema["id"].dataType.simpleString()
    if n < 2:
        return queries.select("id", F.lit(None).cast(f"array<struct<d:double,nid:{kind}>>").alias("nbrs")).limit(0)
    pivots = _pivots(points, n, seed)

    portion, size, wide = PORTION, BLOCK, WIDE

    # Functions that run in tasks stand here, so that they travel without this module.
    def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = squares(np.stack(batch["v"]), pivots)
                packed = [np.asarray(v, float).tobytes() for v in batch["v"]]
                yield batch.assign(v=packed, cell=away.argmin(1), away=np.sqrt(away.min(1)))

    cells = cut_lineage(points.select("id", "v").mapInPandas(assign, f"id {kind}, v binary, cell int, away double"))
    facts = cells.groupBy("cell").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    radius, blocks = np.full(len(pivots), -np.inf), np.ones(len(pivots), np.int64)
    for r in facts:
        radius[r["cell"]], blocks[r["cell"]] = r["radius"], math.ceil(r["n"] / BLOCK)

    # Blocks are numbered cell by cell.
    cell_of, first_block = np.repeat(np.arange(len(pivots)), blocks), np.cumsum(blocks) - blocks

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The blocks that each row asks: those of the nearest cells, or several at a time all within its reach ``r``."""
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["v"])
            away = np.sqrt(squares(x, pivots))
            if "r" in batch:
                # Rounding may make distances differ slightly; a wider reach costs nothing but time.
                far = batch["r"].fillna(np.inf).to_numpy() + 1e-6 * (1 + np.abs(x).max())
                asked = (away - radius <= far[:, None])[:, cell_of]
                asked = np.logical_or.reduceat(asked, np.arange(0, len(cell_of), wide), axis=1)
            else:
                far, asked = np.full(len(batch), np.inf), np.zeros(away.shape, bool)
                np.put_along_axis(asked, np.argsort(away, axis=1, kind="stable")[:, :n_probe], True, axis=1)
                asked = asked[:, cell_of]
            row, block = np.nonzero(asked)
            names = batch["id"].to_numpy()
            # A row may ask many blocks, so its copies leave in small portions.
            for at in range(0, len(row), portion):
                own = row[at : at + portion]
                packed = [v.tobytes() for v in x[own]]
                yield pd.DataFrame({"id": names[own], "v": packed, "far": far[own], "block": block[at : at + portion]})

    def compare(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(rows):
            return pd.DataFrame({"id": [], "d": [], "nid": []})
        x, y = (np.frombuffer(b"".join(side["v"])).reshape(len(side), -1) for side in (asking, rows))
        own, names, far = asking["id"].to_numpy(), rows["nid"].to_numpy(), asking["far"].to_numpy() ** 2
        xx, yy = (x * x).sum(1), (y * y).sum(1)
        # Where all reaches are known, single precision is enough to find the pairs worth measuring.
        single = np.isfinite(far).all() and max(xx.max(), yy.max()) < 1e30
        real = np.float32 if single else np.float64
        slack = np.finfo(real).eps * (x.shape[1] + 4)
        # One product gives |x|^2 + |y|^2 - 2xy for all pairs, less what rounding may have added.
        left = np.column_stack([-2 * x, xx * (1 - slack), np.ones(len(x))]).astype(real)
        right = np.column_stack([y, np.ones(len(y)), yy * (1 - slack)]).astype(real)
        far = (far * (1 + slack)).astype(real)

        def nearest(i: np.ndarray, j: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, ...]:
            order = np.lexsort((names[j], d, i))
            i = i[order]
            kept = np.arange(len(i)) - np.searchsorted(i, i) < k
            return i[kept], j[order][kept], d[order][kept]

        found, held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
        for start in range(0, len(y), size):
            some = right[start : start + size].T.copy()
            last = min(k, some.shape[1] - 1)
            for at in range(0, len(x), 128):
                rough, limit = left[at : at + 128] @ some, far[at : at + 128]
                if not single:
                    # A row may find itself, so one more than k are taken.
                    most = np.partition(rough, last, axis=1)[:, last]
                    limit = np.minimum(limit, most + 2 * slack * (xx[at : at + 128] + yy.max()))
                i, j = np.divmod(np.flatnonzero(rough <= limit[:, None]), some.shape[1])
                i, j = i + at, j + start
                other = own[i] != names[j]
                i, j = i[other], j[other]
                d = np.sqrt(((x[i] - y[j]) ** 2).sum(1))
                finite = np.isfinite(d)
                found.append((i[finite], j[finite], d[finite]))
                held += len(i)
                if held > 100 * size:
                    found, held = [nearest(*map(np.concatenate, zip(*found)))], 0
        i, j, d = nearest(*map(np.concatenate, zip(*found)))
        return pd.DataFrame({"id": own[i], "d": d, "nid": names[j]})

    def search(asked: DataFrame, together: int = 1) -> DataFrame:
        """The ``k`` nearest in all blocks, taken so many ``together``, that a row asks."""
        asked = cut_lineage(asked.mapInPandas(probe, f"id {kind}, v binary, far double, block int"))
        # Popular blocks are copied, so that no task gets more than a few blocks of asking rows.
        crowds = asked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / (4 * size)).cast("int").alias("parts"))
        spread = F.xxhash64("id", F.lit(seed))
        in_cell = F.pmod(spread, F.element_at(F.lit(blocks), F.col("cell") + 1))
        block = F.floor((F.element_at(F.lit(first_block), F.col("cell") + 1) + in_cell) / together).cast("int")
        rows = cells.select(F.col("id").alias("nid"), "v", block.alias("block")).join(crowds, "block")
        rows = rows.select("nid", "v", F.col("block").alias("of"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_part"))
        asking = asked.join(crowds, "block").withColumn("part", F.pmod(spread, F.col("parts")).cast("int"))
        return (
            asking.select("id", "v", "far", "block", "part")
            .groupBy("block", "part")
            .cogroup(rows.groupBy("of", "of_part"))
            .applyInPandas(compare, f"id {kind}, d double, nid {kind}")
        )

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("id").orderBy("d", "nid"))
        top = found.withColumn("_r", rank).where(F.col("_r") <= k)
        return top.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("d", "nid"))).alias("nbrs"))

    if exact and len(pivots) > n_probe:
        # A rough reach is enough: every block within it is asked again.
        n_probe = 2
    near = best(search(queries.select("id", "v")))
    if len(pivots) <= n_probe:
        return near
    near = cut_lineage(near)
    full = F.size("nbrs") >= min(k, n - 1)
    reach = near.where(full).select("id", F.element_at("nbrs", -1)["d"].alias("r"))
    again = queries.select("id", "v").join(reach, "id", "left")
    if exact:
        return best(search(again, wide))
    # Rows whose cells held fewer than k others ask all cells.
    return near.where(full).unionByName(best(search(again.where("r is null"), wide)))


def _minority(train: DataFrame, label: str) -> tuple[int | None, int, int]:
    sizes = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None, 0, 0
    (lo_label, lo_n), (_, hi_n) = sorted(sizes.items(), key=lambda kv: (kv[1], kv[0]))
    return lo_label, lo_n, hi_n


def oversample(
    train: DataFrame,
    k: int = 5,
    exact: bool = True,
    pick_from: int | None = None,
    features: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Balanced training set: originals plus synthetic minority rows.

    ``k`` neighbours are searched per minority row; a synthetic row uses one
    of the nearest ``pick_from`` (default ``k``).
    """
    features = list(features)
    originals = train.select(
        F.lit("original").alias("row_kind"), "customer_id", F.col(label).cast("int").alias(label), *features
    )
    minority, n_min, n_maj = _minority(train, label)
    m = n_maj - n_min
    if minority is None or m == 0:
        return originals
    k_eff = min(k, n_min - 1)
    pick = min(pick_from or k, k_eff) if k_eff > 0 else 0
    pts = train.where(F.col(label) == minority).select(F.col("customer_id").alias("id"), _vector(features).alias("v"))
    # Spread the m new rows evenly over the minority rows, in seeded-hash order.
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit("base"))
    ranked = running_sums(
        pts.select("id", "v", h.alias("_h"), F.lit(1).alias("_one")),
        [],
        hash_bucket(F.col("_h")),
        [F.col("_h"), F.col("id")],
        ["_one"],
        prefix="_rank",
    )
    per, extra = divmod(m, n_min)
    copies = (F.lit(per) + F.when(F.col("_rank_one") <= extra, 1).otherwise(0)).cast("int")
    bases = ranked.select("id", "v", copies.alias("_copies")).where(F.col("_copies") > 0)
    if pick > 0:
        bases = cut_lineage(bases)
        nbrs = nearest_neighbours(pts, k_eff, exact=exact, seed=seed, queries=bases)
        bases = bases.join(nbrs, "id")
    syn = bases.select("id", "v", *(["nbrs"] if pick > 0 else []), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_j"))
    gap = (
        F.pmod(F.xxhash64(F.col("id"), F.col("_j"), F.lit(seed), F.lit("gap")), F.lit(1 << 53)).cast("double")
        / F.lit(float(1 << 53))
    )
    if pick > 0:
        choices = F.least(F.lit(pick), F.size("nbrs"))
        choice = F.pmod(F.xxhash64(F.col("id"), F.col("_j"), F.lit(seed), F.lit("nbr")), choices).cast("int")
        syn = syn.select("id", "v", gap.alias("_g"), F.element_at("nbrs", choice + 1)["nid"].alias("nid"))
        syn = syn.join(pts.select(F.col("id").alias("nid"), F.col("v").alias("nv")), "nid")
        new_v = F.zip_with("v", "nv", lambda a, b: a + F.col("_g") * (b - a))
    else:
        syn = syn.select("id", "v")
        new_v = F.col("v")
    synthetic = syn.select(new_v.alias("_nv")).select(
        F.lit("synthetic").alias("row_kind"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(minority).cast("int").alias(label),
        *[F.col("_nv")[i].alias(c) for i, c in enumerate(features)],
    )
    return originals.unionByName(synthetic)
