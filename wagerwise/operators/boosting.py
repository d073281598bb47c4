"""Gradient-boosted trees that grow from sums over binned features.

Every feature value becomes the number of its bin once, and the rows stay in memory
as blocks of such numbers.  For each level of a tree, tasks sum up what is still
unexplained per node, feature and bin.  These sums, whose size doesn't depend on the
number of rows, decide the next splits.

The first tree fits the classes (-1 and 1), later ones the gradient of the logistic
loss; splits reduce the variance most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.workspace import shared_dir

#: Bins of a feature.
BINS = 32

#: Rows from which the limits of the bins are chosen; smaller tables are read whole.
SAMPLE = 10_000

#: Fewer rows than this are not worth another task.
TASK_ROWS = 20_000

#: Trees after which the state of the rows is written, so that its history stays short.
HISTORY = 40


def bin_limits(values: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Upper limits of all bins but the last: between all values if they are few, else of about equal counts."""
    found, counts = np.unique(values, return_counts=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(found) <= bins:
        return middles
    limits, share = [], len(values) / bins
    below = np.cumsum(counts)
    for middle, here, following in zip(middles, below, below[1:]):
        target = share * (len(limits) + 1)
        if abs(here - target) < abs(following - target):
            limits.append(middle)
    return np.array(limits)


def binned_features(dataset: DataFrame, seed: int) -> tuple[DataFrame, int, list[np.ndarray]]:
    """The rows as ``label`` and array ``x``, their number, and the limits of each feature's bins."""
    rows = dataset.select("label", vector_to_array("features").alias("x"))
    n = rows.count()
    if n == 0:
        raise ValueError("no rows to learn from")
    sample = rows if n <= SAMPLE else rows.sample(SAMPLE / n, seed=seed)
    return rows, n, [bin_limits(values) for values in np.array([r["x"] for r in sample.select("x").collect()]).T]


class BoostedTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds ``probability`` to rows with a ``features`` vector.

    All trees are complete: ``splits`` has a feature for each inner node, level by
    level, ``limits`` the greatest value that goes left, ``leaves`` the values below.
    """

    splits = Param(Params._dummy(), "splits", "features of each tree's inner nodes")
    limits = Param(Params._dummy(), "limits", "greatest values that go left")
    leaves = Param(Params._dummy(), "leaves", "what each leaf adds to the margin")
    importances = Param(Params._dummy(), "importances", "share of each feature in the reduction of variance")

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault("importances"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        splits, limits, leaves = (np.array(self.getOrDefault(name)) for name in ("splits", "limits", "leaves"))

        def probability(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=float)
            x = np.stack(rows)
            flat, first, margin = x.ravel(), np.arange(len(x)) * x.shape[1], np.zeros(len(x))
            for split, limit, leaf in zip(splits, limits, leaves):
                node = np.zeros(len(x), np.int64)
                while node[0] < len(split):
                    node = 2 * node + 1 + (flat[first + split[node]] > limit[node])
                margin += leaf[node - len(split)]
            return pd.Series(1 / (1 + np.exp(-2 * margin)))

        p = F.pandas_udf(probability, "double")(vector_to_array("features"))
        scored = dataset.withColumn("probability", p)
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("probability"), F.col("probability"))))


class TreeBoosting(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits ``BoostedTrees`` to rows with a ``features`` vector and a ``label`` of 0 or 1."""

    rounds = Param(Params._dummy(), "rounds", "number of trees")
    depth = Param(Params._dummy(), "depth", "levels of splits in a tree")
    step = Param(Params._dummy(), "step", "weight of all trees but the first")
    seed = Param(Params._dummy(), "seed", "seed of the sample behind the bins")

    @keyword_only
    def __init__(self, *, rounds: int = 200, depth: int = 5, step: float = 0.1, seed: int = 42):
        super().__init__()
        self._set(**{"rounds": rounds, "depth": depth, "step": step, "seed": seed, **self._input_kwargs})

    def _fit(self, dataset: DataFrame) -> BoostedTrees:
        rounds, depth, step, seed = (self.getOrDefault(name) for name in ("rounds", "depth", "step", "seed"))
        spark, bins = dataset.sparkSession, BINS
        shared_dir(spark)
        rows, n, limits = binned_features(dataset, seed)
        width = len(limits)

        # Functions that run in tasks stand here, so that they travel without this module.
        def place(pairs: np.ndarray, split: np.ndarray, last: np.ndarray, levels: int) -> np.ndarray:
            """The node that each row reaches after so many levels, counted from the left."""
            node = np.zeros(pairs.shape[1], np.uint8 if depth <= 8 else np.int64)
            for level in range(levels):
                right = np.zeros(len(node), bool)
                for i in range(1 << level):
                    at = i + (1 << level) - 1
                    pair = pairs[split[at] // 2]
                    right |= (node == i) & ((pair % bins if split[at] % 2 else pair // bins) > last[at])
                node = 2 * node + right
            return node

        def to_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    columns = np.stack(batch["x"]).T
                    binned = np.zeros((width + width % 2, len(batch)), np.uint16)
                    for i, own in enumerate(limits):
                        binned[i] = np.searchsorted(own, columns[i])
                    # Two features share a number, which halves the work of counting.
                    pairs = binned[::2] * bins + binned[1::2]
                    sign = (2 * batch["label"].to_numpy() - 1).astype(np.int8)
                    yield pd.DataFrame({"bins": [pairs.tobytes()], "sign": [sign.tobytes()]})

        def start(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            sign = np.frombuffer(row["sign"], np.int8)
            return np.frombuffer(row["bins"], np.uint16).reshape(-1, len(sign)), sign, np.zeros(len(sign))

        def sums(split: np.ndarray, last: np.ndarray, level: int, chosen: np.ndarray, first: bool):
            """Rows and residuals per parent, feature and bin, of the one child chosen from each parent."""
            parents = len(chosen)
            size = bins * bins * parents

            def add(blocks) -> Iterator[np.ndarray]:
                total = np.zeros((2, (width + 1) // 2, size))
                for pairs, sign, margin in blocks:
                    node = place(pairs, split, last, level)
                    if level:
                        kept = np.flatnonzero(chosen[node >> 1] == node)
                        pairs, sign, margin, node = pairs[:, kept], sign[kept], margin[kept], node[kept] >> 1
                    residual = sign.astype(float) if first else 4 * sign / (1 + np.exp(2 * sign * margin))
                    node = node.astype(np.int64) * (bins * bins)
                    for i, pair in enumerate(pairs):
                        key = node + pair
                        total[0, i] += np.bincount(key, minlength=size)
                        total[1, i] += np.bincount(key, residual, size)
                total = total.reshape(2, -1, parents, bins, bins)
                both = np.stack([total.sum(4), total.sum(3)], 2).reshape(2, -1, parents, bins)
                yield both[:, :width].transpose(0, 2, 1, 3)

            return add

        def moved(split: np.ndarray, last: np.ndarray, leaf: np.ndarray):
            return lambda block: (*block[:2], block[2] + leaf[place(block[0], split, last, depth)])

        tasks = min(spark.sparkContext.defaultParallelism, math.ceil(n / TASK_ROWS))
        blocks = rows.mapInPandas(to_bins, "bins binary, sign binary").repartition(tasks)
        state = blocks.rdd.map(start).persist(StorageLevel.MEMORY_AND_DISK)
        trees, gains, before = [], np.zeros(width), None
        for tree in range(rounds):
            split, last = np.zeros((1 << depth) - 1, np.int64), np.full((1 << depth) - 1, bins)
            chosen, found = np.zeros(1, np.int64), None
            for level in range(depth):
                counted = np.sum(state.mapPartitions(sums(split, last, level, chosen, tree == 0)).collect(), axis=0)
                if before is not None:
                    before.unpersist()
                    before = None
                if level:
                    # Only the smaller child of each node was counted; the other has the rest.
                    both = np.empty((2, 1 << level, width, bins))
                    both[:, chosen], both[:, chosen ^ 1] = counted, found - counted
                    counted = both
                found = counted
                feature, cut, gain, leaf, sizes = _best_splits(*found)
                chosen = 2 * np.arange(1 << level) + sizes.argmin(1)
                nodes = slice((1 << level) - 1, (2 << level) - 1)
                split[nodes], last[nodes] = feature, cut
                np.add.at(gains, feature, gain)
            leaf = leaf * (step if tree else 1.0)
            greatest = [float(limits[f][b]) if b < bins else np.finfo(float).max for f, b in zip(split, last)]
            trees.append((split.tolist(), greatest, leaf.tolist()))
            if tree + 1 < rounds:
                before, state = state, state.map(moved(split, last, leaf)).persist(StorageLevel.MEMORY_AND_DISK)
                if (tree + 1) % HISTORY == 0:
                    state.checkpoint()
        state.unpersist()
        model = BoostedTrees()
        splits, greatest, leaves = map(list, zip(*trees))
        return model._set(splits=splits, limits=greatest, leaves=leaves, importances=(gains / (gains.sum() or 1)).tolist())


def _best_splits(count: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each node's best feature and last bin to the left, what they gain, and the means and sizes of both sides.

    The sums are per node, feature and bin.  Nodes that gain nothing send all rows to the left.
    """
    nodes, _, bins = count.shape
    left_n, left = count.cumsum(2), total.cumsum(2)
    all_n, whole = left_n[:, :, -1:], left[:, :, -1:]
    right_n, right = all_n - left_n, whole - left
    share = lambda s, n: s * s / np.maximum(n, 1)
    gain = np.where((left_n > 0) & (right_n > 0), share(left, left_n) + share(right, right_n) - share(whole, all_n), 0)
    best, at = gain.reshape(nodes, -1).argmax(1), np.arange(nodes)
    feature, cut = best // bins, best % bins
    most = gain[at, feature, cut]
    mean = lambda s, n: s[at, feature, cut] / np.maximum(n[at, feature, cut], 1)
    splits = most > 0
    stay = whole[:, 0, 0] / np.maximum(all_n[:, 0, 0], 1)
    sides = np.stack([np.where(splits, mean(left, left_n), stay), np.where(splits, mean(right, right_n), stay)], 1)
    left_size = np.where(splits, left_n[at, feature, cut], all_n[:, 0, 0])
    sizes = np.stack([left_size, all_n[:, 0, 0] - left_size], 1)
    return feature, np.where(splits, cut, bins), np.maximum(most, 0), sides.ravel(), sizes
