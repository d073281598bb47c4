"""Random forest that grows all its trees together, one job per level.

The rows stay in memory as blocks of binned features.  For each level, tasks count both
classes per tree, node, tried feature and bin.  These counts, whose size doesn't depend
on the number of rows, are added up and turned into splits tree by tree in other tasks;
only the splits come back.

Each tree weighs the rows by its own Poisson draws, tries a random choice of features at
every node and lowers the Gini impurity most.  A forest's probability is the mean share
of class 1 in the leaves that a row reaches.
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

from wagerwise.operators.boosting import BINS, binned_features

#: Rows that a task counts at once.
BLOCK = 100_000

#: Fewer rows than this are not worth another task.
TASK_ROWS = 5_000


class ForestTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds ``probability`` to rows with a ``features`` vector.

    All trees are complete: ``splits`` has a feature for each inner node, level by
    level, ``cuts`` the last bin that goes left, ``leaves`` the share of class 1 below.
    """

    limits = Param(Params._dummy(), "limits", "upper limits of each feature's bins but the last")
    splits = Param(Params._dummy(), "splits", "features of each tree's inner nodes")
    cuts = Param(Params._dummy(), "cuts", "last bins that go left")
    leaves = Param(Params._dummy(), "leaves", "share of class 1 in each leaf")
    importances = Param(Params._dummy(), "importances", "share of each feature in the reduction of impurity")

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault("importances"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        limits = [np.array(own) for own in self.getOrDefault("limits")]
        splits, cuts = (np.array(self.getOrDefault(name), np.int16) for name in ("splits", "cuts"))
        leaves = np.array(self.getOrDefault("leaves"))

        def probability(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=float)
            x = np.stack(rows)
            flat = np.stack([np.searchsorted(own, x[:, i]) for i, own in enumerate(limits)], 1).astype(np.uint8).ravel()
            first, total = np.arange(len(x)) * len(limits), np.zeros(len(x))
            for split, cut, leaf in zip(splits, cuts, leaves):
                node = np.zeros(len(x), np.int64)
                while node[0] < len(split):
                    node = 2 * node + 1 + (flat[first + split[node]] > cut[node])
                total += leaf[node - len(split)]
            return pd.Series(total / len(leaves))

        p = F.pandas_udf(probability, "double")(vector_to_array("features"))
        scored = dataset.withColumn("probability", p)
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("probability"), F.col("probability"))))


class RandomForest(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits ``ForestTrees`` to rows with a ``features`` vector and a ``label`` of 0 or 1.

    Every node tries the square root of the number of features, rounded up.
    """

    trees = Param(Params._dummy(), "trees", "number of trees")
    depth = Param(Params._dummy(), "depth", "levels of splits in a tree")
    seed = Param(Params._dummy(), "seed", "seed of all random choices")

    @keyword_only
    def __init__(self, *, trees: int = 200, depth: int = 10, seed: int = 42):
        super().__init__()
        self._set(**{"trees": trees, "depth": depth, "seed": seed, **self._input_kwargs})

    def _fit(self, dataset: DataFrame) -> ForestTrees:
        trees, depth, seed = (self.getOrDefault(name) for name in ("trees", "depth", "seed"))
        rows, n, limits = binned_features(dataset, seed)
        width, most, codes = len(limits), BLOCK, 2 * BINS
        tried = math.ceil(math.sqrt(width))
        # How often a tree takes a row, for each value of a random 16-bit number.
        chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
        draws = np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

        # Functions that run in tasks stand here, so that they travel without this module.
        def to_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Twice the bin of each feature, plus the row's class."""
            for batch in batches:
                if len(batch):
                    x = np.stack(batch["x"])
                    binned = np.stack([np.searchsorted(own, x[:, i]) for i, own in enumerate(limits)], 1)
                    code = (2 * binned + batch["label"].to_numpy(int)[:, None]).astype(np.uint8)
                    yield pd.DataFrame({"codes": [code.tobytes()]})

        def join_blocks(task: int, parts) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            held, size, number = [], 0, 0
            for part in parts:
                held.append(part["codes"])
                size += len(part["codes"]) // width
                if size >= most:
                    yield (task, number), np.frombuffer(b"".join(held), np.uint8)
                    held, size, number = [], 0, number + 1
            if held:
                yield (task, number), np.frombuffer(b"".join(held), np.uint8)

        def count(split: np.ndarray, cut: np.ndarray, level: int, slots: np.ndarray, features: list[np.ndarray]):
            """Rows of each tree per open node, tried feature, bin and class."""

            def add(blocks) -> Iterator[tuple[int, np.ndarray]]:
                totals = [np.zeros(len(own) * tried * codes, np.int32) for own in features]
                for name, flat in blocks:
                    for tree, own in enumerate(features):
                        if not len(own):
                            continue
                        random = np.random.default_rng((seed, tree, *name))
                        times = draws[random.integers(0, 1 << 16, len(flat) // width, np.uint16)]
                        taken = np.flatnonzero(times)
                        first, node = taken * width, np.zeros(len(taken), np.int64)
                        for _ in range(level):
                            node = 2 * node + 1 + (flat[first + split[tree][node]] > cut[tree][node])
                        slot = slots[tree][node - (1 << level) + 1]
                        is_open = np.flatnonzero(slot >= 0)
                        slot, first = slot[is_open], first[is_open]
                        key = flat[first[:, None] + own[slot]] + (slot[:, None] * tried + np.arange(tried)) * codes
                        weights = np.repeat(times[taken[is_open]], tried)
                        totals[tree] += np.bincount(key.ravel(), weights, len(totals[tree])).astype(np.int32)
                for tree, total in enumerate(totals):
                    if len(total):
                        yield tree, total

            return add

        def choose(features: list[np.ndarray]):
            """Per tree and open node: best feature, last bin to the left, gain, and both sides' rows and share of class 1."""

            def best(counted) -> Iterator[tuple]:
                sums: dict[int, np.ndarray] = {}
                for tree, total in counted:
                    sums[tree] = sums[tree] + total if tree in sums else total.astype(np.int64)
                for tree, total in sums.items():
                    left = total.reshape(-1, tried, codes // 2, 2).cumsum(2).astype(float)
                    whole = left[:, :, -1:]
                    right = whole - left
                    purity = lambda side: (side**2).sum(3) / np.maximum(side.sum(3), 1)
                    both = (left.sum(3) > 0) & (right.sum(3) > 0)
                    gain = np.where(both, purity(left) + purity(right) - purity(whole), 0).reshape(len(left), -1)
                    at, found = np.arange(len(left)), gain.argmax(1)
                    which, last = found // (codes // 2), found % (codes // 2)
                    sides = np.stack([left[at, which, last], right[at, which, last]], 1)
                    gain = gain[at, found]
                    # What rounding leaves of no gain at all is none.
                    none = gain <= 1e-12 * whole[:, 0, 0].sum(1)
                    sides[none, 0], sides[none, 1], gain[none] = whole[none, 0, 0], 0, 0
                    yield tree, features[tree][at, which], last, gain, sides

            return best

        tasks = min(dataset.sparkSession.sparkContext.defaultParallelism, math.ceil(n / TASK_ROWS))
        blocks = rows.mapInPandas(to_codes, "codes binary").repartition(tasks).rdd.mapPartitionsWithIndex(join_blocks)
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        # Nodes that are not split send all rows to the left.
        split = np.zeros((trees, (1 << depth) - 1), np.int16)
        cut = np.full(split.shape, codes, np.int16)
        leaves, gains = np.zeros((trees, 1 << depth)), np.zeros((trees, width))
        open_nodes = [np.zeros(1, np.int64)] * trees
        for level in range(depth):
            random = np.random.default_rng((seed, level))
            slots = np.full((trees, 1 << level), -1, np.int32)
            features = []
            for tree, own in enumerate(open_nodes):
                slots[tree, own] = np.arange(len(own))
                features.append(random.random((len(own), width)).argsort(1)[:, :tried])
            counted = blocks.mapPartitions(count(split, cut, level, slots, features))
            found = counted.partitionBy(tasks).mapPartitions(choose(features)).collect()
            nodes, open_nodes = open_nodes, [np.zeros(0, np.int64)] * trees
            for tree, feature, last, gain, sides in found:
                own, size = nodes[tree], sides.sum(2)
                share = sides[:, :, 1] / np.maximum(size, 1)
                below = 1 << (depth - level - 1)
                leaves[tree, 2 * own * below] = share[:, 0]
                divided = np.flatnonzero(gain > 0)
                at = own[divided] + (1 << level) - 1
                leaves[tree, (2 * own[divided] + 1) * below] = share[divided, 1]
                split[tree, at], cut[tree, at] = feature[divided], 2 * last[divided] + 1
                np.add.at(gains[tree], feature[divided], gain[divided])
                children = 2 * own[divided][:, None] + np.arange(2)
                open_nodes[tree] = children[(share[divided] > 0) & (share[divided] < 1)]
            if not any(map(len, open_nodes)):
                break
        blocks.unpersist()
        gains = (gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)).sum(0)
        model = ForestTrees()
        return model._set(
            limits=[own.tolist() for own in limits],
            splits=split.tolist(),
            cuts=(cut // 2).tolist(),
            leaves=leaves.tolist(),
            importances=(gains / (gains.sum() or 1)).tolist(),
        )
