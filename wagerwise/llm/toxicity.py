"""Toxicity scores from a sparse logistic regression over hashed word patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.llm.storage import stored
from wagerwise.llm.words import joined, word_hashes, words

#: Weights are looked up by so many bits of a feature's hash.
HASH_BITS = 20

#: Single words, pairs, and pairs with a word skipped between.
PATTERNS = ((0,), (0, 1), (0, 2))


def features(text: str) -> np.ndarray:
    """Hashed indices of a text's word n-grams and skip-grams, with repeats."""
    hashes = word_hashes(words(text))
    return np.concatenate([joined(hashes, p) for p in PATTERNS]) >> np.uint64(64 - HASH_BITS)


class FtrlLogistic:
    """Logistic regression by FTRL-proximal updates.

    Every coordinate has a learning rate of its own, which falls with the
    gradients it has seen, and L1 keeps weights at zero until their evidence
    exceeds it.
    """

    def __init__(self, size: int, alpha: float = 3.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.bias_z, self.bias_n = 0.0, 0.0

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    @property
    def bias(self) -> float:
        return -self.bias_z * self.alpha / (self.beta + self.bias_n**0.5)

    def update(self, at: np.ndarray, label: int) -> None:
        """Learn from one example with the distinct features ``at``."""
        w, bias = self.weights(at), self.bias
        g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g
        self.bias_z += g - ((self.bias_n + g * g) ** 0.5 - self.bias_n**0.5) / self.alpha * bias
        self.bias_n += g * g


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, epochs: int = 2) -> tuple:
    """Fit on ``docs`` with a 0/1 ``toxic`` in ``labels``; returns (indices, weights, bias).

    At most ``max_rows`` labelled documents are used, chosen by the hash of their
    id, which bounds the one task that fits.  Null labels and labels without a
    document are ignored; without any, every weight is zero and the bias too.
    """
    chosen = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").select(F.lit(0).alias("one"), "doc_id", "toxic", "text")

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = [np.unique(features(t)).astype(np.uint32).tobytes() for t in batch.pop("text")]
            yield batch.assign(features=at)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(rows["doc_id"] * 2654435761 % (1 << 32), kind="stable")]
        model = FtrlLogistic(1 << HASH_BITS)
        for _ in range(epochs):
            for at, label in zip(rows["features"], rows["toxic"]):
                model.update(np.frombuffer(at, np.uint32), label)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        return pd.DataFrame({"index": np.append(used, -1), "weight": np.append(weights[used], model.bias)})

    indexed = stored(found.mapInPandas(index, "one int, doc_id long, toxic int, features binary"), "toxicity-features")
    model = indexed.groupBy("one").applyInPandas(fit, "index long, weight double").toPandas().sort_values("index")
    bias = float(model["weight"].iloc[0]) if len(model) else 0.0
    return model["index"].to_numpy(np.int64)[1:], model["weight"].to_numpy(np.float64)[1:], bias


def learned(model: tuple) -> bool:
    """Whether a model tells anything about a text; without usable labels it scores all 0.5."""
    index, _, bias = model
    return len(index) > 0 or bias != 0


def score_toxicity(docs: DataFrame, model: tuple, column: str = "score") -> DataFrame:
    """``docs`` with a ``column`` from 0 to 1, higher for texts likelier to be toxic.

    Only ``text`` counts; null and empty texts get the score of the bias alone.
    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index, weight, bias = shared.value
        weights = np.zeros(1 << HASH_BITS)
        weights[index] = weight
        used = weights != 0
        for texts in columns:
            sums = []
            for text in texts:
                at = features(text or "")
                sums.append(weights[np.unique(at[used[at]])].sum())
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + bias, -35, 35))))

    return docs.withColumn(column, F.pandas_udf(score, "double")("text"))
