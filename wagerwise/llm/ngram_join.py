"""Join near-equal texts by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.llm.groups import components, join_groups, local_roots, with_least
from wagerwise.llm.storage import stored
from wagerwise.llm.words import joined, mix, word_hashes, words

#: MinHash values: bands that each must agree on all their values to make two texts candidates.
BANDS, BAND_VALUES = 30, 5

#: Texts that one side of a comparison block holds.
BLOCK = 512

_FACTORS = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str, size: int) -> np.ndarray:
    """Distinct hashed runs of ``size`` words, sorted; a shorter text is one run of all its words."""
    hashes = word_hashes(words(text))
    return np.unique(joined(hashes, tuple(range(min(size, len(hashes)))))) if len(hashes) else hashes


def minhash(grams: np.ndarray) -> np.ndarray:
    """The smallest 32-bit value of the set under each of the hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(grams), 256):
        values = (grams[at : at + 256, None] * _FACTORS) >> np.uint64(32)
        np.minimum(least, values.min(axis=0).astype(np.uint32), out=least)
    return least


@lru_cache
def needed_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For each number of compared values, the matches below which a pair is given up.

    With a uniform prior, after m matches in n values the similarity reaches the
    threshold with the probability that n + 1 draws of it give at most m hits.
    """
    needed = []
    for n in range(len(_FACTORS) + 1):
        chance, m = (1 - threshold) ** (n + 1), 0
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def likely_pairs(left: np.ndarray, right: np.ndarray, same: bool, threshold: float, tolerance: float) -> tuple:
    """Pairs of rows that survive all steps of the comparison of their MinHash values."""
    a, b = np.triu_indices(len(left), 1) if same else np.indices((len(left), len(right))).reshape(2, -1)
    matches, needed = np.zeros(len(a), np.int16), needed_matches(threshold, tolerance)
    for at in range(0, left.shape[1], BAND_VALUES * 2):
        end = min(at + BAND_VALUES * 2, left.shape[1])
        for k in range(at, end):
            matches += left[a, k] == right[b, k]
        alive = matches >= needed[end]
        a, b, matches = a[alive], b[alive], matches[alive]
    return a, b


def exact_links(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs (a, b) of sets have a Jaccard similarity of at least the threshold."""
    sizes = np.array([len(s) for s in sets])
    if len(a) <= 64:
        common = np.array([len(np.intersect1d(sets[i], sets[j], True)) for i, j in zip(a, b)], np.int64)
    else:
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
        # Shingles of one set alone cannot be common to a pair.
        shared = count[column] > 1
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        rows, row_of = np.unique(a, return_inverse=True)
        others, other_of = np.unique(b, return_inverse=True)
        total = np.zeros((len(rows), len(others)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            span = slice(*np.searchsorted(column, [at, at + 4096]))
            present = np.zeros((len(sets), 4096), np.float32)
            present[owner[span], column[span] - at] = 1
            total += present[rows] @ present[others].T
        common = total[row_of, other_of].astype(np.int64)
    return common >= threshold * (sizes[a] + sizes[b] - common) - 1e-9


def ngram_join(docs: DataFrame, size: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """Link texts whose sets of ``size``-word runs have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs`` (doc_id, text): (doc_id, n_links,
    component_id), the number of other texts linked directly and the smallest
    ``doc_id`` reachable by links.  Case, punctuation and white space do not count.
    A text with fewer words is one run of all of them; texts without words, null
    ones included, link with nothing.  Other columns are ignored.

    Texts with equal sets are one class and are compared once.  Classes that agree
    on a band of MinHash values become candidates.  Within a group of candidates,
    values are compared step by step, and a pair is given up as soon as the
    posterior probability that it reaches the threshold falls below ``tolerance``;
    the rest is verified exactly.  Large groups are compared in blocks that emit
    sums and a spanning forest, never pairs.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = shingles(text, size)
                if not len(grams):
                    out.append((doc_id, None, None, None))
                else:
                    values = minhash(grams)
                    keys = joined(values.astype(np.uint64), (0, 1, 2, 3, 4))[::BAND_VALUES]
                    keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                    out.append((doc_id, digest, values.tobytes(), keys))
            yield pd.DataFrame(out, columns=["doc_id", "digest", "signature", "keys"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.mapInPandas(sign, "doc_id long, digest binary, signature binary, keys array<long>")
    signed = stored(signed, "signatures")
    classes = signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"),
        F.count("*").alias("n"),
        F.min_by(F.struct("signature", "keys"), "doc_id").alias("first"),
    )
    classes = stored(classes.select("digest", "id", "n", "first.*"), "classes")

    bands = classes.select("id", F.explode("keys").alias("key"))
    near = with_least(bands, ["key"], "id").select(F.col("id").alias("a"), F.col("least").alias("b"))
    groups = stored(components(near), "candidates")
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    sizes = stored(sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK)), "candidate-sizes")
    members = join_groups(groups, sizes, ["component"]).drop("n")
    members = members.join(classes.select("id", F.col("n").alias("copies"), "signature"), "id")

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(grams=[shingles(t, size).tobytes() for t in batch["text"]])

    # One row stands for all copies, also where an id occurs twice.
    whole = texts.withColumnRenamed("doc_id", "id").join(members, "id").mapInPandas(
        load, "id long, component long, blocks long, copies long, signature binary, grams binary"
    )
    whole = stored(whole, "candidate-texts").dropDuplicates(["id"])
    parts = max(1, int(sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // (4 * BLOCK))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    whole = whole.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiled = whole.withColumns(
        {
            # Small groups share a task's call; each pair of blocks of a large one has its own.
            "lot": F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(parts))).otherwise(
                -1 - F.col("component")
            ),
            "i": F.least("own", "other"),
            "j": F.greatest("own", "other"),
        }
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("component", sort=False):
            if len(group) < 2:
                continue
            ids, copies, own = group["id"].to_numpy(), group["copies"].to_numpy(), group["own"].to_numpy()
            values = np.stack([np.frombuffer(s, np.uint32) for s in group["signature"]])
            same = group["i"].iloc[0] == group["j"].iloc[0]
            left = np.arange(len(ids)) if same else np.flatnonzero(own == group["i"].iloc[0])
            right = left if same else np.flatnonzero(own != group["i"].iloc[0])
            a, b = likely_pairs(values[left], values[right], same, threshold, tolerance)
            a, b = left[a], right[b]
            if not len(a):
                continue
            linked = exact_links([np.frombuffer(g, np.uint64) for g in group["grams"]], a, b, threshold)
            a, b = a[linked], b[linked]
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            found = np.flatnonzero(links)
            out.append(pd.DataFrame({"id": ids, "root": ids[local_roots(a, b, len(ids))], "links": links.astype(int)}).iloc[found])
        return pd.concat(out) if out else pd.DataFrame({"id": [], "root": [], "links": []}, dtype="int64")

    found = stored(tiled.groupBy("lot", "i", "j").applyInPandas(compare, "id long, root long, links long"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = classes.select("digest", "id", "n").join(links, "id", "left").join(reached, "id", "left")
    result = result.select(
        "digest",
        "n",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = join_groups(signed.select("doc_id", "digest"), stored(result, "classes-linked"), ["digest"])
    return linked.select("doc_id", "n_links", "component_id").unionByName(
        signed.where("digest is null").select(
            "doc_id", F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("component_id")
        )
    )
