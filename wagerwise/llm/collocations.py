"""Find phrases whose words occur together far more often than apart."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.llm.chunks import pack_ints, unpack_ints
from wagerwise.llm.groups import join_groups
from wagerwise.llm.storage import stored
from wagerwise.llm.words import joined, mix, word_hashes

#: One word in so many starts a new chunk.
CHUNK_WORDS = 16

#: Distinct chunks that a task counts before it passes them on.
HELD_CHUNKS = 50_000

#: Characters of distinct chunks whose phrases are counted together before they travel.
BLOCK_CHARACTERS = 6 << 20

#: Blocks whose phrases one task can compare at a time.
BLOCKS_PER_BUCKET = 3

#: Bits of a phrase's hash.  Phrases that share one are only spelt out in vain.
KEY_BITS = 48

#: Phrases never reach across these.
BREAKS = ".,;:!?\n\x0b\x0c\r"

_PLAIN = bytes.maketrans((BREAKS + "\t").encode(), b"\n" * len(BREAKS) + b" ")


class _Triggers(dict):
    """Whether a word starts a chunk, which depends on the word alone."""

    def __missing__(self, word: str) -> bool:
        if len(self) >= HELD_CHUNKS:
            self.clear()
        self[word] = starts = zlib.crc32(word.encode()) % CHUNK_WORDS == 0
        return starts


def chunks(text: str, longest: int, starts: dict[str, bool]) -> Iterator[str]:
    """Cut a text where ``starts`` says, each chunk followed by a tab and the first words of what comes next.

    Every phrase of up to ``longest`` words begins in one chunk and is whole in it.
    """
    # Bytes lower-case only A to Z.
    for piece in text.encode().lower().translate(_PLAIN).decode().split("\n"):
        words = [w for w in piece.split(" ") if w]
        if not words:
            continue
        cuts = [i for i, new in enumerate(map(starts.__getitem__, words)) if new and i]
        for a, b in zip([0, *cuts], [*cuts, len(words)]):
            yield " ".join(words[a:b]) + "\t" + " ".join(words[b : b + longest - 1])


class Phrases:
    """All phrases of up to ``longest`` words that begin in the chunks of some rows (lang, chunk, n).

    ``keys`` holds a hash of each phrase's language and words, ``starts`` and
    ``sizes`` where it is among the ``words``, ``rows`` which row it belongs to.
    """

    def __init__(self, rows: pd.DataFrame, longest: int):
        plain = [c.replace("\t", " ").rstrip(" ") for c in rows["chunk"]]
        own = np.array([c.partition("\t")[0].count(" ") + 1 for c in rows["chunk"]], np.int64)
        self.words = " ".join(plain).split(" ")
        lengths = np.array([p.count(" ") + 1 for p in plain], np.int64)
        row = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
        end = np.cumsum(lengths)[row]
        place = np.arange(len(row))
        mine = place < end - lengths[row] + own[row]
        hashes, lang = word_hashes(self.words), word_hashes(rows["lang"].tolist())
        keys, starts, sizes = [], [], []
        for size in range(1, longest + 1):
            whole = np.flatnonzero((mine & (place + size <= end))[: max(0, len(row) - size + 1)])
            key = mix(joined(hashes, tuple(range(size)))[whole] ^ lang[row[whole]])
            keys.append((key >> np.uint64(64 - KEY_BITS)).astype(np.int64))
            starts.append(whole.astype(np.int32))
            sizes.append(np.full(len(whole), size, np.int8))
        self.keys, self.starts, self.sizes = map(np.concatenate, (keys, starts, sizes))
        self.rows = row[self.starts]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join successive batches of one block."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for block, rows in batch.groupby("block", sort=False):
            if held and held[0]["block"].iloc[0] != block:
                yield pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held)


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs per language: (lang, phrase, f).

    Only phrases that occur ``least`` times are returned; the empty phrase counts all words.

    Texts are parsed into chunks that begin at certain words, so copied passages
    give the same chunks wherever they stand; the phrases of each distinct chunk are
    listed once and weighted by its frequency.  Most phrases are rare, so hashes are
    counted first, and only phrases whose hash is frequent are spelt out and counted
    by their words, which leaves out any that merely share a hash.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, counts = _Triggers(), Counter()

        def release() -> pd.DataFrame:
            rows = pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "chunk", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts.update([(lang, chunk) for chunk in chunks(text, longest, starts)])
                if len(counts) >= HELD_CHUNKS:
                    yield release()
        yield release()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = size + batch["chunk"].str.len().cumsum()
            yield batch.assign(block=block + sizes // BLOCK_CHARACTERS)
            size = int(sizes.iloc[-1]) if len(sizes) else size

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _blocks(batches):
            found = Phrases(rows, longest)
            keys, weights = found.keys, rows["n"].to_numpy()[found.rows]
            # The words take more memory than all that follows.
            del found
            order = np.argsort(keys)
            keys, weights = keys[order], weights[order]
            first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            keys, sums = keys[first], np.minimum(np.add.reduceat(weights, first), least)
            # Sorted keys travel as differences, in as many ranges as there are buckets.
            cuts = np.searchsorted(keys, [(i << KEY_BITS) // buckets for i in range(1, buckets)])
            yield pd.DataFrame(
                {
                    "block": rows["block"].iloc[0],
                    "bucket": range(buckets),
                    "keys": [pack_ints(np.diff(part, prepend=0), np.int64) for part in np.split(keys, cuts)],
                    "sums": [pack_ints(part) for part in np.split(sums, cuts)],
                }
            )

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [np.cumsum(unpack_ints(k, np.int64)) for k in rows["keys"]]
        _, where = np.unique(np.concatenate(lists), return_inverse=True)
        often = np.bincount(where, np.concatenate([unpack_ints(s) for s in rows["sums"]])) >= least
        kept = np.split(often[where], np.cumsum([len(own) for own in lists])[:-1])
        return pd.DataFrame({"of": rows["block"], "keys": [pack_ints(own[k], np.int64) for own, k in zip(lists, kept)]})

    def spell(rows: pd.DataFrame, frequent: pd.DataFrame) -> pd.DataFrame:
        found = Phrases(rows, longest)
        wanted = np.concatenate([unpack_ints(k, np.int64) for k in frequent["keys"]])
        chosen = np.flatnonzero(np.isin(found.keys, wanted))
        _, first, where = np.unique(found.keys[chosen], return_index=True, return_inverse=True)
        langs, weights = rows["lang"].to_numpy(), rows["n"].to_numpy()
        sums = np.bincount(where, weights[found.rows[chosen]], len(first)).astype(np.int64)
        first = chosen[first]
        ends = found.starts[first] + found.sizes[first]
        spelt = [" ".join(found.words[a:b]) for a, b in zip(found.starts[first].tolist(), ends.tolist())]
        single = found.sizes == 1
        totals = pd.Series(weights[found.rows[single]]).groupby(langs[found.rows[single]]).sum()
        return pd.DataFrame(
            {
                "lang": [*langs[found.rows[first]], *totals.index],
                "phrase": [*spelt, *[""] * len(totals)],
                "f": np.concatenate([sums, totals.to_numpy()]),
            }
        )

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    dictionary = texts.mapInPandas(parse, "lang string, chunk string, n long").groupBy("lang", "chunk").agg(F.sum("n").alias("n"))
    placed = stored(dictionary.mapInPandas(place, "block long, lang string, chunk string, n long"), "chunks")
    # Each bucket merges the lists of all blocks for its range of hashes.
    buckets = max(1, placed.select("block").distinct().count() // BLOCKS_PER_BUCKET)
    lists = placed.mapInPandas(count, "block long, bucket int, keys binary, sums binary")
    frequent = lists.groupBy("bucket").applyInPandas(choose, "of long, keys binary")
    spelt = placed.groupBy("block").cogroup(frequent.groupBy("of")).applyInPandas(spell, "lang string, phrase string, f long")
    return spelt.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _look_up(rows: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Add the frequency of the phrase in column ``part``; common parts don't gather in one task."""
    sizes = rows.groupBy("lang", part).agg(F.count(F.lit(1)).alias("n"))
    found = sizes.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    return join_groups(rows, stored(found, "phrase-parts"), ["lang", part]).drop("n")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: float = 0.5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts belong together most.

    Texts (text, lang) are lower-cased from A to Z and cut at ``BREAKS``; words are
    what spaces and tabs separate.  Phrases of 2 to ``longest`` words that occur at
    least ``least`` times are rated by a * a / (l * r), in millionths rounded down:
    a is how often the phrase occurs, l and r how often its two parts do, cut where
    this is lowest and, among equals, first.  A phrase is left out if a longer one
    that contains it has at least the share ``covered`` of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score,
    ties ranked by a and then by the bytes of the phrase.  Null texts are empty, a
    null lang is ``und``, repeated rows count each time, other columns are ignored.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrases")
    words = F.split("phrase", " ")
    candidates = counts.where("phrase != ''").withColumn("words", words).where(F.size("words") > 1)

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = candidates.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right")
    )
    cut = _look_up(_look_up(cut, counts, "left", "l"), counts, "right", "r")
    # Exact beyond 64 bits: counts have up to 15 digits, their products up to 36.
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    cut = cut.withColumn("above", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"))
    cut = cut.withColumn("below", exact("l") * exact("r")).withColumn("score", F.expr("above div below"))
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    lengths = F.filter(F.sequence(F.lit(2), F.lit(longest)), lambda m: m < F.size("words"))
    inside = F.flatten(
        F.transform(
            lengths,
            lambda m: F.transform(
                F.sequence(F.lit(1), F.size("words") - m + 1), lambda i: F.array_join(F.slice("words", i, m), " ")
            ),
        )
    )
    longer = (
        candidates.where(F.size("words") > 2)
        .select("lang", F.explode(inside).alias("phrase"), "f")
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("longer"))
    )
    free = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") < F.lit(covered) * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
