"""Remove passages that an earlier document already holds."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.llm.groups import with_least
from wagerwise.llm.storage import stored
from wagerwise.llm.words import mix, word_hashes

#: Letters of scripts that put no spaces between words: Thai to Lao, Burmese, Khmer, kana and Han.
_UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff"

#: A word, or a single letter where words have no spaces between them.
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|([{_UNSPACED}])")
_SPACE = re.compile(r".*\s", re.DOTALL)


def _hashes(text: str) -> np.ndarray:
    return word_hashes([m[0].lower() for m in _WORD.finditer(text)])


def _over(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over every ``size`` values in a row, by doubling; it may meet a value twice."""
    if len(values) < size:
        return values[:0]
    done = 1
    while done < size:
        step = min(done, size - done)
        values = join(values[:-step], values[step:])
        done += step
    return values


def _chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + b)


def window_runs(hashes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``size`` words that share an anchor: (start, length, anchor, digest).

    The anchor of a window is the least hash of the shorter word groups in it, so equal
    windows have equal anchors wherever they stand, and so have most windows next to
    them.  The digest stands for all words of the run.  Runs of a text that overlap the
    first one with the same words get digests of their own: a text that goes round in
    a short circle does not repeat itself before a whole window has passed.
    """
    short = size // 3 + 1
    reach = size - short + 1
    windows, anchors = _over(hashes, size, _chain), _over(_over(hashes, short, _chain), reach, np.minimum)
    at = np.arange(len(anchors))
    first = np.append(True, anchors[1:] != anchors[:-1])[: len(at)]
    since = at - np.maximum.accumulate(np.where(first, at, 0))
    # One word group lies in ``reach`` windows at most; further ones hold another like it.
    start = np.flatnonzero(since % reach == 0)
    length = np.diff(np.append(start, len(at)))
    digest = _chain(_chain(windows[start], windows[start + length - 1]), length.astype(np.uint64))
    if len(np.unique(digest)) < len(digest):
        seen: dict = {}
        for i, (value, begin) in enumerate(zip(digest.tolist(), start.tolist())):
            known = seen.setdefault(value, [begin, 0])
            if 0 < begin - known[0] < size:
                known[1] += 1
                digest[i] += np.uint64(known[1])
    return start, length, anchors[start], digest


def repeated_windows(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Where texts repeat earlier text: (doc_id, text_hash, windows), an array of (start, length).

    Every ``min_words`` words in a row are a window, and ``start`` is the number of its
    first word.  A window is a repeat if the same words, in any case and punctuation,
    stand in a document with a smaller ``doc_id`` or earlier in the same one without
    overlap.  The result is exact but for collisions of 64-bit hashes.

    Runs of windows that occur elsewhere as a whole are settled by their digest.  Only
    where a passage begins or ends do runs with one anchor differ, and there each
    window is compared by itself.
    """
    texts = docs.where("text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    )

    def table(batch: pd.DataFrame, found: list[tuple], names: list[str]) -> pd.DataFrame:
        """One row for each entry of the arrays found in each text of a batch."""
        rows = {c: np.repeat(batch[c].to_numpy(), [len(f[0]) for f in found]) for c in key}
        for name, values in zip(names, zip(*found)):
            values = np.concatenate(values)
            rows[name] = values.view(np.int64) if values.dtype == np.uint64 else values
        return pd.DataFrame(rows)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = [window_runs(_hashes(text), min_words) for text in batch["text"]]
                yield table(batch, found, ["start", "length", "anchor", "digest"])

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = []
                for text, near in zip(batch["text"], batch["runs"]):
                    start = np.concatenate([np.arange(r["start"], r["start"] + r["length"]) for r in near])
                    found.append((start, _over(_hashes(text), min_words, _chain)[start]))
                yield table(batch, found, ["start", "digest"]).assign(length=1)

    # Rows may share an id and differ in text.
    key = ["doc_id", "text_hash"]
    at = F.struct(*key, "start")
    columns = [*key, "start", "length"]
    schema = "doc_id long, text_hash long, start int, length int, digest long"
    found = stored(texts.mapInPandas(runs, f"{schema}, anchor long"), "text-runs")
    found = with_least(found, ["anchor"], "digest").select(*columns, "anchor", "digest")
    found = stored(found, "shared-runs").withColumn("at", at)
    whole = with_least(found, ["digest"], "at").where("at != least").select(*columns)

    firsts = found.groupBy("digest").agg(F.min(F.struct("at", "length", "anchor")).alias("f"))
    firsts = stored(firsts.select("digest", "f.at.*", "f.length", "f.anchor"), "first-runs")
    edges = with_least(firsts, ["anchor"], "digest").groupBy(*key).agg(F.collect_list(F.struct("start", "length")).alias("runs"))
    windows = texts.join(edges, key).mapInPandas(single, schema)
    windows = with_least(stored(windows, "edge-windows").withColumn("at", at), ["digest"], "at")
    same = (F.col("doc_id") == F.col("least.doc_id")) & (F.col("text_hash") == F.col("least.text_hash"))
    apart = ~same | (F.col("start") >= F.col("least.start") + min_words)
    repeats = whole.unionByName(windows.where(apart).select(*columns))
    return repeats.groupBy(*key).agg(F.collect_list(F.struct("start", "length")).alias("windows"))


def spans(text: str, windows: list, min_words: int) -> list[tuple[int, int]]:
    """Character spans of the words in ``windows``, with the space and marks that belong to them.

    Two letters of a script without spaces count as a word; spans of fewer than
    ``min_words`` words are left out.
    """
    found = list(_WORD.finditer(text))
    edge = np.zeros(len(found) + 1, np.int64)
    for w in windows:
        edge[w["start"]] += 1
        edge[w["start"] + w["length"] + min_words - 1] -= 1
    inside = np.concatenate([[0], np.cumsum(edge[:-1]) > 0, [0]]).astype(np.int8)

    def cut(word: int) -> int:
        """Where the text before a word ends: after the last space, if there is one."""
        if word in (0, len(found)):
            return len(text) if word else 0
        end = found[word - 1].end()
        space = _SPACE.match(text, end, found[word].start())
        return space.end() if space else found[word].start()

    out = []
    for a, b in zip(np.flatnonzero(np.diff(inside) == 1).tolist(), np.flatnonzero(np.diff(inside) == -1).tolist()):
        if sum(0.5 if m[1] else 1 for m in found[a:b]) >= min_words:
            out.append((cut(a), cut(b)))
    return out


def dedup_substrings(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``docs`` without the passages of ``min_words`` words or more that repeat earlier ones.

    The first occurrence, by ``doc_id`` and then position, stays (see
    ``repeated_windows``).  Passages may begin and end anywhere in a sentence.
    Every row and column stays; ``text`` loses the repeats and a new last column
    ``removed_spans`` lists where they stood in the original, as (start, end) in
    characters, empty if nowhere.  Null and empty texts are left as they are.  A text
    that repeats others throughout becomes empty.
    """

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def removed(texts: pd.Series, windows: pd.Series) -> pd.Series:
        return pd.Series([None if w is None else spans(t, w, min_words) for t, w in zip(texts, windows)], dtype=object)

    repeats = repeated_windows(docs, min_words).toDF("_doc_id", "_text_hash", "_windows")
    same = (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    joined = docs.join(stored(repeats, "repeated-windows"), same, "left")
    # Texts without repeats need not go through Python.
    joined = joined.withColumn("_removed", removed(F.when(F.col("_windows").isNotNull(), F.col("text")), "_windows"))
    ends = F.concat(F.array(F.lit(0)), "_removed.end")
    starts = F.concat("_removed.start", F.array(F.length("text")))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring("text", a + 1, b - a))
    text = F.when(F.size("_removed") > 0, F.array_join(kept, "")).otherwise(F.col("text"))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int>>")
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        F.coalesce("_removed", none).alias("removed_spans"),
    )
