"""Which tokens of two tokenizers stand for the same bytes of text."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.llm.byte_pairs import WORDS, byte_alphabet
from wagerwise.llm.chunks import block_count
from wagerwise.llm.groups import join_groups
from wagerwise.llm.storage import stored

#: Text bytes that are aligned together; their distinct pairs of ids are counted before they travel.
BLOCK_BYTES = 12 << 20

#: Text bytes that a tokenizer gets in one call.
CALL_BYTES = 1 << 18

_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class ByteLevelTokens:
    """A byte-level ``tokenizers`` file; the text gets a space in front.

    The vocabulary is run by tiktoken, which gives the same ids four times as fast.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel" or made != sorted(made):
            raise ValueError(f"{path} is not a plain byte-level vocabulary with ids in the order of its merges")
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.model = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + t) for t in texts]


class MarkedPieces:
    """A SentencePiece model that puts a space marker in front by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
            for p in pieces
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Pair:
    """Two tokenizers with the byte lengths and printed forms of their tokens."""

    def __init__(self, first: str, second: str):
        self.sides = [ByteLevelTokens(first), MarkedPieces(second)]
        self.sizes = [np.array([len(b) for b in side.bytes]) for side in self.sides]
        # An id is printed with what follows it: another id of its side, or the other side or group.
        self.printed = [
            text
            for side, end in zip(self.sides, "|;")
            for i in range(len(side.bytes))
            for text in (f"{i},", f"{i}{end}")
        ]
        self.shift = 2 * len(self.sizes[0])

    def encode(self, texts: list[str]) -> list[list[np.ndarray] | None]:
        """The ids of both sides for each text, or None where their bytes are not those of the text."""
        both = [side.encode(texts) for side in self.sides]
        out = []
        for text, *ids in zip(texts, *both):
            data = b" " + text.encode()
            same = text and all(b"".join(map(s.bytes.__getitem__, own)) == data for s, own in zip(self.sides, ids))
            out.append([np.array(own, np.int64) for own in ids] if same else None)
        return out


@lru_cache(maxsize=2)
def loaded(first: str, second: str) -> Pair:
    """The pair of tokenizers, loaded once per Python process."""
    return Pair(first, second)


def align(pair: Pair, coded: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Links of many texts at once: their ids on both sides, how many each text has, and its printed groups.

    All texts lie one after the other.  Both sides of a text end together, so
    groups never reach into the next text.
    """
    ids = [np.concatenate(side) for side in zip(*coded)]
    counts = [np.array([len(own) for own in side]) for side in zip(*coded)]
    ends = [np.cumsum(size[own]) for size, own in zip(pair.sizes, ids)]
    marks = np.zeros((2, int(ends[0][-1]) + 1), bool)
    for mark, own in zip(marks, ends):
        mark[own] = True
    common = marks[0] & marks[1]
    last_a, last_b = (common[own] for own in ends)
    closing_a, closing_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
    # Tokens are printed group by group, first those of one side, then of the other.
    place_a = np.arange(len(ids[0])) + np.concatenate([[0], closing_b[:-1] + 1])[np.cumsum(last_a) - last_a]
    place_b = np.arange(len(ids[1])) + closing_a[np.cumsum(last_b) - last_b] + 1
    forms = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    forms[place_a] = 2 * ids[0] + last_a
    forms[place_b] = pair.shift + 2 * ids[1] + last_b
    text_ends = np.cumsum(counts[0] + counts[1]).tolist()
    groups = [
        "".join(map(pair.printed.__getitem__, forms[a:b].tolist()))[:-1] for a, b in zip([0, *text_ends], text_ends)
    ]
    links = np.add.reduceat(last_a.astype(np.int64), np.cumsum(counts[0]) - counts[0])
    return ids[0][last_a], ids[1][last_b], links, groups


def _runs(texts: list[str], limit: int) -> Iterator[slice]:
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield slice(start, at + 1)
            start, size = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _align_block(pair: Pair, block: int, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A row for each text with the places of its links in the block's list of pairs, and a row with that list."""
    codes, links, out = [], [], []
    for run in _runs(rows["text"].tolist(), CALL_BYTES):
        part = rows.iloc[run]
        coded = pair.encode(part["text"].tolist())
        found = [c for c in coded if c]
        part = part.assign(n_a=[len(c[0]) if c else 0 for c in coded], n_b=[len(c[1]) if c else 0 for c in coded])
        own, printed = np.zeros(len(part), np.int64), np.full(len(part), "", object)
        if found:
            some = np.array([c is not None for c in coded])
            a, b, own[some], groups = align(pair, found)
            printed[some] = [hashlib.sha256(g.encode()).hexdigest() for g in groups]
            codes.append(a << 32 | b)
        links.append(own)
        out.append(part.assign(n_groups=own, n_links=own, groups_sha256=printed).drop(columns="text"))
    rows, links = pd.concat(out), np.concatenate(links)
    codes = np.concatenate([np.zeros(0, np.int64), *codes])
    pairs, places = np.unique(codes, return_inverse=True)
    sums = np.bincount(places, np.repeat(rows["n"].to_numpy(), links), len(pairs)).astype(np.int64)
    raw, ends = places.astype(np.uint32).tobytes(), (4 * np.cumsum(links)).tolist()
    rows = rows.assign(block=block, places=[raw[a:b] for a, b in zip([0, *ends], ends)], pairs=None, sums=None)
    yield rows
    yield pd.DataFrame(dict.fromkeys(rows.columns, [None]) | {"block": [block], "pairs": [pairs], "sums": [sums]})


_TEXT = "digest binary, n long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer with those of a SentencePiece model over a corpus.

    Byte offsets at which tokens of both end cut a text into groups; the two tokens
    that end there are linked.  How often the whole corpus links two ids tells how
    well they translate.  Returns one row per row of ``docs`` (doc_id, text):
    doc_id; n_a and n_b tokens; n_groups; n_links; n_best, links whose pair is the
    most frequent one of its second id (ties included); count_sum, the frequencies
    of all links added up; and groups_sha256 over ``a1,a2|b1;a3|b2`` with all ids in
    order.  Null and empty texts, and those that a tokenizer does not return byte
    by byte, have no tokens: zeros and an empty string.  Other columns are ignored;
    repeated rows give repeated results and count each time.

    Each distinct text is tokenised once and counts as often as it occurs.  Pairs
    are summed per block of texts before they are shuffled, so a frequent pair is
    one row per block.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts = docs.groupBy("text").agg(F.count(F.lit(1)).alias("n")).select(digest, "n", "text")
    # Many small partitions would give many small blocks, each with its own list of pairs.
    texts = texts.coalesce(block_count(docs))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = loaded(first, second)
        block, size, waiting = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for run in _runs(batch["text"].tolist(), BLOCK_BYTES // 4):
                waiting.append(batch.iloc[run])
                size += int(waiting[-1]["text"].str.len().sum())
                if size >= BLOCK_BYTES:
                    yield from _align_block(pair, block, pd.concat(waiting))
                    block, size, waiting = block + 1, 0, []
        if waiting:
            yield from _align_block(pair, block, pd.concat(waiting))

    schema = f"block long, {_TEXT}, places binary, pairs array<long>, sums array<long>"
    coded = stored(texts.mapInPandas(code, schema), "aligned-texts")

    listed = coded.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "sums")).alias("place", "p"))
    pairs = listed.select("block", "place", "p.pairs", "p.sums")
    totals = stored(pairs.groupBy("pairs").agg(F.sum("sums").alias("count")), "pair-counts")
    second_id = F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("second_id")
    # There are no more rows here than ids in the second vocabulary.
    best = totals.groupBy(second_id).agg(F.max("count").alias("most"))
    rated = totals.withColumn("second_id", second_id).join(F.broadcast(best), "second_id")
    counts = pairs.join(rated, "pairs").select(F.col("block").alias("of"), "place", "count", (F.col("count") == F.col("most")).alias("best"))

    def measure(texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        count[counts["place"]], best[counts["place"]] = counts["count"], counts["best"]
        places = [np.frombuffer(p, np.uint32) for p in texts["places"]]
        sums = [(int(best[p].sum()), int(count[p].sum())) for p in places]
        return texts.drop(columns=["block", "places"]).assign(n_best=[s[0] for s in sums], count_sum=[s[1] for s in sums])

    rows = coded.where("pairs IS NULL").drop("pairs", "sums")
    measured = rows.groupBy("block").cogroup(counts.groupBy("of")).applyInPandas(
        measure, f"{_TEXT}, n_best long, count_sum long"
    )
    return join_groups(docs.select("doc_id", digest), stored(measured, "measured-texts"), ["digest"]).select(
        "doc_id", *_MEASURES, "groups_sha256"
    )
