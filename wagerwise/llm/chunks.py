"""Tokenise a corpus by encoding each distinct chunk of text once.

Subword pieces never cross the white space that separates words, so a text is a
sequence of independent chunks, and most chunks repeat all over a corpus.  The
texts are dealt into blocks; each block lists its distinct chunks, equal chunks
of a region of blocks meet in a hash bucket where the tokenizer sees them once, and the
coded chunks return to the blocks that asked for them, where documents are put
together by position.  Only chunk lists and codes travel, never token positions.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerwise.llm.byte_pairs import text_encoder

#: Text bytes that one block gathers on average.
BLOCK_BYTES = 16 << 20

#: Blocks that share their lists of chunks. A block's chunks go to at most as many buckets.
REGION = 256

#: First character of a chunk that stands for a whole text.
WHOLE = "\0"


class SentencePieceChunks:
    """Chunks of a SentencePiece model whose pieces hold white-space markers only in front.

    A chunk is a run of markers and the word after it, named without its first
    marker, which the library adds by itself.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.marker = self.model.piece_to_id("▁")

    def split(self, text: str) -> list[str]:
        if not text:
            return []
        if "  " in text or "▁" in text or text[0] == " " or text[-1] == " ":
            return [c[1:] for c in re.findall("▁+[^▁]*", "▁" + text.replace(" ", "▁"))]
        return text.split(" ")

    def encode(self, chunks: list[str]) -> list[list[int]]:
        return [ids or [self.marker] for ids in self.model.encode(chunks, num_threads=1)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.model.decode(ids, num_threads=1)


class TokenizerChunks:
    """Chunks of a ``tokenizers`` file: words, with the space before them where it counts.

    Texts that hold special strings, or white space whose reading depends on
    what surrounds it, are one chunk each and so reach the library whole.
    """

    def __init__(self, path: str):
        self.encoder = text_encoder(path)
        self.spaced = len(self.encoder.encode(" ")) > 0

    def split(self, text: str) -> list[str]:
        if not text:
            return []
        if WHOLE in text or any(s in text for s in self.encoder.special):
            return [WHOLE + text]
        if not self.spaced:
            return text.replace("\n", " ").split(" ")
        if re.search(r" \s| $", text):
            return [WHOLE + text]
        chunks = text.split(" ")
        chunks[0] = WHOLE + chunks[0]
        return chunks

    def encode(self, chunks: list[str]) -> list[np.ndarray]:
        space = " " if self.spaced else ""
        return [self.encoder.encode(c[1:] if c[:1] == WHOLE else space + c) for c in chunks]


@lru_cache(maxsize=4)
def chunker(path: str) -> SentencePieceChunks | TokenizerChunks:
    """The tokenizer of a ``.model`` or ``.json`` file, loaded once per Python process."""
    return (SentencePieceChunks if path.endswith(".model") else TokenizerChunks)(path)


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=1).compress(data, asbytes=True)


def _expand(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.Codec("zstd").decompress(data[8:], decompressed_size=size, asbytes=True) if size else b""


def pack_strings(strings: list[str]) -> bytes:
    lengths = np.fromiter(map(len, strings), np.uint32, len(strings))
    return _squeeze(len(strings).to_bytes(8, "little") + lengths.tobytes() + "".join(strings).encode())


def unpack_strings(data: bytes) -> list[str]:
    raw = _expand(data)
    n = int.from_bytes(raw[:8], "little")
    ends = np.cumsum(np.frombuffer(raw, np.uint32, n, 8), dtype=np.int64).tolist()
    text = raw[8 + 4 * n :].decode()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def pack_ints(values: Iterable[int], dtype=np.uint32) -> bytes:
    return _squeeze(np.asarray(values, dtype).tobytes())


def unpack_ints(data: bytes, dtype=np.uint32) -> np.ndarray:
    return np.frombuffer(_expand(data), dtype)


class CodedChunks:
    """The coded chunks of one block: slot of each chunk, and ids by slot."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("bucket")
        self.words = [w for packed in rows["words"] for w in unpack_strings(packed)]
        self.counts = np.concatenate([np.zeros(0, np.uint32), *map(unpack_ints, rows["counts"])]).astype(np.int64)
        self.flat = np.concatenate([np.zeros(0, np.uint32), *map(unpack_ints, rows["ids"])])
        self.ends = np.cumsum(self.counts)

    def gather(self, slots: np.ndarray) -> np.ndarray:
        """The ids of the chunks in ``slots``, one after the other."""
        counts = self.counts[slots]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.ends[slots] - ends, counts) + np.arange(total)]


def block_count(docs: DataFrame) -> int:
    """Blocks of about BLOCK_BYTES of text each that ``docs`` fills."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, round(total / BLOCK_BYTES))


def assemble(
    docs: DataFrame,
    path: str,
    build: Callable[[int, Iterator[tuple[int, str]], CodedChunks, object], pd.DataFrame],
    schema: str,
    ids: bool = True,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and build rows from each block of documents.

    ``build(block, documents, coded, chunker)`` gets a block's documents in
    ascending ``doc_id`` order and its coded chunks.  Blocks hold a bounded share
    of the corpus: documents are dealt to them by the hash of ``doc_id``.  A
    frequent chunk costs one entry per block, and is encoded once for every REGION
    blocks.  Without ``ids`` only the numbers of ids return to the blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = block_count(docs)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def squeeze(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Compressed once here, texts are written, sorted and sent at half the size.
        for batch in batches:
            bodies = [_squeeze(t.encode()) for t in batch["text"]]
            yield pd.DataFrame({"block": batch["block"], "doc_id": batch["doc_id"], "body": bodies})

    def distinct(rows: pd.DataFrame) -> pd.DataFrame:
        split, found = chunker(path).split, set()
        for body in rows["body"]:
            found.update(split(_expand(body).decode()))
        lists: dict[int, list[str]] = {}
        block = int(rows["block"].iloc[0])
        first, buckets = block // REGION * REGION, min(blocks, REGION)
        while found:
            word = found.pop()
            lists.setdefault(first + zlib.crc32(word.encode()) % buckets, []).append(word)
        for words in lists.values():
            words.sort()
        return pd.DataFrame(
            {"block": block, "bucket": list(lists), "words": [pack_strings(w) for w in lists.values()]}
        )

    def encode(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [unpack_strings(w) for w in rows["words"]]
        words = list(set().union(*lists))
        slot = dict(zip(words, range(len(words))))
        counts, flat = [], []
        for at in range(0, len(words), 4096):
            coded = chunker(path).encode(words[at : at + 4096])
            counts.append(np.fromiter(map(len, coded), np.int64, len(coded)))
            if ids:
                flat.append(np.fromiter(chain.from_iterable(coded), np.uint32, int(counts[-1].sum())))
        table = CodedChunks.__new__(CodedChunks)
        table.counts = np.concatenate(counts)
        table.ends = np.cumsum(table.counts)
        table.flat = np.concatenate(flat) if ids else None
        slots = [np.fromiter(map(slot.__getitem__, w), np.int64, len(w)) for w in lists]
        return rows.assign(
            counts=[pack_ints(table.counts[s]) for s in slots],
            ids=[pack_ints(table.gather(s) if ids else []) for s in slots],
        )

    def join(rows: pd.DataFrame, coded: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        documents = ((i, _expand(b).decode()) for i, b in zip(rows["doc_id"].tolist(), rows["body"]))
        return build(int(rows["block"].iloc[0]), documents, CodedChunks(coded), chunker(path))

    placed = docs.mapInPandas(squeeze, "block long, doc_id long, body binary")
    placed = placed.repartition(blocks, "block")
    lists = placed.groupBy("block").applyInPandas(distinct, "block long, bucket int, words binary")
    coded = lists.groupBy("bucket").applyInPandas(
        encode, "block long, bucket int, words binary, counts binary, ids binary"
    )
    return placed.groupBy("block").cogroup(coded.groupBy("block")).applyInPandas(join, schema)
