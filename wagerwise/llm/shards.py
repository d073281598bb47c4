"""Token shards: a tokenised corpus in files that can be queried in place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerwise.llm.byte_pairs import text_encoder
from wagerwise.llm.chunks import block_count
from wagerwise.llm.wavelet import WaveletMatrix

#: Ids that a shard holds before the next one begins; a single document may exceed it.
SHARD_IDS = 4 << 20

SHARD = "shard long, doc_ids array<long>, lengths array<long>, n_tokens long, wavelet binary"


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, path: str, shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending ``doc_id`` order.

    One compressed Parquet file per shard holds a range of documents: their ids
    and lengths, and a wavelet matrix of all their token ids
    (``WaveletMatrix.from_bytes``).  A null text is empty and yields the end id
    alone; an empty table yields no shard.  Rows that share a ``doc_id`` lie side
    by side.  Other columns are ignored.
    """

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(tokenizer).encode, np.uint32(end_id)
        number, doc_ids, ids, held = TaskContext.get().partitionId() << 32, [], [], 0

        def shard() -> pd.DataFrame:
            row = (number, doc_ids, [len(x) for x in ids], held, WaveletMatrix.of(np.concatenate(ids)).to_bytes())
            return pd.DataFrame([row], columns=["shard", "doc_ids", "lengths", "n_tokens", "wavelet"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                own = np.append(encode(text), end)
                if ids and held + len(own) > shard_ids:
                    yield shard()
                    number, doc_ids, ids, held = number + 1, [], [], 0
                doc_ids.append(doc_id)
                ids.append(own)
                held += len(own)
        if ids:
            yield shard()

    # Partitions are ascending ranges of doc_id, so their numbers put the shards in order.
    ordered = docs.repartitionByRange(block_count(docs), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(shards, SHARD).write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a shard folder: (doc_id, start, ids).

    ``start`` counts the ids of all documents before this one and ``ids`` holds
    the document's own as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = WaveletMatrix.from_bytes(row.wavelet).ids().astype("<u4", copy=False), np.cumsum(row.lengths)
                for at in range(0, len(ends), 1000):
                    part, lengths = ends[at : at + 1000], row.lengths[at : at + 1000]
                    yield pd.DataFrame(
                        {
                            "shard": row.shard,
                            "doc_id": row.doc_ids[at : at + 1000],
                            "start": part - lengths,
                            "ids": [ids[a:b].tobytes() for a, b in zip(part - lengths, part)],
                        }
                    )

    shards = spark.read.schema(SHARD).parquet(path)
    # One row per file here, so a single ordered window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    found = shards.mapInPandas(documents, "shard long, doc_id long, start long, ids binary")
    return found.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Where an id occurs in a shard folder: (shard, n, first, last).

    ``n`` counts its occurrences in a shard, ``first`` and ``last`` are their outer
    positions there; shards without it give no row.  Answers come from the wavelet matrices,
    without decoding the sequences.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for shard, data in zip(batch["shard"], batch["wavelet"]):
                matrix = WaveletMatrix.from_bytes(data)
                if n := matrix.count(token):
                    out.append((shard, n, matrix.locate(token, 0), matrix.locate(token, n - 1)))
            yield pd.DataFrame(out, columns=["shard", "n", "first", "last"])

    shards = spark.read.schema(SHARD).parquet(path).select("shard", "wavelet")
    return shards.mapInPandas(find, "shard long, n long, first long, last long")
