"""Pack token sequences of bounded length with little padding."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.llm.byte_pairs import text_encoder
from wagerwise.llm.storage import stored


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of all texts, each followed by ``end_id``, cut only where they exceed ``capacity``.

    Returns (doc_id, piece, start, length, ids), ``ids`` as little-endian unsigned
    32-bit integers.  A null text is empty and yields the end id alone.  Other
    columns are ignored; repeated rows give repeated pieces.
    """

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer).encode
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4", copy=False)
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    out.append((doc_id, piece, start, len(part), part.tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Pack ``counts[length]`` items of each length; returns runs of items and the number of bins.

    Items over a third of the capacity are matched greedily, the longest with the
    longest partner that fits, at most two to a bin.  Shorter ones then follow in
    falling length, each into the fullest bin that takes it.  Items of one length
    are alike, so whole runs of them are placed at once, and the work depends on
    the capacity, not on the number of items.  A run is (length, first item, first
    bin, items per bin, offset in the bin).
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}
    gaps: list[int] = []
    bins = 0

    def put(length: int, items: int, first_bin: int, each: int, offset: int) -> None:
        runs.append((length, placed[length], first_bin, each, offset))
        placed[length] += items
        left[length] -= items

    def free(gap: int, first_bin: int, n: int) -> None:
        if gap and n:
            if gap not in room:
                insort(gaps, gap)
            room.setdefault(gap, []).append((first_bin, n))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        at = bisect_left(large, capacity - longest + 1) - 1
        while at >= 0 and not left[large[at]]:
            large.pop(at)
            at -= 1
        mate = large[at] if at >= 0 else 0
        if mate == longest and left[longest] == 1:
            mate = large[at - 1] if at and left[large[at - 1]] else 0
        n = left[longest] if not mate else left[longest] // 2 if mate == longest else min(left[longest], left[mate])
        put(longest, n, bins, 1, 0)
        if mate:
            put(mate, n, bins, 1, longest)
        free(capacity - longest - mate, bins, n)
        bins += n

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            each = gap // length
            if at < len(gaps):
                first, n = room[gap].pop()
                if not room[gap]:
                    del room[gap], gaps[at]
            else:
                first, n = bins, -(-left[length] // each)
                bins += n
            full = min(n, left[length] // each)
            if full:
                put(length, full * each, first, each, capacity - gap)
                free(gap - each * length, first, full)
            rest = left[length] if full < n else 0
            if rest:
                put(length, rest, first + full, rest, capacity - gap)
                free(gap - rest * length, first + full, 1)
            free(gap, first + full + bool(rest), n - full - bool(rest))
    return np.array(runs, np.int64).reshape(-1, 5), bins


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``items`` (with ``length`` from 1 to ``capacity``) a place in a sequence.

    Adds ``sequence_id`` and ``offset``; sequences are filled without gaps from 0.
    Only the number of rows of each length reaches the planner; rows find their
    place by their rank among those of equal length, counted per partition first,
    so a length that many rows share is no bottleneck.
    """
    items = stored(
        items.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "pieces"
    )
    sizes = stored(items.groupBy("length", "_part").agg(F.count("*").alias("_n")), "piece-sizes")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs, _ = plan(counts, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    shared = items.sparkSession.sparkContext.broadcast(runs)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = shared.value
        starts = (runs[:, 0] << 44) + runs[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("_rank").to_numpy()
            run = runs[np.searchsorted(starts, (length << 44) + rank, side="right") - 1]
            nth = rank - run[:, 1]
            yield batch.assign(sequence_id=run[:, 2] + nth // run[:, 3], offset=run[:, 4] + nth % run[:, 3] * length)

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))
    ranked = items.withColumn("_within", within).join(before, ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_within") + F.col("_before") - 1)
    kept = [c for c in items.columns if c not in ("_part", "_row")]
    ranked = ranked.select(*kept, "_rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.select(*kept).schema)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")
