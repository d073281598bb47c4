"""Find documents with equal texts, whatever their white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerwise.llm.groups import join_groups
from wagerwise.llm.storage import stored

#: Characters that don't tell texts apart: space, tab and line breaks of ASCII.
IGNORED = " \t\n\x0b\f\r"


def content_hash(plain: Column) -> Column:
    """128 bits that equal texts share."""
    return F.unhex(F.md5(plain))


def _mark(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One result per row: which row of its group stays, and how many share it."""
    # The longest text comes first, then the smallest id; a null id comes last.
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = rows.groupBy(*keys).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    return join_groups(rows, stored(groups, "equal-texts"), keys).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Group documents whose texts are equal once ``IGNORED`` characters are deleted.

    Returns one row for each row of ``docs`` (doc_id, text): doc_id, keep_id,
    group_size, kept and text_sha256 of the compared text.  Of each group the row
    with the most characters stays, of equally long ones that with the smallest
    doc_id; where one document is listed repeatedly, one of its rows stays.  Null
    texts are empty, and all empty texts are equal.  Of equally long texts, one
    without a doc_id stays only if all lack it.  Other columns are ignored.

    Groups come from a 128-bit hash (``digest``), so that only hashes travel.  The
    texts of hashes that occur repeatedly are then compared in full, equal ones once
    per task; should different texts share a hash, they are grouped by the text too.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, IGNORED, "")
    texts = docs.select("doc_id", digest(plain).alias("digest"), F.length(text).alias("chars"), plain.alias("plain"))
    # Row numbers last only as long as the rows are written down.
    numbered = lambda rows, *columns: stored(
        rows.select(*columns, F.sha2("plain", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")),
        "text-hashes",
    )
    rows = numbered(texts, "doc_id", "digest", "chars")
    repeated = stored(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-hashes")
    different = join_groups(texts.select("digest", "plain"), repeated, ["digest"]).select("digest", "plain").distinct()
    clashes = stored(different.groupBy("digest").count().where("count > 1").select("digest"), "hash-clashes")
    if clashes.isEmpty():
        return _mark(rows, ["digest"])
    apart = numbered(texts.join(clashes, "digest", "left_semi"), "doc_id", "digest", "chars", "plain")
    return _mark(rows.join(clashes, "digest", "left_anti"), ["digest"]).unionByName(_mark(apart, ["digest", "plain"]))
