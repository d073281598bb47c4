"""WARC archives of web pages, written and read in parallel by Spark's text source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerwise.llm.groups import with_least
from wagerwise.llm.storage import stored

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"

#: Records in one archive file at most.
FILE_RECORDS = 4096


def _lines(*lines: tuple[str, Column]) -> Column:
    """Header lines; those without a value are left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in lines))


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 1000) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives under ``path``.

    A response record holds the page in UTF-8, a null one as an empty payload.  Of
    pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest ``page_id`` is the response and the others are revisit records that
    name it and hold no payload.  Rows with one ``page_id`` and different payloads are
    records of their own.  Line breaks in a URL are dropped.  Other columns
    are ignored; an empty table gives no records.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    pages = pages.withColumn("size", F.octet_length("html"))
    payloads = pages.where(F.col("size") >= min_revisit_bytes).select("digest", (-F.col("page_id")).alias("newest"))
    revisits = with_least(payloads, ["digest"], "newest").where("newest != least")
    revisits = revisits.select("digest", (-F.col("newest")).alias("page_id"), (-F.col("least")).alias("refers_to")).distinct()
    pages = pages.join(stored(revisits, "revisits"), ["page_id", "digest"], "left")

    again = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _lines(("Content-Length", F.col("size"))), F.lit("\r\n")
    )
    block = F.octet_length(http) + F.when(again, 0).otherwise(F.col("size"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = _lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        ("WARC-Date", now),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", block),
    )
    # The blank lines that end a record are what the text source puts between rows.
    record = F.concat(F.lit(MAGIC), head, F.lit("\r\n"), http, F.when(again, "").otherwise(F.col("html")))
    pages.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Archive text between occurrences of the magic, with the file and block that each lies in."""
    found = spark.read.option("lineSep", MAGIC).text(path)
    return found.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.octet_length("value").cast("long").alias("bytes"),
        "value",
    )


def _parsed(pieces: DataFrame, measures: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Header fields of the record that begins each piece, and measures of its payload."""
    pieces = pieces.withColumn("head", F.substring_index("value", END, 1))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    length = F.expr("try_cast(length_text as long)")
    pieces = pieces.withColumns({"length_text": field("Content-Length"), "head_bytes": F.octet_length("head") + len(END)})
    content = F.substring(F.col("value").cast("binary"), F.col("head_bytes") + 1, length.cast("int"))
    # The HTTP header is ASCII text up to the first blank line of the content.
    http = F.substring_index(F.substring(F.col("value"), F.length("head") + len(END) + 1, F.lit(65536)), END, 1)
    pieces = pieces.withColumns({"http": http, "content": content})
    body = F.substring(F.col("content"), F.octet_length("http") + len(END) + 1, F.lit(2**31 - 1))
    payload = F.when(field("Content-Type").startswith("application/http"), body).otherwise(F.col("content"))
    return pieces.select(
        *(c for c in pieces.columns if c in ("file", "block", "row", "bytes", "start")),
        (F.col("head_bytes") + length + len(END)).alias("span"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.expr(r"try_cast(regexp_extract(http, '(?im)^Content-Length:[ \\t]*([0-9]+)', 1) as long)").alias("payload_bytes"),
        *(measure(payload).alias(name) for name, measure in measures.items()),
    )


def _placed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the offset in their file where each one's text starts."""
    sizes = pieces.groupBy("file", "block").agg(F.sum(F.col("bytes") + len(MAGIC)).alias("size"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.select("file", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    above = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(F.col("bytes") + len(MAGIC)).over(above), F.lit(0))
    placed = pieces.withColumn("within", within).join(blocks, ["file", "block"])
    return placed.withColumn("start", F.col("within") + F.col("before")).drop("within", "before", "block", "row")


def reachable(candidates: DataFrame) -> DataFrame:
    """The (file, start) of candidates that a chain of successors reaches from the start of their file.

    ``candidates`` has (file, start, next).  Every round marks what the marked
    records' pointers reach and doubles the length of all pointers, so a file of n
    candidates takes about log2(n) rounds.
    """
    nodes = candidates.withColumn("reached", F.col("start") == len(MAGIC))
    marked = 0
    while True:
        nodes = stored(nodes, "record-chains")
        count = nodes.where("reached").count()
        if count == marked:
            return nodes.where("reached").select("file", "start")
        marked = count
        hit = nodes.where("reached").select("file", F.col("next").alias("start"), F.lit(True).alias("hit")).distinct()
        jump = nodes.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        nodes = nodes.join(hit, ["file", "start"], "left").join(jump, ["file", "next"], "left")
        nodes = nodes.select(
            "file", "start", F.col("beyond").alias("next"), (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")
        )


def read_warc(spark: SparkSession, path: str, **measures: Callable[[Column], Column]) -> DataFrame:
    """Records of the archives under ``path`` with their header fields.

    Each of ``measures`` is a function of the payload column, such as ``F.sha1``,
    or the identity for the payload itself; it is taken as the archive is read, so
    payloads move only if they are asked for.

    Tasks read byte ranges and take every occurrence of the magic for the start of
    a record.  The declared lengths say where each one's successor would start, and
    only candidates on the chain from the start of their file are records; magic
    inside a payload is on none.  What follows a damaged record in a file is lost.
    """
    parsed = stored(_parsed(_pieces(spark, path), measures), "record-candidates")
    candidates = _placed(parsed).where(F.col("start") > 0)
    candidates = stored(candidates.withColumn("next", F.col("start") + F.col("span") + len(MAGIC)), "records")
    chain = reachable(candidates.select("file", "start", "next"))
    records = candidates.join(chain, ["file", "start"])
    whole = F.col("span") <= F.col("bytes")
    split = records.where(~whole)
    fields = [c for c in records.columns if c not in ("start", "next", "bytes", "span", "file")]
    if split.isEmpty():
        return records.select(*fields)

    # Payloads that hold the magic came in pieces: put those of the files concerned together.
    files = stored(split.select("file", F.col("start").alias("first"), "next"), "split-records")
    pieces = _placed(_pieces(spark, path).join(files.select("file").distinct(), "file", "left_semi"))
    parts = pieces.join(files, "file").where("start >= first and start < next")
    texts = parts.groupBy("file", "first").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = texts.select("file", F.array_join("parts.value", MAGIC).alias("value"))
    return records.where(whole).select(*fields).unionByName(_parsed(joined, measures).select(*fields))
