"""Toxicity scores and WARC archives, on rows made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import drop_toxic
from wagerwise.llm.jobs import toxicity_scores
from wagerwise.llm.storage import fresh_path
from wagerwise.llm.toxicity import fit_toxicity, score_toxicity
from wagerwise.llm.warc import MAGIC, read_warc, write_warc


def test_toxic_texts_are_told_apart_on_unseen_documents(spark):
    # Invented texts: "grobble" and "snark it" stand for abuse.
    rng, rows = np.random.default_rng(2), []
    for i in range(1200):
        text = [f"w{k}" for k in rng.integers(0, 300, rng.integers(5, 80))]
        if i % 5 == 0:
            text[rng.integers(0, len(text))] = "Grobble!" if i % 10 else "snark it"
        rows.append((i, " ".join(text), int(i % 5 == 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int, score string")
    labels = docs.where("doc_id < 900").select("doc_id", F.col("truth").alias("toxic"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).where("doc_id >= 900")
    right = scored.where((F.col("score") >= 0.3) == (F.col("truth") == 1)).count()
    assert right >= 0.97 * 300


def test_scores_of_empty_texts_and_of_a_model_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert {r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, labels)).count() == 0


def test_no_document_is_toxic_without_usable_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "text")], "doc_id long, text string")
    for k, labels in enumerate([[], [(1, None)], [(9, 1)]]):
        folder = tmp_path / str(k)
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        assert drop_toxic(spark, docs, str(folder)).count() == 3
        assert {(r["score"], r["predicted"]) for r in toxicity_scores(spark, str(folder)).collect()} == {(0.0, 0)}


def test_archives_give_back_every_page(spark):
    long = "<p>é</p>" * 300
    trap = f"<pre>{MAGIC}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n{MAGIC}</pre>"
    pages = {
        1: long, 2: long, 3: None, 4: "", 5: "short", 6: "short", 7: trap, 8: trap * 20, 9: "a\r\n\r\nb\r\n\r\n",
        10: long, 11: MAGIC, 12: "x" * 200_000,
    }
    rows = [(i, None if i == 5 else f"http://site/{i}\n", h, "x") for i, h in pages.items()]
    path = fresh_path(spark, "test-archives")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path)
    records = read_warc(spark, path, payload=lambda p: p, sha=F.sha1).collect()
    found = {int(r["record_id"][10:-1]): r for r in records}
    assert len(records) == len(pages) == len(found)
    for i, html in pages.items():
        body, row = (html or "").encode(), found[i]
        assert row["payload_digest"] == hashlib.sha1(body).hexdigest()
        assert row["payload_bytes"] == len(body)
        if i in (1, 2):
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("revisit", "<urn:page:10>", b"")
        else:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, body)


def test_pages_that_share_an_id_keep_their_payloads(spark):
    pages = [(1, None, "a" * 2000), (1, None, "b" * 2000), (2, None, "a" * 2000)]
    path = fresh_path(spark, "test-archives")
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = sorted((r["record_id"], r["record_type"], bytes(r["payload"])[:1]) for r in read_warc(spark, path, payload=lambda p: p).collect())
    assert found == [("<urn:page:1>", "response", b"b"), ("<urn:page:1>", "revisit", b""), ("<urn:page:2>", "response", b"a")]


def test_archives_of_no_pages(spark):
    path = fresh_path(spark, "test-archives")
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_warc(spark, path).count() == 0
