"""Equal texts against a plain recount."""

import hashlib
import random

from pyspark.sql import functions as F

from wagerwise.llm import jobs
from wagerwise.llm.exact_dedup import exact_duplicates

IGNORED = str.maketrans("", "", " \t\n\x0b\f\r")


def _expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(IGNORED), []).append((-len(text or ""), doc_id))
    out = []
    for doc_id, text in rows:
        plain = (text or "").translate(IGNORED)
        keep = min(groups[plain])[1]
        out.append((doc_id, keep, len(groups[plain]), doc_id == keep, hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out)


def _rows(seed):
    rng = random.Random(seed)
    texts = [None, "", " \t\n\x0b\f\r", "a b", "ab", "a\nb ", "a b", "ü 𝕏", "ü𝕏  ", "x" * 300_000, "x" * 299_999 + " x"]
    texts += [rng.choice("ab ") * rng.randint(1, 3) for _ in range(60)] + ["same text"] * 200
    rng.shuffle(texts)
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_groups_equal_a_plain_recount(spark):
    rows = _rows(1)
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in rows], "doc_id long, text string, digest int, row string")
    assert sorted(tuple(r) for r in exact_duplicates(docs).collect()) == _expected(rows)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_hash_stay_apart(spark):
    rows = _rows(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weak = exact_duplicates(docs, digest=lambda plain: F.length(plain) % 3)
    assert sorted(tuple(r) for r in weak.collect()) == _expected(rows)


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "b"), (3, "b"), (None, "c"), (None, "c")], "doc_id long, text string")
    kept = sorted((r["doc_id"] or 0, r["group_size"]) for r in exact_duplicates(docs).where("kept").collect())
    assert kept == [(0, 2), (1, 3), (3, 2)]


def test_registered_result(spark, tmp_path):
    rows = _rows(3)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.exact_dedup(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows)
