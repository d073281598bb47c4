"""Text and vector deduplication against brute force, on rows made up for the tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies
from wagerwise.llm import ngram_join as join
from wagerwise.llm import vectors as v
from wagerwise.llm.groups import components
from wagerwise.llm.near_vectors import link_vectors
from wagerwise.llm.neighbours import nearest_neighbours
from wagerwise.llm.substring_dedup import dedup_substrings, repeated_windows

WORDS = [f"w{i}" for i in range(400)]


def linked_by_hand(links, ids):
    """Number of links and smallest reachable id of every id."""
    near = {i: {j for a, b in links for i2, j in ((a, b), (b, a)) if i2 == i} for i in ids}
    found = {}
    for i in sorted(ids):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in found:
                found[j] = i
                todo += near[j]
    return {i: (len(near[i]), found[i]) for i in ids}


def near_copies():
    rng = np.random.default_rng(3)
    texts = [None, "", " .,! ", "one two", "One, two!", "Short text of exactly five."]
    for _ in range(12):
        base = [WORDS[k] for k in rng.integers(0, 400, rng.integers(5, 200))]
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.integers(0, len(copy))] = "changed"
            texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [512, 16])
def test_ngram_join_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(join, "BLOCK", block)
    # One large group of near copies has to be compared in several blocks.
    body = [f"b{i}" for i in range(300)]
    rows = near_copies() + [(1000 + k, " ".join([*body[:k], "other", *body[k + 1 :]])) for k in range(40)]
    sets = {}
    for i, text in rows:
        found = re.findall(r"\w+", (text or "").lower())
        n = min(5, len(found))
        sets[i] = {tuple(found[k : k + n]) for k in range(len(found) - n + 1)} if found else set()
    ids = sorted(sets)
    links = [
        (a, b) for a in ids for b in ids if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, n int")
    found = {r["doc_id"]: (r["n_links"], r["component_id"]) for r in join.ngram_join(docs).collect()}
    assert found == linked_by_hand(links, ids)
    assert join.ngram_join(docs.limit(0)).count() == 0


def test_repeated_rows_stay_once(spark):
    rows = [(1, "one text here"), (1, "one text here"), (2, "something else"), (2, "with the same id"), (3, "One text here!"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    assert sorted(found, key=str) == [(1, "one text here"), (2, "something else"), (2, "with the same id"), (4, None)]


def test_pruning_keeps_pairs_that_may_reach_the_threshold():
    needed = join.needed_matches(0.8, 1e-6)
    assert list(needed) == sorted(needed)
    assert 0 < needed[-1] < 0.8 * (len(needed) - 1)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 150), (200, 150)]
    edges = spark.createDataFrame(links, "a long, b long")
    found = {r["id"]: r["component"] for r in components(edges).collect()}
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {150: 150, 200: 150}
    assert found == want


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage = " ".join(f"Passage sentence number {i} has seven words." for i in range(8))
    docs = [
        (1, f"First text begins here {passage} and it ends there"),
        (2, f"Another text {passage} With its own end."),
        (3, "A clean text. Passage sentence number 1 has seven words. It goes on."),
        (4, passage.lower()),
        (5, None),
        (6, ""),
        (7, f"{passage}\n{passage}"),
    ]
    table = spark.createDataFrame([(i, t, "k", 0) for i, t in docs], "doc_id long, text string, kept string, `a.b` int")
    rows = {r["doc_id"]: r for r in dedup_substrings(table).collect()}
    assert [rows[i]["text"] for i in (1, 3, 5, 6)] == [dict(docs)[i] for i in (1, 3, 5, 6)]
    assert rows[2]["text"] == "Another text With its own end."
    assert rows[4]["text"] == "" == rows[7]["text"]
    assert rows[2]["kept"] == "k"
    for i, text in docs:
        left, end = "", 0
        for start, stop in rows[i]["removed_spans"]:
            left, end = left + text[end:start], stop
        assert text is None or left + text[end:] == rows[i]["text"]
    assert dedup_substrings(table.limit(0)).count() == 0


def test_repeated_windows_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = [f"w{k}" for k in rng.integers(0, 900, 400)]
    texts = []
    for i in range(60):
        text = []
        for _ in range(rng.integers(1, 5)):
            at, size = rng.integers(0, 350), rng.integers(5, 50)
            text += [*base[at : at + size], *(f"x{k}" for k in rng.integers(0, 900, rng.integers(0, 9)))]
        texts.append(text + ["ha", "he", "ho"][: i % 4] * int(rng.integers(0, 40)))
    first, want = {}, set()
    for i, text in enumerate(texts):
        for k in range(len(text) - 9):
            j, at = first.setdefault(tuple(text[k : k + 10]), (i, k))
            if j != i or k >= at + 10:
                want.add((i, k))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = repeated_windows(docs, 10).collect()
    found = [(r["doc_id"], w["start"] + k) for r in rows for w in r["windows"] for k in range(w["length"])]
    assert len(found) == len(set(found)) and set(found) == want


def test_passages_go_wherever_they_begin_and_end(spark):
    inside = " ".join(f"word{i}" for i in range(30))
    han = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    docs = {
        1: f"they said {inside} and left",
        2: f"We heard (again) that {inside}, which is long. {inside[:150]}",
        3: f"İ {inside}",
        4: f"甲乙{han}丙",
        5: f"丁{han}。戊",
        6: f"己{han[:40]}庚",
    }
    table = spark.createDataFrame([*docs.items(), (3, "short")], "doc_id long, text string")
    rows = [(r["doc_id"], r["text"]) for r in dedup_substrings(table).collect()]
    found = dict(r for r in rows if r[1] != "short")
    assert len(rows) == len(docs) + 1 and found == docs | {2: f"We heard (again) that which is long. {inside[:150]}", 3: "İ ", 5: "丁戊"}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 24))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = [base[i % 30] + rng.normal(size=24) * s for i, s in enumerate(np.linspace(0.01, 0.09, 150))]
    rows = [*base, *near, *base[:20], *(3 * base[:10])]
    rows = [(i, [float(x) for x in v], "a") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string"), rows


def test_near_vectors_equal_brute_force(vectors):
    table, rows = vectors
    valid = np.array([v for i, v, _ in rows if i < 1000])
    valid /= np.linalg.norm(valid, axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(valid @ valid.T >= 0.95)) if a < b]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(table).collect()}
    assert found == linked_by_hand(links, [i for i, _, _ in rows])
    assert link_vectors(table.limit(0)).count() == 0


def test_neighbours_equal_brute_force_when_all_lists_are_probed(vectors):
    table, rows = vectors
    valid = np.array([v for i, v, _ in rows if i < 1000])
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 7 == 0, top=5).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == list(range(0, len(valid), 7))
    for q, near in found.items():
        score = valid @ valid[q]
        score[q] = -np.inf
        assert [near[k][1] for k in range(1, 6)] == pytest.approx(np.sort(score)[::-1][:5].tolist())
    part = nearest_neighbours(table, F.col("vec_id") % 7 == 0, top=20, probe_share=0.1, min_probes=1)
    assert {r["count"] for r in part.groupBy("query_id").count().collect()} == {20}
    few = table.where("vec_id < 3 or vec_id > 999")
    assert nearest_neighbours(few, F.lit(True)).count() == 6
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_come_from_the_lists_of_a_table_larger_than_the_sample(spark, monkeypatch):
    monkeypatch.setattr(v, "SAMPLE", 512)
    points = np.random.default_rng(9).normal(size=(4000, 16))
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0, min_probes=8).collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    score = points[::50] @ points.T
    score[np.arange(80), np.arange(0, 4000, 50)] = -np.inf
    best = np.argsort(-score, axis=1)[:, :20]
    assert {len(f) for f in found.values()} == {20} and len(found) == 80
    assert np.mean([len(set(found[50 * k]) & set(b.tolist())) / 20 for k, b in enumerate(best)]) >= 0.9


def test_vectors_of_every_dimension_are_compared_with_their_like(spark):
    rows = [(i, [1.0, 0.01 * i]) for i in range(4)] + [(10 + i, [1.0, 0.01 * i, 0.0]) for i in range(3)] + [(20, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(table).collect()}
    assert links == {i: (3, 0) for i in range(4)} | {10 + i: (2, 10) for i in range(3)} | {20: (0, 20)}
    near = [(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, F.lit(True)).collect()]
    alike = [range(4), range(10, 13)]
    assert sorted(near) == [(a, b) for ids in alike for a in ids for b in ids if a != b]
