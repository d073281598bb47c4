"""Collocations against a plain recount."""

import random
import re
from collections import Counter

import pandas as pd

from wagerwise.llm import jobs
from wagerwise.llm.collocations import Phrases, collocations

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _expected(rows, longest=3, least=10, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(UPPER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rated = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rated.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def _rows():
    rng = random.Random(3)
    words = "The the New york City of ÉTÉ été a b c d 𝕏    x ... , . ; \t \n \r\n \x0b".split(" ")
    rows = [(None, None), ("en", ""), ("en", " \t,, "), ("", "new york city " * 12)]
    rows += [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, k=rng.randint(1, 60)))) for _ in range(150)]
    passage = "once upon a time there was a city that never slept, and its people did not either. " * 3
    return rows + [("en", passage)] * 9 + [("en", "Before " + passage), ("fr", "a b " * 20_000), ("fr", "z")]


def test_phrases_equal_a_plain_recount(spark, tmp_path):
    rows = _rows()
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, phrase string, n int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.phrase_collocations(spark, str(tmp_path))
    assert dict(got.dtypes) == {"lang": "string", "phrase": "string"} | dict.fromkeys(["rank", "a", "l", "r", "n", "score"], "bigint")
    expected = _expected(rows)
    assert len(expected) > 20
    assert sorted(tuple(r) for r in got.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()) == expected


def test_longer_phrases_and_other_limits(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations(docs, longest=5, least=4, top=7)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, longest=5, least=4, top=7)
    assert collocations(docs.limit(0)).count() == 0


def test_phrases_of_a_block_are_listed_compactly():
    rows = pd.DataFrame({"lang": ["en"] * 50, "chunk": ["one two three four\tfive six"] * 50, "n": 1})
    found = Phrases(rows, 3)
    assert len(found.keys) == 50 * 4 * 3
    assert sum(a.nbytes for a in (found.keys, found.starts, found.sizes, found.rows)) <= 17 * len(found.keys)
