"""Tokenisation, shards and packing against the tokenizer libraries, on texts made up for the tests."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wagerwise.llm import packing, shards, tokenization
from wagerwise.llm.byte_pairs import text_encoder
from wagerwise.llm.storage import fresh_path
from wagerwise.llm.wavelet import WaveletMatrix

TEXTS = [
    "The bettor placed a bet, then another.\nOdds moved.",
    None,
    "",
    " ",
    "  two  spaces \n and ends ",
    "a\n  b\t c  d   e \r\n",
    "already▁marked ▁ text",
    "<|endoftext|> in <|startoftext|>text \n<|endoftext|>",
    "é é ΣΑΣ ﬁ 漢字 🏇🏽 \x00 \x1c x",
    "word " * 9000,
    "x" * 20000,
    "The bettor placed a bet, then another.\nOdds moved.",
]
SCHEMA = "doc_id long, text string, block string, ids string, length int"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(len(TEXTS) - i, t, None, "extra", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows):
    return {r["doc_id"]: r for r in rows}


def encoded(name):
    model = Tokenizer.from_file(path(name))
    return {
        len(TEXTS) - i: model.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)
    }


def test_sentencepiece_ids_and_text_equal_the_library(docs, empty):
    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    found = by_id(tokenization.encode_decode(docs, path("piece_bpe_32k.model")).collect())
    for i, text in enumerate(TEXTS):
        ids = model.encode(text or "")
        row = found[len(TEXTS) - i]
        assert row["ids"] == ",".join(map(str, ids)), text
        assert row["decoded"] == model.decode(ids), text
    assert tokenization.encode_decode(empty, path("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(docs, empty, name):
    found = by_id(tokenization.token_counts(docs, path(name)).collect())
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(x) for i, x in encoded(name).items()}
    assert found[len(TEXTS)]["n_bytes"] == len(TEXTS[0].encode())
    assert tokenization.token_counts(empty, path(name)).count() == 0


def test_shards_give_back_every_document_in_order(spark, docs, empty):
    folder = fresh_path(spark, "test-shards")
    shards.write_shards(docs, path("byte_bpe_50k.json"), 0, folder)
    found = by_id(shards.read_shards(spark, folder).collect())
    start = 0
    for doc_id, ids in sorted(encoded("byte_bpe_50k.json").items()):
        assert found[doc_id]["start"] == start
        assert np.frombuffer(found[doc_id]["ids"], "<u4").tolist() == [*ids, 0]
        start += len(ids) + 1
    nothing = fresh_path(spark, "test-shards")
    shards.write_shards(empty, path("byte_bpe_50k.json"), 0, nothing)
    assert shards.read_shards(spark, nothing).count() == 0


def test_small_shards_keep_the_order_and_find_tokens(spark, docs):
    folder = fresh_path(spark, "test-shards")
    shards.write_shards(docs, path("byte_bpe_50k.json"), 0, folder, shard_ids=50)
    flat = [i for _, ids in sorted(encoded("byte_bpe_50k.json").items()) for i in [*ids, 0]]
    rows = shards.read_shards(spark, folder).orderBy("start").collect()
    assert [i for r in rows for i in np.frombuffer(r["ids"], "<u4").tolist()] == flat
    found = {r["shard"]: r for r in shards.find_token(spark, folder, 0).collect()}
    assert len(found) > 3
    assert sum(r["n"] for r in found.values()) == flat.count(0)
    lengths = {r["shard"]: r["n_tokens"] for r in spark.read.parquet(folder).collect()}
    assert all(r["last"] == lengths[s] - 1 for s, r in found.items())


# Letters, marks, spaces and contractions that normalisation and word rules treat differently; made up for the test.
ODD = [*"aAbß ΣσςİIıſKÅﬁ'’sS\n\t\r\x0b\x1c\x1f\x85\xa0\xad²½٣漢한🏇🏽\x00_-.,!é\u0301\u200d\u3000", "'s", "'re", "'LL", "  ", "<|endoftext|>"]
LATIN = [*"aAbBéÉŸſßŒ'sSdDlL  ..,!?12²½_-\n\t µªº×÷", "'s", "'re", "'LL", "'ve"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_random_texts_equal_the_library(name):
    rng, model, encoder = np.random.default_rng(3), Tokenizer.from_file(path(name)), text_encoder(path(name))
    assert encoder.fast is not None
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for signs in (ODD, LATIN) for _ in range(4000)]
    for text in [*texts, "x" * 3000, " " * 3000, "x" * 499 + " \n" * 240]:
        assert encoder.encode(text).tolist() == model.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("length, symbols", [(0, 1), (1, 1), (700, 1), (3000, 5), (5000, 60000)])
def test_wavelet_matrix_answers_like_the_plain_sequence(length, symbols):
    ids = np.random.default_rng(length).integers(0, symbols, length).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert np.array_equal(matrix.ids(), ids)
    for i in range(0, length, 97):
        assert matrix.access(i) == ids[i]
        assert matrix.count(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
        assert matrix.locate(int(ids[i]), matrix.count(int(ids[i]), i)) == i
    assert matrix.count(symbols + 5) == 0
    with pytest.raises(IndexError):
        matrix.access(length)


def test_packing_places_all_pieces_without_gaps(docs, empty):
    pieces = packing.token_pieces(docs, path("word_bpe_49k.json"), 1, 1000)
    rows = packing.pack(pieces, 1000).collect()
    texts, bins = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        texts.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert texts == {i: [*ids, 1] for i, ids in encoded("word_bpe_49k.json").items()}
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1000
    assert packing.pack(packing.token_pieces(empty, path("word_bpe_49k.json"), 1, 1000), 1000).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_whole_and_close_to_the_least_number_of_bins(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, 3000) if seed % 2 else np.minimum(100, rng.exponential(25, 3000).astype(int) + 1)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    runs, bins = packing.plan(counts, 100)
    filled = {}
    for length, n in counts.items():
        own = sorted(r for r in runs.tolist() if r[0] == length)
        ends = [r[1] for r in own[1:]] + [n]
        assert own[0][1] == 0
        for (_, first, start, each, offset), end in zip(own, ends):
            for k in range(end - first):
                filled.setdefault(start + k // each, []).append((offset + k % each * length, length))
    assert len(filled) == bins
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
        assert sum(3 * n > 100 for _, n in places) <= 2
    large = sum(n for length, n in counts.items() if 2 * length > 100)
    assert bins <= 1.02 * max(large, lengths.sum() / 100) + 1


def test_checksums_are_of_little_endian_ids(docs):
    ids = encoded("word_bpe_49k.json")[len(TEXTS)] + [1]
    row = by_id(packing.token_pieces(docs, path("word_bpe_49k.json"), 1, 4096).collect())[len(TEXTS)]
    assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
