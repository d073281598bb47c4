"""Token alignment against a plain recount with the tokenizer libraries."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import sentencepiece
import tokenizers

from wagerwise.llm import alignment, jobs


def _plain(texts):
    """Results of each text, computed text by text from byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment.byte_alphabet()

    def ends(tokens):
        at, out = 0, []
        for i, data in tokens:
            at += len(data)
            out.append((i, at))
        return out, b"".join(data for _, data in tokens)

    aligned = []
    for text in texts:
        e = first.encode(" " + (text or ""), add_special_tokens=False)
        a, whole_a = ends([(i, bytes(letters[c] for c in t)) for i, t in zip(e.ids, e.tokens)])
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b, whole_b = ends([(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or not whole_a == whole_b == b" " + text.encode():
            aligned.append(None)
            continue
        cuts = sorted({end for _, end in a} & {end for _, end in b})
        groups, links = [], []
        members = [([], []) for _ in cuts]
        for side, tokens in enumerate((a, b)):
            for i, end in tokens:
                members[bisect_left(cuts, end)][side].append(i)
        for own in members:
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.append((own[0][-1], own[1][-1]))
        aligned.append((len(a), len(b), groups, links))
    counts = Counter(link for found in aligned if found for link in found[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for found in aligned:
        if found is None:
            yield (0,) * 6 + ("",)
            continue
        n_a, n_b, groups, links = found
        best = sum(counts[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        yield n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), digest


def _texts():
    rng = random.Random(5)
    words = "the quick brown fox naïve Straße 𝕏 été 12345 don't … <|endoftext|> <s> </s> <unk> \t\n ▁ fi ١٢ 漢字".split(" ")
    texts = [None, "", " ", "  ", "a", " a", "a  b ", "\n", " x", "A▁B", "<|endoftext|>", "x\0y", "<0x41>", "é", "word " * 30_000]
    texts += [rng.choice([" ", "  ", ""]).join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(150)]
    return texts + texts[:20] + ["the same text"] * 100


def test_measures_equal_a_plain_recount(spark, tmp_path):
    texts = _texts()
    expected = [(i, *found) for i, found in enumerate(_plain(texts))]
    assert sum(found[1] > 0 for found in expected) > 200
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, n int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.tokenizer_alignment(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_an_empty_table_and_one_without_tokens(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in alignment.align_tokenizers(docs, *paths).collect()] == [(0,) * 6 + ("",)] * 3
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0


def test_many_small_blocks(spark):
    """Blocks of a few texts give what one block gives."""
    texts = _texts()[:14] + ["the quick fox", "the fox", "quick fox"] * 20
    pair = alignment.Pair(*[os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    coded = [c for c in pair.encode([t or "" for t in texts]) if c]
    together = alignment.align(pair, coded)
    apart = [alignment.align(pair, [c]) for c in coded]
    assert together[3] == [groups for own in apart for groups in own[3]]
    assert together[2].tolist() == [n for own in apart for n in own[2].tolist()]
