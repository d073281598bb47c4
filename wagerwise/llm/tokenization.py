"""Token ids, round trips and token counts of whole texts."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame

from wagerwise.llm.chunks import assemble


def encode_decode(docs: DataFrame, model: str) -> DataFrame:
    """SentencePiece ids of every text and the text that they decode to.

    Returns (doc_id, ids, decoded): ``ids`` as decimal text joined by commas,
    exactly those of the library without begin or end ids.  Each distinct marked
    word of a region of the corpus is segmented once; documents join the results
    by position.  A null text is empty; an empty text has no ids and decodes to
    an empty text.  Other columns of ``docs`` are ignored; repeated rows give
    repeated results.
    """

    def build(_, documents, coded, chunker):
        # Ids share one text object each, and chunks are decoded a few at a time.
        names = list(map(str, range(int(coded.flat.max(initial=0)) + 1)))
        ids, plain, start = {}, {}, 0
        for at in range(0, len(coded.words), 4096):
            lists = []
            for end in coded.ends[at : at + 4096].tolist():
                lists.append(coded.flat[start:end].tolist())
                start = end
            words = coded.words[at : at + 4096]
            ids.update(zip(words, (",".join([names[i] for i in own]) for own in lists)))
            plain.update((w, text) for w, text in zip(words, chunker.decode(lists)) if w != text)
        out = []
        for doc_id, text in documents:
            chunks = chunker.split(text)
            out.append((doc_id, ",".join(map(ids.__getitem__, chunks)), " ".join([plain.get(c, c) for c in chunks] if plain else chunks)))
        return pd.DataFrame(out, columns=["doc_id", "ids", "decoded"])

    return assemble(docs, model, build, "doc_id long, ids string, decoded string")


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of UTF-8 bytes and of tokens of every text: (doc_id, n_bytes, n_tokens).

    Each distinct pre-token of the corpus is counted once; a document's count is
    the sum over its pre-token frequencies, so no ids are kept.  A null text is
    empty and counts 0.  Other columns are ignored; repeated rows give repeated
    results.
    """

    def build(_, documents, coded, chunker):
        pieces = dict(zip(coded.words, coded.counts.tolist()))
        out = [
            (i, len(text.encode()), sum(n * pieces[c] for c, n in Counter(chunker.split(text)).items()))
            for i, text in documents
        ]
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_tokens"])

    return assemble(docs, tokenizer, build, "doc_id long, n_bytes long, n_tokens long", ids=False)
