"""Whole texts to token ids by byte-pair vocabularies of ``tokenizers`` files.

The merges run in tiktoken, which gives the same ids several times as fast.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies cut text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: How vocabularies that mark word ends cut text; white space only separates.
MARKED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Texts whose letters each have one composed form and one lower case.
LATIN = re.compile("[\t-\r -~¡-ſ]*")

#: What MARKED_WORDS finds besides runs of letters, in lower-case Latin texts.
BETWEEN_LETTERS = re.compile("'(?:s|t|re|ve|m|ll|d)|[0-9²³¹¼-¾]|[^\\sa-z0-9ªµºß-öø-ſ²³¹¼-¾]+")

#: Runs that are too long for the merges of tiktoken, whose time grows with their square.
LONG_RUNS = re.compile(r"\S{500}"), re.compile(r"\s{500}")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TextEncoder:
    """Ids of whole texts, exactly as the ``tokenizers`` library gives them without added special tokens.

    Two kinds of files run in tiktoken: plain byte-level ones, and those that mark the
    last byte of each word of a normalised text.  There a space after the word
    stands for the mark: words hold no spaces, and marked bytes come before all merges,
    so the space joins its word first.  Files of other kinds, texts with special
    strings and texts with very long runs go to the library itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [token["content"] for token in content["added_tokens"]]
        self.mark = content["model"].get("end_of_word_suffix") or ""
        self.fast = self._load(path, content["model"]) if self._known(content) else None

    def _known(self, content: dict) -> bool:
        model, cut, normalizer = content["model"], content["pre_tokenizer"] or {}, content["normalizer"]
        if model["type"] != "BPE" or model.get("ignore_merges"):
            return False
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            return False
        if not self.mark:
            return not normalizer and cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
        kinds = [n["type"] for n in (normalizer or {}).get("normalizers", [])]
        steps = [(s["type"], s.get("pattern"), s.get("use_regex")) for s in cut.get("pretokenizers", [])]
        return kinds == ["NFC", "Replace", "Lowercase"] and steps == [
            ("Split", {"Regex": MARKED_WORDS}, None),
            ("ByteLevel", None, False),
        ]

    def _load(self, path: str, model: dict):
        import tiktoken

        alphabet, ranks = byte_alphabet(), {}
        for token, i in model["vocab"].items():
            if token not in self.special:
                ended = self.mark and token.endswith(self.mark)
                body = bytes(map(alphabet.__getitem__, token.removesuffix(self.mark) if ended else token))
                ranks[body + b" " if ended else body] = i
        return tiktoken.Encoding(
            path, pat_str="[^ ]+ " if self.mark else WORDS, mergeable_ranks=ranks, special_tokens={}
        )

    def _spaced(self, text: str) -> str:
        """The words of a text in their normal form, each with one space behind it."""
        if LATIN.fullmatch(text):
            words = BETWEEN_LETTERS.sub(r" \g<0> ", text.lower()).split()
        else:
            text = self.library.normalizer.normalize_str(text)
            words = [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return " ".join([*words, ""])

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text as unsigned 32-bit integers."""
        if self.fast is None or any(s in text for s in self.special) or any(r.search(text) for r in LONG_RUNS):
            ids = self.library.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(self._spaced(text) if self.mark else text)
        return np.array(ids, np.uint32)


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once per Python process."""
    return TextEncoder(path)
