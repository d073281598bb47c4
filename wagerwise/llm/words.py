"""Words of a text and their hashes."""

from __future__ import annotations

import re

import numpy as np
import xxhash

_WORD = re.compile(r"\w+")

#: Distinct words whose hashes a Python process remembers.
REMEMBERED = 500_000


def words(text: str) -> list[str]:
    """Runs of letters, digits and underscores, in lower case."""
    return _WORD.findall(text.lower())


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def word_hashes(found: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """A hash for each group of words at the given distances from one another."""
    n = len(hashes) - offsets[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for at in offsets:
        total = mix(total + hashes[at : at + n] + np.uint64(at + 1))
    return total
