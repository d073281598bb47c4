"""Wavelet matrix: a token sequence as bit planes that answer queries in place."""

from __future__ import annotations

import numpy as np

#: Bits between two stored ranks of a plane.
STRIDE = 512


class WaveletMatrix:
    """A sequence of ids with access, counting and occurrence lookup.

    Ids are numbered by falling frequency, which keeps the planes few and their
    upper ones almost empty.  Plane ``l`` holds one bit of every id, in the order
    that a stable partition by all higher bits leaves.
    """

    def __init__(self, length: int, symbols: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.length, self.symbols, self.planes, self.ranks = length, symbols, planes, ranks
        self.zeros = (length - ranks[:, -1].astype(np.int64)).tolist()

    @staticmethod
    def _ranks(planes: np.ndarray) -> np.ndarray:
        """Set bits of each plane before every STRIDE-th position, and in all."""
        pad = -planes.shape[1] % (STRIDE // 8)
        bits = np.pad(np.bitwise_count(planes), ((0, 0), (0, pad)))
        sums = bits.reshape(len(bits), bits.shape[1] * 8 // STRIDE, STRIDE // 8).sum(axis=2, dtype=np.uint32)
        return np.concatenate([np.zeros((len(bits), 1), np.uint32), np.cumsum(sums, axis=1, dtype=np.uint32)], axis=1)

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint32)
        codes = np.zeros(len(counts), np.uint16 if len(symbols) <= 1 << 16 else np.uint32)
        codes[symbols] = np.arange(len(symbols))
        left, planes = codes[ids], []
        for level in reversed(range(max(0, len(symbols) - 1).bit_length())):
            bit = (left & codes.dtype.type(1 << level)) != 0
            planes.append(np.packbits(bit))
            left = np.concatenate([np.compress(~bit, left), np.compress(bit, left)])
        planes = np.array(planes, np.uint8).reshape(len(planes), -(-len(ids) // 8))
        return cls(len(ids), symbols, planes, cls._ranks(planes))

    def to_bytes(self) -> bytes:
        head = np.array([self.length, len(self.symbols), len(self.planes)], "<u8")
        return b"".join(
            [head.tobytes(), self.symbols.astype("<u4").tobytes(), self.ranks.astype("<u4").tobytes(), self.planes.tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, symbols, planes = map(int, np.frombuffer(data, "<u8", 3))
        steps, start = -(-length // STRIDE) + 1, 24 + 4 * symbols
        ranks = np.frombuffer(data, "<u4", planes * steps, start).reshape(planes, steps)
        bits = np.frombuffer(data, np.uint8, offset=start + ranks.nbytes).reshape(planes, -(-length // 8))
        return cls(length, np.frombuffer(data, "<u4", symbols, 24), bits, ranks)

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt plane by plane."""
        codes = np.zeros(self.length, np.uint16 if len(self.symbols) <= 1 << 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            bit = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(codes)
            above[np.flatnonzero(~bit)] = codes[:zeros]
            above[np.flatnonzero(bit)] = codes[zeros:] | codes.dtype.type(1 << level)
            codes = above
        return self.symbols[codes]

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (7 - (i & 7)) & 1

    def _ones(self, level: int, i: int) -> int:
        """Set bits of a plane before position ``i``."""
        at = i // STRIDE
        plane = self.planes[level][at * STRIDE // 8 : i + 7 >> 3]
        return int(self.ranks[level][at]) + int(np.unpackbits(plane, count=i - at * STRIDE).sum())

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) bit of this value in a plane."""
        ranks = self.ranks[level].astype(np.int64)
        ranks = ranks if bit else np.arange(len(ranks)) * STRIDE - ranks
        at = int(np.searchsorted(ranks, nth, side="right")) - 1
        chunk = np.unpackbits(self.planes[level][at * STRIDE // 8 : (at + 1) * STRIDE // 8])
        return at * STRIDE + int(np.flatnonzero(chunk == bit)[nth - int(ranks[at])])

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        code = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, i), self._ones(level, i)
            code, i = code << 1 | bit, zeros + ones if bit else i - ones
        return int(self.symbols[code])

    def _range(self, symbol: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie below the last plane."""
        found = np.flatnonzero(self.symbols == symbol)
        if not len(found):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            one = int(found[0]) >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, symbol: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end`` (in all, if not given)."""
        a, b = self._range(symbol, self.length if end is None else end)
        return b - a

    def locate(self, symbol: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of an id."""
        start, end = self._range(symbol, self.length)
        if not 0 <= nth < end - start:
            raise IndexError(nth)
        code, i = int(np.flatnonzero(self.symbols == symbol)[0]), start + nth
        for level in reversed(range(len(self.planes))):
            bit = code >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, bit, i - self.zeros[level] if bit else i)
        return i
