"""Words of whole texts as arrays: positions, hashes and shingles of many documents at once.

A word is a run of bytes other than the blank (0x20) and the controls 0x09 to
0x0D.  Tasks work on slices of an Arrow batch that hold about a megabyte of
text, so memory does not depend on the batch size, only on the longest text.
Words and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


# A random-looking 64-bit value per byte.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse."""
    global _powers, _inverse_powers
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        factors = np.full(size, _BASE, dtype=np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors = np.full(size, _BASE_INVERSE, dtype=np.uint64)
        factors[0] = 1
        _inverse_powers = np.multiply.accumulate(factors)
    return _powers, _inverse_powers


class RangeHash:
    """Hashes any range of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal ranges of bytes get equal values, wherever they lie."""
        raw = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into (first row, bytes, row offsets) of about ``max_bytes`` each.

    Every text stays whole; a null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """The words of a slice of texts.

    ``starts`` and ``ends`` are byte positions, ``bounds[i]:bounds[i + 1]`` the
    words of text ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        solid = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(IS_BLANK[data], out=solid[1:-1])
        begins = solid[1:-1] & ~solid[:-2]
        finishes = solid[1:-1] & ~solid[2:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = solid[1:-1][cuts]
        finishes[cuts - 1] = solid[1:-1][cuts - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return RangeHash(self.data).of(self.starts, self.ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` neighbouring words, also across texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = (total + hashes[k : k + n]) * np.uint64(_BASE)
    return mix(total)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Per text its sorted distinct shingles of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    hashes = words.hashes()
    runs = windows(hashes, size)
    sets = []
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        n = last - first
        if n >= size:
            found = np.sort(runs[first : last - size + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif n:
            sets.append(windows(hashes[first:last], int(n)) ^ np.uint64(n))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
