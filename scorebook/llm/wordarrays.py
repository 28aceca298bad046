"""Words of an Arrow text column as numpy arrays, without a Python object per word.

Word characters are decided per UTF-8 byte, so any class of characters that
treats everything beyond ASCII alike can be told by a table of 256 flags.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
_SPAN = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words parted by ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one; each seed gives another order."""
    x = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, _SPAN), _powers(_BASE_INVERSE, _SPAN)


@dataclass
class Words:
    """The words of some rows: ``starts``/``ends`` index ``data``; row r has words ``first[r]`` to ``first[r + 1]``.

    ``offsets`` has the place in ``data`` where each row's text begins.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        low = 0
        while low < len(out):
            origin = self.starts[low]
            high = max(low + 1, int(np.searchsorted(self.ends, origin + _SPAN - 1, side="right")))
            size = int(self.ends[high - 1] - origin)
            powers, inverses = _POWERS, _INVERSES
            if size > _SPAN:
                powers, inverses = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[origin:origin + size]] * powers[:size], out=sums[1:])
            begin = self.starts[low:high] - origin
            out[low:high] = (sums[self.ends[low:high] - origin] - sums[begin]) * inverses[begin]
            low = high
        return mix(out)


def words_of(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Cut texts (null: empty) into maximal runs of ``word_bytes``."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edges[1:-1]
    stops[:-1] &= ~inside[1:] | edges[1:-1]
    starts = np.flatnonzero(begins)
    return Words(LOWER[data] if lower else data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``limit`` text bytes, or one row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    low = 0
    while low < len(sizes):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(low, high - low)
        low = high


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and, as ``Words.first``, where each row's begin.

    A row of fewer words, but not none, has one shingle: all its words.
    """
    hashes, counts = words.hashes(), words.counts
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(hashes), dtype=np.uint64)
    left = np.repeat(words.first[1:], counts) - np.arange(len(hashes))
    for k, factor in enumerate(_powers(_BASE, size)):
        part = padded[k:k + len(hashes)] * factor
        total += np.where(left > k, part, np.uint64(0))
    keep = (left >= size) | (np.arange(len(hashes)) == np.repeat(words.first[:-1], counts))
    first = np.concatenate([[0], np.cumsum(keep)])[words.first]
    return mix(total[keep], size), first
