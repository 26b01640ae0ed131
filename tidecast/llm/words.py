"""Words and hashes of many texts at once, as numpy arrays over Arrow string columns.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D. All functions work on whole texts; a batch is cut between texts,
never inside one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 250_000  # the arrays over a piece take many times its size

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]


class _Powers:
    """Powers of one odd base modulo 2^64, grown on demand and kept by the worker."""

    def __init__(self, base: int) -> None:
        self._base, self._values = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self._values) < n:
            step = np.uint64(pow(self._base, len(self._values), 1 << 64))
            self._values = np.concatenate([self._values, self._values * step])
        return self._values


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class Texts:
    """Consecutive texts of one batch: their bytes and where each starts and ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column between texts into pieces of about ``chunk_bytes``.

    NULL counts as the empty text. One text longer than a piece stays whole.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end
    pa.default_memory_pool().release_unused()  # long-lived workers would keep it


@dataclass
class Words:
    """Byte bounds of every word, and the index of each text's first word."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(texts: Texts) -> Words:
    """Find the words of all texts; a word never crosses from one text to the next."""
    inside = ~_SPACE[texts.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, texts.bounds))


def span_hashes(texts: Texts, start: np.ndarray, end: np.ndarray,
                lower: bool = True) -> np.ndarray:
    """64-bit hash of the bytes of each span; ``lower`` makes A-Z equal to a-z."""
    n = len(texts.data)
    values = (_LOWER_VALUE if lower else _BYTE_VALUE)[texts.data]
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _UP.upto(n)[:n], out=total[1:])
    return mix((total[end] - total[start]) * _DOWN.upto(n + 1)[start])


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words; the result has width - 1 fewer entries."""
    n = len(words) - width + 1
    out = np.full(max(n, 0), width, dtype=np.uint64)
    for k in range(width if n > 0 else 0):
        out = out * _WORD_STEP + words[k:k + n]
    return mix(out)


def shingle_sets(texts: Texts, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's ``width``-word runs.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = split_words(texts)
    hashes = span_hashes(texts, words.start, words.end)
    runs = run_hashes(hashes, width)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            one = np.sort(runs[a:b - width + 1])
            keep = np.ones(len(one), dtype=bool)
            np.not_equal(one[1:], one[:-1], out=keep[1:])
            sets.append(one[keep])
        elif b > a:
            sets.append(run_hashes(hashes[a:b], b - a))
        else:
            sets.append(runs[:0])
    return sets
