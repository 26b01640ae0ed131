"""Periodic runs of words: stretches that repeat themselves, such as looped or stuttered text.

A run with period q holds two equal blocks of words at distance q. Its words are cut into
blocks once per power of two: a block every n words is looked for at the distances from
2n - 1 to 4n - 2 behind it. A convolution gives the sum of squared differences between the
block and every place there, and only equal stretches give zero. The transforms work
modulo a Fermat prime, and word values are small enough for sums to stay below it, so the sums
are exact. Each distance found is then extended to both sides as far as words stay equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.words import Texts, mix, span_hashes, split_words, text_chunks

MIN_WORDS = 12
PRIME = 65537
ROOT = 3  # generates all units modulo PRIME
LONGEST_BLOCK = 16
STEP = 0xD6E8FEB86659FD93
TRANSFORM_VALUES = 1 << 20


def _reduce(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2^52 modulo ``PRIME``, in place; PRIME itself may stand for 0."""
    x -= np.floor(x * (1 / PRIME)) * PRIME
    return x


@lru_cache(maxsize=None)
def _matrix(size: int, inverse: bool) -> np.ndarray:
    """Number-theoretic transform of ``size`` values (a power of two) as a matrix."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    powers = [pow(root, -i if inverse else i, PRIME) for i in range(size)]
    scale = pow(size, -1, PRIME) if inverse else 1
    return np.array([[powers[i * j % size] * scale % PRIME for j in range(size)] for i in range(size)], dtype=float)


def block_distances(words: np.ndarray, size: int, blocks: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks (their starts) and the distances from ``low`` to ``high`` at which they seem to recur.

    ``words`` are hashes. Different words may share a small value, so a distance can turn
    out to be wrong; none is missed.
    """
    width = 4 * size
    step = width - size + 1  # places that one transform decides
    values = (mix(words) % np.uint64(int(((PRIME - 1) / size) ** 0.5))).astype(float)
    values = np.concatenate([values, np.zeros(high + 2 * width)])
    squares = np.concatenate([[0], np.cumsum(values * values)])
    forward, back = _matrix(width, False), _matrix(width, True)
    for some in np.array_split(blocks, -(-len(blocks) * width // TRANSFORM_VALUES)) if len(blocks) else []:
        own = np.zeros((len(some), width))
        own[:, :size] = values[some[:, None] + np.arange(size)][:, ::-1]
        own = _reduce(own @ forward)
        weight = squares[some + size] - squares[some]
        for near in range(low, high + 1, step):
            there = values[(some + near)[:, None] + np.arange(width)]
            product = _reduce(_reduce(_reduce(there @ forward) * own) @ back)[:, size - 1:]
            places = (some + near)[:, None] + np.arange(min(step, high + 1 - near))
            total = weight[:, None] + squares[places + size] - squares[places] - 2 * product[:, :places.shape[1]]
            block, ahead = np.nonzero(total % PRIME == 0)
            yield some[block], ahead + near


def _equal_words(sums: np.ndarray, powers: np.ndarray, at: np.ndarray, distance: np.ndarray,
                 room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal the ones ``distance`` later."""
    count = np.zeros(len(at), dtype=np.int64)
    for k in reversed(range(int(room.max(initial=0)).bit_length())):
        more = np.flatnonzero(count + (1 << k) <= room)
        a = at[more]
        b = a + step * (count[more] + (1 << k))
        d = distance[more]
        count[more[(sums[b] - sums[a]) * powers[d] == sums[b + d] - sums[a + d]]] += 1 << k
    return count


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of texts side by side, as sorted rows (start, length, period).

    ``words`` are hashes and ``first`` holds each text's first word, with a closing total. A run
    lies in one text, is at least ``min_words`` (12 or more) and two periods long, and can't go on.
    """
    n, counts = len(words), np.diff(first)
    longest = int(counts.max(initial=0))
    text_start, text_end = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
    powers = np.full(n + 1, STEP, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * powers[:n], out=sums[1:])
    found = [np.zeros((0, 3), dtype=np.int64)]
    scale = 2
    while 2 * (low := 1 if scale == 2 else 2 * scale - 1) <= longest:
        size = min(scale, LONGEST_BLOCK)
        blocks = np.arange(0, n, scale)
        # within a run whose period fits into the block, all distances are multiples of that period
        short = np.concatenate(found)
        short = short[short[:, 2] <= size]
        reach = np.zeros(n, dtype=np.int64)
        np.maximum.at(reach, short[:, 0], short[:, 0] + short[:, 1])
        reach = np.maximum.accumulate(reach)[blocks]
        blocks = blocks[(blocks + low + size <= text_end[blocks]) & (reach < blocks + 4 * scale - 2 + size)]
        for at, distance in block_distances(words, size, blocks, low, 4 * scale - 2):
            inside = at + distance < text_end[at]
            at, distance = at[inside], distance[inside]
            after = _equal_words(sums, powers, at, distance, text_end[at] - at - distance, 1)
            before = _equal_words(sums, powers, at, distance, at - text_start[at], -1)
            length = before + after + distance
            runs = np.stack([at - before, length, distance], axis=1)
            found.append(np.unique(runs[length >= np.maximum(min_words, 2 * distance)], axis=0))
        scale *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.ones(len(runs), dtype=bool)  # multiples of a period span the same words
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: Texts, start: np.ndarray, end: np.ndarray, first: np.ndarray,
              runs: np.ndarray) -> pa.Array:
    """Texts without the words that any run repeats; the others are joined by single spaces."""
    change = np.zeros(len(start) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    before = np.append(0, np.cumsum(kept))[first]
    start, size = start[kept], (end - start)[kept] + 1
    ends = np.cumsum(size)
    # every word with the byte after it, which becomes a space
    data = np.append(texts.data, np.uint8(0x20))[np.repeat(start - ends + size, size) + np.arange(size.sum())]
    data[ends - 1] = 0x20
    bounds = np.append(0, ends)[before]
    data = np.delete(data, bounds[1:][np.diff(bounds) > 0] - 1)
    bounds = bounds - np.append(0, np.cumsum(np.diff(bounds) > 0))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Periodic runs of every text in ``docs`` (doc_id, text), and the text without repeats.

    Returns doc_id, runs (start, length and smallest period, in words from 0, by start, then
    period) and collapsed: the words that are not a run's second or later period, joined by
    single spaces. A NULL text, or one without words, has no runs and collapses to an empty
    text. Repeated rows and ids are handled one by one; other columns are left out. Texts of any
    length are searched whole, and words are equal if all their bytes are.
    """
    names = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                words = split_words(texts)
                runs = find_runs(span_hashes(texts, words.start, words.end, lower=False), words.first, min_words)
                collapsed = _collapse(texts, words.start, words.end, words.first, runs)
                edges = np.searchsorted(runs[:, 0], words.first)
                runs[:, 0] -= np.repeat(words.first[:-1], np.diff(edges))
                rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], names)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first_row, len(texts)),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rows), collapsed.cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one (ties: first start, then period), and
    digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
