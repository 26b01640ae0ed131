"""Byte-level BPE: texts to token ids by a public rank file, and ids back to bytes.

A text is split by the vocabulary's pattern and each part is merged on its own: the adjacent
pair with the lowest rank first, the leftmost among equals. A queue with one bucket of
positions per rank yields that pair. A bitmap with summary levels finds the lowest bucket
in use; positions whose pair has changed since are skipped. The work grows with a part's
length, not with its square, so a text without white space is no trouble. Words that a
worker has met lately are not merged again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.words import text_chunks
from tidecast.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Nothing that the pattern matches goes on from another character to white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
KNOWN_WORDS = 300_000
BATCH_BYTES = 4_000_000
_FIRST = np.zeros(1, dtype=np.int64)


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """The rank file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class RankQueue:
    """Positions by rank. A bit of the lowest level tells whether its rank has any
    positions; a bit of each level above sums up 64 bits of the one below."""

    def __init__(self, ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or ranks > 1:
            ranks = -(-ranks // 64)
            self._levels.append([0] * ranks)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions with their ranks; those of rank -1 are left out."""
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0):]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = np.concatenate([_FIRST, starts]) if len(ranks) else starts
        edges = [*starts.tolist(), len(positions)]
        for rank, a, b in zip(ranks[starts].tolist(), edges, edges[1:]):
            if rank in self._buckets:
                self._buckets[rank].append(positions[a:b])
                continue
            self._buckets[rank] = [positions[a:b]]
            for level in self._levels:
                level[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        """The lowest rank with its positions, some of them repeated; -1 if the queue is empty."""
        rank = 0
        for level in reversed(self._levels):
            bits = level[rank]
            if not bits:
                return -1, _FIRST
            rank = rank << 6 | (bits & -bits).bit_length() - 1
        at = rank
        for level in self._levels:
            level[at >> 6] &= ~(1 << (at & 63))
            at >>= 6
            if level[at]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def _every_second(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Sorted positions without repeats; of neighbours that all could merge with their next
    one, the first, third and so on."""
    new = np.ones(len(at), dtype=bool)
    np.not_equal(at[1:], at[:-1], out=new[1:])
    at = at[new]
    chained = np.zeros(len(at), dtype=bool)
    np.equal(after[at[:-1]], at[1:], out=chained[1:])
    if not chained.any():
        return at
    order = np.arange(len(at))
    return at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]


def _splitter() -> Callable[[Sequence[str]], list[list[str]]]:
    """Splits words by ``PATTERN`` with the letters and numbers that tiktoken knows.

    ``regex`` follows a later version of Unicode; characters new in it are neither."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    exact, new = PATTERN, "(?!)"
    for kind in (r"\p{L}", r"\p{N}"):
        tool = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={})
        later = sorted(map(ord, set(regex.findall(kind, every)).difference(tool.decode(tool.encode_ordinary(every)))))
        if later:
            runs = np.split(later, np.flatnonzero(np.diff(later) > 1) + 1)
            chars = f"[{''.join(f'{chr(r[0])}-{chr(r[-1])}' for r in runs)}]"
            exact, new = exact.replace(kind, f"[{kind}--{chars}]"), f"{new}|{chars}"
    plain, exact, new = regex.compile(PATTERN).findall, regex.compile("(?V1)" + exact).findall, re.compile(new)

    def split(words: Sequence[str]) -> list[list[str]]:
        if new.search("".join(words)):  # the exact pattern is slow
            return [*map(exact, words)]
        return [[w] if w.removeprefix(" ").isalpha() else plain(w) for w in words]

    return split


class BytePairs:
    """Encoder and decoder of one rank file."""

    def __init__(self, stored: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, stored.splitlines())}
        size = max(ranks.values()) + 1
        self._queue = RankQueue(size)
        self._split = _splitter()
        self._words = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
        self._known: dict[str, bytes] = {}
        self._single = np.array([ranks[bytes([b])] for b in range(256)])
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._starts = np.array([0, *accumulate(map(len, tokens))])
        pairs = {ranks[t[:i]] * len(self._starts) + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self._pair_keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self._pair_values = np.array([*map(pairs.get, self._pair_keys[:-1].tolist()), -1])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Ids (int32) of each text. Strings of special tokens are plain text."""
        words = [self._words(t) for t in texts]
        new = set(chain.from_iterable(words)).difference(self._known)
        if len(self._known) + len(new) > KNOWN_WORDS:  # keep what is still in use
            self._known = {w: self._known[w] for w in set(chain.from_iterable(words)).difference(new)}
        self._known.update(self._encode_words(list(new)))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, w)), dtype=np.int32) for w in words]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        parts = self._split(words)
        ids, first = self.merge([p.encode() for p in chain.from_iterable(parts)])
        edges = first[np.cumsum([0, *map(len, parts)])].tolist()
        return ((w, ids[a:b].tobytes()) for w, a, b in zip(words, edges, edges[1:]))

    def merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts and the index of each part's first id, with a closing total.

        Tokens are known by their first byte. The positions of one rank merge together."""
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        n = len(data)
        bounds = np.array([0, *accumulate(map(len, parts))])
        edge = np.zeros(n + 1, dtype=bool)
        edge[bounds] = True
        ids = np.append(self._single[data], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        pair = np.full(n + 1, -1)  # rank at which a token merges with the next one of its part
        pair[:n - 1] = np.where(edge[1:n], -1, self._pair_ranks(ids[:n - 1], ids[1:n]))
        queue = self._queue
        queue.push(pair, np.arange(n + 1))
        while True:
            rank, at = queue.pop_lowest()
            if rank < 0:
                break
            at = at[pair[at] == rank]
            if not len(at):
                continue
            at = _every_second(np.sort(at), after)
            gone = after[at]
            end = after[gone]
            left = before[at]
            joined = np.zeros(len(at), dtype=bool)  # whether the token before merges just now, too
            np.equal(left[1:], gone[:-1], out=joined[1:])
            left[1:] = np.where(joined[1:], at[:-1], left[1:])
            new_left = np.where(edge[at], -1, self._pair_ranks(np.where(joined, rank, ids[left]), rank))
            new_right = np.where(edge[end], -1, self._pair_ranks(rank, ids[end]))
            sooner = np.flatnonzero((new_left >= 0) & (new_left < rank) | (new_right >= 0) & (new_right < rank))
            if len(sooner):  # that new pair comes before the later positions
                stop = sooner[0] + 1
                queue.push(pair[at[stop:]], at[stop:])
                at, gone, end, left, new_left, new_right = (
                    x[:stop] for x in (at, gone, end, left, new_left, new_right))
            ids[at], ids[gone] = rank, -1
            pair[gone] = -1
            after[at], before[end] = end, at
            pair[at] = new_right
            inner = ~edge[at]
            pair[left[inner]] = new_left[inner]
            changed = np.concatenate([at, left[inner]])
            queue.push(pair[changed], changed)
        kept = ids >= 0
        return ids[kept].astype(np.int32), np.append(0, np.cumsum(kept))[bounds]

    def _pair_ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Rank of the token that two tokens make together, or -1."""
        key = np.asarray(left * len(self._starts) + right)
        place = np.searchsorted(self._pair_keys, key)
        return np.where(self._pair_keys[place] == key, self._pair_values[place], -1)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all tokens side by side, and where each token ends."""
        size = self._starts[ids + 1] - self._starts[ids]
        ends = np.cumsum(size)
        return self._bytes[np.repeat(self._starts[ids] - ends + size, size) + np.arange(size.sum())], ends


@lru_cache(maxsize=2)
def byte_pairs(stored: bytes) -> BytePairs:
    """One encoder per rank file and worker process."""
    return BytePairs(stored)


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text): one row per row with doc_id and ids.

    ``ranks`` is the content of a rank file. A NULL or empty text has no ids. Repeated rows
    and ids, NULL ids and other columns change nothing; texts of any length are encoded whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = byte_pairs(ranks)
        for batch in batches:
            for texts in text_chunks(batch["text"], BATCH_BYTES):
                raw, bounds = texts.data.tobytes(), texts.bounds.tolist()
                ids = tool.encode([raw[a:b].decode() for a, b in zip(bounds, bounds[1:])])
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first_row, len(texts)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``, to ``encoded`` (doc_id, ids).

    NULL ids count as none. Ids outside the vocabulary are an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = byte_pairs(ranks)
        for batch in batches:
            column = batch["ids"]
            data, ends = tool.decode(column.flatten().to_numpy())
            ends = np.append(0, ends)
            counts = column.value_lengths().fill_null(0).to_numpy()
            bounds = ends[np.append(0, np.cumsum(counts))].astype(np.int64)
            decoded = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], column, decoded.cast(pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the bytes they decode to."""
    ranks = read_ranks()
    both = decode(encode(read_table(spark, base, "documents", spread=True), ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
