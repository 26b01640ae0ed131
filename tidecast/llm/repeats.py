"""Exact removal of long byte strings that occur more than once in a corpus.

A sorted order of suffixes puts repeated strings side by side. Sorting every suffix isn't
needed: each 400-byte string picks one place in its first part by content alone (the
smallest hash of a few bytes), so all occurrences of a string pick the same place. Only
suffixes at picked places whose next bytes occur again are sorted:

1. Tasks sort their own suffixes and send them as front-coded runs: each entry holds only
   what differs from the one before it.
2. A loser tree merges the runs. It remembers how far each entry agrees with the last one
   written, so a known common prefix is never compared again.
3. Neighbours that share the required prefix form a group, in which every string that the
   place was picked for is checked and repeated ones become spans to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.sieve import key_bitmap, marked, sift
from tidecast.llm.words import Texts, mix, span_hashes, text_chunks
from tidecast.session import cut_lineage
from tidecast.sources.tables import read_table

LENGTH = 400
GRAM = 16
RUN_BYTES = 6 << 20
GROUP_STARTS = 1 << 17
HASH_TOGETHER = 1000
_HASH_BITS = np.uint64(0xFFFFFFFF00000000)


def picked_places(texts: Texts, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, first start, last start): which place the strings starting there pick.

    Every string of ``length`` bytes inside one text picks the leftmost smallest gram
    hash among those that start in its first half.
    """
    n, window = len(texts.data), length // 2 - GRAM + 1
    size = np.diff(texts.bounds)
    starts = [np.arange(a, a + s - length + 1) for a, s in zip(texts.bounds[:-1], size) if s >= length]
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - GRAM + 1)
    low = (span_hashes(texts, at, at + GRAM, lower=False) & _HASH_BITS) | at.astype(np.uint64)
    reach = 1
    while 2 * reach <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:len(low) - (window - reach)], low[window - reach:])
    start = np.concatenate(starts)
    place = (low[start] & ~_HASH_BITS).astype(np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return place[first], start[first], start[np.append(first[1:], len(start)) - 1]


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known:known + 64], b[known:known + 64]
        if x != y:
            n = min(len(x), len(y))
            differ = int.from_bytes(x[:n]) ^ int.from_bytes(y[:n])
            return known + (n if not differ else n - (differ.bit_length() + 7) // 8)
        known += len(x)
    return end


def front_code(strings: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Sorted strings as (bytes shared with the one before, the rest)."""
    last = b""
    for s in strings:
        n = shared_prefix(last, s)
        yield n, s[n:]
        last = s


def merge_runs(runs: list[Iterable[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge front-coded sorted runs of (shared, rest, payload) into one, with a loser tree.

    Yields (bytes shared with the string before, string, payload). Each waiting entry
    keeps its common prefix with the last winner: the longer one is the smaller string,
    and only equal ones are compared, from the first unknown byte on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    sources = [iter(r) for r in runs] + [iter(())] * (size - len(runs))
    texts: list[bytes | None] = [b""] * size
    payload: list[tuple] = [()] * size
    known = [0] * size

    def advance(i: int) -> None:
        entry = next(sources[i], None)
        if entry is None:
            texts[i], known[i] = None, -1
        else:
            known[i], texts[i], payload[i] = entry[0], texts[i][:entry[0]] + entry[1], entry[2]

    def play(i: int, j: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows its common prefix with the winner."""
        if known[i] != known[j]:
            return (i, j) if known[i] > known[j] else (j, i)
        a, b = texts[i], texts[j]
        if a is None or b is None:
            return i, j
        n = shared_prefix(a, b, known[i])
        win, lose = (i, j) if a[n:n + 1] < b[n:n + 1] or (n == len(a) and n == len(b) and i < j) else (j, i)
        known[lose] = n
        return win, lose

    losers = [0] * size
    for i in range(size):
        advance(i)
    level = list(range(size))
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * k], level[2 * k + 1]) for k in range(half)]
        for k, (_, lose) in enumerate(games):
            losers[half + k] = lose
        level = [win for win, _ in games]
    top = level[0]
    while texts[top] is not None:
        yield known[top], texts[top], payload[top]
        advance(top)
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def repeated_spans(merged: Iterable[tuple[int, bytes, tuple]], length: int = LENGTH
                   ) -> Iterator[tuple[int, int, int]]:
    """(row key, start, end) of repeated strings, from suffixes in sorted order.

    A payload is (row key, place, first start, bytes before the place, starts). Suffixes
    that share half of ``length`` stay together until their strings have been compared.
    """
    group: list[tuple[bytes, tuple]] = []
    pending: list[tuple[bytes, tuple]] = []
    starts = 0
    for shared, text, payload in merged:
        if shared < length // 2:
            if len(group) > 1:
                pending += group
                starts += sum(p[4] for _, p in group)
            group = []
            if starts >= GROUP_STARTS:
                yield from _compare(pending, length)
                pending, starts = [], 0
        group.append((text, payload))
    yield from _compare(pending + (group if len(group) > 1 else []), length)


def _compare(members: list[tuple[bytes, tuple]], length: int) -> Iterator[tuple[int, int, int]]:
    if not members:
        return
    count = np.array([p[4] for _, p in members])
    owner = np.repeat(np.arange(len(members)), count)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    hashes = []
    for begin in range(0, len(members), HASH_TOGETHER):
        raw = [p[3] + text for text, p in members[begin:begin + HASH_TOGETHER]]
        bounds = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
        a, b = np.searchsorted(owner, (begin, begin + len(raw)))
        at = bounds[owner[a:b] - begin] + inner[a:b]
        texts = Texts(0, np.frombuffer(b"".join(raw), dtype=np.uint8), bounds)
        hashes.append(span_hashes(texts, at, at + length, lower=False))
    _, which, uses = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    hit = np.flatnonzero(uses[which] > 1)
    if not len(hit):
        return
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hit)) - 1
    for a, b in zip(hit[first].tolist(), hit[last].tolist()):
        key, _, start = members[owner[a]][1][:3]
        yield key, start + int(inner[a]), start + int(inner[b]) + length


def _places(length: int, wanted: np.ndarray | None = None):
    """Picked places of every row, each with a hash of the bytes that follow it.

    With the bitmap ``wanted``, places whose hash can't be in it are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                place, _, _ = picked_places(texts, length)
                ahead = span_hashes(texts, place, place + length // 2, lower=False)
                if wanted is not None:
                    keep = marked(ahead.view(np.int64), wanted)
                    place, ahead = place[keep], ahead[keep]
                row = np.searchsorted(texts.bounds, place, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["text_key"].take(pa.array(row + texts.first_row)),
                     pa.array(place - texts.bounds[row]), pa.array(ahead.view(np.int64))],
                    ["text_key", "place", "ahead"])

    return run


def _runs(length: int, parts: int):
    """Suffixes at the wanted places, as front-coded sorted runs for each part."""

    def send(found: dict[int, list[tuple[bytes, tuple]]]) -> Iterator[pa.RecordBatch]:
        for part, entries in found.items():
            entries.sort(key=lambda e: e[0])
            coded = [(n, rest, *e[1]) for (n, rest), e in zip(front_code([e[0] for e in entries]), entries)]
            columns = list(zip(*coded))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), *(pa.array([list(c)], pa.list_(t)) for c, t in zip(columns, _RUN))],
                ["part", *_RUN_NAMES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[bytes, tuple]]] = {}
        held = 0
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                raw = texts.data.tobytes()
                place, first, last = picked_places(texts, length)
                row = np.searchsorted(texts.bounds, place, side="right") - 1
                wanted = batch["places"].slice(texts.first_row, len(texts))
                owner = np.repeat(np.arange(len(texts)), wanted.value_lengths().fill_null(0).to_numpy())
                keep = np.isin(place, wanted.flatten().to_numpy() + texts.bounds[owner])
                keys = batch["row_key"].slice(texts.first_row, len(texts)).to_numpy()
                ahead = span_hashes(texts, place, place + length // 2, lower=False)
                part = mix(ahead) % np.uint64(parts)
                for i in np.flatnonzero(keep).tolist():
                    p, a, b, base = int(place[i]), int(first[i]), int(last[i]), int(texts.bounds[row[i]])
                    suffix = raw[p:b + length]
                    found.setdefault(int(part[i]), []).append(
                        (suffix, (int(keys[row[i]]), p - base, a - base, raw[a:p], b - a + 1)))
                    held += b + length - a
                if held > RUN_BYTES:
                    yield from send(found)
                    found, held = {}, 0
        yield from send(found)

    return run


_RUN_NAMES = ["shared", "rest", "row_key", "place", "start", "before", "starts"]
_RUN = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32()]
_RUN_SCHEMA = ("part int, shared array<int>, rest array<binary>, row_key array<long>, place array<long>, "
               "start array<long>, before array<binary>, starts array<int>")


def _merge(length: int):
    def entries(table: pa.Table, i: int) -> Iterator[tuple[int, bytes, tuple]]:
        columns = [table[name][i].values for name in _RUN_NAMES]
        for begin in range(0, len(columns[0]), 4096):
            for shared, rest, *payload in zip(*(c.slice(begin, 4096).to_pylist() for c in columns)):
                yield shared, rest, tuple(payload)

    def run(table: pa.Table) -> pa.Table:
        merged = merge_runs([entries(table, i) for i in range(table.num_rows)])
        found = list(repeated_spans(merged, length))
        return pa.table({name: pa.array([f[k] for f in found], pa.int64())
                         for k, name in enumerate(("row_key", "start", "end"))})

    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with row_key, a hash of id and text."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of ``docs`` (doc_id, text) covered by a ``length``-byte string that starts elsewhere too.

    Returns row_key (hash of id and text) and spans, an array of (start, end) in UTF-8
    bytes that may overlap; rows without such spans are absent. A text that occurs more
    than once is one span. Texts under ``length`` bytes have none.
    """
    long = (docs.select("doc_id", "text").where(F.octet_length("text") >= length)
            .select("text", F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("text_key")))
    texts = cut_lineage(long.select("row_key", "text_key", F.octet_length("text").alias("bytes")))
    whole = texts.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("row_key").alias("row_key"))
    keyed, schema = long.select("text", "text_key"), "text_key long, place long, ahead long"
    spot = F.struct("text_key", "place")
    # written first, so that the join below can split the places of a very common passage
    again = cut_lineage(keyed.mapInArrow(_places(length), schema).groupBy("ahead")
                        .agg(F.min(spot).alias("low"), F.max(spot).alias("high"))
                        .where("low <> high").select("ahead"))
    places = keyed.mapInArrow(_places(length, key_bitmap(again, "ahead")), schema)
    wanted = cut_lineage(places.join(again, "ahead").groupBy("text_key").agg(F.collect_set("place").alias("places"))
                         .join(whole, "text_key").select("row_key", "places"))
    parts = max(1, int((wanted.agg(F.sum(F.size("places"))).first()[0] or 0) * 5 * length // 4 // RUN_BYTES) + 1)
    holders = sift(_keyed(docs), "row_key", key_bitmap(wanted, "row_key"))
    spans = (holders.join(wanted, "row_key").mapInArrow(_runs(length, parts), _RUN_SCHEMA)
             .groupBy("part").applyInArrow(_merge(length), "row_key long, start long, end long"))
    copied = (texts.join(whole.where("copies > 1").select("text_key"), "text_key")
              .select("row_key", F.lit(0).cast("long").alias("start"), F.col("bytes").cast("long").alias("end")))
    return spans.union(copied).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            raw, spans = (text.as_py() or "").encode(), spans.as_py() or []
            gone = join_spans([(s["start"], s["end"]) for s in spans])
            kept, at = [], 0
            for a, b in gone:
                kept.append(raw[at:a])
                at = b
            kept = b"".join([*kept, raw[at:]])
            rows.append((len(raw), sum(b - a for a, b in gone), len(gone), kept))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)),
             pa.array([hashlib.sha256(r[3]).hexdigest() for r in rows], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the digest of what stays.

    A NULL text counts as empty.
    """
    spans = cut_lineage(find_repeats(docs, length))
    touched = key_bitmap(spans, "row_key")
    rows = sift(_keyed(docs), "row_key", touched).join(spans, "row_key", "left")
    others = sift(_keyed(docs), "row_key", touched, found=False).withColumn("spans", F.lit(None))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return rows.mapInArrow(_remove, schema).union(others.mapInArrow(_remove, schema))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings that repeat in the corpus."""
    return remove_repeats(read_table(spark, base, "documents"))
