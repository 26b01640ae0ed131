"""Best-fit packing of tokenized documents into training sequences.

The plan needs only the number of pieces of each length, at most as many figures as a
sequence has places. It handles equal lengths together: pieces above a third of the
capacity are matched, largest first, with the largest that still fits, so a sequence
holds at most two of them; smaller pieces then fill the tightest gaps. Each piece
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.ranks import BUCKET_ROWS, running_total
from tidecast.llm.tokens import encoder, read_vocabulary
from tidecast.llm.words import text_chunks
from tidecast.session import cut_lineage
from tidecast.sources.tables import read_table

CAPACITY = 1024
END_ID = 2


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths of a document; only the first may be shorter than ``capacity``."""
    first = tokens % capacity
    return ([first] if first else []) + [capacity] * (tokens // capacity)


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
           keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what is longer than ``capacity``.

    Every document ends with ``end_id``; a NULL text has nothing else. Returns doc_id,
    piece, start, length, ids_crc32 and, if asked for, ids.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(vocabulary)
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                ids, first = tool.encode(texts)
                rows, piece, start, length, crc, kept = [], [], [], [], [], []
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    own, at = np.append(ids[a:b], np.uint32(end_id)).astype("<u4"), 0
                    for n, size in enumerate(cut_lengths(len(own), capacity)):
                        part = own[at:at + size]
                        rows.append(texts.first_row + i)
                        piece.append(n)
                        start.append(at)
                        length.append(size)
                        crc.append(zlib.crc32(part.tobytes()))
                        if keep_ids:
                            kept.append(part.astype(np.int32))
                        at += size
                columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(kept, pa.list_(pa.int32()))] * keep_ids, names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces per length.

    Each entry (length, rank, count, sequence, each, offset) puts the pieces with the
    ranks from ``rank`` on, ``each`` to a sequence side by side from ``offset``, into
    the sequences from ``sequence`` on.
    """
    left = {n: c for n, c in counts.items() if c}
    placed: dict[int, int] = defaultdict(int)
    out: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, sequences)
    used = 0

    def put(size: int, count: int, sequence: int, each: int, offset: int) -> None:
        out.append((size, placed[size], count, sequence, each, offset))
        placed[size] += count
        left[size] -= count

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for size in large:
        while left[size]:
            partner = next((p for p in large if p <= min(size, capacity - size)
                            and left[p] > (p == size)), None)
            if partner is None:
                count, gap = left[size], capacity - size
                put(size, count, used, 1, 0)
            elif partner == size:
                count, gap = left[size] // 2, capacity - 2 * size
                put(size, 2 * count, used, 2, 0)
            else:
                count, gap = min(left[size], left[partner]), capacity - size - partner
                put(size, count, used, 1, 0)
                put(partner, count, used, 1, size)
            gaps[gap].append((used, count))
            used += count
    for size in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[size]:
            gap = next((g for g in range(size, capacity + 1) if gaps.get(g)), None)
            if gap is None:
                gap, needed = capacity, -(-left[size] // (capacity // size))
                gaps[gap].append((used, needed))
                used += needed
            first, free = gaps[gap].pop()
            each = min(gap // size, left[size])
            full = min(free, left[size] // each)
            put(size, full * each, first, each, capacity - gap)
            gaps[gap - each * size].append((first, full))
            if free > full:
                gaps[gap].append((first + full, free - full))
    return out


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``cut`` (doc_id, piece, length and any other columns).

    Sequences are filled from 0 without gaps. ``cut`` is read several times.
    """
    spark = cut.sparkSession
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    places = spark.createDataFrame(plan(counts, capacity),
                                   "length long, rank long, count long, sequence long, each long, offset long")
    buckets = max(1, sum(counts.values()) // BUCKET_ROWS)
    ranked = running_total(
        cut.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))).withColumn("_one", F.lit(1)),
        "length", "_bucket", ["doc_id", "piece", "ids_crc32"], "_one", "_rank")
    inside = F.col("_rank") - F.col("rank")
    # at most a few places per length: their number is bounded by the capacity
    return (ranked.join(F.broadcast(places), "length").where((inside >= 0) & (inside < F.col("count")))
            .select(*cut.columns, (F.col("sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
                    (F.col("offset") + inside % F.col("each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack ``docs``; one row per piece with its sequence_id and offset."""
    cut = pieces(docs, read_vocabulary(tokenizer_dir), capacity, keep_ids=keep_ids)
    return pack(cut_lineage(cut), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id and its ids, from pieces that kept theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, base, "documents"))
