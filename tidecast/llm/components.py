"""Connected components of a distributed edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import cut_lineage


def forest(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Union-find over some edges: each vertex seen, with the smallest vertex linked to it."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = forest(zip(batch["a"].to_pylist(), batch["b"].to_pylist()))
        pairs = [(x, r) for x, r in found.items() if x != r]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[0] for p in pairs], pa.int64()),
             pa.array([p[1] for p in pairs], pa.int64())], ["a", "b"])


def connected(edges: DataFrame) -> DataFrame:
    """Columns ``id`` and ``root`` (smallest id of its component) for every linked vertex.

    ``edges`` has two BIGINT columns ``a`` and ``b``; self-links and repeats are
    harmless. Each task first replaces its own edges by a spanning forest. Then
    every vertex passes its smallest neighbour on to the others (large and small
    stars in turn) until no edge moves. Only counts reach the driver.
    """
    edges = cut_lineage(edges.select("a", "b").where("a <> b").mapInArrow(_forests, "a long, b long")
                        .distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(low, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                         .alias("e")).select("e.*").where("a <> b").distinct())
        edges = cut_lineage(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        roots.select("id", F.col("id").alias("root")))
