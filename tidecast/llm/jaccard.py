"""Exact n-gram Jaccard join of documents.

Two texts link when their sets of distinct word 5-grams have a Jaccard similarity
of at least 80 %. The join finds every link without comparing all pairs:

1. Texts with equal sets form one node, so copies cost nothing further.
2. Every node sends the first part of its sorted shingle hashes. Two linked nodes
   share at least a tenth of that part, so a node that shares less has no partner.
3. Nodes that share one of their rarest remaining shingles fall into one family.
   Links never leave a family.
4. A family is cut into cells by set size, and each tile holds two cells whose sizes
   allow a link. In a tile, hashed bitmaps bound the overlap from above; pairs that
   pass are settled by intersecting the sorted shingle arrays. Nodes that a tile has
   already connected aren't compared again, so a tile returns a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.components import connected
from tidecast.llm.sieve import key_bitmap, sift
from tidecast.llm.ranks import unused_names
from tidecast.llm.words import mix, shingle_sets, text_chunks
from tidecast.session import cut_lineage
from tidecast.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
CELL_SHINGLES = 1 << 20


def set_node(shingles: np.ndarray) -> int:
    """64-bit name of a shingle set, the same for equal sets."""
    total = np.array([mix(shingles + np.uint64(1)).sum(dtype=np.uint64)], dtype=np.uint64)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _signatures(width: int, percent: int):
    """Per row: set size, node (NULL without words) and leading hashes, once per node and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                sizes, nodes, heads = [], [], []
                for shingles in shingle_sets(texts, width):
                    n = len(shingles)
                    node = set_node(shingles) if n else None
                    new = n > 0 and node not in sent
                    if new:
                        sent.add(node)
                    sizes.append(n)
                    nodes.append(node)
                    heads.append(shingles[:n * (100 - percent) // 100 + -(-n // 10)].view(np.int64)
                                 if new else None)
                part = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part["row_key"], part["doc_id"], pa.array(sizes, pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array(heads, pa.list_(pa.int64()))],
                    ["row_key", "doc_id", "n_shingles", "node", "head"])

    return run


def _sets(width: int):
    """Sorted shingles of each candidate, where the text is still the one that was chosen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                part = batch.slice(texts.first_row, len(texts))
                sets = [s.tobytes() for s in shingle_sets(texts, width)]
                yield pa.RecordBatch.from_arrays([part["node"], part["tiles"], pa.array(sets, pa.binary())],
                                                 ["node", "tiles", "shingles"])

    return run


def tile_links(nodes: np.ndarray, cells: np.ndarray, sets: list[np.ndarray],
               percent: int) -> list[tuple[int, int]]:
    """Links of one tile, as a spanning forest.

    Rows of two different cells are compared across cells only; a tile of one cell
    compares all its rows.
    """
    size = np.array([len(s) for s in sets])
    order = np.lexsort((nodes, size))
    nodes, cells, size, sets = nodes[order], cells[order], size[order], [sets[i] for i in order]
    bits = 1 << max(6, int(size.max() - 1).bit_length())
    maps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    for i, s in enumerate(sets):
        at = mix(s) & np.uint64(bits - 1)
        np.bitwise_or.at(maps[i], (at >> np.uint64(6)).astype(np.int64),
                         np.uint64(1) << (at & np.uint64(63)))
    filled = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    group, links = np.arange(len(sets)), []
    across = cells.min() != cells.max()
    for i in range(len(sets) - 1):
        end = np.searchsorted(size, size[i] * 100 // percent, side="right")
        open_ = group[i + 1:end] != group[i]
        if across:
            open_ &= cells[i + 1:end] != cells[i]
        later = np.flatnonzero(open_) + i + 1
        if not len(later):
            continue
        both = np.bitwise_count(maps[later] & maps[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(size[i] - (filled[i] - both), size[later] - (filled[later] - both))
        later = later[100 * most >= percent * (size[i] + size[later] - most)]
        for j in later.tolist():
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (size[i] + size[j] - shared):
                links.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return links


def _tile(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
        links = tile_links(table["node"].to_numpy(), table["cell"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                         "b": pa.array([x for _, x in links], pa.int64())})

    return run


def _families(signatures: DataFrame, percent: int) -> DataFrame:
    """Nodes that may have a partner, with the family that holds all their partners."""
    heads = signatures.where("head is not null").select(
        "node", F.col("n_shingles").alias("n"), F.explode("head").alias("shingle"))
    shared = (heads.groupBy("shingle")
              .agg(F.count("*").alias("uses"), F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low <> high").select("shingle", "uses"))
    least = F.ceil(F.col("n") * percent / 1000).cast("int")
    rare = (heads.join(shared, "shingle").groupBy("node", "n")
            .agg(F.array_sort(F.collect_set(F.struct("uses", "shingle"))).alias("own"))
            .where(F.size("own") >= least)
            .select("node", F.explode(F.slice("own", F.lit(1), F.size("own") - least + 1)).alias("s"))
            .select(F.col("node").alias("a"), F.col("s.shingle").alias("b")))
    return connected(rare).select(F.col("id").alias("node"), F.col("root").alias("family"))


def link_sets(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT,
              cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by similarity links.

    Returns row_key (hash of id and text), doc_id, n_shingles, node (its shingle set;
    NULL without words) and group_id (equal for all rows reachable by links). Equal
    sets always share a group. A NULL or blank text has no node and no group. Other
    columns of ``docs`` are ignored; repeated rows come back as often as they came.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    rows = cut_lineage(docs.mapInArrow(
        _signatures(width, percent),
        "row_key long, doc_id long, n_shingles long, node long, head array<long>"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.max("n_shingles").alias("n"), F.min("row_key").alias("row_key"))
    band = F.floor(F.log(F.col("n")) / float(np.log(100 / percent)) + 1e-9)
    placed = cut_lineage(_families(rows, percent).join(nodes, "node").withColumn("band", band))
    sums = placed.groupBy("family", "band").agg(
        F.count("*").alias("members"), F.ceil(F.sum("n") / cell_shingles).cast("int").alias("blocks"))
    near = (sums.alias("x").join(sums.alias("y"), (F.col("x.family") == F.col("y.family")) & (
        F.abs(F.col("x.band") - F.col("y.band")) <= 1))
        .groupBy("x.family", "x.band")
        .agg(F.sum("y.members").alias("others"), F.first("x.blocks").alias("blocks"),
             F.collect_list(F.struct("y.band", "y.blocks")).alias("beside")))
    cell = lambda b, k: b * F.lit(1 << 20).cast("long") + k
    own = cell(F.col("band"), F.pmod(F.xxhash64("node"), F.col("blocks")))
    tiles = F.flatten(F.transform("beside", lambda s: F.transform(
        F.sequence(F.lit(0), s["blocks"] - 1),
        lambda k: F.struct(F.col("family"), F.least(F.col("cell"), cell(s["band"], k)).alias("low"),
                           F.greatest(F.col("cell"), cell(s["band"], k)).alias("high"),
                           F.col("cell").alias("cell")))))
    chosen = cut_lineage(placed.join(near, ["family", "band"]).where("others > 1").withColumn("cell", own)
              .select("row_key", "node", tiles.alias("tiles")))
    holders = sift(docs, "row_key", key_bitmap(chosen, "row_key"))
    links = (holders.join(chosen, "row_key").select("node", "tiles", "text")
             .mapInArrow(_sets(width), "node long, tiles array<struct<family:long,low:long,high:long,"
                                       "cell:long>>, shingles binary")
             .select("node", "shingles", F.explode("tiles").alias("t"))
             .select("node", "shingles", "t.*")
             .groupBy("family", "low", "high").applyInArrow(_tile(percent), "a long, b long"))
    roots = connected(links).select(F.col("id").alias("node"), F.col("root").alias("linked"))
    return (rows.drop("head").join(roots, "node", "left")
            .withColumn("group_id", F.coalesce("linked", "node")).drop("linked"))


def jaccard_components(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    A document without words is linked with nothing: its component is itself.
    """
    rows = link_sets(docs, width, percent)
    first = rows.where("group_id is not null").groupBy("group_id").agg(
        F.min("doc_id").alias("component_id"))
    return rows.join(first, "group_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without near copies: the smallest doc_id of each group stays.

    Documents without words all stay. Of rows equal in id and text, one stays.
    """
    rows = link_sets(docs, width, percent)
    best = rows.where("group_id is not null").groupBy("group_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("best"),
        F.count("*").alias("copies"))
    key, copies = unused_names(docs, "row_key", "copies")
    kept = best.select(F.col("best.row_key").alias(key), F.col("copies").alias(copies))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    wordless = rows.where("group_id is null").select(F.col("row_key").alias(key), F.lit(1).alias(copies)).distinct()
    stay = keyed.join(kept.union(wordless), key)
    repeated = stay.where(F.col(copies) > 1).dropDuplicates([key])
    return stay.where(F.col(copies) == 1).union(repeated).drop(key, copies)


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy component of every document."""
    return jaccard_components(read_table(spark, base, "documents"))
