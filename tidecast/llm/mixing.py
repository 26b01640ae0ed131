"""Mix document sources to target weights with a low-discrepancy schedule.

The documents of each source, in hashed order, form a stream that is read up to twice
and cut into blocks of equal word count. Slot i of the schedule lands on the i-th
multiple of the golden ratio; the cumulative targets map that point to a source, and
the k-th slot of a source reads its k-th block. Any stretch of the schedule therefore
holds the sources in nearly their target shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.ranks import BUCKET_ROWS, running_total, unused_names
from tidecast.llm.words import split_words, text_chunks
from tidecast.session import cut_lineage
from tidecast.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_READS = 2
BLOCK_WORDS = 1024
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Plan:
    """Sources in code-point order (None last), their sizes, targets and whole-word quotas."""

    names: list[str | None]
    sizes: list[int]
    targets: list[float]

    @property
    def quotas(self) -> list[int]:
        return [min(round(t), MOST_READS * s) for t, s in zip(self.targets, self.sizes)]


def plan_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                 share: float = SHARE) -> Plan:
    """Share ``share`` times all words among the sources by weight.

    No target passes MOST_READS times its source's size; what a capped source leaves
    is shared again among the others until no target is above its cap.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = [weights[i % len(weights)] for i in range(len(names))]
    cap = [float(MOST_READS * sizes[n]) for n in names]
    targets, open_ = [0.0] * len(names), set(range(len(names)))
    left = share * sum(sizes.values())
    while open_:
        total = sum(weight[i] for i in open_)
        full = {i for i in open_ if left * weight[i] / total > cap[i]}
        for i in full or open_:
            targets[i] = cap[i] if full else left * weight[i] / total
        if not full:
            break
        left -= sum(cap[i] for i in full)
        open_ -= full
    return Plan(names, [sizes[n] for n in names], targets)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(split_words(t).first) for t in text_chunks(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["source"], batch["place"],
             pa.array(np.concatenate(counts) if counts else [], pa.int64())],
            ["doc_id", "source", "place", "size"])


def schedule(spark: SparkSession, plan: Plan, block: int = BLOCK_WORDS) -> DataFrame:
    """Slots in reading order: slot, source (index in the plan) and block (its rank there).

    Each source has exactly the blocks its quota fills, the last one perhaps partly.
    Slots beyond a quota are dropped; the few that a source still lacks close the schedule.
    """
    quotas = [-(-q // block) for q in plan.quotas]
    slots = sum(quotas)
    edges = np.cumsum(quotas) / max(slots, 1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch["id"].to_numpy().astype(np.uint64)
            point = ((slot + np.uint64(1)) * _GOLDEN) / 2.0 ** 64
            source = np.minimum(np.searchsorted(edges, point, side="right"), len(edges) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(source.astype(np.int32))], ["slot", "source"])

    drawn = (spark.range(slots).mapInArrow(assign, "slot long, source int")
             .withColumn("bucket", F.floor(F.col("slot") / BUCKET_ROWS)).withColumn("one", F.lit(1)))
    ranked = running_total(drawn, "source", "bucket", ["slot"], "one", "block")
    wanted = spark.createDataFrame(list(enumerate(quotas)), "source int, quota long")
    had = wanted.join(drawn.groupBy("source").agg(F.count("*").alias("had")), "source", "left")
    closing = (had.where(F.coalesce("had", F.lit(0)) < F.col("quota"))
               .select("source", F.explode(F.sequence(F.coalesce("had", F.lit(0)), F.col("quota") - 1))
                       .alias("block")).select(F.lit(slots).cast("long").alias("slot"), "source", "block"))
    return (ranked.join(wanted, "source").where("block < quota")
            .select("slot", "source", "block").union(closing))


def take(docs: DataFrame, block: int = BLOCK_WORDS) -> tuple[DataFrame, Plan]:
    """Words that the mix takes from every row of ``docs`` (doc_id, text, source).

    Returns doc_id, place (hash that orders a source's stream), source index, size,
    first and again (words taken in the first and second reading), first_slot and
    again_slot (slots of the schedule at which these begin), and the plan. Rows without
    words are kept with zeros and without slots. The list of sources is held in memory; rows
    are not.
    """
    spark = docs.sparkSession
    sizes = cut_lineage(docs.select("doc_id", "source", "text", F.xxhash64("doc_id").alias("place"))
                        .mapInArrow(_sizes, "doc_id long, source string, place long, size long"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    plan = plan_targets({r["source"]: r["size"] for r in totals})
    index = spark.createDataFrame([(n, i, s, q) for i, (n, s, q) in
                                   enumerate(zip(plan.names, plan.sizes, plan.quotas))],
                                  "name string, source int, source_size long, quota long")
    rows = (sizes.join(index, F.col("name").eqNullSafe(sizes["source"]))
            .select("doc_id", "place", index["source"], "size", "source_size", "quota"))
    buckets = max(1, sum(r["rows"] for r in totals) // BUCKET_ROWS)
    width = 2 ** 64 // buckets + 1
    streams = running_total(
        rows.where("size > 0").withColumn("bucket", F.floor(F.col("place") / F.lit(float(width)))),
        "source", "bucket", ["place", "doc_id", "size"], "size")
    start = F.col("before") + F.col("reading") * F.col("source_size")
    parts = (streams.withColumn("reading", F.explode(F.array(*[F.lit(i) for i in range(MOST_READS)])))
             .withColumn("start", start).where("start < quota")
             .withColumn("block", F.explode(F.sequence(
                 F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)))))
    words = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block, F.col("quota"))
             - F.greatest(F.col("start"), F.col("block") * block))
    read = (parts.join(schedule(spark, plan, block), ["source", "block"])
            .groupBy("source", "before")
            .agg(F.sum(F.when(F.col("reading") == 0, words).otherwise(0)).alias("first"),
                 F.sum(F.when(F.col("reading") > 0, words).otherwise(0)).alias("again"),
                 F.min(F.when(F.col("reading") == 0, F.col("slot"))).alias("first_slot"),
                 F.min(F.when(F.col("reading") > 0, F.col("slot"))).alias("again_slot")))
    columns = ["doc_id", "place", "source", "size"]
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    taken = (streams.join(read, ["source", "before"], "left")
             .select(*columns, F.coalesce("first", zero).alias("first"), F.coalesce("again", zero).alias("again"),
                     "first_slot", "again_slot")
             .union(rows.where("size = 0").select(*columns, zero, zero, none, none)))
    return taken, plan


def _cut(text: str, words: int) -> str:
    """The text up to the end of its ``words``-th word."""
    raw = text.encode()
    found = split_words(next(text_chunks(pa.array([text]))))
    return raw[:found.end[words - 1]].decode() if words else ""


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``, in the order of the schedule.

    So any stretch of it holds the sources in about their target shares. A document is there once for each reading that takes words from it, so at most
    twice. Where a source's quota ends inside a document, that copy is cut after the
    last word taken; n_chars, if present, follows the text. Documents without words
    take no part.
    """
    taken, plan = take(docs)
    taken = cut_lineage(taken)
    names = docs.columns
    place, reading, slot = unused_names(docs, "place", "reading", "slot")
    edge = (taken.where("size > 0").groupBy("source").agg(
        F.max(F.when(F.col("first") > 0, F.struct("place", "doc_id", "size", F.col("first").alias("words")))).alias("e0"),
        F.max(F.when(F.col("again") > 0, F.struct("place", "doc_id", "size", F.col("again").alias("words")))).alias("e1")))
    edges = {r["source"]: [e and (e["place"], e["doc_id"], e["words"], e["size"]) for e in (r["e0"], r["e1"])]
             for r in edge.collect()}
    ends = {plan.names[i]: e for i, e in edges.items()}

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.concatenate([np.diff(split_words(t).first) for t in text_chunks(batch["text"])]
                                    or [np.zeros(0, np.int64)])
            rows, readings, cuts = [], [], {}
            keys = zip(batch["source"].to_pylist(), batch[place].to_pylist(), batch["doc_id"].to_pylist(),
                       counts.tolist())
            for i, (source, hashed, doc_id, size) in enumerate(keys):
                for n, end in enumerate(ends.get(source, []) if size else []):
                    own = (hashed, doc_id is not None, doc_id or 0, size)
                    if end and own <= (end[0], end[1] is not None, end[1] or 0, end[3]):
                        if own[0] == end[0] and doc_id == end[1] and size == end[3] and end[2] < size:
                            cuts[len(rows)] = end[2]
                        rows.append(i)
                        readings.append(n)
            out = batch.take(pa.array(rows, pa.int64())).append_column(reading, pa.array(readings, pa.int32()))
            if cuts:
                text = out["text"].to_pylist()
                for i, n in cuts.items():
                    text[i] = _cut(text[i], n)
                at = out.schema.get_field_index("text")
                out = out.set_column(at, out.schema.field(at), pa.array(text, out.schema.field(at).type))
            yield out

    keyed = docs.withColumn(place, F.xxhash64("doc_id"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema.fields)
    slots = (taken.select(F.col("place").alias(place), F.posexplode(F.array("first_slot", "again_slot")).alias(reading, slot))
             .groupBy(place, reading).agg(F.min(slot).alias(slot)))
    out = (keyed.mapInArrow(copies, f"{fields}, `{reading}` int").join(slots, [place, reading], "left")
           .orderBy(slot, place).select(*names))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in names else out


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target, and the
    slot of the schedule at which the document first comes."""
    taken, plan = take(read_table(spark, base, "documents"))
    targets = spark.createDataFrame(list(zip(range(len(plan.names)), plan.sizes, plan.targets)),
                                    "source int, source_size long, target double")
    return taken.join(targets, "source").select(
        "doc_id", "size", "source_size", "target", (F.col("first") + F.col("again")).alias("taken"), F.col("first_slot").alias("slot"))
