"""Toxic-text detection with a small convolutional classifier trained in numpy.

Every word is looked up three times by hash: as a whole, and by its first
four and first six bytes, so that inflected forms of one stem share a vector.
Filters one, two and three words wide slide over the summed vectors, the largest
response of each filter over the whole text is kept, and a logistic layer turns
those into a score. Each language gets its own rejection threshold, chosen on all
labelled rows that the training didn't see.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.words import Texts, span_hashes, split_words, text_chunks
from tidecast.session import cut_lineage
from tidecast.sources.tables import read_table

SAMPLE_ROWS = 8000
PREDICT_AT = 0.3
WIDTHS = (1, 2, 3)
FILTERS = 4
DIMENSIONS = 8
SLOTS = 1 << 17
MIN_TEXTS = 4
CUTS = np.linspace(0.2, 0.8, 13)


def fold(doc_id: Column) -> Column:
    """Stable quarter (0 to 3) of a document id; NULL for a NULL id."""
    return F.crc32(doc_id.cast("string")) % 4


def word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Three hashes per word (n x 3), and the index of each text's first word."""
    words = split_words(texts)
    end = words.end
    for _ in range(3):  # closing punctuation isn't part of the word
        last = texts.data[np.maximum(end - 1, words.start)]
        end = end - ((last < 0x30) | ((last > 0x39) & (last < 0x41))) * (end > words.start + 1)
    keys = [span_hashes(texts, words.start, end)]
    for length in (4, 6):
        cut = np.minimum(words.start + length, end)
        keys.append(span_hashes(texts, words.start, cut) ^ np.uint64(length))
    return (np.stack(keys, axis=1) >> np.uint64(32)).astype(np.uint32), words.first


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint32(2654435761)) >> np.uint32(15)).astype(np.int32)


def vector_rows(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Row of the word vectors for each key; row 0, all zero, stands for unknown words."""
    at = _slot(keys)
    return np.where(slots[at] == keys, at + np.int32(1), np.int32(0))


@dataclass
class ToxicityModel:
    """Word table, filters and output layer; ``thresholds`` are by language."""

    slots: np.ndarray
    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.5

    def score(self, texts: Texts) -> np.ndarray:
        """Score of every text; a text without words gets the output layer's constant."""
        keys, first = word_keys(texts)
        rows = vector_rows(self.slots, keys)
        pooled = np.zeros((len(texts), len(WIDTHS) * FILTERS), dtype=np.float32)
        vectors = self.vectors[rows[:, 0]]
        for k in (1, 2):
            vectors += self.vectors[rows[:, k]]
        filled = np.flatnonzero(first[1:] > first[:-1])
        if len(filled):
            for n, width in enumerate(WIDTHS):
                got = responses(vectors, first, self.filters[width])
                pooled[filled, n * FILTERS:(n + 1) * FILTERS] = np.maximum.reduceat(
                    got, first[:-1][filled], axis=0)
        return self.top(pooled)

    def top(self, pooled: np.ndarray) -> np.ndarray:
        raw = np.maximum(pooled + self.bias, 0) @ self.out[:-1] + self.out[-1]
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def responses(vectors: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Filter responses at every word; words past the end of the text count as zero."""
    total = vectors @ weights[0]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(vectors))
    for k in range(1, len(weights)):
        part = vectors[k:] @ weights[k]
        total[:-k] += part * (left[:-k] > k)[:, None]
    return total


def _key_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and key: how many texts hold it, and how many of these are toxic."""
    for batch in batches:
        own = [np.unique(np.frombuffer(k, np.uint32)) for k in batch["keys"].to_pylist()]
        toxic = np.repeat(batch["toxic"].to_numpy(), [len(k) for k in own])
        every, which, count = np.unique(np.concatenate(own or [np.zeros(0, np.uint32)]),
                                        return_inverse=True, return_counts=True)
        hits = np.bincount(which, weights=toxic, minlength=len(every))
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (every, count, hits)],
                                         ["key", "texts", "hits"])


def _vocabulary(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Slots holding the keys found in several ``texts`` (toxic, keys), and each slot's log odds.

    Spark counts the keys; only those that several texts share reach the session.
    """
    slots, start = np.zeros(SLOTS, dtype=np.uint32), np.zeros(SLOTS)
    rate = texts.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return slots, start
    found = (texts.select("toxic", "keys").mapInArrow(_key_uses, "key long, texts long, hits long")
             .groupBy("key").agg(F.sum("texts").alias("texts"), F.sum("hits").alias("hits"))
             .where(F.col("texts") >= MIN_TEXTS).toArrow().sort_by("key"))
    every, count, bad = (found[c].to_numpy() for c in ("key", "texts", "hits"))
    odds = np.log((bad + rate) / (count - bad + 1 - rate)) - np.log(rate / (1 - rate))
    odds *= count / (count + 5.0)
    order = np.argsort(np.abs(odds), kind="stable")  # the telling key wins a slot
    every = every[order].astype(np.uint32)
    at = _slot(every)
    slots[at], start[at] = every, odds[order]
    return slots, start


def train(rows: list[np.ndarray], toxic: np.ndarray, slots: np.ndarray, odds: np.ndarray,
          epochs: int = 6, rate: float = 0.02, seed: int = 1) -> ToxicityModel:
    """Fit the classifier by Adam on the logistic loss.

    ``rows`` holds the vector rows of each text's words. The first component of each
    word vector starts at the log odds of its word in toxic texts, the others near
    zero. Without both labels the model scores every text with the label's rate.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, dtype=np.float64)
    width = len(WIDTHS) * FILTERS
    filters = {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    vectors = np.zeros((SLOTS + 1, DIMENSIONS), dtype=np.float32)
    out = np.full(width + 1, 0.1, dtype=np.float32)
    mean = float(np.clip(toxic.mean() if len(toxic) else 0.0, 0.001, 0.999))
    out[-1] = np.log(mean / (1 - mean))
    model = ToxicityModel(np.zeros(SLOTS, np.uint32), vectors, filters,
                          np.full(width, -1.0, np.float32), out)
    if len(set(toxic.tolist())) < 2:
        model.out[:-1] = 0
        return model
    model.slots = slots
    vectors[1:] = rng.normal(0, 0.02, (SLOTS, DIMENSIONS)) * (model.slots != 0)[:, None]
    vectors[1:, 0] = odds / 3
    for w in WIDTHS:
        filters[w][:, 0, :] = 1.0 / w
    params = {"vectors": vectors, "bias": model.bias, "out": model.out,
              **{f"f{w}": filters[w] for w in WIDTHS}}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for begin in range(0, len(order), 64):
            chosen = order[begin:begin + 64]
            grads = _gradients(model, [rows[i] for i in chosen], toxic[chosen])
            step += 1
            for k, g in grads.items():
                m, v = moments[k]
                at = np.unique(g[0]) if k == "vectors" else slice(None)
                if k == "vectors":
                    dense = np.zeros((len(at), DIMENSIONS), dtype=np.float32)
                    np.add.at(dense, np.searchsorted(at, g[0]), g[1])
                    g = dense
                m[at] = 0.9 * m[at] + 0.1 * g
                v[at] = 0.99 * v[at] + 0.01 * g * g
                fixed = m[at] / (1 - 0.9 ** step)
                params[k][at] -= rate * fixed / (np.sqrt(v[at] / (1 - 0.99 ** step)) + 1e-6)
            vectors[0] = 0
    return model


def _gradients(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray) -> dict:
    """Gradients of one batch; each filter passes them to its strongest place only."""
    first = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    ids = np.concatenate(rows)
    vectors = model.vectors[ids].sum(axis=1)
    size = len(WIDTHS) * FILTERS
    pooled, best = np.zeros((len(rows), size), np.float32), np.zeros((len(rows), size), np.int64)
    for n, w in enumerate(WIDTHS):
        got = responses(vectors, first, model.filters[w])
        for i in np.flatnonzero(first[1:] > first[:-1]):
            part = got[first[i]:first[i + 1]]
            top = part.argmax(axis=0)
            best[i, n * FILTERS:(n + 1) * FILTERS] = top + first[i]
            pooled[i, n * FILTERS:(n + 1) * FILTERS] = part[top, np.arange(FILTERS)]
    hidden = np.maximum(pooled + model.bias, 0)
    error = ((model.top(pooled) - toxic) / len(rows)).astype(np.float32)
    back = error[:, None] * model.out[:-1] * (hidden > 0)
    grads = {"out": np.append(error @ hidden, error.sum()), "bias": back.sum(axis=0)}
    where, what = [], []
    for n, w in enumerate(WIDTHS):
        weights = model.filters[w]
        grad = np.zeros_like(weights)
        for f in range(FILTERS):
            column = n * FILTERS + f
            live = np.flatnonzero((back[:, column] != 0) & (first[1:] > first[:-1]))
            for k in range(w):
                at = best[live, column] + k
                inside = at < first[1:][live]
                at, g = at[inside], back[live[inside], column]
                grad[k, :, f] += g @ vectors[at]
                where.append(ids[at].ravel())
                what.append(np.repeat(g[:, None] * weights[k, :, f], 3, axis=0))
        grads[f"f{w}"] = grad
    grads["vectors"] = (np.concatenate(where), np.concatenate(what))
    return grads


def best_threshold(counts: np.ndarray) -> float | None:
    """The cut with the best F1, between 0.2 and 0.8; None without both labels.

    ``counts[t, n]`` is how many texts labelled ``t`` (1: toxic) score at least the first
    ``n`` of CUTS and no more.
    """
    if not counts.sum(axis=1).all():
        return None
    clean, hits = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1][:, 1:]
    f1 = 2 * hits / (clean + hits + counts[1].sum())
    good = CUTS[f1 >= f1.max() - 1e-9]
    return float(good[len(good) // 2])


def set_thresholds(model: ToxicityModel, docs: DataFrame, known: DataFrame) -> None:
    """Choose the model's thresholds from all ``docs`` with a label in ``known`` (doc_id, toxic)."""
    reached = sum((F.col("toxic_score") >= float(c)).cast("int") for c in CUTS)
    rows = (score_documents(docs, model).select("doc_id", "lang", reached.alias("reached"))
            .join(known, "doc_id").groupBy("lang", "reached", "toxic").count().collect())
    counts: dict = defaultdict(lambda: np.zeros((2, len(CUTS) + 1), dtype=np.int64))
    for r in rows:
        counts[r["lang"] or ""][r["toxic"], r["reached"]] += r["count"]
    if counts:
        model.default_threshold = best_threshold(sum(counts.values())) or 0.5
    cuts = {name: best_threshold(c) for name, c in sorted(counts.items()) if name}
    model.thresholds = {name: cut for name, cut in cuts.items() if cut is not None}


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id and toxic. Rows with a
    NULL id or label are left out. One labelled document in five is never trained on;
    these and all others outside the sample set the thresholds.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    place = F.xxhash64("doc_id")
    chosen = cut_lineage(known.where(F.pmod(place, F.lit(5)) != 0).orderBy(place, "doc_id").limit(max_rows))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                keys, first = word_keys(texts)
                part = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part["toxic"],
                     pa.array([hash_of(keys[a:b]) for a, b in zip(first[:-1], first[1:])], pa.uint64())
                     .view(pa.int64()),
                     pa.array([keys[a:b].tobytes() for a, b in zip(first[:-1], first[1:])],
                              pa.binary())], ["toxic", "place", "keys"])

    texts = cut_lineage(sample.mapInArrow(features, "toxic int, place long, keys binary"))
    slots, odds = _vocabulary(texts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, toxic, place = [], [], []
        for batch in batches:
            rows += [vector_rows(slots, np.frombuffer(k, np.uint32)).reshape(-1, 3) for k in batch["keys"].to_pylist()]
            toxic += batch["toxic"].to_pylist()
            place += batch["place"].to_pylist()
        order = np.argsort(np.array(place, np.int64).view(np.uint64), kind="stable")  # rows arrive in any order
        model = train([rows[i] for i in order], np.array(toxic, np.float64)[order], slots, odds)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    # The sample is bounded; a worker trains on it, so the session never holds its texts.
    model = pickle.loads(texts.coalesce(1).mapInArrow(learn, "model binary").first()["model"])
    set_thresholds(model, docs.select("doc_id", "text", "lang"), known.join(chosen, "doc_id", "left_anti"))
    return model


def hash_of(keys: np.ndarray) -> int:
    """An order for texts that doesn't depend on how the rows were read."""
    return int(np.bitwise_xor.reduce(keys[:, 0].astype(np.uint64) * np.arange(1, 2 * len(keys), 2, dtype=np.uint64))
               ) if len(keys) else 0


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` plus ``toxic_score`` (0 to 1) and ``toxic_rejected``.

    Existing columns of those names are replaced. The score comes from the text
    alone; ``toxic_rejected`` compares it with the threshold of the row's language.
    A NULL text counts as empty.
    """
    docs = docs.drop("toxic_score", "toxic_rejected")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.score(t) for t in text_chunks(batch["text"])]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores.astype(np.float64))],
                [*batch.schema.names, "toxic_score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    scored = docs.mapInArrow(score, f"{fields}, toxic_score double")
    cut = F.lit(model.default_threshold)
    for name, value in model.thresholds.items():
        cut = F.when(F.col("lang") == name, F.lit(value)).otherwise(cut)
    return scored.withColumn("toxic_rejected", F.col("toxic_score") >= cut)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(fold(F.col("doc_id")) != 2), read_table(spark, base, "labels"))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 2, F.lit(False)).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= PREDICT_AT).cast("int").alias("predicted"), "toxic_rejected")
