"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Tokenizer A is byte-level BPE (``tokenizers``), B a BPE model with byte fallback
(``sentencepiece``). Both report which characters a token covers. Where such a span is as
long as the token's own bytes, it gives the token's place; parts of a character, and bytes
of characters that B doesn't know, are placed by their decoded bytes. A text is cut into
groups wherever tokens of both end at the same byte.

Neither tokenizer joins a space or line feed to what stands before it, so the work is done once per
distinct stretch of text between these.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidecast.llm.byte_pairs import WHITE
from tidecast.llm.words import text_chunks
from tidecast.session import cut_lineage
from tidecast.sources.tables import read_table

MODEL_A, MODEL_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
BATCH_BYTES = 4_000_000
KNOWN_STRETCHES = 250_000
ID_BITS = 20  # a pair of ids is a * 2^20 + b

# A space or line feed after a visible character opens a stretch, unless only white space follows.
_STRETCHES = re.compile(
    f"[ \\n][{WHITE}]*[^{WHITE}]+(?:(?![ \\n])[{WHITE}]+[^{WHITE}]+)*(?:[{WHITE}]+\\Z)?| [{WHITE}]*\\Z")
_LEAD = " ."  # stands before stretches, so that B's own space does not touch them


def read_models(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizers' files; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, MODEL_A), encoding="utf-8") as a, open(os.path.join(folder, MODEL_B), "rb") as b:
        return a.read(), b.read()


def token_ends(begin: np.ndarray, end: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where each token's bytes end, from the bytes of the characters that it covers
    (``begin`` to ``end``) and its own number of bytes."""
    decoded = np.cumsum(size)
    whole = end - begin == size
    last = np.maximum.accumulate(np.where(whole, np.arange(1, len(end) + 1), 0))
    drift = np.append(0, end - decoded)[last]
    return np.where(whole, end, decoded + drift)


class Aligner:
    """Both tokenizers, and the groups of the stretches met lately.

    A stretch is known by its number of A tokens, B tokens and groups, its groups as text and
    the id pairs of its links (64-bit numbers); None if decoding its tokens gives other bytes.
    """

    def __init__(self, model_a: str, model_b: bytes) -> None:
        self._a = Tokenizer.from_str(model_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model_b)
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain}  # other bytes are written from U+0100 on
        byte |= {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        vocabulary = json.loads(model_a)["model"]["vocab"]
        self._bytes_a = {i: bytes(map(byte.get, t)) for t, i in vocabulary.items() if byte.keys() >= set(t)}
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i in range(self._b.get_piece_size()) for p in [self._b.id_to_piece(i)]]
        self._text = [*map(str, range(1 + max(*self._bytes_a, len(self._bytes_b))))]
        self._known: dict[str, tuple[int, int, int, str, bytes] | None] = {}

    def look_up(self, stretches: set[str]) -> dict[str, tuple[int, int, int, str, bytes] | None]:
        new = stretches.difference(self._known)
        if len(self._known) + len(new) > KNOWN_STRETCHES:  # keep what is still in use
            self._known = {s: self._known[s] for s in stretches.difference(new)}
        joint, alone = [], []
        for s in new:
            (alone if s[-1].isspace() else joint).append(s)
        self._align(joint)
        for s in alone:
            self._align([s])
        return self._known

    def _align(self, stretches: Sequence[str]) -> None:
        """Align stretches as one text; the last character of all but one is visible."""
        if not stretches:
            return
        text = "".join([_LEAD, *stretches])
        raw = text.encode()
        a = self._a.encode(text, add_special_tokens=False)
        b = self._b.encode(text[1:], return_type="proto").pieces  # B puts a space first
        ids_a, spans_b = a.ids, np.fromiter(chain.from_iterable((p.id, p.begin, p.end) for p in b), np.int64).reshape(-1, 3)
        ids_b = spans_b[:, 0].tolist()
        bytes_a, bytes_b = [*map(self._bytes_a.__getitem__, ids_a)], [*map(self._bytes_b.__getitem__, ids_b)]
        if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            half = len(stretches) // 2
            if half:
                self._align(stretches[:half])
                self._align(stretches[half:])
            else:
                self._known[stretches[0]] = None
            return
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        place = np.append(0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)))
        span_a = place[np.fromiter(chain.from_iterable(a.offsets), np.int64)].reshape(-1, 2)
        span_b = spans_b[:, 1:] + 1
        span_b[:1, 0] = 0
        ends_a = token_ends(*span_a.T, np.array([*map(len, bytes_a)]))
        ends_b = token_ends(*span_b.T, np.array([*map(len, bytes_b)]))
        cuts, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        links = (np.array(ids_a)[last_a] << ID_BITS | spans_b[last_b, 0])
        text_a, text_b = [*map(self._text.__getitem__, ids_a)], [*map(self._text.__getitem__, ids_b)]
        upto_a, upto_b = [0, *(last_a + 1).tolist()], [0, *(last_b + 1).tolist()]
        groups = [f"{','.join(text_a[i:j])}|{','.join(text_b[k:m])}"
                  for i, j, k, m in zip(upto_a, upto_a[1:], upto_b, upto_b[1:])]
        edges = np.searchsorted(cuts, np.cumsum([len(s.encode()) for s in (_LEAD, *stretches)])) + 1
        g = int(edges[0])
        for stretch, h in zip(stretches, edges[1:].tolist()):
            self._known[stretch] = (upto_a[h] - upto_a[g], upto_b[h] - upto_b[g], h - g,
                                    ";".join(groups[g:h]), links[g:h].tobytes())
            g = h


@lru_cache(maxsize=2)
def aligner(model_a: str, model_b: bytes) -> Aligner:
    """One aligner per pair of models and worker process."""
    return Aligner(model_a, model_b)


def align(docs: DataFrame, models: tuple[str, bytes]) -> DataFrame:
    """Align the tokens of every text in ``docs`` (doc_id, text), each taken with a space before it.

    Returns doc_id, n_a, n_b, n_groups and groups: ``a1,a2|b1;a3|b2,b3``, ids in order, one group
    up to each byte where tokens of both end. A text that is NULL or empty, or that a tokenizer
    can't give back byte by byte, has no tokens. Rows and ids may repeat; texts of any length are
    aligned whole. ``links`` numbers the id pairs that end together within a chunk of rows. The
    chunk's first row holds the pairs themselves and how often each is linked there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, chunk = aligner(*models), TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_chunks(batch["text"], BATCH_BYTES):
                raw, bounds = texts.data.tobytes(), texts.bounds.tolist()
                cut = [_STRETCHES.findall(" " + raw[a:b].decode()) if b > a else [] for a, b in zip(bounds, bounds[1:])]
                known = tool.look_up(set(chain.from_iterable(cut)))
                counts, groups, links = [], [], []
                for stretches in cut:
                    found = [known[s] for s in stretches]
                    if not found or None in found:
                        found = [(0, 0, 0, "", b"")]
                    a, b, n, joined, pairs = zip(*found)
                    counts.append((sum(a), sum(b), sum(n)))
                    groups.append(";".join(joined))
                    links.append(np.frombuffer(b"".join(pairs), dtype=np.int64))
                pairs, numbers, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
                places = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                first = pa.array(np.minimum(np.arange(len(texts) + 1), 1) * len(pairs), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first_row, len(texts)),
                     *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(groups, pa.string()),
                     pa.array([chunk] * len(texts), pa.int64()),
                     pa.ListArray.from_arrays(places, pa.array(numbers, pa.int32())),
                     pa.ListArray.from_arrays(first, pa.array(pairs)), pa.ListArray.from_arrays(first, pa.array(times))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "chunk", "links", "pairs", "times"])
                chunk += 1

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, chunk long, links array<int>, "
             "pairs array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: a_id, b_id, links and best, which tells
    whether no other A id is linked with that B id more often."""
    each = Window.partitionBy("b_id")  # at most one row per id of A
    return (aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
            .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("links"))
            .select("pair", F.shiftright("pair", ID_BITS).alias("a_id"),
                    F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b_id"), "links")
            .withColumn("best", F.col("links") == F.max("links").over(each)))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to each row of ``aligned`` its number of links, how many of them are the best for their
    B id, and the sum of their counts over all texts. ``aligned`` is read three times.

    Counts are looked up once per chunk of rows and pair, not once per link.
    """
    kept = [f for f in aligned.schema if f.name not in ("chunk", "links", "pairs", "times")]
    names = [f.name for f in kept]
    wanted = aligned.select(F.col("chunk").alias("of_chunk"), F.posexplode("pairs").alias("number", "pair"))
    counts = wanted.join(link_counts(aligned).select("pair", F.col("links").alias("count"), "best"), "pair").drop("pair")

    def run(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["number"].to_numpy())
        count = np.append(0, pairs["count"].to_numpy()[order])
        best = np.append(0, pairs["best"].to_numpy()[order].astype(np.int64))
        links = rows["links"].combine_chunks()
        ends = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
        numbers = links.flatten().to_numpy() + 1
        sums = [np.diff(np.append(0, np.cumsum(v[numbers]))[ends]) for v in (best, count)]
        return pa.table([*(rows[n] for n in names), *map(pa.array, (np.diff(ends), *sums))],
                        [*names, "n_links", "n_best", "count_sum"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (aligned.select(*names, "chunk", "links").groupBy("chunk").cogroup(counts.groupBy("of_chunk"))
            .applyInArrow(run, f"{fields}, n_links long, n_best long, count_sum long"))


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Alignment figures of every document, and the digest of its groups."""
    aligned = align(read_table(spark, base, "documents", spread=True), read_models())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = score_links(cut_lineage(aligned.withColumn("groups", digest)))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         F.col("groups").alias("groups_sha256"))
