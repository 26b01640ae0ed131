"""Language identification with error-correcting output codes.

Every language has a codeword. One linear classifier per code bit reads the text's
character trigrams; the language whose codeword disagrees least with the bits, weighted
by how sure each bit is, wins. A close second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.toxicity import fold
from tidecast.llm.words import text_chunks
from tidecast.sources.tables import read_table

FEATURES = 4096
SAMPLE_ROWS = 4000
UNKNOWN = "und"


def trigrams(column: pa.Array) -> np.ndarray:
    """Share of each hashed byte trigram in every lower-cased text (rows x FEATURES)."""
    rows = []
    for texts in text_chunks(pc.utf8_lower(column.fill_null(""))):
        data = texts.data.astype(np.uint32)
        hashed = ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
            count = np.bincount(hashed[a:max(a, b - 2)], minlength=FEATURES).astype(np.float32)
            rows.append(np.sqrt(count / max(b - a - 2, 1)))
    return np.array(rows, dtype=np.float32).reshape(-1, FEATURES)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One row of +1/-1 per language: every split for up to five, else random well-separated ones."""
    if languages < 2:
        return np.ones((languages, 1), dtype=np.float32)
    if languages <= 5:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where((splits >> np.arange(languages)[:, None]) & 1, 1, -1).astype(np.float32)
    rng, bits = np.random.default_rng(seed), 8 + 4 * int(np.ceil(np.log2(languages)))
    tries = [np.where(rng.random((languages, bits)) < 0.5, 1, -1) for _ in range(50)]
    apart = [np.sort((t @ t.T).ravel())[-languages - 1] for t in tries]
    return tries[int(np.argmin(apart))].astype(np.float32)


@dataclass
class LanguageModel:
    """Languages with their codewords, and a weight column and constant for each code bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest codeword, its share of the likelihood, and the runner-up's share."""
        margin = features @ self.weights + self.bias
        loss = np.stack([np.logaddexp(0, -margin * code).sum(axis=1) for code in self.codes], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        order = np.sort(share, axis=1)
        second = order[:, -2] if share.shape[1] > 1 else np.zeros(len(share))
        return share.argmax(axis=1), order[:, -1], second


def train(features: np.ndarray, languages: list[str], steps: int = 200, rate: float = 0.05) -> LanguageModel:
    """Fit all bit classifiers together by Adam on the logistic loss."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    goal = codes[[names.index(x) for x in languages]] if names else np.zeros((0, 1), np.float32)
    model = LanguageModel(names, codes, np.zeros((FEATURES, codes.shape[1]), np.float32),
                          np.zeros(codes.shape[1], np.float32))
    if len(names) < 2:
        return model
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        pull = -goal / (1 + np.exp(np.clip(goal * (features @ model.weights + model.bias), -30, 30)))
        grad = features.T @ pull / len(features) + 1e-5 * model.weights
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad * grad
        model.weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        model.bias -= rate * pull.mean(axis=0)
    return model


def fit(docs: DataFrame, max_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from at most ``max_rows`` rows of ``docs`` (doc_id, text, lang), as many per language.

    Rows are chosen by a hash of their id. Rows without a language, text or id are
    left out. The list of languages is held in memory.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    count = max(1, known.select("lang").distinct().count())
    place = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("n", F.row_number().over(place))
              .where(F.col("n") <= max(1, max_rows // count)).select("doc_id", "lang").distinct())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([r.astype(np.float16).tobytes() for r in trigrams(batch["text"])],
                                         pa.binary())], ["lang", "features"])

    rows = (known.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"]).select("lang", "text")
            .mapInArrow(features, "lang string, features binary").toArrow())
    pairs = sorted(zip(rows["lang"].to_pylist(), rows["features"].to_pylist()))
    data = np.frombuffer(b"".join(f for _, f in pairs), dtype=np.float16).reshape(-1, FEATURES)
    return train(data.astype(np.float32), [x for x, _ in pairs])


def identify(docs: DataFrame, model: LanguageModel, close: float = 0.25) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred, score and ambiguous.

    A text that is NULL or has no letter gets ``und`` and score 0. ``ambiguous`` is
    true where the runner-up's share is at least ``close``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.match_substring_regex(batch["text"].fill_null(""), r"\p{L}").to_numpy(
                zero_copy_only=False)
            names, scores, unsure = [], [], []
            for begin in range(0, len(batch), 1000):
                best, share, second = model.predict(trigrams(batch["text"].slice(begin, 1000)))
                names += [model.languages[i] if model.languages else UNKNOWN for i in best]
                scores.append(share)
                unsure.append(second >= close)
            scores = np.concatenate(scores) if scores else np.zeros(0)
            unsure = np.concatenate(unsure) if unsure else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n if x else UNKNOWN for n, x in zip(names, lettered)], pa.string()),
                 pa.array(np.where(lettered, scores, 0.0).astype(np.float64)), pa.array(unsure & lettered)],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, base, "documents")
    found = identify(docs, fit(docs.where(fold(F.col("doc_id")) != 2)))
    return found.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 2, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "ambiguous")
