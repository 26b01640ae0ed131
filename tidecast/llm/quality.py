"""Quality rules whose cutoffs carry a guarantee against rejecting good text.

Each rule compares one figure of a text (symbols, repeated lines, repeated phrases, word
length) with a cutoff. The cutoffs of all rules fall together along one fixed path. On
labelled documents of a language, an exact binomial test shows at each step whether the
rules together reject less than a set share of good texts, and the path ends at the last
step that passes. As its order is fixed, the steps need no division of the error level.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.words import Texts, mix, run_hashes, span_hashes, split_words, text_chunks
from tidecast.session import cut_lineage
from tidecast.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
STEPS = 32
FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
# customary limits of each figure; halfway down the path, the cutoffs are here
LIMITS = {"symbols": 0.1, "lines": 0.3, "phrases": 0.3, "long_words": 10 / 32, "short_words": 1 - 3 / 8}
# word length says nothing where words aren't spaced, so the other rules have a path of their own too
PATHS = (tuple(LIMITS), ("symbols", "lines", "phrases"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[bounds])


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys within their owners: found more than once, and not the first such."""
    _, first, which, count = np.unique(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)),
                                       return_index=True, return_inverse=True, return_counts=True)
    return count[which] > 1, first[which] != np.arange(len(keys))


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The figures named in COUNTS for every text; lines count if they hold a word."""
    words = split_words(texts)
    n_words = np.diff(words.first)
    data = texts.data
    shown = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(shown, words.start, 1)
    np.add.at(shown, words.end, -1)
    characters = (np.cumsum(shown)[:-1] > 0) & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == 0x0A)
    start = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - (data[end - 1] == 0x0A) if len(end) else end
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[worded], end[worded]
    line_first = np.searchsorted(start, texts.bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(line_first))
    _, later = _repeats(span_hashes(texts, start, end, lower=False), owner)

    hashes = span_hashes(texts, words.start, words.end, lower=False)
    owner = np.repeat(np.arange(len(texts)), n_words)
    covered = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= 3:
        inside = owner[2:] == owner[:-2]
        at = np.flatnonzero(inside)
        again, _ = _repeats(run_hashes(hashes, 3)[at], owner[at])
        for k in range(3):
            covered[at[again] + k] = True
    return {"n_words": n_words, "word_chars": _per_text(characters, texts.bounds),
            "n_symbols": _per_text(_SYMBOL[data], texts.bounds), "n_dup_lines": _per_text(later, line_first),
            "n_repeat_words": _per_text(covered, words.first), "n_lines": np.diff(line_first)}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch["text"]):
            part = batch.slice(texts.first_row, len(texts))
            counts = text_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["lang"], *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                ["doc_id", "lang", *COUNTS])


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the figures in COUNTS for every row of ``docs`` (doc_id, text, lang)."""
    return docs.select("doc_id", "text", "lang").mapInArrow(
        _count, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS))


def figures() -> dict[str, Column]:
    """The rules' figures, each from 0 (fine) to 1."""
    share = lambda a, b: F.least(F.col(a) / F.greatest(F.col(b), F.lit(1)), F.lit(1.0))
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return {"symbols": share("n_symbols", "n_words"), "lines": share("n_dup_lines", "n_lines"),
            "phrases": share("n_repeat_words", "n_words"), "long_words": F.least(length / 32, F.lit(1.0)),
            "short_words": F.greatest(1 - length / 8, F.lit(0.0))}


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """Probability of at most ``hits`` successes in ``trials`` at the given rate."""
    log = lambda k: (math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
                     + k * math.log(rate) + (trials - k) * math.log1p(-rate))
    return min(1.0, math.fsum(math.exp(log(k)) for k in range(hits + 1)))


def safe_cutoff(rejected: list[int], good: int, rate: float, level: float) -> int | None:
    """Lowest step whose false-rejection rate is proven below ``rate``, or None.

    ``rejected[s]`` is how many of the ``good`` texts reach step s.
    """
    for step, hits in enumerate(rejected):
        if hits < rate * good and binomial_tail(hits, good, rate) <= level:
            return step
    return None


def path(rule: str) -> list[float]:
    """Cutoffs of a rule, lowest first; the path leads from the last one to the first."""
    return [LIMITS[rule] ** (2 * (STEPS - s) / STEPS) for s in range(STEPS)]


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, rate: float = FALSE_REJECTION,
                level: float = ERROR_LEVEL) -> dict[tuple[str | None, str], float]:
    """Cutoff per (language, rule), from all labelled documents that pass the base rule.

    All rules of a language together reject less than ``rate`` of its good texts
    (quality 1) that pass the base rule, for all languages at once with probability
    1 - ``level``. Of the paths with a proven step, the one that rejects most bad texts
    (quality 0) is used. Without enough good texts to prove that (about 250 with four
    languages), a language has no cutoffs and its rules reject nothing.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # how many of its path's cutoffs a text reaches, by the rule that reaches most
    reached = {r: sum((f >= c).cast("int") for c in path(r)) for r, f in figures().items()}
    tops = [F.greatest(*(reached[r] for r in rules)).alias(f"top_{k}") for k, rules in enumerate(PATHS)]
    rows = (measured.where(~base_failed()).join(known, "doc_id").select("lang", "quality", *tops)
            .groupBy("lang", "quality", *(f"top_{k}" for k in range(len(PATHS)))).count().collect())
    counts: dict = defaultdict(lambda: np.zeros((len(PATHS), 2, STEPS + 1), dtype=np.int64))
    for r in rows:
        for k in range(len(PATHS)):
            counts[r["lang"]][k, r["quality"], r[f"top_{k}"]] += r["count"]
    level /= len(PATHS)
    # too few texts for any proof: such languages take no share of the error level
    tested = {lang: c for lang, c in counts.items() if (1 - rate) ** int(c[0, 1].sum()) <= level}
    found = {}
    for lang, by_path in tested.items():
        best = 0
        for rules, (bad, good) in zip(PATHS, by_path):
            reach = np.cumsum(good[::-1])[::-1].tolist()
            step = safe_cutoff(reach[1:], reach[0], rate, level / len(tested))
            if step is not None and (caught := 1 + int(bad[step + 1:].sum())) > best:
                best = caught
                found = {key: cut for key, cut in found.items() if key[0] != lang}
                found |= {(lang, rule): path(rule)[step] for rule in rules}
    return found


def judge(measured: DataFrame, cutoffs: dict[tuple[str | None, str], float]) -> DataFrame:
    """``measured`` plus base_failed and kept.

    kept: passes the base rule and every rule of its language.
    """
    fires = F.lit(False)
    for name, figure in figures().items():
        cut = F.lit(None).cast("double")
        for (lang, rule), value in sorted(cutoffs.items(), key=str):
            if rule == name:
                cut = F.when(F.col("lang").eqNullSafe(F.lit(lang)), F.lit(value)).otherwise(cut)
        fires = fires | F.coalesce(figure >= cut, F.lit(False))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~fires)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    measured = cut_lineage(measure(read_table(spark, base, "documents")))
    cutoffs = fit_cutoffs(measured, read_table(spark, base, "labels"))
    return judge(measured, cutoffs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "kept")
