"""Byte-level BPE, alignment of tokenizers and periodic runs against plain recomputations.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tidecast.llm import alignment, byte_pairs, periodic

PARTS = ["a", "bc", " ", " ", "\n", "é", "日本", "😀", "\t", "12", "'s", "\r\n", "　", "the", ".", "\x1c", "ࢗ"]
TEXTS = ["", " ", "a  \n", " \n  b", "<s> <|endoftext|> </s>", "x▁y", "ab" * 4000, " " * 3000 + "x", "loop it " * 40,
         *("".join(random.Random(i).choices(PARTS, k=i % 90)) for i in range(300))]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id"), (900, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "n", 1) for i, t in ROWS], "doc_id long, text string, ids string, chunk int")


def test_ids_equal_tiktoken_and_decode_to_the_text(docs):
    stored = byte_pairs.read_ranks()
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, stored.splitlines())}
    tool = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_pairs.decode(byte_pairs.encode(docs, stored), stored).collect()
    assert [(r.doc_id, r.ids, bytes(r.decoded)) for r in got] == [
        (i, tool.encode_ordinary(t or ""), (t or "").encode()) for i, t in ROWS]


def test_words_are_forgotten_without_changing_ids(monkeypatch):
    tool = byte_pairs.BytePairs(byte_pairs.read_ranks())
    want = [x.tolist() for x in tool.encode(TEXTS)]
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 20)
    assert [tool.encode([t])[0].tolist() for t in TEXTS] == want


def _groups(text, a, b, bytes_a, bytes_b):
    """Groups of both tokenizers' ids over the whole text at once."""
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = [bytes_a[i] for i in ids[0]], [bytes_b[i] for i in ids[1]]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return []
    ends = [[len(b"".join(p[:i + 1])) for i in range(len(p))] for p in parts]
    out, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
        out.append((ids[0][i:k], ids[1][j:m]))
        i, j = k, m
    return out


def test_alignment_equals_whole_texts(spark, docs):
    models = alignment.read_models()
    tool = alignment.aligner(*models)
    a = Tokenizer.from_str(models[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    short = [(i, t) for i, t in ROWS if len(t or "") < 3000]
    groups = [_groups(t, a, b, tool._bytes_a, tool._bytes_b) for _, t in short]
    counts = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    best = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    want = Counter(
        (i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g),
         ";".join("|".join(",".join(map(str, p)) for p in pair) for pair in g), len(g),
         sum(counts[x[-1], y[-1]] == best[y[-1]] for x, y in g), sum(counts[x[-1], y[-1]] for x, y in g))
        for (i, _), g in zip(short, groups))
    frame = spark.createDataFrame(short, "doc_id long, text string")
    assert Counter(map(tuple, alignment.score_links(alignment.align(frame, models)).collect())) == want
    assert alignment.score_links(alignment.align(docs.limit(0), models)).count() == 0


def _runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_periodic_runs_equal_brute_force(spark):
    rng, texts = random.Random(7), ["", None, " \n", "one", "x " * 700, "p q r " * 90 + "end"]
    for k in range(250):
        words = rng.choices("abcd" if k % 2 else "ab", k=rng.randint(1, 150))
        p, i = rng.randint(1, 40), rng.randrange(len(words))
        texts.append(" \t".join(words[:i] + words[i:i + p] * rng.randint(1, 6) + words[i + p:]))
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for row, text in zip(periodic.collapse_runs(frame).collect(), texts):
        words = (text or "").split()
        runs = _runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.run_report(frame.limit(0)).count() == 0
