"""Secret scanning: fixed patterns plus formats learned from the credentials they find.

The patterns find assignments, access keys and long hexadecimal strings. Their values
are labelled credentials. One probabilistic automaton per kind is inferred from all of them:
every place and character class starts as a state of its own, and states whose outgoing
frequencies are statistically compatible are merged. Every candidate is then scored by how much
better a credential automaton explains it than the automata of ordinary tokens. Other long
tokens of letters and digits that score like credentials are added; matches of the patterns
always stay, and those that score like ordinary text are counted as unlikely.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.ranks import unused_names
from tidecast.session import cut_lineage
from tidecast.sources.tables import read_table

KINDS = ("assign", "access", "hex", "format")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
# Words and numbers joined by separators, such as dates, paths and file names.
_PART = r"(?:[A-Za-z]+|[0-9]+(?:T[0-9]+)?)"
COMPOUND = re.compile(f"[+/_=-]*{_PART}(?:[+/_=-]+{_PART})+[+/_=-]*")
COMPOUND_KIND, PLAIN_KIND = 3, 4  # ordinary tokens with and without digits, learned apart
PLACES = 32  # characters behind this place share their states
MIN_VALUES = 20
MARGIN = 1.0
REDACTED = "[secret]"

_SPAN = "array<struct<kind:int,start:int,end:int,value:string>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("value", pa.string())]))
_TOKEN = "array<struct<kind:int,value:string>>"
_TOKEN_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("value", pa.string())]))


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(kind index, start, end, value) of every pattern match, by start and kind; code points."""
    found = []
    low = text.lower()
    if any(w in low for w in WORDS):
        found += [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def other_tokens(text: str, taken: Sequence[tuple]) -> list[tuple[int, int, int, str]]:
    """Long tokens with a digit and a letter that no span in ``taken`` touches."""
    found = []
    for m in TOKEN.finditer(text):
        if DIGIT.search(m[0]) and LETTER.search(m[0]) and all(m.end() <= s[1] or m.start() >= s[2] for s in taken):
            found.append((3, m.start(), m.end(), m[0]))
    return found


def ordinary_tokens(text: str, taken: Sequence[tuple]) -> set[str]:
    """Long tokens outside ``taken`` that are no credentials by their build: those without digits
    and those made of words and numbers."""
    return {m[0] for m in TOKEN.finditer(text) if (not DIGIT.search(m[0]) or COMPOUND.fullmatch(m[0]))
            and all(m.end() <= s[1] or m.start() >= s[2] for s in taken)}


def shape(token: str) -> str:
    """Character classes of a token: digit 9, a-f a, g-z g, A-Z A, anything else itself."""
    return token.translate(_CLASSES)


_CLASSES = {**{ord(c): "9" for c in "0123456789"}, **{ord(c): "a" for c in "abcdef"},
            **{i: "g" for i in range(ord("g"), ord("z") + 1)},
            **{i: "A" for i in range(ord("A"), ord("Z") + 1)}}


@dataclass
class Automaton:
    """Deterministic automaton: per state, class -> (next state, probability), and its end probability."""

    moves: list[dict[str, tuple[int, float]]]
    ends: list[float]

    def log_likelihood(self, token: str, floor: float = 1e-4) -> float:
        """Mean log probability per character; a step never seen counts as ``floor``."""
        state, total = 0, 0.0
        for c in shape(token):
            nxt, p = self.moves[state].get(c, (state, floor)) if state >= 0 else (-1, floor)
            total += math.log(max(p, floor))
            state = nxt
        total += math.log(max(self.ends[state], floor))
        return total / (len(token) + 1)


def count_steps(tokens: Iterable[str]) -> Counter:
    """How often each (place, class before, class after) occurs; the class is '' outside a token."""
    found = Counter()
    for token in tokens:
        classes = shape(token)
        found.update(zip(chain(range(PLACES), repeat(PLACES)), chain(("",), classes), chain(classes, ("",))))
    return found


def infer(steps: Mapping[tuple[int, str, str], int], alpha: float = 0.01) -> Automaton:
    """Merge the compatible states of the tokens that ``steps`` counts, first places first.

    A state is a place with the class before it. Two states are compatible when the Hoeffding
    bound at level ``alpha`` can't tell apart their end and class frequencies, here and in all
    states that have to be merged behind them.
    """
    moves: dict[tuple, dict[str, tuple[int, tuple]]] = defaultdict(dict)
    for (place, before, after), n in steps.items():
        moves[place, before][after] = (n, (min(place + 1, PLACES), after))
    parent = {state: state for state in moves}
    spread = math.sqrt(0.5 * math.log(2 / alpha))

    def differ(x: dict, y: dict) -> bool:
        n, m = (sum(v for v, _ in z.values()) for z in (x, y))
        bound = spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        return any(abs(x.get(c, (0,))[0] / n - y.get(c, (0,))[0] / m) > bound for c in x.keys() | y.keys())

    def root(state: tuple, joined: dict) -> tuple:
        while (up := joined.get(state, parent[state])) != state:
            state = up
        return state

    def merge(a: tuple, b: tuple) -> bool:
        """Merge two states and all that their common classes lead to, or change nothing."""
        joined, merged, todo = {}, {}, [(a, b)]
        while todo:
            a, b = sorted(root(s, joined) for s in todo.pop())
            if a == b:
                continue
            x, y = merged.get(a, moves[a]), merged.get(b, moves[b])
            if differ(x, y):
                return False
            todo += [(x[c][1], y[c][1]) for c in sorted(x.keys() & y.keys()) if c]
            joined[b] = a
            merged[a] = {c: (x.get(c, (0,))[0] + y.get(c, (0,))[0], (x.get(c) or y[c])[1]) for c in x.keys() | y.keys()}
        parent.update(joined)
        moves.update(merged)
        return True

    kept: list[tuple] = []
    for state in sorted(moves):
        if parent[state] == state and not any(merge(k, state) for k in kept if parent[k] == k):
            kept.append(state)
    kept = [k for k in kept if parent[k] == k]
    number = {k: i for i, k in enumerate(kept)}
    visits = [sum(n for n, _ in moves[k].values()) for k in kept]
    return Automaton(
        [{c: (number[root(to, {})], n / v) for c, (n, to) in moves[k].items() if c} for k, v in zip(kept, visits)],
        [(moves[k].get("", (0,))[0] + 0.01) / (v + 0.05) for k, v in zip(kept, visits)])


@dataclass
class Formats:
    """Automata of credentials and of ordinary tokens, and the score that tells them apart."""

    credentials: list[Automaton]
    ordinary: list[Automaton]
    cut: float = MARGIN

    def score(self, token: str) -> float:
        if not self.credentials or not self.ordinary:
            return -math.inf
        return (max(a.log_likelihood(token) for a in self.credentials)
                - max(a.log_likelihood(token) for a in self.ordinary))


def _automata(steps: Mapping[int, Counter]) -> Formats:
    """One automaton for each kind of token with enough values."""
    models = {k: infer(c) for k, c in sorted(steps.items())
              if sum(n for (place, _, _), n in c.items() if place == 0) >= MIN_VALUES}
    return Formats([a for k, a in models.items() if k < COMPOUND_KIND],
                   [a for k, a in models.items() if k >= COMPOUND_KIND])


def _hundredth(score: float) -> int:
    return math.ceil(100 * score)


def choose_cut(reached: Mapping[int, int]) -> float:
    """The cut that at most one in a thousand ordinary tokens reaches, from their number at
    each hundredth of a score."""
    spare = sum(reached.values()) // 1000
    for step in sorted(reached, reverse=True):
        spare -= reached[step]
        if spare < 0:
            return max(MARGIN, step / 100 + 0.1)
    return MARGIN


def _ordinary_kind(token: str) -> int:
    return COMPOUND_KIND if DIGIT.search(token) else PLAIN_KIND


def learn_formats(credentials: dict[int, list[str]], ordinary: list[str]) -> Formats:
    """Formats of tokens at hand; half of the ordinary ones only set the cut."""
    ordinary = sorted(ordinary)
    steps = {k: count_steps(v) for k, v in credentials.items()}
    for kind in (COMPOUND_KIND, PLAIN_KIND):
        steps[kind] = count_steps(t for t in ordinary[::2] if _ordinary_kind(t) == kind)
    found = _automata(steps)
    if found.credentials and found.ordinary:
        found.cut = choose_cut(Counter(_hundredth(found.score(t)) for t in ordinary[1::2]))
    return found


def fit_formats(values: DataFrame) -> Formats:
    """Formats of all ``values`` (kind, value), each counted once however often it occurs.

    Spark counts the steps of the automata, so only these counts reach the driver, at most a few
    thousand per kind. Half of the ordinary tokens, chosen by hash, only set the cut.
    """
    values = values.distinct().withColumn(
        "aside", (F.col("kind") >= COMPOUND_KIND) & (F.pmod(F.xxhash64("value"), F.lit(2)) == 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps: dict[int, Counter] = defaultdict(Counter)
        for batch in batches:
            tokens = defaultdict(list)
            for kind, value in zip(batch["kind"].to_pylist(), batch["value"].to_pylist()):
                tokens[kind].append(value)
            for kind, found in tokens.items():
                steps[kind].update(count_steps(found))
        rows = [(kind, *step, n) for kind, c in steps.items() for step, n in c.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("kind", "place", "before", "after", "n"), r)) for r in rows],
            pa.schema([("kind", pa.int32()), ("place", pa.int32()), ("before", pa.string()),
                       ("after", pa.string()), ("n", pa.int64())]))

    steps: dict[int, Counter] = defaultdict(Counter)
    for r in (values.where("not aside").select("kind", "value")
              .mapInArrow(count, "kind int, place int, before string, after string, n long")
              .groupBy("kind", "place", "before", "after").agg(F.sum("n").alias("n")).collect()):
        steps[r.kind][r.place, r.before, r.after] = r.n
    formats = _automata(steps)
    if not formats.credentials or not formats.ordinary:
        return formats

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([_hundredth(formats.score(v)) for v in batch["value"].to_pylist()], pa.int32())], ["step"])

    formats.cut = choose_cut({r["step"]: r["count"] for r in values.where("aside").select("value").mapInArrow(
        score, "step int").groupBy("step").count().collect()})
    return formats


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, other, plain = [], [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            spans = base_spans(text)
            base.append([dict(zip(("kind", "start", "end", "value"), s)) for s in spans])
            other.append([dict(zip(("kind", "start", "end", "value"), s))
                          for s in other_tokens(text, spans)])
            plain.append([(_ordinary_kind(t), t) for t in ordinary_tokens(text, spans)])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], pa.array(base, _SPAN_TYPE), pa.array(other, _SPAN_TYPE),
             pa.array([[dict(zip(("kind", "value"), t)) for t in row] for row in plain], _TOKEN_TYPE)],
            ["doc_id", "row_key", "base", "other", "plain"])


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): row_key (hash of both), ``base`` and ``added`` spans,
    and ``unlikely``, the number of base spans that the automata take for ordinary text.

    A span has kind (index in KINDS), start and end in code points and its value. All values
    of each kind and all ordinary tokens train the automata; with too few of either, nothing
    is added. NULL texts have no spans.
    """
    rows = cut_lineage(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
                       .mapInArrow(_find, f"doc_id long, row_key long, base {_SPAN}, other {_SPAN}, plain {_TOKEN}"))
    tokens = F.concat(F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["value"].alias("value"))), "plain")
    formats = fit_formats(rows.select(F.inline(tokens)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = [[t for t in row if formats.score(t["value"]) >= formats.cut] for row in
                     batch["other"].to_pylist()]
            unlikely = [sum(formats.score(s["value"]) < 0 for s in row) if formats.credentials else 0
                        for row in batch["base"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], batch["base"], pa.array(added, _SPAN_TYPE),
                 pa.array(unlikely, pa.int64())], ["doc_id", "row_key", "base", "added", "unlikely"])

    return rows.drop("plain").mapInArrow(judge, f"doc_id long, row_key long, base {_SPAN}, added {_SPAN}, unlikely long")


def _listed(spans) -> F.Column:
    """kind:start:end of spans, by start and then kind, comma-joined."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _redact(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if s["start"] >= at:
            parts += [text[at:s["start"]], REDACTED]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by a mark; n_chars, where present, follows the new text.

    All rows and columns stay. Overlapping secrets become one mark.
    """
    key, found = unused_names(docs, "row_key", "spans")
    spans = scan(docs).select(F.col("row_key").alias(key), F.concat("base", "added").alias(found)).where(
        F.size(found) > 0).dropDuplicates([key])
    joined = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(spans, key, "left").drop(key)

    names = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = [t if not s else _redact(t, s) for t, s in
                     zip(batch["text"].to_pylist(), batch[found].to_pylist())]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).select(names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    out = joined.select(*docs.columns, found).mapInArrow(clean, fields)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the pattern spans and all spans."""
    found = scan(read_table(spark, base, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "added")).alias("spans"), F.col("unlikely").alias("n_unlikely"))
