"""Small cases for the operators, with the expected results worked out by hand."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidecast.functions.jsonfields import parse_object, with_parsed
from tidecast.operators.joins import asof_join, lookup, range_join
from tidecast.operators.lateral import lateral_split
from tidecast.operators.rank import changelog, top_distinct_values, top_n
from tidecast.operators.route import first_match_route
from tidecast.operators.scan import previous, running, running_many
from tidecast.operators.sequences import consecutive_hits, count_windows, greedy_pairs
from tidecast.operators.windows import on_time, ordered_fold, pv_uv, with_watermark


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_asof_join_uses_version_at_or_before(spark):
    orders = spark.createDataFrame(
        [(10, "NOK", 12), (4, "CHF", 20), (7, "NOK", 31), (5, "CHF", 9)],
        "amount long, currency string, ts long")
    rates = spark.createDataFrame(
        [("NOK", 3, 12), ("CHF", 40, 10), ("NOK", 5, 30), ("CHF", 41, 21)],
        "currency string, rate long, vts long")
    out = asof_join(orders, rates, ["currency"], "ts", "vts", ["rate"], how="inner",
                    bucket=3)
    got = rows(out.withColumn("yen", F.col("amount") * F.col("rate")), "ts", "yen")
    assert got == [(12, 30), (20, 160), (31, 35)]


def test_asof_join_left_ttl_ties_and_null_keys(spark):
    facts = spark.createDataFrame(
        [(1, "a", 5), (2, "a", 15), (3, "a", 40), (4, None, 5), (5, "b", 1), (6, "a", None)],
        "id int, k string, t long")
    versions = spark.createDataFrame(
        [("a", 0, 1, "x"), ("a", 0, 2, "y"), ("a", 10, 3, "z")],
        "k string, vt long, seq int, v string")
    out = asof_join(facts, versions, ["k"], "t", "vt", ["v"], tiebreak="seq", ttl=20, bucket=7)
    assert rows(out, "id", "v") == [(1, "y"), (2, "z"), (3, None), (4, None), (5, None),
                                    (6, None)]


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    facts = [(i, rnd.choice("abc"), rnd.randrange(0, 500)) for i in range(300)]
    vers = [(rnd.choice("abc"), rnd.randrange(0, 500), j, f"v{j}") for j in range(60)]
    expect = []
    for i, k, t in facts:
        cands = [(vt, s, v) for kk, vt, s, v in vers if kk == k and vt <= t]
        expect.append((i, max(cands)[2] if cands else None))
    out = asof_join(spark.createDataFrame(facts, "id int, k string, t long"),
                    spark.createDataFrame(vers, "k string, vt long, seq int, v string"),
                    ["k"], "t", "vt", ["v"], tiebreak="seq", bucket=37)
    assert rows(out, "id", "v") == sorted(expect, key=lambda r: r[0])


def test_asof_join_far_future_version_adds_no_rows(spark):
    facts = spark.createDataFrame([(1, "a", 5), (2, "a", 10**6)], "id int, k string, t long")
    year_9999 = 253_370_764_800_000
    versions = spark.createDataFrame([("a", 1, "x"), ("a", year_9999, "y")], "k string, vt long, v string")
    out = asof_join(facts, versions, ["k"], "t", "vt", ["v"], bucket=10)
    assert rows(out, "id", "v") == [(1, "x"), (2, "x")]
    assert "Generate" not in out._jdf.queryExecution().executedPlan().toString()


def test_lookup_miss_rules(spark):
    facts = spark.createDataFrame([("Uma",), ("Piet",), ("Ravi",), ("Nobody",)], "name string")
    dim = spark.createDataFrame([("Uma", 52), ("Piet", 19), ("Ravi", 33)], "name string, age int")
    assert rows(lookup(facts, dim, ["name"], defaults={"age": 0}), "name", "age") == [
        ("Nobody", 0), ("Piet", 19), ("Ravi", 33), ("Uma", 52)]
    assert rows(lookup(facts, dim, ["name"]), "name", "age")[0] == ("Nobody", None)
    assert len(rows(lookup(facts, dim, ["name"], how="inner"), "name")) == 3


def test_range_join_is_strict(spark):
    points = spark.createDataFrame([(i,) for i in range(3, 10)], "v int")
    ranges = spark.createDataFrame([("r", 4, 7)], "name string, lo int, hi int")
    out = range_join(points, ranges, "v", "lo", "hi", bin_size=2)
    assert rows(out, "v") == [(5,), (6,)]


def test_lateral_split_drops_empty(spark):
    df = spark.createDataFrame([(1, "Edda#71"), (2, "Bo#5"), (3, ""), (4, "Lux#x")],
                               "id int, packed string")
    out = lateral_split(df, "packed", "#", [("name", "string"), ("age", "int")])
    assert rows(out, "id", "name", "age") == [(1, "Edda", 71), (2, "Bo", 5),
                                              (4, "Lux", None)]


def test_top_n_per_group(spark):
    sales = [("lamp", s) for s in (12, 90, 45, 7)] + [("rug", s) for s in (300, 210, 305, 1)]
    df = spark.createDataFrame(sales, "category string, sales int")
    out = top_n(df, ["category"], [F.desc("sales")], 3)
    assert rows(out, "category", "sales") == sorted([
        ("lamp", 90), ("lamp", 45), ("lamp", 12), ("rug", 305), ("rug", 300), ("rug", 210)])


def test_top_distinct_values_collapse_ties(spark):
    counts = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 4), (1, "d", 3)],
                                   "w int, item string, n int")
    out = top_distinct_values(counts, ["w"], "n", "item", 3)
    assert rows(out, "rank", "item", "n") == [(1, "b", 5), (2, "c", 4), (3, "d", 3)]


def test_count_windows(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([3, 5, 7, 4, 2])],
                               "k int, seq long, v int")
    out = count_windows(df, ["k"], "seq", "v", size=2, block=2)
    assert rows(out.withColumn("avg", F.expr("total div 2")), "k", "avg") == [(1, 4), (1, 5)]


def test_greedy_pairs_count_window_without_expiry(spark):
    data = [(1, 0, 3), (1, 1, 5), (2, 2, 7), (2, 3, 5), (1, 4, 2), (1, 5, 8)]
    df = spark.createDataFrame(data, "k int, seq long, v int")
    out = greedy_pairs(df, ["k"], "seq", ["v"], lambda waiting, row: F.lit(True), block=2)
    tails = out.where("pair_tail").withColumn("avg", F.expr("(v + prev_v) div 2"))
    assert rows(tails, "k", "avg") == [(1, 4), (1, 5), (2, 6)]


def _simulate_pairs(records, can_pair):
    """A one-slot waiting state, row by row (the reference behaviour, in Python)."""
    waiting, pairs = {}, []
    for key, seq, payload in sorted(records, key=lambda r: r[1]):
        w = waiting.get(key)
        if w is not None and can_pair(w[1], payload):
            pairs.append((w[0], seq))
            waiting[key] = None
        else:
            waiting[key] = (seq, payload)
    return sorted(pairs)


def test_greedy_pairs_matches_state_machine(spark):
    rnd = random.Random(11)
    records = [(rnd.choice("xyz"), seq, (rnd.choice("ab"), rnd.randrange(0, 100)))
               for seq in range(400)]

    def ok(w, r):
        return w[0] != r[0] and abs(w[1] - r[1]) <= 30

    expect = _simulate_pairs(records, ok)
    df = spark.createDataFrame([(k, s, p[0], p[1]) for k, s, p in records],
                               "k string, seq long, side string, t long")
    for block in (7, 64, 1 << 14):
        out = greedy_pairs(df, ["k"], "seq", ["seq", "side", "t"],
                           lambda w, r: (w("side") != r("side")) & (F.abs(r("t") - w("t")) <= 30),
                           block=block)
        assert rows(out.where("pair_tail"), "prev_seq", "seq") == expect
        paired = {s for p in expect for s in p}
        assert rows(out.where("in_pair"), "seq") == sorted((s,) for s in paired)


def test_order_match_fixture(spark):
    from tidecast.plans.orders import match_orders
    df = spark.createDataFrame(
        [(1, "big", "o1", 0), (2, "small", "o1", 60000), (3, "big", "o2", 0),
         (4, "small", "o2", 61000)], "seq long, side string, order_id string, order_time long")
    out = match_orders(df)
    assert rows(out.where("pair_tail"), "order_id") == [("o1",)]
    assert rows(out.where(~F.col("in_pair")), "seq") == [(3,), (4,)]


def test_consecutive_hits_overlap(spark):
    data = [("Marry", "coat"), ("Marry", "hat"), ("Marry", "hat"), ("Marry", "hat"),
            ("Marry", "shoes"), ("Marry", "shoes"), ("Ming", "clothes"),
            ("LiLei", "hat"), ("LiLei", "hat"), ("LiLei", "hat")]
    df = spark.createDataFrame([(u, i, item) for i, (u, item) in enumerate(data)],
                               "user string, seq long, item string")
    out = consecutive_hits(df, ["user"], "seq", F.col("item") == "hat", block=3)
    assert rows(out, "user", "seq") == [("LiLei", 8), ("LiLei", 9), ("Marry", 2), ("Marry", 3)]


def test_blocked_scans_match_plain_windows(spark):
    rnd = random.Random(5)
    data = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), seq, rnd.randrange(-50, 50))
            for seq in range(1, 700)]
    df = spark.createDataFrame(data, "k string, seq long, v int")
    got = running_many(df, ["k"], "seq", [("v", "s", "sum"), ("v", "m", "max"),
                                          ("v", "c", "count")], block=16)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"),
                     F.count("v").over(w).alias("c"))
    assert rows(got, "seq", "s", "m", "c") == rows(want, "seq", "s", "m", "c")
    excl = running(df, [], "seq", "v", "pm", how="max", inclusive=False, block=16)
    gw = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    assert rows(excl, "seq", "pm") == rows(df.select("seq", F.max("v").over(gw).alias("pm")),
                                           "seq", "pm")
    prev = previous(df, ["k"], "seq", ["v"], block=16)
    lw = Window.partitionBy("k").orderBy("seq")
    assert rows(prev, "seq", "prev_v") == rows(
        df.select("seq", F.lag("v").over(lw).alias("prev_v")), "seq", "prev_v")


def test_watermark_and_lateness_rule(spark):
    # Times 101, 118, 102, 121, 103 s arrive in that order; 10 s windows every 5 s,
    # 5 s delay and 5 s lateness: 102 still joins [100, 110); 103 is too late for it.
    times = [101, 118, 102, 121, 103]
    df = spark.createDataFrame([(i, t * 1000) for i, t in enumerate(times)], "seq long, ts long")
    wm = with_watermark(df, "seq", "ts", 5000)
    joins = wm.withColumn("ok", on_time(F.col("watermark_ms"), F.lit(110000), 4999))
    got = dict(rows(joins.where(F.col("ts").isin(102000, 103000)), "ts", "ok"))
    assert got == {102000: True, 103000: False}


def test_pv_uv_small_case(spark):
    df = spark.createDataFrame(
        [("view", "a", 0), ("view", "a", 1), ("view", "b", 2), ("view", None, 3),
         ("view", "a", 30)], "event_type string, user_id string, s long")
    out = pv_uv(df.withColumn("w", F.floor(F.col("s") / 30)), ["event_type", "w"], "user_id")
    assert rows(out, "w", "pv", "uv") == [(0, 3, 2), (1, 1, 1)]


def test_ordered_fold_in_arrival_order(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, None), ("k", 40, "d")],
                               "key string, seq long, v string")
    out = ordered_fold(df, ["key"], "seq", F.coalesce("v", F.lit("null")), "Start:", "-",
                       block=2)
    assert rows(out, "folded") == [("Start:-a-null-c-d",)]


def test_first_match_route(spark):
    df = spark.createDataFrame([(i, i % 2, i % 3) for i in range(8)], "id int, a int, b int")
    out = first_match_route(df, [("zero", F.col("a") == 0), ("one", F.col("a") == 1)])
    assert sorted(r.tag for r in out.collect()).count("zero") == 4


def test_changelog_add_and_retract(spark):
    before = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    after = spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string")
    assert rows(changelog(before, after), "is_add", "k", "v") == [(False, 1, "a"), (True, 1, "c")]


def test_json_is_judged_by_its_whole_text(spark):
    # made-up messages, some deliberately corrupted
    valid = {'{"a": 7, "b": [1, {"c": null}]}': {"a": "7", "b": '[1,{"c":null}]'}, ' {"a": null} ': {"a": None}, "[1,2]": {},
             "5": {}, '"s"': {}, "null": {}, "{}": {}}
    invalid = ["{'a': 7}", '{"a": 7} x', '{"a": 7', '{"a": 7}}', '{"a": 1},{"b": 2}', '{"a": 1}] x', '{"a": NaN}', "", " ", None]
    rows = spark.createDataFrame([(t,) for t in [*valid, *invalid]], "message string")
    parsed = {r.message: r.m for r in with_parsed(rows, {"m": parse_object("message")}).collect()}
    assert parsed == valid | dict.fromkeys(invalid)
