"""Streaming forms: stream equals batch where the result does not depend on
micro-batch boundaries, restarts resume from the checkpoint, replays change nothing."""

from __future__ import annotations

import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tidecast.plans import actions, cdc
from tidecast.sources.keyed import KeyedTable
from tidecast.streaming import jobs


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"tidecast-{prefix}-")


def test_keyed_table_upsert_is_idempotent(spark):
    path = os.path.join(_fresh("keyed"), "t")
    table = KeyedTable(spark, path, ["id"], ["seq"], buckets=4)
    first = spark.createDataFrame([(1, "x", 1), (2, "y", 1)], "id int, a string, seq long")
    assert table.upsert(first, 0)
    later = spark.createDataFrame([(1, "z", 2)], "id int, a string, seq long")
    assert table.upsert(later, 1)
    assert not table.upsert(later, 1)  # the same batch again is skipped
    stale = spark.createDataFrame([(1, "old", 0)], "id int, a string, seq long")
    assert table.upsert(stale, 2)  # an older write loses to the stored one
    got = sorted((r.id, r.a) for r in table.read().collect())
    assert got == [(1, "z"), (2, "y")]


def test_cdc_stream_equals_batch_and_restart_keeps_tables(spark):
    base = sf_dir("sf0.001")
    out, ckpt = _fresh("cdc-out"), _fresh("cdc-ckpt")
    jobs.run_available(jobs.apply_cdc_stream(spark, base, out, checkpoint=ckpt))
    streamed = jobs.read_cdc_tables(spark, out)
    batch = cdc.cdc_apply_to_tables(spark, base)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    before = streamed.count()
    jobs.run_available(jobs.apply_cdc_stream(spark, base, out, checkpoint=ckpt))
    assert jobs.read_cdc_tables(spark, out).count() == before


def test_relay_exactly_once_across_restart(spark):
    base = sf_dir("sf0.001")
    topic, ckpt = _fresh("topic"), _fresh("topic-ckpt")
    jobs.run_available(jobs.relay_actions(spark, base, topic, checkpoint=ckpt))
    jobs.run_available(jobs.relay_actions(spark, base, topic, checkpoint=ckpt))
    raw = spark.read.schema("seq long, key string, value string").json(topic)
    want = actions.relay_records(actions.actions(spark, base))
    assert raw.count() == want.count()
    got = {r.seq: (r.key, json.loads(r.value)) for r in jobs.read_topic(spark, topic).collect()}
    exp = {r.seq: (r.key, json.loads(r.value)) for r in want.collect()}
    assert got == exp


def _cut_table(spark, base, name, parts, key):
    """A table folder whose only table is cut by ``key`` into ``parts`` files; the last file is held back."""
    root = _fresh("parts")
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    rows = spark.read.parquet(os.path.join(base, f"{name}.parquet")).toPandas().sort_values(key)
    size = -(-len(rows) // parts)
    schema = pq.read_schema(os.path.join(base, f"{name}.parquet"))
    tables = [pa.Table.from_pandas(rows[i * size:(i + 1) * size], schema, preserve_index=False) for i in range(parts)]
    paths = [os.path.join(folder, f"part-{i}.parquet") for i in range(parts)]
    for i, (path, table) in enumerate(list(zip(paths, tables))[:-1]):
        pq.write_table(table, path)
        written = time.time() - parts + i  # a stream reads files in the order of their times
        os.utime(path, (written, written))
    return root, lambda: pq.write_table(tables[-1], paths[-1])


def test_word_count_stream_writes_lines(spark):
    src, out, ckpt = _fresh("lines"), _fresh("wc-out"), _fresh("wc-ckpt")
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("heron,otter,newt\nHeron vole otter\n")
    jobs.run_available(jobs.word_count_stream(spark, src, os.path.join(out, "counts"),
                                              checkpoint=ckpt))
    lines = dict(r.value.split("\t") for r in spark.read.text(os.path.join(out, "counts")).collect())
    assert lines == {"heron": "2", "otter": "2", "newt": "1", "vole": "1"}


def test_order_matching_stream_matches_batch(spark):
    from tidecast.plans.orders import order_match_with_timeout
    from tidecast.streaming.stateful import run_order_matching
    base = sf_dir("sf0.001")
    out, ckpt = _fresh("match"), _fresh("match-ckpt")
    jobs.run_available(run_order_matching(spark, base, out, checkpoint=ckpt))
    pairs = spark.read.parquet(out).where("kind = 'pair'").select(
        "big_seq", "small_seq", "order_id", "big_time", "small_time")
    batch = order_match_with_timeout(spark, base)
    assert pairs.exceptAll(batch).count() == 0 and batch.exceptAll(pairs).count() == 0


def test_goods_name_stream_equals_batch(spark):
    from tidecast.plans.orders import order_goods_name_enrich
    from tidecast.streaming.keyed_jobs import enrich_orders_stream
    base = sf_dir("sf0.001")
    out, ckpt = _fresh("goods"), _fresh("goods-ckpt")
    jobs.run_available(enrich_orders_stream(spark, base, out, checkpoint=ckpt))
    got = spark.read.parquet(os.path.join(out, "orders")).drop("batch")
    want = order_goods_name_enrich(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_keyed_streams_match_batch(spark):
    from tidecast.plans import actions as act
    from tidecast.plans import orders as ords
    from tidecast.plans import tracking as trk
    from tidecast.streaming import keyed_jobs
    base = sf_dir("sf0.001")

    out = _fresh("city")
    jobs.run_available(keyed_jobs.city_dim_stream(spark, base, out, checkpoint=_fresh("c")))
    got = KeyedTable(spark, out, ["city_id"], ["last_loaded_at"]).read()
    want = ords.city_dim_current(spark, base)
    cols = ["city_id", "city_desc", "last_loaded_at"]
    assert got.select(cols).exceptAll(want).count() == 0 and want.count() == got.count()

    out = _fresh("top3")
    jobs.run_available(keyed_jobs.city_top3_stream(spark, base, out, checkpoint=_fresh("t")))
    got = KeyedTable(spark, os.path.join(out, "top3"), ["city_id", "rank"], ["batch_seq"]).read()
    want = ords.city_top3_goods(spark, base)
    assert sorted(r.sales for r in got.collect()) == sorted(r.sales for r in want.collect())

    out = _fresh("latest")
    jobs.run_available(keyed_jobs.product_latest_stream(spark, base, out, checkpoint=_fresh("p")))
    got = KeyedTable(spark, out, ["product_id"], ["window_end"]).read()
    want = act.product_latest_view_counts(spark, base)
    assert got.select("product_id", "window_end", "view_count").exceptAll(want).count() == 0
    assert got.count() == want.count()

    out = _fresh("wide")
    jobs.run_available(keyed_jobs.wide_rows_stream(spark, base, out, checkpoint=_fresh("w")))
    want = trk.tracking_wide_rows(spark, base)
    total = 0
    for (target,) in want.select("target").distinct().collect():
        rows = KeyedTable(spark, os.path.join(out, keyed_jobs.table_folder(target)),
                          ["row_key", "family", "qualifier"], ["msg_offset", "pos"]).read()
        total += rows.count()
    assert total == want.count()


def test_purchase_path_stream_equals_batch(spark):
    from tidecast.plans.actions import purchase_path_alerts
    from tidecast.streaming.paths import run_purchase_paths
    base = sf_dir("sf0.01")
    out, ckpt = _fresh("paths"), _fresh("paths-ckpt")
    for q in run_purchase_paths(spark, base, out, checkpoint=ckpt):
        jobs.run_available(q)
    got = {r.purchase_seq: json.loads(r.value)
           for r in spark.read.json(os.path.join(out, "alerts")).collect()}
    want = {r.purchase_seq: (r.purchase_path_length, dict(r.event_type_counts))
            for r in purchase_path_alerts(spark, base).collect()}
    assert {k: (v["purchasePathLength"], v["eventTypeCounts"]) for k, v in got.items()} == want
    rejects = spark.read.parquet(os.path.join(out, "rejects")).count()
    assert rejects == actions.rejected_actions(actions.actions(spark, base)).count()


def test_purchase_paths_decode_json_records_over_several_batches(spark):
    from tidecast.streaming.paths import start_purchase_paths
    base, source, out, ckpt = sf_dir("sf0.01"), _fresh("records"), _fresh("json-paths"), _fresh("json-ckpt")
    events, rules = os.path.join(source, "events"), os.path.join(source, "rules")
    stored = actions.actions(spark, base)
    sent = actions.relay_records(stored).join(stored.select("seq", "arrived_at"), "seq")
    value = F.to_json(F.struct("channel", F.col("history_purchase_times").alias("historyPurchaseTimes"),
                               F.col("max_purchase_path_length").alias("maxPurchasePathLength")))
    changes = spark.read.parquet(os.path.join(base, "channel_rules.parquet")).select(
        F.col("rule_seq").alias("seq"), value.alias("value"), "arrived_at")
    # made-up broken messages: cut off, and quoted in the wrong way
    broken = spark.createDataFrame([(-1, '{"userId":"u","channel":"APP","eventType":"PURCHASE","da'),
                                    (-2, "{'userId':'u','channel':'APP','eventType':'PURCHASE'}")],
                                   "seq long, value string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    changes.unionByName(broken).coalesce(1).write.parquet(rules)
    cuts = stored.approxQuantile("seq", [0.3, 0.6], 0.0)
    parts = [sent.where(F.col("seq") <= cuts[0]).select("seq", "value", "arrived_at").unionByName(broken),
             sent.where((F.col("seq") > cuts[0]) & (F.col("seq") <= cuts[1])), sent.where(F.col("seq") > cuts[1])]
    for part in parts:  # each part arrives later and is read after a restart
        part.select("seq", "value", "arrived_at").coalesce(1).write.mode("append").parquet(events)
        schema = "seq long, value string, arrived_at timestamp"
        streams = [spark.readStream.schema(schema).parquet(path) for path in (events, rules)]
        for q in start_purchase_paths(spark, actions.events_from_records(streams[0]),
                                      actions.rules_from_records(streams[1]), out, checkpoint=ckpt):
            jobs.run_available(q)
    got = {r.purchase_seq: json.loads(r.value)
           for r in spark.read.json(os.path.join(out, "alerts")).collect()}
    want = {r.purchase_seq: (r.purchase_path_length, dict(r.event_type_counts))
            for r in actions.purchase_path_alerts(spark, base).collect()}
    assert want and {k: (v["purchasePathLength"], v["eventTypeCounts"]) for k, v in got.items()} == want
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == actions.rejected_actions(stored).count() + 2
    assert rejects.where("seq < 0").count() == 2
    assert spark.read.parquet(os.path.join(out, "rule_rejects")).count() == 2


def test_tracking_stream_matches_batch_upsert(spark):
    from tidecast.plans import tracking as trk
    base = sf_dir("sf0.001")
    out = _fresh("track")
    jobs.run_available(jobs.route_tracking_stream(spark, base, out, checkpoint=_fresh("tr")))
    key = ["playerid", "collecttime", "clicktype"]
    batch = trk.tracking_route_upsert(spark, base)
    for target in trk.ROUTE_TARGETS:
        cells = KeyedTable(spark, os.path.join(out, target), [*key, "column_name"],
                           ["msg_offset"]).read()
        want = batch.where(F.col("target") == target)
        if cells is None:
            assert want.count() == 0
            continue
        got = {(r.playerid, r.collecttime, r.clicktype, r.column_name): r.value
               for r in cells.collect()}
        for r in want.collect():
            for c in ["appid", "id", "devicecode", "serverversion", "os", "param"]:
                assert got.get((r.playerid, r.collecttime, r.clicktype, c)) == r[c]


def test_decode_stream(spark):
    base = sf_dir("sf0.001")
    out = _fresh("decode")
    jobs.run_available(jobs.decode_actions_stream(spark, base, out, checkpoint=_fresh("d")))
    decoded = actions.decode_actions(actions.actions(spark, base))
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == \
        decoded.where("is_reject").count()
    assert spark.read.parquet(os.path.join(out, "rows")).count() == \
        decoded.where("not is_reject").count()


def test_fx_stream_holds_payments_until_watermark(spark):
    from tidecast.plans.payments import fx_asof_conversion
    from tidecast.streaming.asof import convert_stream
    base = sf_dir("sf0.001")
    out = _fresh("fx")
    jobs.run_available(convert_stream(spark, base, out, checkpoint=_fresh("fxc")))
    got = spark.read.parquet(os.path.join(out, "converted")).drop("batch")
    held = spark.read.parquet(os.path.join(out, "_held")).select("payment_id")
    want = fx_asof_conversion(spark, base)
    # Converted rows equal the batch job's rows for the same payments ...
    assert got.exceptAll(want).count() == 0
    # ... and every payment the batch job converts is either converted or still held.
    missing = want.select("payment_id").exceptAll(got.select("payment_id"))
    assert missing.exceptAll(held).count() == 0
    assert held.count() > 0


def test_city_lookup_stream_equals_batch(spark):
    from tidecast.plans.orders import city_enrich_lookup
    from tidecast.streaming.keyed_jobs import city_lookup_stream
    base = sf_dir("sf0.001")
    out = _fresh("lookup")
    jobs.run_available(city_lookup_stream(spark, base, out, checkpoint=_fresh("lk")))
    got = spark.read.parquet(out).drop("batch")
    want = city_enrich_lookup(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_city_enrich_streams_equal_batch(spark):
    from tidecast.plans import orders as ords
    from tidecast.streaming.keyed_jobs import city_enrich_stream
    base = sf_dir("sf0.001")
    batch = {"refreshed": ords.city_enrich_refreshed, "expiring": ords.city_enrich_expiring,
             "changelog": ords.city_enrich_changelog_inner}
    for mode, job in batch.items():
        out = _fresh(f"city-{mode}")
        jobs.run_available(city_enrich_stream(spark, base, out, mode, checkpoint=_fresh("ce")))
        got = spark.read.parquet(os.path.join(out, "orders")).drop("batch")
        want = job(spark, base)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, mode


def test_streams_on_odd_tables(spark):
    from tests.conftest import data_root
    base = os.path.join(data_root(), "odd")
    out = _fresh("odd-cdc")
    jobs.run_available(jobs.apply_cdc_stream(spark, base, out, checkpoint=_fresh("oc")))
    streamed = jobs.read_cdc_tables(spark, out)
    batch = cdc.cdc_apply_to_tables(spark, base)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    out = _fresh("odd-goods")
    from tidecast.plans.orders import order_goods_name_enrich
    from tidecast.streaming.keyed_jobs import enrich_orders_stream
    jobs.run_available(enrich_orders_stream(spark, base, out, checkpoint=_fresh("og")))
    got = spark.read.parquet(os.path.join(out, "orders")).drop("batch")
    want = order_goods_name_enrich(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stateful_streams_on_odd_tables(spark):
    from tests.conftest import data_root
    from tidecast.plans.actions import purchase_path_alerts
    from tidecast.plans.orders import order_match_with_timeout
    from tidecast.streaming.paths import run_purchase_paths
    from tidecast.streaming.stateful import run_order_matching
    base = os.path.join(data_root(), "odd")
    out = _fresh("odd-match")
    jobs.run_available(run_order_matching(spark, base, out, checkpoint=_fresh("om")))
    pairs = spark.read.parquet(out).where("kind = 'pair'").select(
        "big_seq", "small_seq", "order_id", "big_time", "small_time")
    batch = order_match_with_timeout(spark, base)
    assert pairs.exceptAll(batch).count() == 0 and batch.exceptAll(pairs).count() == 0
    out = _fresh("odd-paths")
    for q in run_purchase_paths(spark, base, out, checkpoint=_fresh("op")):
        jobs.run_available(q)
    got = {r.purchase_seq for r in spark.read.json(os.path.join(out, "alerts")).collect()}
    assert got == {r.purchase_seq for r in purchase_path_alerts(spark, base).collect()}
