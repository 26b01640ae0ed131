"""Job-level checks for results that SQL cannot state exactly: brute-force replays,
laws of the output, round trips and the worked examples of each job's rules."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tests.conftest import sf_dir
from tidecast.functions.idnumber import invalid_reason, upgrade_to_18
from tidecast.plans import (actions, cdc, documents, embeddings, orders, registry,
                            sensors, tracking)
from tidecast.sources.files import read_csv, write_csv


# --- Page views -------------------------------------------------------------------


# --- Orders -----------------------------------------------------------------------

def test_count_window_expiry_replay(spark):
    base = sf_dir("sf0.01")
    rows = (orders.big_orders(spark, base).where(F.col("user_id").isNotNull())
            .select("user_id", "seq", "price", "order_time").collect())
    waiting, expect = {}, set()
    for r in sorted(rows, key=lambda r: r.seq):
        w = waiting.get(r.user_id)
        if w is not None and r.order_time - w.order_time <= 10000:
            expect.add((r.user_id, w.seq, int((w.price + r.price) / 2)))
            waiting[r.user_id] = None
        else:
            waiting[r.user_id] = r
    got = {tuple(r) for r in orders.order_count_window_expiry(spark, base).collect()}
    assert got == expect


# --- Clustering laws --------------------------------------------------------------

def _check_centres(points, labels, k):
    dim = len(points[0])
    centres = []
    for c in range(k):
        members = [p for p, lab in zip(points, labels) if lab == c]
        assert members, "every cluster has members"
        centres.append([sum(m[i] for m in members) / len(members) for i in range(dim)])
    for p, lab in zip(points, labels):
        d = [math.dist(p, c) for c in centres]
        assert d[lab] <= min(d) + 1e-6
    return centres


def test_kmeans_embeddings_laws(spark):
    base = sf_dir("sf0.01")
    out = embeddings.kmeans_embeddings(spark, base).collect()
    src = {r.vec_id: [float(x) for x in r.embedding]
           for r in spark.read.parquet(os.path.join(base, "embeddings.parquet")).collect()}
    assert len(out) == len(src)
    points = [src[r.vec_id] for r in out]
    labels = [r.prediction for r in out]
    centres = _check_centres(points, labels, 3)
    for r, p in zip(out, points):
        assert r.prediction == min(range(3), key=lambda i: r.distances[i])
        for i in range(3):
            assert abs(r.distances[i] - math.dist(p, centres[i])) <= 1e-6


def test_kmeans_sensor_profiles_laws(spark):
    base = sf_dir("sf0.01")
    out = sensors.kmeans_sensor_profiles(spark, base).collect()
    points = [[r.mean_temp, r.min_temp, r.max_temp, r.std_temp] for r in out]
    _check_centres(points, [r.cluster for r in out], 3)


# --- Shop behaviour ---------------------------------------------------------------

def _actions_df(spark, rows):
    return spark.createDataFrame(rows, "seq long, user_id string, channel string, "
                                       "event_type string, event_time string, data string, "
                                       "arrived_at timestamp")


def test_purchase_path_worked_example(spark):
    import datetime as dt
    kinds = ["VIEW_PRODUCT"] * 6 + ["ADD_TO_CART", "VIEW_PRODUCT", "PURCHASE"]
    t0 = dt.datetime(2020, 4, 20, 9, 0, 0)
    rows = [(i + 1, "u1", "APP", k, None, None, t0 + dt.timedelta(minutes=i))
            for i, k in enumerate(kinds)]
    paths = actions.closed_paths(_actions_df(spark, rows))
    rules = spark.createDataFrame(
        [(1, "APP", "2019-01-01", 0, 6, dt.datetime(2020, 4, 1))],
        "rule_seq long, channel string, register_date string, history_purchase_times int, "
        "max_purchase_path_length int, arrived_at timestamp")
    got = actions.path_alerts(paths, rules).collect()
    assert len(got) == 1 and got[0].purchase_path_length == 9
    assert dict(got[0].event_type_counts) == {"VIEW_PRODUCT": 7, "ADD_TO_CART": 1, "PURCHASE": 1}
    no_rules = rules.where("false")
    assert actions.path_alerts(paths, no_rules).count() == 0  # default limit 20


def test_relay_round_trip(spark):
    import json
    base = sf_dir("sf0.01")
    src = {r.seq: r for r in actions.actions(spark, base).collect()}
    for r in actions.action_topic_relay(spark, base).collect():
        v = json.loads(r.value)
        s = src[r.seq]
        assert r.key == s.user_id
        assert (v.get("userId"), v.get("channel"), v.get("eventType"), v.get("eventTime"),
                v.get("data")) == (s.user_id, s.channel, s.event_type, s.event_time, s.data)


# --- Registry lines ---------------------------------------------------------------

def test_id_number_rules(spark):
    # Made-up ID numbers for the test, valid and spoiled on purpose.
    ids = [("110000199001010013", None), ("11000019900101003X", None),
           ("110000900101001", None), ("110000199001010014", "checksum"),
           ("110000199002300012", "date"), ("990000199001010017", "region"),
           ("1100001990010100", "length"), ("11000019900101001Y", "format")]
    df = spark.createDataFrame([(i,) for i, _ in ids], "id string")
    got = dict((r.id, r.reason) for r in df.select("id", invalid_reason(F.col("id")).alias("reason"))
               .collect())
    assert got == dict(ids)
    up = spark.createDataFrame([("110000900101001",), ("110000900101003",), ("990000900101001",)],
                               "id string")
    assert [r.id18 for r in up.select(upgrade_to_18(F.col("id")).alias("id18")).collect()] == [
        "110000199001010013", "11000019900101003x", None]


def test_person_totals_csv_round_trip(spark):
    base = sf_dir("sf0.01")
    totals = registry.person_age_totals_csv(spark, base)
    out = os.path.join(tempfile.mkdtemp(prefix="tidecast-csv-"), "totals")
    write_csv(totals, out, num_files=1)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    back = read_csv(spark, out, "name string, total_age long")
    assert back.exceptAll(totals).count() == 0 and totals.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        read_csv(spark, out, "name int, total_age long").collect()  # not lenient


def test_person_csv_worked_example(spark):
    lines = ["1,ines,41,x", "2,oleg,17,y", "3,ines,8,z", "4,mirela,63,w", "5,bad,n/a,q", "6,short,3"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = dict((r.name, r.total_age) for r in registry.age_totals(registry.decode_person(df)).collect())
    assert got == {"ines": 49, "oleg": 17, "mirela": 63}


# --- Text -------------------------------------------------------------------------

def test_word_count_tokenisers(spark):
    df = spark.createDataFrame(
        [("heron;otter;heron;;newt",), ("otter;heron",)], "text string")
    got = dict((r.word, r["count"]) for r in documents.word_count(df, "text", ";", False).collect())
    assert got == {"heron": 3, "otter": 2, "newt": 1}
    mixed = spark.createDataFrame([("Été, l'ÉTÉ! été_2 ",), (None,)], "text string")
    got = dict((r.word, r["count"]) for r in documents.word_count(mixed, "text").collect())
    assert got == {"t": 3, "l": 1, "_2": 1}  # accented letters separate words


# --- Ingestion --------------------------------------------------------------------

def _messages(spark, msgs):
    return spark.createDataFrame(list(enumerate(msgs)), "msg_offset long, message string")


def test_cdc_rules(spark):
    msgs = [
        '{"database":"shop","table":"t_member","type":"insert","ts":1,"data":{"id":1003,"nickName":"a"}}',
        '{"database":"shop","table":"t_member","type":"insert","ts":1,"data":{"id":1004,"nickName":"b","level":1}}',
        '{"database":"shop","table":"t_member","type":"UPDATE","ts":2,"data":{"id":1004,"level":2}}',
        '{"database":"shop","table":"t_member","type":"delete","ts":3,"data":{"id":1004}}',
        '{"database":"shop","table":"t_coupon_record_20190105","type":"insert","ts":3,"data":{"id":7,"amount":1.5}}',
        '{"database":"shop","table":"t_member","type":"table-alter","ts":4}',
        '{"database":"shop","table":"t_member","type":"insert"',
    ]
    routed = cdc.route_changes(_messages(spark, msgs))
    applied = sorted(tuple(r) for r in cdc.apply_changes(routed).collect())
    assert applied == [("shop_t_coupon_record", 7, "amount", "1.5"),
                       ("shop_t_member", 1003, "nickname", "a"),
                       ("shop_t_member", 1004, "level", "2"),
                       ("shop_t_member", 1004, "nickname", "b")]
    snap = sorted(tuple(r) for r in cdc.apply_changes(routed, honour_deletes=True).collect())
    assert [r[:2] for r in snap] == [("shop_t_coupon_record", 7), ("shop_t_member", 1003)]
    assert sorted(tuple(r) for r in cdc.cdc_rejects(routed).collect()) == [
        (5, "bad_operation"), (6, "bad_json")]


def test_tracking_blank_keys_and_rejects(spark):
    msgs = [
        '{"playerId":"","collectTime":"2020-05-01 10:00:00","tableName":"ods.game_click_stat","clickType":"c","os":1}',
        '{"PlayerId":"NULL","collectTime":"2020-05-01 10:00:00","tableName":"ods.game_click_stat","clickType":"c","os":2}',
        '{"playerId":null,"collectTime":"2020-05-01 10:00:00","tableName":"ods.game_click_stat","clickType":"c"}',
        '{"playerId":5,"tableName":"ods.game_click_stat","clickType":"c"}',
        '{"playerId":5,"tableName":"ods.unknown_feed"}',
        '{"playerId":5,',
    ]
    df = _messages(spark, msgs).withColumn("received_at", F.current_timestamp())
    routed = tracking.route_events(df)
    up = tracking.upsert_events(routed).collect()
    assert [(r.playerid, r.os) for r in up] == [("9999", "2")]
    assert sorted(tuple(r) for r in tracking.tracking_reject_reasons(routed).collect()) == [
        (2, "null_key"), (3, "missing_key"), (5, "bad_json")]


def test_wide_row_key_and_cells(spark):
    # an invented click message
    msg = ('{"appId":4,"id":9,"playerId":5550123,"collectTime":"2021-03-04 05:06:07",'
           '"tableName":"ods.game_click_stat","clickType":"shop.open","devicecode":"d",'
           '"serverVersion":"BETA","os":2,"param":"p"}')
    cells = tracking.wide_cells(_messages(spark, [msg])).collect()
    assert {r.row_key for r in cells} == {"5550123_20210304050607_shop.open"}
    assert len(cells) == 9
    assert {r.qualifier: r.value for r in cells}["serverversion"] == "beta"


def test_person_totals_file_job(spark):
    base = sf_dir("sf0.01")
    src = os.path.join(tempfile.mkdtemp(prefix="tidecast-lines-"), "lines")
    registry.lines(spark, base).select(F.col("line").alias("value")).write.text(src)
    out = os.path.join(tempfile.mkdtemp(prefix="tidecast-totals-"), "totals")
    rejected = registry.run_person_age_totals(spark, src, out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    back = read_csv(spark, out, "name string, total_age long")
    want = registry.person_age_totals_csv(spark, base)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    all_lines = registry.lines(spark, base)
    assert rejected == registry.decode_person(all_lines).where("is_reject").count() > 0


def test_cdc_snapshot_written_per_target(spark):
    base = sf_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="tidecast-snap-"), "tables")
    cdc.write_snapshot(spark, base, out)
    back = spark.read.parquet(out).where("target is not null").select(
        "target", "id", "column_name", "value")
    want = cdc.cdc_snapshot_with_deletes(spark, base)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_get_cells_for_arbitrary_requests(spark):
    cells = spark.createDataFrame(
        [("t", "r1", "info", "os", "1"), ("t", "r1", "info", "param", "p"),
         ("t", "r2", "other", "os", "9")],
        "target string, row_key string, family string, qualifier string, value string")
    requests = spark.createDataFrame([("t", "r1", "os"), ("t", "r2", "os"), ("t", "r3", "os")],
                                     "target string, row_key string, qualifier string")
    got = sorted(tuple(r) for r in tracking.get_cells(cells, requests).collect())
    assert got == [("t", "r1", "os", "1"), ("t", "r2", "os", None), ("t", "r3", "os", None)]
    rows = sorted(tuple(r) for r in tracking.get_row_cells(cells, ["os", "region"]).collect())
    assert rows == [("t", "r1", "os", "1"), ("t", "r1", "region", None),
                    ("t", "r2", "os", None), ("t", "r2", "region", None)]


def test_default_entry_point_batch_run(spark):
    from tidecast.__main__ import main
    base = sf_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="tidecast-main-"), "orders")
    main([base, out])
    got = spark.read.parquet(out)
    want = orders.order_goods_name_enrich(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
