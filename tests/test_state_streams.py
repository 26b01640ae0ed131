"""Streams with state over several micro-batches and a restart, against the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import sf_dir
from tests.test_streaming import _cut_table, _fresh
from tidecast.plans import orders, sensors, shop_reports
from tidecast.streaming import count_windows, keyed_jobs, lateness, steps
from tidecast.streaming.jobs import declare_page_views, run_available, stream_table


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def run_with_restart(start, spark, base, name, key, **options):
    """Run a stream over three files, then again after a fourth has arrived; returns its output."""
    root, add_last = _cut_table(spark, base, name, 4, key)
    out, checkpoint = _fresh("out"), _fresh("checkpoint")
    for add in (lambda: None, add_last):
        add()
        run_available(start(spark, root, out, checkpoint=checkpoint, **options))
    return out


def test_every_reading_joins_a_window_or_is_late(spark, small):
    out = run_with_restart(lateness.coldest_stream, spark, small, "sensor_readings", "reading_id")
    assert rows(lateness.read_coldest(spark, out).select(
        "sensor_id", "window_start", "window_end", "reading_id", "ts", "temperature")) == rows(
        sensors.sensor_coldest_with_lateness(spark, small))
    late = rows(spark.read.parquet(os.path.join(out, "late")).drop("batch"))
    assert late and late == rows(sensors.sensor_late_readings(spark, small))


def test_first_views_pass_and_the_state_stays_small(spark, small):
    out = run_with_restart(lateness.dedup_stream, spark, small, "page_views", "view_id")
    views = spark.read.parquet(os.path.join(small, "page_views.parquet"))
    want = views.groupBy(*lateness.VIEW_KEYS).agg(F.min("view_id").alias("view_id"))
    got = lateness.read_views(spark, out)
    assert want.select("view_id").exceptAll(got.select("view_id")).count() == 0
    assert got.count() <= want.count() * 1.001
    assert spark.read.parquet(os.path.join(out, "_recent", "slot=1")).count() < views.count() / 3


def test_blocks_of_readings_survive_a_restart(spark, small):
    out = run_with_restart(count_windows.block_monitor_stream, spark, small, "sensor_readings", "reading_id")
    want = sensors.sensor_block_monitor(spark, small)
    assert rows(spark.read.parquet(out).select(*want.columns)) == rows(want)


@pytest.mark.parametrize("expiry_ms", [None, orders.PENDING_TTL_MS])
def test_order_pairs_survive_a_restart(spark, expiry_ms):
    base = sf_dir("sf0.001")
    out = run_with_restart(count_windows.order_pairs_stream, spark, base, "order_events", "seq", expiry_ms=expiry_ms)
    got = spark.read.parquet(out)
    want = orders.order_count_window_expiry(spark, base) if expiry_ms else orders.order_count_window_avg(spark, base)
    assert rows(got.select(*want.columns)) == rows(want)


def test_repeated_records_pass_once_and_their_ids_are_forgotten(spark):
    folder, out, checkpoint = _fresh("records"), _fresh("distinct"), _fresh("checkpoint")
    schema = "seq long, key string, value string, arrived_at timestamp"
    held = []
    for minute, ids in ((0, [1, 2, 2, 3]), (1, [3, 4]), (60, [5]), (61, [6, 5]), (62, [])):
        made = spark.createDataFrame([(i, "k", "v") for i in ids], "seq long, key string, value string")
        arrived = F.timestamp_seconds(F.lit(1_600_000_000 + 60 * minute))
        made.withColumn("arrived_at", arrived).coalesce(1).write.mode("append").parquet(folder)
        stream = lateness.distinct_records(spark.readStream.schema(schema).parquet(folder))
        query = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).start()
        run_available(query)
        held += [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]][-1:]
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 5, 6]
    assert max(held) == 4 and held[-1] == 2


def test_changes_of_the_top_three_add_up_to_the_lists(spark, small):
    out = run_with_restart(keyed_jobs.city_top3_stream, spark, small, "order_events", "seq")
    changes = spark.read.parquet(os.path.join(out, "changes"))
    assert changes.where("not is_add").count() > 0
    left = changes.groupBy("city_id", "goods_id", "sales").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
    assert left.where("n not in (0, 1)").count() == 0
    want = orders.city_top3_goods(spark, small)
    assert rows(left.where("n = 1").drop("n")) == rows(want.select("city_id", "goods_id", "sales"))


def test_sql_queries_a_declared_stream(spark, small):
    declare_page_views(stream_table(spark, small, "page_views"))
    counts = spark.sql("""
        SELECT platform, window(event_time, '1 hour').start AS hour, count(*) AS views
        FROM page_view_stream WHERE platform IS NOT NULL GROUP BY platform, window(event_time, '1 hour')""")
    name = "hourly_views"
    run_available(counts.writeStream.outputMode("complete").format("memory").queryName(name)
                  .option("checkpointLocation", _fresh("hourly")).start())
    want = (spark.read.parquet(os.path.join(small, "page_views.parquet")).where("ts is not null and platform is not null")
            .groupBy("platform", F.date_trunc("hour", F.timestamp_millis("ts")).alias("hour")).count())
    assert rows(spark.table(name)) == rows(want)


def test_direct_purchases_survive_a_restart(spark, mid):
    out = run_with_restart(steps.direct_purchase_stream, spark, mid, "user_actions", "seq")
    want = shop_reports.direct_purchases(spark, mid)
    assert want.count() > 0 and rows(spark.read.parquet(out).drop("batch")) == rows(want)
