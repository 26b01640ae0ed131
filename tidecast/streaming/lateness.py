"""Streams that decide themselves what is late.

Spark drops rows behind a query's watermark before any user code sees them, and moves that
watermark only between micro-batches. These streams keep the largest event time seen so far
in a small table of their own. So each row has the same watermark as in the batch job over
the stored log, and what is too late goes to an output instead of vanishing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.plans import sensors
from tidecast.sources.keyed import KeyedTable
from tidecast.streaming.carried import Carried
from tidecast.streaming.jobs import checkpoint_path, stream_table

VIEW_KEYS = ["event_type", "user_id", "platform", "ts"]
VIEW_DELAY_MS = 10_000


def coldest_stream(spark: SparkSession, base: str, out: str, checkpoint: str | None = None) -> StreamingQuery:
    """Coldest reading per sensor and sliding window, with every late reading accounted for.

    ``out/coldest`` is a keyed table: a reading within the allowed lateness replaces a warmer
    one of its window. ``out/late`` holds the readings that came too late for all their
    windows. Files must arrive in the order of reading_id.
    """
    table = KeyedTable(spark, os.path.join(out, "coldest"), ["sensor_id", "window_start"], ["coldness", "earliness"])
    latest = Carried(spark, os.path.join(out, "_latest"), "ts long")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            seen = latest.before(batch_id).first()["ts"] if batch_id else None
            coldest = sensors.coldest_per_window(rows, seen_ms=seen)
            coldness = F.when(F.isnan("temperature"), float("-inf")).otherwise(-F.col("temperature"))
            table.upsert(coldest.withColumns({"coldness": coldness, "earliness": -F.col("reading_id")}), batch_id)
            sensors.late_readings(rows, seen_ms=seen).write.mode("overwrite").parquet(
                os.path.join(out, "late", f"batch={batch_id}"))
            latest.leave(rows.select(F.greatest(F.max("ts"), F.lit(seen).cast("long")).alias("ts")), batch_id)
        finally:
            rows.unpersist()

    return (stream_table(spark, base, "sensor_readings").writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "sensor_coldest", checkpoint)).start())


def read_coldest(spark: SparkSession, out: str) -> DataFrame:
    """The coldest readings that :func:`coldest_stream` has stored."""
    table = KeyedTable(spark, os.path.join(out, "coldest"), ["sensor_id", "window_start"], ["coldness", "earliness"])
    return table.read().drop("coldness", "earliness")


def dedup_stream(spark: SparkSession, base: str, out: str, checkpoint: str | None = None,
                 delay_ms: int = VIEW_DELAY_MS) -> StreamingQuery:
    """First delivery of every page view, NULLs equal to NULLs, however late it is.

    A view is remembered until the largest event time has moved on by ``delay_ms`` since it
    arrived. So the state holds the views of the last seconds only, and a repeat that comes
    later than that is let through.
    """
    recent = Carried(spark, os.path.join(out, "_recent"),
                     "event_type string, user_id string, platform string, ts long, seen_ms long")

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = recent.before(batch_id)
        firsts = batch.groupBy(*VIEW_KEYS).agg(F.min("view_id").alias("view_id"))
        same = [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in VIEW_KEYS]
        new = firsts.alias("n").join(before.alias("o"), same, "left_anti").select("view_id", *VIEW_KEYS).persist()
        try:
            new.write.mode("overwrite").parquet(os.path.join(out, "views", f"batch={batch_id}"))
            latest = max(before.agg(F.max("seen_ms")).first()[0] or 0, new.agg(F.max("ts")).first()[0] or 0)
            seen = new.select(*VIEW_KEYS, F.lit(latest).cast("long").alias("seen_ms"))
            recent.leave(before.unionByName(seen).where(F.col("seen_ms") >= latest - delay_ms), batch_id)
        finally:
            new.unpersist()

    return (stream_table(spark, base, "page_views").writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "dedup_views", checkpoint)).start())


def read_views(spark: SparkSession, out: str) -> DataFrame:
    """The page views that :func:`dedup_stream` has let through."""
    return spark.read.parquet(os.path.join(out, "views")).drop("batch")


def distinct_records(records: DataFrame, horizon: str = "10 minutes") -> DataFrame:
    """A stream of topic records (seq, key, value, arrived_at) with each record id once.

    Topics deliver at least once. An id is forgotten when the topic's time has moved on by
    ``horizon``, so choose it longer than any writer takes to send a record again.
    """
    return records.withWatermark("arrived_at", horizon).dropDuplicatesWithinWatermark(["seq"])
