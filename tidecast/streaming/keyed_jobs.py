"""Streams that keep keyed tables current: goods names on orders, the city
dimension, latest view counts per product, per-city top 3 and wide-row cells.

Each micro-batch is handled in ``foreachBatch`` with the batch operators of
``tidecast.plans`` and written by keyed upsert (``sources.keyed.KeyedTable``), so a
replayed batch changes nothing and no key's history is ever collected in one place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.times import epoch_ms
from tidecast.operators.joins import asof_join, lookup
from tidecast.operators.rank import changelog, top_n
from tidecast.plans import actions, orders, tracking
from tidecast.sources.jdbc import lookup_jdbc, new_table_name
from tidecast.sources.keyed import KeyedTable
from tidecast.sources.tables import read_table
from tidecast.streaming.jobs import checkpoint_path, stream_table

ORDER_COLS = ["seq", "order_id", "goods_id", "order_time"]


def _tagged_orders_and_goods(spark: SparkSession, base: str) -> DataFrame:
    """Both streams in one: orders and goods changes, tagged by ``kind``."""
    o = stream_table(spark, base, "order_events").select(
        F.lit("order").alias("kind"), *ORDER_COLS,
        F.lit(None).cast("long").alias("change_seq"), F.lit(None).cast("string").alias("goods_name"),
        F.lit(None).cast("boolean").alias("is_removed"), F.lit(None).cast("long").alias("change_time"))
    g = stream_table(spark, base, "goods_changes").select(
        F.lit("goods").alias("kind"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("order_id"), "goods_id",
        F.lit(None).cast("long").alias("order_time"), "change_seq", "goods_name", "is_removed",
        "change_time")
    return o.unionByName(g)


def enrich_orders_stream(spark: SparkSession, base: str, out: str,
                         checkpoint: str | None = None) -> StreamingQuery:
    """Orders and goods changes read as streams. Each micro-batch first upserts its
    goods changes into a keyed version table (goods_id, change_time; the largest
    change_seq wins), then names its orders by the as-of join against all versions
    known so far and appends them. An order is written once: past output is never
    revised when a late change arrives."""
    versions = KeyedTable(spark, os.path.join(out, "_goods_versions"),
                          ["goods_id", "change_time"], ["change_seq"])
    named_path = os.path.join(out, "orders")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            changes = batch.where(F.col("kind") == "goods").select(
                "goods_id", "change_time", "change_seq",
                F.when(~F.col("is_removed"), F.col("goods_name")).alias("goods_name"))
            versions.upsert(changes, batch_id)
            facts = batch.where(F.col("kind") == "order").select(*ORDER_COLS)
            known = versions.read(changes.schema)
            if known is None:
                named = facts.withColumn("goods_name", F.lit(None).cast("string"))
            else:
                named = asof_join(facts, known, ["goods_id"], "order_time", "change_time",
                                  ["goods_name"], tiebreak="change_seq").drop("change_time")
            named.select("seq", "order_id", "goods_id", "goods_name").write.mode("overwrite") \
                .parquet(os.path.join(named_path, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    return (_tagged_orders_and_goods(spark, base).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "order_goods_names", checkpoint))
            .start())


def city_dim_stream(spark: SparkSession, base: str, out: str,
                    checkpoint: str | None = None) -> StreamingQuery:
    """Upsert each city reload into the keyed city table (latest reload wins; cities
    missing from later reloads stay)."""
    table = KeyedTable(spark, out, ["city_id"], ["last_loaded_at"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = orders.current_cities(batch)
        table.upsert(rows.select("city_id", "last_loaded_at", "city_desc"), batch_id)

    return (stream_table(spark, base, "city_loads").writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "city_dim", checkpoint)).start())


def product_latest_stream(spark: SparkSession, base: str, out: str,
                          checkpoint: str | None = None) -> StreamingQuery:
    """Sliding view counts (60 s every 30 s, by arrival time) kept in state; after every
    batch the updated windows are upserted into a per-product hash of latest values
    (the latest window wins, a quiet product keeps its count)."""
    table = KeyedTable(spark, out, ["product_id"], ["window_end"])
    views = actions.product_views(stream_table(spark, base, "user_actions")).withColumn(
        "arrived", F.timestamp_millis("arrived_ms")).withWatermark("arrived", "1 minute")
    counts = views.groupBy(F.window("arrived", "60 seconds", "30 seconds").alias("w"),
                           "product_id").agg(F.count(F.lit(1)).alias("view_count"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("product_id", F.col("w.end").alias("window_end"), "view_count")
        table.upsert(rows, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "product_latest", checkpoint)).start())


def city_top3_stream(spark: SparkSession, base: str, out: str,
                     checkpoint: str | None = None) -> StreamingQuery:
    """Running sales per (city, goods) kept by the streaming aggregate; after every
    batch the updated totals are upserted, and the top 3 of each touched city is
    recomputed from the stored totals and upserted by (city, rank).

    ``out/changes`` is the result's changelog: what each batch retracts from the lists of the
    cities it touched, and what it adds. Applied in order, it gives the current lists."""
    totals = KeyedTable(spark, os.path.join(out, "_sales"), ["city_id", "goods_id"], ["batch_seq"])
    top = KeyedTable(spark, os.path.join(out, "top3"), ["city_id", "rank"], ["batch_seq"])
    big = stream_table(spark, base, "order_events").where(
        (F.col("side") == "big") & F.col("city_id").isNotNull() & F.col("goods_id").isNotNull())
    sales = big.groupBy("city_id", "goods_id").agg(F.sum("price").cast("long").alias("sales"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch_seq", F.lit(batch_id).cast("long")).persist()
        try:
            totals.upsert(changed, batch_id)
            touched = changed.select("city_id").distinct()
            stored = totals.read(changed.schema).join(touched, "city_id", "left_semi")
            best = top_n(stored, ["city_id"], [F.desc("sales"), F.asc("goods_id")], 3,
                         rank_col="rank")
            best = best.select("city_id", F.col("rank").cast("int").alias("rank"), "goods_id", "sales",
                               F.lit(batch_id).cast("long").alias("batch_seq")).persist()
            if top.last_batch() < batch_id:  # else the lists already hold this batch, and so do the changes
                listed = top.read(best.schema)
                listed = best.limit(0) if listed is None else listed.join(touched, "city_id", "left_semi")
                columns = ["city_id", "goods_id", "sales"]
                changelog(listed.select(*columns), best.select(*columns)).write.mode("overwrite").parquet(
                    os.path.join(out, "changes", f"batch={batch_id}"))
            top.upsert(best, batch_id)
            best.unpersist()
        finally:
            changed.unpersist()

    return (sales.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "city_top3", checkpoint)).start())


def wide_rows_stream(spark: SparkSession, base: str, out: str,
                     checkpoint: str | None = None) -> StreamingQuery:
    """Tracking events as wide-row cells, one keyed table per target, created the
    first time a target appears; later offsets overwrite a cell."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        cells = tracking.wide_cells_with_offsets(batch).persist()
        try:
            for (target,) in cells.select("target").distinct().collect():
                table = KeyedTable(spark, os.path.join(out, table_folder(target)),
                                   ["row_key", "family", "qualifier"], ["msg_offset", "pos"])
                table.upsert(cells.where(F.col("target") == target).drop("target"), batch_id)
        finally:
            cells.unpersist()

    return (stream_table(spark, base, "tracking_messages").writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "wide_rows", checkpoint)).start())


def table_folder(target: str) -> str:
    """A folder name for a target table (any text): safe characters kept, others hex."""
    return "".join(c if c.isalnum() or c in "._-" else f"%{ord(c):02x}" for c in target)



def city_lookup_stream(spark: SparkSession, base: str, out: str,
                       checkpoint: str | None = None, jdbc_url: str | None = None,
                       jdbc_table: str | None = None) -> StreamingQuery:
    """Name each micro-batch's orders by looking up only the city ids that batch
    carries in the city source as it stands at that moment; a miss gives '' and is
    looked up again in later batches, never remembered. The source is the latest
    reload or, if given, the SQL table (city_id, city_desc)."""
    key_table = new_table_name("CITY_KEYS")

    def apply(batch: DataFrame, batch_id: int) -> None:
        facts = batch.select("seq", "city_id")
        if jdbc_url and jdbc_table:
            found = lookup_jdbc(facts.select("city_id"), jdbc_url, jdbc_table, key_table)
        else:
            current = orders.reload_snapshot(read_table(spark, base, "city_loads"), "max")
            found = orders.lookup_seen_keys(facts, current, "city_id")
        named = lookup(facts, found, ["city_id"], defaults={"city_desc": ""})
        named.select("seq", "city_id", "city_desc").write.mode("overwrite").parquet(
            os.path.join(out, f"batch={batch_id}"))

    return (stream_table(spark, base, "order_events").writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "city_lookup", checkpoint))
            .start())


CITY_MODES = {"refreshed": ("left", None), "expiring": ("left", orders.RELOAD_TTL_MS),
              "changelog": ("inner", None)}


def city_enrich_stream(spark: SparkSession, base: str, out: str, mode: str = "refreshed",
                       checkpoint: str | None = None) -> StreamingQuery:
    """Orders and city reloads read as streams. Each micro-batch upserts its reload
    rows into a keyed table of city versions (city, reload time), then names its
    orders as of their order time against every version known so far:
    ``refreshed`` keeps a city's last name, ``expiring`` lets it lapse a day after
    the last reload listing it, ``changelog`` drops orders of cities not yet known.
    Orders are written once and never revised."""
    how, ttl = CITY_MODES[mode]
    versions = KeyedTable(spark, os.path.join(out, "_city_versions"), ["city_id", "loaded_ms"],
                          ["city_desc"])
    o = stream_table(spark, base, "order_events").select(
        F.lit("order").alias("kind"), "seq", "city_id", "order_time",
        F.lit(None).cast("long").alias("loaded_ms"), F.lit(None).cast("string").alias("city_desc"))
    c = stream_table(spark, base, "city_loads").select(
        F.lit("city").alias("kind"), F.lit(None).cast("long").alias("seq"), "city_id",
        F.lit(None).cast("long").alias("order_time"), epoch_ms("loaded_at").alias("loaded_ms"),
        "city_desc")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            loads = batch.where(F.col("kind") == "city").select("city_id", "loaded_ms", "city_desc")
            versions.upsert(loads, batch_id)
            facts = batch.where(F.col("kind") == "order").select("seq", "city_id", "order_time")
            known = versions.read(loads.schema)
            if known is None:
                named = facts.withColumn("city_desc", F.lit(None).cast("string"))
                if how == "inner":
                    named = named.where(F.lit(False))
            else:
                named = asof_join(facts, known, ["city_id"], "order_time", "loaded_ms",
                                  ["city_desc"], how=how, ttl=ttl).drop("loaded_ms")
            named.select("seq", "city_id", "city_desc").write.mode("overwrite").parquet(
                os.path.join(out, "orders", f"batch={batch_id}"))
        finally:
            batch.unpersist()

    return (o.unionByName(c).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, f"city_{mode}", checkpoint))
            .start())
