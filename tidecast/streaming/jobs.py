"""Streaming forms of the jobs.

Each job reads a table folder as a file stream with the stored schema (a
stand-in for the platform's topics, which Spark reads with the same code through
``format("kafka")``), runs the same column expressions as the batch job and
writes through ``foreachBatch`` into keyed tables, so a replayed micro-batch
changes nothing. Every query has a checkpoint below the session's
``spark.checkpoint.dir``.

Spark moves a watermark only between micro-batches, so a streaming job may keep
rows the batch job (which defines the result) drops as late; keyed upserts make
the final tables converge on what the stream has seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.times import TEXT_TIME, format_utc
from tidecast.plans import actions, cdc, documents, tracking
from tidecast.session import checkpoint_root, cut_lineage
from tidecast.sources.jdbc import EMBEDDED_DRIVER, read_jdbc, write_jdbc
from tidecast.sources.keyed import KeyedTable
from tidecast.sources.tables import table_schema
from tidecast.streaming.declared import declare_stream


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """A table's files as a stream, with the schema declared from the stored table.

    The table is one file or a folder of part files; parts that arrive later are read
    too. The path is a pattern because a stream takes a single file only that way.
    """
    schema = table_schema(spark, base, name)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(os.path.join(base, f"{name}.parque[t]")))


def checkpoint_path(spark: SparkSession, job: str, checkpoint: str | None) -> str:
    return checkpoint or os.path.join(checkpoint_root(spark), "streams", job)


def run_available(query: StreamingQuery, timeout_s: int = 600) -> StreamingQuery:
    """Process everything available now, then stop (also for tests)."""
    query.processAllAvailable()
    query.stop()
    query.awaitTermination(timeout_s)
    return query


# --- PV/UV published to metric tables ---------------------------------------------

PV_UV_STATEMENT = """
SELECT event_type, window.start AS window_start, window.end AS window_end,
       count(user_id) AS pv, CAST(size(collect_set(user_id)) AS BIGINT) AS uv
FROM page_view_stream
GROUP BY event_type, window(event_time, '30 seconds')
"""


def declare_page_views(views: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Page views as the stream table ``page_view_stream``, with event time cut to seconds."""
    return declare_stream(views.where(F.col("ts").isNotNull()), "page_view_stream",
                          {"event_time": "timestamp_millis(ts - pmod(ts, 1000))"}, ("event_time", delay))


def pv_uv_stream(views: DataFrame) -> DataFrame:
    """Page views and visitors per event type and 30 s window. Exact UV in a stream keeps
    the set of users per window until the watermark has passed it."""
    declare_page_views(views)
    return views.sparkSession.sql(PV_UV_STATEMENT)


def append_missing(rows: DataFrame, url: str, table: str, keys: list[str]) -> None:
    """Append the rows whose keys the SQL table doesn't hold yet; creates the table if needed."""
    write_jdbc(rows.limit(0), url, table, driver=EMBEDDED_DRIVER)
    stored = read_jdbc(rows.sparkSession, url, table, trim=False)
    stored = stored.toDF(*[c.lower() for c in stored.columns]).alias("s")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    missing = cut_lineage(rows.alias("r").join(stored, same, "left_anti"))  # read before the table is locked
    write_jdbc(missing, url, table, driver=EMBEDDED_DRIVER)


def publish_pv_uv(spark: SparkSession, base: str, out: str, jdbc_url: str | None = None,
                  jdbc_table: str | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Stream PV/UV into a keyed metric table (event type, window start; bounds as
    text) and append the same rows to an SQL table, in one ``foreachBatch``.

    A window is published once, when the watermark has passed it. The SQL table itself
    tells which windows it has, so a batch that failed between the two writes and runs
    again neither loses nor doubles any.
    """
    metrics = KeyedTable(spark, out, ["event_type", "windowstart"], ["batch_seq"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "event_type", format_utc("window_start", TEXT_TIME).alias("windowstart"),
            format_utc("window_end", TEXT_TIME).alias("windowend"), "pv", "uv",
            F.lit(batch_id).cast("long").alias("batch_seq")).persist()
        try:
            metrics.upsert(rows, batch_id)
            if jdbc_url and jdbc_table:
                append_missing(rows.drop("batch_seq"), jdbc_url, jdbc_table, ["event_type", "windowstart"])
        finally:
            rows.unpersist()

    stream = pv_uv_stream(stream_table(spark, base, "page_views"))
    return (stream.writeStream.outputMode("append").foreachBatch(publish)
            .option("checkpointLocation", checkpoint_path(spark, "pv_uv_publish", checkpoint))
            .start())


# --- CDC and tracking events into keyed tables --------------------------------------

def apply_cdc_stream(spark: SparkSession, base: str, out: str,
                     checkpoint: str | None = None) -> StreamingQuery:
    """Apply binlog messages to one keyed table per target and quarantine rejects.

    Cells keep the offset that wrote them, so the tables are the same whatever
    the micro-batch boundaries, and a replay changes nothing. Deletes are
    ignored here on purpose; the snapshot job honours them over the stored log.
    """
    tables = {t: KeyedTable(spark, os.path.join(out, t), ["id", "column_name"],
                            ["msg_offset", "pos"]) for t in cdc.KNOWN_TARGETS}
    rejects_path = os.path.join(out, "_rejects")

    def apply(batch: DataFrame, batch_id: int) -> None:
        routed = cdc.route_changes(batch).persist()
        try:
            cdc.cdc_rejects(routed).withColumn("batch_id", F.lit(batch_id)).write.mode(
                "overwrite").parquet(os.path.join(rejects_path, f"batch={batch_id}"))
            cells = cdc.changed_cells(routed).persist()
            for target, table in tables.items():
                table.upsert(cells.where(F.col("target") == target).drop("target"), batch_id)
            cells.unpersist()
        finally:
            routed.unpersist()

    stream = stream_table(spark, base, "cdc_messages")
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "cdc_apply", checkpoint)).start())


def read_cdc_tables(spark: SparkSession, out: str) -> DataFrame | None:
    """The keyed target tables as (target, id, column_name, value)."""
    parts = []
    for target in cdc.KNOWN_TARGETS:
        rows = KeyedTable(spark, os.path.join(out, target), ["id", "column_name"],
                          ["msg_offset", "pos"]).read()
        if rows is not None:
            parts.append(rows.select(F.lit(target).alias("target"), "id", "column_name", "value"))
    if not parts:
        return None
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def route_tracking_stream(spark: SparkSession, base: str, out: str,
                          checkpoint: str | None = None) -> StreamingQuery:
    """Route tracking events into one keyed table per target (cells with offsets,
    so replays change nothing) and write rejects with their reason."""
    key = ["playerid", "collecttime", "clicktype"]
    tables = {t: KeyedTable(spark, os.path.join(out, t), [*key, "column_name"], ["msg_offset"])
              for t in tracking.ROUTE_TARGETS}

    def apply(batch: DataFrame, batch_id: int) -> None:
        routed = tracking.route_events(batch).persist()
        try:
            tracking.tracking_reject_reasons(routed).distinct().write.mode("overwrite").parquet(
                os.path.join(out, "_rejects", f"batch={batch_id}"))
            ok = F.col("is_json") & F.coalesce(F.col("target").isin(tracking.ROUTE_TARGETS),
                                               F.lit(False))
            for k in key:
                ok = ok & F.col(k).isNotNull()
            rows = routed.where(ok)
            for k in key:
                rows = rows.withColumn(k, tracking.blank_to_default(F.col(k)))
            values = [c for c in tracking.ROUTE_COLUMNS if c not in key]
            cells = rows.select("target", *key, "msg_offset", F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                         F.col(f"has_{c}").alias("present")) for c in values])).alias("c"))
            cells = cells.where("c.present").select(
                "target", *key, "c.column_name", "c.value", "msg_offset").persist()
            for target, table in tables.items():
                table.upsert(cells.where(F.col("target") == target).drop("target"), batch_id)
            cells.unpersist()
        finally:
            routed.unpersist()

    stream = stream_table(spark, base, "tracking_messages")
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "tracking_route", checkpoint)).start())


# --- Topic relay --------------------------------------------------------------------

def relay_actions(spark: SparkSession, base: str, topic: str,
                  checkpoint: str | None = None) -> StreamingQuery:
    """Relay the behaviour stream as keyed JSON records with record id ``seq``.

    The file sink commits each micro-batch once through its log, so a restart
    from the checkpoint neither loses nor repeats records; with a broker sink,
    which delivers at least once, readers drop repeats by record id
    (:func:`read_topic`).
    """
    records = actions.relay_records(stream_table(spark, base, "user_actions"))
    return (records.writeStream.format("json").option("path", topic)
            .option("checkpointLocation", checkpoint_path(spark, "action_relay", checkpoint)).start())


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """The topic's records, one per record id."""
    rows = spark.read.schema("seq long, key string, value string").json(topic)
    return rows.dropDuplicates(["seq"])


# --- Word counts --------------------------------------------------------------------

def word_count_stream(spark: SparkSession, lines_path: str, out: str,
                      checkpoint: str | None = None) -> StreamingQuery:
    """Running word counts over a stream of text files, written as text lines
    ``word<TAB>count`` after every micro-batch."""
    lines = spark.readStream.format("text").load(lines_path)
    counts = documents.word_count(lines, "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        text = batch.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
        text.write.mode("overwrite").text(out)

    return (counts.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint_path(spark, "word_count", checkpoint)).start())



# --- Decoded behaviour stream with a reject output ----------------------------------

def decode_actions_stream(spark: SparkSession, base: str, out: str,
                          checkpoint: str | None = None) -> StreamingQuery:
    """Read the behaviour stream with its declared schema, decode it and write typed
    rows to ``out/rows`` and undecodable payloads to ``out/rejects``, per batch."""

    def split(batch: DataFrame, batch_id: int) -> None:
        decoded = actions.decode_actions(batch).persist()
        try:
            decoded.where(~F.col("is_reject")).write.mode("overwrite").parquet(
                os.path.join(out, "rows", f"batch={batch_id}"))
            decoded.where(F.col("is_reject")).write.mode("overwrite").parquet(
                os.path.join(out, "rejects", f"batch={batch_id}"))
        finally:
            decoded.unpersist()

    return (stream_table(spark, base, "user_actions").writeStream.foreachBatch(split)
            .option("checkpointLocation", checkpoint_path(spark, "action_decode", checkpoint))
            .start())
