"""Change-data-capture jobs: apply binlog messages to keyed tables, snapshots
with deletes, rejects and traffic counts.

Each ``cdc_messages`` row is a JSON envelope with ``database``, ``table``,
``type`` (insert, update, delete), ``ts`` (seconds), ``data`` (the row after the
change) and, for updates, ``old``. Daily shards such as
``t_coupon_record_20200416`` fold into one target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.jsonfields import parse_object, with_parsed
from tidecast.functions.times import floor_ms
from tidecast.operators.joins import latest_per_key
from tidecast.sources.tables import read_table

# Target tables (database + '_' + table with the date shard cut off), keyed by id.
KNOWN_TARGETS = ["shop_t_member", "shop_t_coupon_record", "shop_t_address"]
OPERATIONS = ["insert", "update", "delete"]
SHARD_MARKER = "_20"


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cdc_messages", spread=True)


def route_changes(df: DataFrame) -> DataFrame:
    """Unpack envelopes: ``is_json``, ``target`` (shards folded), ``op`` (lower case),
    ``ts``, ``id`` and ``data`` (a string map)."""
    env = with_parsed(df, {"_env": parse_object("message")})
    table = F.col("_env")["table"]
    data = F.from_json(F.col("_env")["data"], "map<string,string>")
    return env.select(
        "msg_offset",
        F.col("_env").isNotNull().alias("is_json"),
        F.col("_env")["database"].alias("database"),
        table.alias("table"),
        F.col("_env")["type"].alias("type"),
        F.concat(F.col("_env")["database"], F.lit("_"),
                 F.substring_index(table, SHARD_MARKER, 1)).alias("target"),
        F.lower(F.col("_env")["type"]).alias("op"),
        F.col("_env")["ts"].try_cast("long").alias("ts"),
        data.alias("data"),
    ).withColumn("id", F.try_element_at(F.col("data"), F.lit("id")).try_cast("long"))


def cdc_rejects(routed: DataFrame) -> DataFrame:
    """Messages that change nothing because they cannot be applied: not JSON, or an
    operation other than insert, update or delete on a known target."""
    bad_op = F.col("target").isin(KNOWN_TARGETS) & ~F.coalesce(
        F.col("op").isin(OPERATIONS), F.lit(False))
    reason = F.when(~F.col("is_json"), "bad_json").when(bad_op, "bad_operation")
    return routed.select("msg_offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def cdc_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The CDC job's quarantine: messages that are not JSON, or carry an operation
    other than insert, update or delete for a known target, with their offset."""
    return cdc_rejects(route_changes(messages(spark, base)))


def _applicable(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("is_json") & F.col("target").isin(KNOWN_TARGETS)
                        & F.col("op").isin(OPERATIONS) & F.col("id").isNotNull())


def changed_cells(routed: DataFrame) -> DataFrame:
    """One row per column set by an insert or update: (target, id, column_name,
    value, msg_offset, pos); names are lower-cased and ``id`` itself is left out."""
    writes = _applicable(routed).where(F.col("op").isin("insert", "update"))
    cells = writes.select("target", "id", "msg_offset",
                          F.posexplode(F.map_entries("data")).alias("pos", "e"))
    cells = cells.select("target", "id", "msg_offset", "pos",
                         F.lower(F.col("e.key")).alias("column_name"), F.col("e.value").alias("value"))
    return cells.where(F.col("column_name") != "id")


def apply_cells(cells: DataFrame) -> DataFrame:
    """Keyed upsert by column: the last write per (target, id, column) wins."""
    return latest_per_key(cells, ["target", "id", "column_name"], ["msg_offset", "pos"], ["value"])


def apply_changes(routed: DataFrame, honour_deletes: bool = False) -> DataFrame:
    """Target tables as (target, id, column_name, value) cells after all messages in
    offset order. Deletes are ignored unless ``honour_deletes``; then a delete drops
    the row and a later write starts it again with only its own columns."""
    cells = changed_cells(routed)
    if honour_deletes:
        deletes = (_applicable(routed).where(F.col("op") == "delete")
                   .groupBy("target", "id").agg(F.max("msg_offset").alias("_deleted_at")))
        cells = cells.join(deletes, ["target", "id"], "left").where(
            F.col("_deleted_at").isNull() | (F.col("msg_offset") > F.col("_deleted_at")))
    return apply_cells(cells).select("target", "id", "column_name", "value")


def write_target_tables(cells: DataFrame, out: str) -> None:
    """Write (target, id, column_name, value) cells as one table per target
    (``out/target=<name>``), rows sorted by id within each file."""
    (cells.repartition("target", "id").sortWithinPartitions("target", "id")
     .write.mode("overwrite").partitionBy("target").parquet(out))


def write_snapshot(spark: SparkSession, base: str, out: str) -> None:
    """The snapshot job: current target tables with deletes honoured, plus the
    quarantined messages with their offsets in ``out/_quarantine``."""
    routed = route_changes(messages(spark, base))
    write_target_tables(apply_changes(routed, honour_deletes=True), out)
    cdc_rejects(routed).write.mode("overwrite").parquet(f"{out}/_quarantine")


def cdc_apply_to_tables(spark: SparkSession, base: str) -> DataFrame:
    """Inserts and updates become upserts; deletes are ignored on purpose."""
    return apply_changes(route_changes(messages(spark, base)))


def cdc_snapshot_with_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Current state of each target table, deletes honoured."""
    return apply_changes(route_changes(messages(spark, base)), honour_deletes=True)


def cdc_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per folded target, operation and UTC hour, known target or not."""
    r = route_changes(messages(spark, base))
    r = r.where(F.col("is_json") & F.col("database").isNotNull() & F.col("table").isNotNull()
                & F.col("type").isNotNull() & F.col("ts").isNotNull())
    hour = F.timestamp_seconds(floor_ms("ts", 3600))
    return r.groupBy("target", "op", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"))


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

_CDC_CELLS_SQL = """
m AS (
  SELECT msg_offset, message::JSON AS j FROM cdc_messages
  WHERE coalesce(CASE WHEN json_valid(message) THEN json_type(message) END = 'OBJECT', false)),
c AS (
  SELECT msg_offset, (j->>'database') || '_' || split_part(j->>'table', '_20', 1) AS target,
         lower(j->>'type') AS op, j->'data' AS data,
         TRY_CAST(j->'data'->>'id' AS BIGINT) AS id
  FROM m),
k AS (
  SELECT * FROM c
  WHERE target IN ('shop_t_member', 'shop_t_coupon_record', 'shop_t_address')
    AND op IN ('insert', 'update', 'delete') AND id IS NOT NULL),
e AS (
  SELECT msg_offset, target, id, op, key, data->>key AS value
  FROM (SELECT *, unnest(json_keys(data)) AS key FROM k WHERE op IN ('insert', 'update'))),
d AS (SELECT target, id, max(msg_offset) AS deleted_at FROM k WHERE op = 'delete' GROUP BY ALL)"""

CDC_APPLY_TO_TABLES_SQL = f"""
WITH {_CDC_CELLS_SQL}
SELECT target, id, lower(key) AS column_name, arg_max_null(value, msg_offset) AS value
FROM e WHERE lower(key) <> 'id' GROUP BY target, id, lower(key)
"""

CDC_SNAPSHOT_WITH_DELETES_SQL = f"""
WITH {_CDC_CELLS_SQL}
SELECT e.target, e.id, lower(key) AS column_name, arg_max_null(value, e.msg_offset) AS value
FROM e LEFT JOIN d ON e.target = d.target AND e.id = d.id
WHERE lower(key) <> 'id' AND (d.deleted_at IS NULL OR e.msg_offset > d.deleted_at)
GROUP BY e.target, e.id, lower(key)
"""

CDC_CHANGE_COUNTS_SQL = """
WITH m AS (
  SELECT message::JSON AS j FROM cdc_messages
  WHERE coalesce(CASE WHEN json_valid(message) THEN json_type(message) END = 'OBJECT', false))
SELECT (j->>'database') || '_' || split_part(j->>'table', '_20', 1) AS target,
       lower(j->>'type') AS op,
       make_timestamp((TRY_CAST(j->>'ts' AS BIGINT) // 3600) * 3600 * 1000000) AS hour_start,
       count(*) AS messages
FROM m
WHERE j->>'database' IS NOT NULL AND j->>'table' IS NOT NULL AND j->>'type' IS NOT NULL
  AND TRY_CAST(j->>'ts' AS BIGINT) IS NOT NULL
GROUP BY ALL
"""

CDC_QUARANTINE_SQL = """
WITH m AS (
  SELECT msg_offset,
         coalesce(CASE WHEN json_valid(message) THEN json_type(message) END = 'OBJECT', false) AS ok,
         message
  FROM cdc_messages),
j AS (
  SELECT msg_offset, ok,
         CASE WHEN ok THEN (message::JSON->>'database') || '_'
                           || split_part(message::JSON->>'table', '_20', 1) END AS target,
         CASE WHEN ok THEN lower(message::JSON->>'type') END AS op
  FROM m)
SELECT msg_offset,
       CASE WHEN NOT ok THEN 'bad_json' ELSE 'bad_operation' END AS reason
FROM j
WHERE NOT ok
   OR (target IN ('shop_t_member', 'shop_t_coupon_record', 'shop_t_address')
       AND NOT coalesce(op IN ('insert', 'update', 'delete'), false))
"""
