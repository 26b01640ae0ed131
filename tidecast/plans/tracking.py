"""Game tracking jobs: routing and keyed upserts, rejects, wide-row cells, click
counts, active players, top players and parameter tokens.

``tracking_messages`` rows are JSON events (appId, id, playerId, collectTime,
tableName, clickType, devicecode, serverVersion, os, param) with the ingest time
``received_at``. Exact repeats share their ``msg_offset``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.jsonfields import fields_ci, lower_keys_of, parse_object, with_parsed
from tidecast.functions.times import TEXT_TIME, format_utc, parse_text_time, utc_day
from tidecast.operators.joins import latest_per_key
from tidecast.operators.rank import top_n
from tidecast.sources.tables import read_table

# Tables the routing job loads, named exactly as in the events.
ROUTE_TARGETS = ["ods.game_click_stat", "ods.game_login_log", "ods.game_pay_log"]
# Target columns (field names are lower-cased to match) and the upsert key.
ROUTE_COLUMNS = ["appid", "id", "playerid", "collecttime", "clicktype", "devicecode",
                 "serverversion", "os", "param"]
ROUTE_KEY = ["playerid", "collecttime", "clicktype"]
BLANK_KEY = "9999"
CELL_FAMILY = "info"
CLICK_TABLE = "ods.game_click_stat"
CLICK_FROM = "2020-04-30"


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tracking_messages", spread=True)


# --- Routing with keyed upserts ---------------------------------------------------

def route_events(df: DataFrame) -> DataFrame:
    """Parse each message and pick its target; adds ``is_json``, ``target``, and for
    each target column ``c``: ``c`` (value text) and ``has_c`` (field present)."""
    d = with_parsed(df, {"_m": parse_object("message"), "_lk": lower_keys_of(F.col("message"))})
    d = d.withColumn("_f", fields_ci(F.col("message"), ROUTE_COLUMNS, parsed=F.col("_m"),
                                     lowered_keys=F.col("_lk")))
    cols = [F.col("_m").isNotNull().alias("is_json"),
            F.try_element_at(F.col("_m"), F.lit("tableName")).alias("target")]
    for c in ROUTE_COLUMNS:
        cols += [F.col("_f")[c].alias(c), F.col("_f")[f"has_{c}"].alias(f"has_{c}")]
    return d.select("msg_offset", "received_at", *cols)


def tracking_reject_reasons(routed: DataFrame, *columns: str) -> DataFrame:
    """Why a message cannot be loaded: bad JSON, or for a known target a key field
    that is absent or JSON null. Unknown targets are skipped, not rejected.
    ``columns`` are kept besides the offset."""
    known = F.coalesce(F.col("target").isin(ROUTE_TARGETS), F.lit(False))
    missing = F.lit(False)
    null_key = F.lit(False)
    for k in ROUTE_KEY:
        missing = missing | ~F.col(f"has_{k}")
        null_key = null_key | F.col(k).isNull()
    reason = (F.when(~F.col("is_json"), "bad_json")
              .when(known & missing, "missing_key")
              .when(known & null_key, "null_key"))
    return routed.select("msg_offset", *columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def tracking_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined messages with the reason, one row per offset."""
    return tracking_reject_reasons(route_events(messages(spark, base))).distinct()


def tracking_route_rejects_by_target(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined messages per target table, reason and day of arrival; text that isn't
    JSON names no target."""
    routed = route_events(messages(spark, base))
    once = tracking_reject_reasons(routed, "target", "received_at").dropDuplicates(["msg_offset", "reason"])
    return once.groupBy("target", "reason", utc_day("received_at").alias("day")).agg(F.count("*").alias("rejects"))


def blank_to_default(v: Column) -> Column:
    return F.when((v == "") | (F.lower(v) == "null"), F.lit(BLANK_KEY)).otherwise(v)


def upsert_events(routed: DataFrame, now: Column | None = None) -> DataFrame:
    """One row per (target, key): for each column the value of the latest message
    (by offset) that supplied it; key blanks become 9999; ``createtime`` is the load
    time. Exact repeats carry the same offset and change nothing."""
    ok = F.col("is_json") & F.coalesce(F.col("target").isin(ROUTE_TARGETS), F.lit(False))
    for k in ROUTE_KEY:
        ok = ok & F.col(k).isNotNull()
    rows = routed.where(ok)
    for k in ROUTE_KEY:
        rows = rows.withColumn(k, blank_to_default(F.col(k)))
    values = [c for c in ROUTE_COLUMNS if c not in ROUTE_KEY]
    latest = rows.groupBy("target", *ROUTE_KEY).agg(*[
        F.max_by(F.col(c), F.when(F.col(f"has_{c}"), F.col("msg_offset"))).alias(c)
        for c in values])
    stamp = now if now is not None else F.current_timestamp()
    return latest.select("target", *ROUTE_KEY, *values,
                         format_utc(stamp, TEXT_TIME).alias("createtime"))


def tracking_route_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Tracking events routed to their tables and upserted by (player, time, click type)."""
    out = upsert_events(route_events(messages(spark, base)))
    return out.select("target", "playerid", "collecttime", "clicktype", "appid", "id",
                      "devicecode", "serverversion", "os", "param", "createtime")


# --- Lower-cased messages ---------------------------------------------------------

def lowered(df: DataFrame) -> DataFrame:
    """Messages lower-cased whole (names and values), then parsed: ``m`` map, NULL if
    not JSON."""
    return with_parsed(df, {"m": parse_object(F.lower(F.col("message")))})


def _get(name: str) -> Column:
    """A field of a lower-cased message (its keys are lower case already)."""
    return F.try_element_at(F.col("m"), F.lit(name))


def wide_cells(df: DataFrame) -> DataFrame:
    """Tracking events as wide-row cells (target, row_key, family, qualifier, value):
    row key ``playerid_yyyyMMddHHmmss_clicktype``; later offsets overwrite."""
    cells = wide_cells_with_offsets(df)
    latest = latest_per_key(cells, ["target", "row_key", "family", "qualifier"],
                            ["msg_offset", "pos"], ["value"])
    return latest.select("target", "row_key", "family", "qualifier", "value")


def wide_cells_with_offsets(df: DataFrame) -> DataFrame:
    """Every cell a message writes, with the offset and field position that order
    the writes (the input of the keyed upsert)."""
    d = lowered(df)
    target = _get("tablename")
    collected = parse_text_time(_get("collecttime"))
    has_null = F.exists(F.map_values(F.col("m")), lambda v: v.isNull())
    d = d.where(F.col("m").isNotNull() & target.isNotNull() & (target != "")
                & ~has_null & collected.isNotNull())
    row_key = F.concat_ws("_", F.coalesce(_get("playerid"), F.lit("null")),
                          F.date_format(collected, "yyyyMMddHHmmss"),
                          F.coalesce(_get("clicktype"), F.lit("null")))
    cells = d.select(target.alias("target"), row_key.alias("row_key"), "msg_offset",
                     F.posexplode(F.map_entries("m")).alias("pos", "e"))
    cells = cells.where(F.col("e.key") != "tablename").select(
        "target", "row_key", F.lit(CELL_FAMILY).alias("family"),
        F.col("e.key").alias("qualifier"), F.col("e.value").alias("value"), "msg_offset", "pos")
    return cells


def tracking_wide_rows(spark: SparkSession, base: str) -> DataFrame:
    return wide_cells(messages(spark, base))


def get_cells(cells: DataFrame, requests: DataFrame, family: str = CELL_FAMILY) -> DataFrame:
    """Bulk cell reads: each (target, row_key, qualifier) request with the cell's
    value, NULL when the cell does not exist."""
    stored = cells.where(F.col("family") == family).select(
        "target", "row_key", "qualifier", "value")
    return requests.join(stored, ["target", "row_key", "qualifier"], "left")


def get_row_cells(cells: DataFrame, qualifiers: list[str],
                  family: str = CELL_FAMILY) -> DataFrame:
    """Bulk read of the same qualifiers from every stored row: one grouped pass over
    the cells gathers each row's requested cells (at most one per qualifier), then
    one output row per (target, row_key, qualifier), NULL where the cell does not
    exist."""
    wanted = (F.col("family") == family) & F.col("qualifier").isin(qualifiers)
    rows = cells.groupBy("target", "row_key").agg(F.map_from_entries(F.collect_list(
        F.when(wanted, F.struct("qualifier", "value")))).alias("_cells"))
    return rows.select("target", "row_key", F.explode(F.array(*[F.lit(q) for q in qualifiers]))
                       .alias("qualifier"), "_cells").select(
        "target", "row_key", "qualifier",
        F.try_element_at(F.col("_cells"), F.col("qualifier")).alias("value"))


def wide_row_cell_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Fetch 'param', 'os' and 'region' for every stored row key."""
    cells = wide_cells(messages(spark, base))
    return get_row_cells(cells, ["param", "os", "region"])


def player_click_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per player in 2-minute processing-time windows of one table, from a date
    on (string comparison), labelled with the window end."""
    d = lowered(messages(spark, base)).where(F.col("m").isNotNull())
    d = d.where((_get("tablename") == CLICK_TABLE) & (_get("collecttime") >= CLICK_FROM))
    w = F.window("received_at", "2 minutes")
    out = d.groupBy(_get("playerid").alias("playerid"), w.alias("w")).agg(
        F.count(F.lit(1)).alias("click_count"))
    return out.select("playerid", F.col("w.end").alias("window_end"), "click_count")


def _player_rows(df: DataFrame) -> DataFrame:
    d = lowered(df).where(F.col("m").isNotNull())
    player = _get("playerid")
    return d.where(_get("tablename").isNotNull() & player.isNotNull() & (player != "")
                   & (player != "null")).select(
        "msg_offset", _get("tablename").alias("tablename"), player.alias("playerid"),
        parse_text_time(_get("collecttime")).alias("collected_at"))


def player_daily_active(spark: SparkSession, base: str) -> DataFrame:
    """Distinct players per tracking table and day of collection."""
    d = _player_rows(messages(spark, base)).where(F.col("collected_at").isNotNull())
    return d.groupBy("tablename", F.to_date("collected_at").alias("day")).agg(
        F.countDistinct("playerid").alias("active_players"))


def player_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the players first active on a day, how many came back on each later day."""
    player = _get("playerid")
    active = (lowered(messages(spark, base)).where(player.isNotNull() & ~player.isin("", "null"))
              .select(player.alias("playerid"), F.to_date(parse_text_time(_get("collecttime"))).alias("day"))
              .where(F.col("day").isNotNull()).distinct())
    first = F.min("day").over(Window.partitionBy("playerid"))
    back = active.withColumn("cohort_day", first).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(F.count("*").alias("players"))
    # every player of a cohort is active on its first day
    size = F.max(F.when(F.col("day_no") == 0, F.col("players"))).over(Window.partitionBy("cohort_day"))
    return back.withColumn("cohort_size", size).withColumn("retention", F.col("players") / F.col("cohort_size"))


def top_players_per_table(spark: SparkSession, base: str) -> DataFrame:
    """Top three players per table by distinct tracked events (repeats count once)."""
    d = _player_rows(messages(spark, base))
    counts = d.groupBy("tablename", "playerid").agg(F.countDistinct("msg_offset").alias("events"))
    top = top_n(counts, ["tablename"], [F.desc("events"), F.asc("playerid")], 3, rank_col="rank")
    return top.select("tablename", F.col("rank").cast("int").alias("rank"), "playerid", "events")


def tracking_param_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Counts of comma-separated ``param`` tokens, as written and lower-cased."""
    d = with_parsed(messages(spark, base), {"_m": parse_object("message")})
    param = F.try_element_at(F.col("_m"), F.lit("param"))
    tokens = d.select(F.explode(F.filter(F.split(param, ","), lambda t: t != "")).alias("t"))
    both = tokens.select(F.explode(F.array(
        F.struct(F.lit("kept").alias("mode"), F.col("t").alias("token")),
        F.struct(F.lit("lower").alias("mode"), F.lower("t").alias("token")))).alias("x"))
    return both.groupBy("x.mode", "x.token").agg(F.count(F.lit(1)).alias("count"))


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

_LOWERED_SQL = """
l AS (
  SELECT msg_offset, received_at, lower(message)::JSON AS j FROM tracking_messages
  WHERE coalesce(CASE WHEN json_valid(lower(message)) THEN json_type(lower(message)) END = 'OBJECT', false))"""

PLAYER_CLICK_COUNTS_SQL = f"""
WITH {_LOWERED_SQL}
SELECT j->>'playerid' AS playerid,
       make_timestamp((epoch_ms(received_at) // 120000 + 1) * 120000 * 1000) AS window_end,
       count(*) AS click_count
FROM l WHERE j->>'tablename' = 'ods.game_click_stat' AND j->>'collecttime' >= '2020-04-30'
GROUP BY ALL
"""

_PLAYERS_SQL = f"""
{_LOWERED_SQL},
p AS (
  SELECT msg_offset, j->>'tablename' AS tablename, j->>'playerid' AS playerid,
         try_strptime(left(j->>'collecttime', 19), '%Y-%m-%d %H:%M:%S') AS collected_at
  FROM l
  WHERE j->>'tablename' IS NOT NULL AND j->>'playerid' IS NOT NULL
    AND j->>'playerid' NOT IN ('', 'null'))"""

PLAYER_DAILY_ACTIVE_SQL = f"""
WITH {_PLAYERS_SQL}
SELECT tablename, CAST(collected_at AS DATE) AS day, count(DISTINCT playerid) AS active_players
FROM p WHERE collected_at IS NOT NULL GROUP BY ALL
"""

TOP_PLAYERS_PER_TABLE_SQL = f"""
WITH {_PLAYERS_SQL},
c AS (SELECT tablename, playerid, count(DISTINCT msg_offset) AS events FROM p GROUP BY ALL)
SELECT tablename, CAST(row_number() OVER (PARTITION BY tablename ORDER BY events DESC, playerid)
                       AS INTEGER) AS rank, playerid, events
FROM c QUALIFY rank <= 3
"""

TRACKING_PARAM_TOKENS_SQL = """
WITH p AS (
  SELECT message::JSON->>'param' AS param FROM tracking_messages
  WHERE coalesce(CASE WHEN json_valid(message) THEN json_type(message) END = 'OBJECT', false)),
t AS (SELECT unnest(string_split(param, ',')) AS token FROM p WHERE param IS NOT NULL)
SELECT 'kept' AS mode, token, count(*) AS count FROM t WHERE token <> '' GROUP BY token
UNION ALL
SELECT 'lower' AS mode, lower(token) AS token, count(*) AS count FROM t WHERE token <> ''
GROUP BY lower(token)
"""

_REJECTS_SQL = """
m AS (
  SELECT DISTINCT msg_offset, message FROM tracking_messages),
j AS (
  SELECT msg_offset, coalesce(CASE WHEN json_valid(message) THEN json_type(message) END = 'OBJECT', false) AS ok,
         CASE WHEN coalesce(CASE WHEN json_valid(message) THEN json_type(message) END = 'OBJECT', false)
              THEN message::JSON END AS j
  FROM m),
k AS (
  SELECT msg_offset, ok, j->>'tableName' AS target,
         list_filter(json_keys(j), lambda x: lower(x) IN ('playerid', 'collecttime', 'clicktype'))
           AS keys
  FROM j),
r AS (
  SELECT msg_offset, target,
    CASE WHEN NOT k.ok THEN 'bad_json'
         WHEN target IN ('ods.game_click_stat', 'ods.game_login_log', 'ods.game_pay_log') THEN
           CASE WHEN len(list_distinct(list_transform(keys, lambda x: lower(x)))) < 3 THEN 'missing_key'
                WHEN len(list_filter(keys, lambda x: json_type(j.j, '$."' || x || '"') = 'NULL')) > 0
                  THEN 'null_key' END
    END AS reason
  FROM k JOIN j USING (msg_offset))"""

TRACKING_REJECTS_SQL = f"""
WITH {_REJECTS_SQL}
SELECT msg_offset, reason FROM r WHERE reason IS NOT NULL
"""

TRACKING_ROUTE_REJECTS_BY_TARGET_SQL = f"""
WITH {_REJECTS_SQL},
a AS (SELECT msg_offset, min(received_at) AS received_at FROM tracking_messages GROUP BY msg_offset)
SELECT target, reason, CAST(received_at AS DATE) AS day, count(*) AS rejects
FROM r JOIN a USING (msg_offset) WHERE reason IS NOT NULL GROUP BY ALL
"""

PLAYER_RETENTION_SQL = f"""
WITH {_LOWERED_SQL},
a AS (
  SELECT DISTINCT j->>'playerid' AS playerid,
         CAST(try_strptime(left(j->>'collecttime', 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM l WHERE j->>'playerid' NOT IN ('', 'null')),
c AS (SELECT playerid, min(day) AS cohort_day FROM a GROUP BY playerid),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, count(*) AS players, cohort_size,
       count(*) / cohort_size AS retention
FROM a JOIN c USING (playerid) JOIN s USING (cohort_day)
WHERE day IS NOT NULL GROUP BY cohort_day, day, cohort_size
"""

_WIDE_SQL = f"""
{_LOWERED_SQL},
w AS (
  SELECT msg_offset, j, j->>'tablename' AS target,
         try_strptime(left(j->>'collecttime', 19), '%Y-%m-%d %H:%M:%S') AS collected_at
  FROM l),
ok AS (
  SELECT * FROM w
  WHERE target IS NOT NULL AND target <> '' AND collected_at IS NOT NULL
    AND len(list_filter(json_keys(j), lambda k: json_type(j, '$."' || k || '"') = 'NULL')) = 0),
cells AS (
  SELECT target,
         coalesce(j->>'playerid', 'null') || '_' || strftime(collected_at, '%Y%m%d%H%M%S')
           || '_' || coalesce(j->>'clicktype', 'null') AS row_key,
         'info' AS family, key AS qualifier, j->>key AS value, msg_offset
  FROM (SELECT *, unnest(json_keys(j)) AS key FROM ok)
  WHERE key <> 'tablename'),
latest AS (
  SELECT target, row_key, family, qualifier, arg_max_null(value, msg_offset) AS value
  FROM cells GROUP BY ALL)"""

TRACKING_WIDE_ROWS_SQL = f"""
WITH {_WIDE_SQL}
SELECT target, row_key, family, qualifier, value FROM latest
"""

WIDE_ROW_CELL_LOOKUP_SQL = f"""
WITH {_WIDE_SQL},
req AS (
  SELECT DISTINCT target, row_key, q AS qualifier
  FROM latest, (VALUES ('param'), ('os'), ('region')) AS t(q))
SELECT r.target, r.row_key, r.qualifier, c.value
FROM req r LEFT JOIN latest c
  ON r.target = c.target AND r.row_key = c.row_key AND r.qualifier = c.qualifier
"""

# The load-time column is the moment of the run, so the comparison leaves it out.
TRACKING_ROUTE_UPSERT_SQL = """
WITH m AS (
  SELECT msg_offset, message::JSON AS j FROM tracking_messages
  WHERE coalesce(CASE WHEN json_valid(message) THEN json_type(message) END = 'OBJECT', false)),
f AS (
  SELECT msg_offset, j->>'tableName' AS target, key AS raw_key, lower(key) AS col,
         j->>key AS value
  FROM (SELECT *, unnest(json_keys(j)) AS key FROM m)),
msg AS (
  SELECT msg_offset, any_value(target) AS target,
         list(col) AS cols,
         max(CASE WHEN col = 'playerid' THEN value END) AS playerid,
         max(CASE WHEN col = 'collecttime' THEN value END) AS collecttime,
         max(CASE WHEN col = 'clicktype' THEN value END) AS clicktype
  FROM f GROUP BY msg_offset),
k AS (
  SELECT msg_offset, target,
         CASE WHEN playerid = '' OR lower(playerid) = 'null' THEN '9999' ELSE playerid END AS playerid,
         CASE WHEN collecttime = '' OR lower(collecttime) = 'null' THEN '9999' ELSE collecttime END
           AS collecttime,
         CASE WHEN clicktype = '' OR lower(clicktype) = 'null' THEN '9999' ELSE clicktype END
           AS clicktype
  FROM msg
  WHERE target IN ('ods.game_click_stat', 'ods.game_login_log', 'ods.game_pay_log')
    AND playerid IS NOT NULL AND collecttime IS NOT NULL AND clicktype IS NOT NULL),
v AS (
  SELECT k.target, k.playerid, k.collecttime, k.clicktype, f.col, f.value, f.msg_offset
  FROM k JOIN f USING (msg_offset)
  WHERE f.col IN ('appid', 'id', 'devicecode', 'serverversion', 'os', 'param'))
SELECT k.target, k.playerid, k.collecttime, k.clicktype,
       arg_max_null(CASE WHEN col = 'appid' THEN value END, CASE WHEN col = 'appid' THEN msg_offset END) AS appid,
       arg_max_null(CASE WHEN col = 'id' THEN value END, CASE WHEN col = 'id' THEN msg_offset END) AS id,
       arg_max_null(CASE WHEN col = 'devicecode' THEN value END, CASE WHEN col = 'devicecode' THEN msg_offset END) AS devicecode,
       arg_max_null(CASE WHEN col = 'serverversion' THEN value END, CASE WHEN col = 'serverversion' THEN msg_offset END) AS serverversion,
       arg_max_null(CASE WHEN col = 'os' THEN value END, CASE WHEN col = 'os' THEN msg_offset END) AS os,
       arg_max_null(CASE WHEN col = 'param' THEN value END, CASE WHEN col = 'param' THEN msg_offset END) AS param,
       NULL AS createtime
FROM (SELECT DISTINCT target, playerid, collecttime, clicktype FROM k) k
LEFT JOIN v USING (target, playerid, collecttime, clicktype)
GROUP BY ALL
"""
