"""Shop behaviour jobs: decoding, hot products, funnels, purchase paths and patterns.

``user_actions``: ``seq`` is the arrival offset, ``arrived_at`` the ingest time,
``event_time`` a text time and ``data`` a JSON payload (``productId``, and for
purchases ``price`` and ``amount``). ``channel_rules`` holds rule changes per
channel in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.jsonfields import parse_object, with_parsed
from tidecast.functions.times import epoch_ms, ms_to_timestamp, text_to_epoch_ms, utc_day
from tidecast.operators.joins import asof_join
from tidecast.operators.rank import top_distinct_values
from tidecast.operators.scan import running
from tidecast.operators.sequences import consecutive_hits
from tidecast.operators.windows import sliding_starts
from tidecast.sources.tables import read_table

EVENT_TYPES = ["VIEW_PRODUCT", "ADD_TO_CART", "REMOVE_FROM_CART", "PURCHASE"]
HOT_PRODUCT = 10042
HOT_WINDOW_MS = 60_000
HOT_SLIDE_MS = 30_000
# Rule applied to a channel that has none yet: history 0, path limit 20.
DEFAULT_HISTORY = 0
DEFAULT_PATH_LIMIT = 20
MAX_HISTORY = 10


def actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_actions")


# --- Decoding ---------------------------------------------------------------------

def payload_fields(parsed: Column) -> tuple[Column, Column, Column]:
    """(product_id, price, amount) of a parsed payload; NULL where absent."""
    return (F.try_element_at(parsed, F.lit("productId")).try_cast("int"),
            F.try_element_at(parsed, F.lit("price")).try_cast("decimal(18,2)"),
            F.try_element_at(parsed, F.lit("amount")).try_cast("decimal(18,2)"))


def decode_actions(df: DataFrame) -> DataFrame:
    """Typed rows: event time as epoch ms (NULL or empty text gives 0, other
    unparsable text NULL), payload fields and the reject flag. A payload that isn't
    valid JSON is a reject with NULL fields; a NULL payload is none."""
    product, price, amount = payload_fields(F.col("_payload"))
    return with_parsed(df, {"_payload": parse_object("data")}).select(
        "seq", "user_id", "channel", "event_type", text_to_epoch_ms("event_time").alias("event_ms"),
        product.alias("product_id"), price.alias("price"), amount.alias("amount"),
        (F.col("data").isNotNull() & F.col("_payload").isNull()).alias("is_reject"))


def action_json_decode(spark: SparkSession, base: str) -> DataFrame:
    return decode_actions(actions(spark, base))


def relay_records(df: DataFrame) -> DataFrame:
    """Topic records: record id ``seq``, key ``user_id``, value the row as JSON."""
    value = F.to_json(F.struct(F.col("user_id").alias("userId"), "channel",
                               F.col("event_type").alias("eventType"),
                               F.col("event_time").alias("eventTime"), "data"))
    return df.select("seq", F.col("user_id").alias("key"), value.alias("value"))


def _fields(schema: str) -> Column:
    """Fields of the JSON text in ``value``; all are NULL unless the whole text is valid."""
    parsed = F.from_json("value", f"{schema}, _corrupt_record string", {"allowSingleQuotes": "false"})
    return F.when(parsed["_corrupt_record"].isNull(), parsed)


def events_from_records(records: DataFrame) -> DataFrame:
    """Behaviour events of topic records (seq, value, arrived_at), the record's text as ``message``.

    A text that isn't valid JSON gives an event without user, which is rejected later.
    """
    event = _fields("userId string, channel string, eventType string, eventTime string, data string")
    return records.select("seq", "arrived_at", F.col("value").alias("message"), event.alias("e")).select(
        "seq", F.col("e.userId").alias("user_id"), "e.channel", F.col("e.eventType").alias("event_type"),
        F.col("e.eventTime").alias("event_time"), "e.data", "arrived_at", "message")


def rules_from_records(records: DataFrame) -> DataFrame:
    """Channel rules of topic records (seq, value, arrived_at); invalid JSON gives no channel."""
    rule = _fields("channel string, historyPurchaseTimes int, maxPurchasePathLength int")
    return records.select(F.col("seq").alias("rule_seq"), "arrived_at", F.col("value").alias("message"),
                          rule.alias("r")).select(
        "rule_seq", "r.channel", F.col("r.historyPurchaseTimes").alias("history_purchase_times"),
        F.col("r.maxPurchasePathLength").alias("max_purchase_path_length"), "arrived_at", "message")


def action_topic_relay(spark: SparkSession, base: str) -> DataFrame:
    """The relayed topic's content: one keyed JSON record per action."""
    return relay_records(actions(spark, base))


# --- Product views ----------------------------------------------------------------

def product_views(df: DataFrame) -> DataFrame:
    """VIEW_PRODUCT rows with a decodable payload naming a product, timed by arrival."""
    views = df.where(F.col("event_type") == "VIEW_PRODUCT")
    views = with_parsed(views, {"product_id": payload_fields(parse_object("data"))[0]})
    return views.where(F.col("product_id").isNotNull()).select(
        "product_id", epoch_ms("arrived_at").alias("arrived_ms"))


def sliding_view_counts(df: DataFrame) -> DataFrame:
    """Views per (60 s window sliding every 30 s, product)."""
    v = product_views(df).withColumn(
        "window_start_ms", F.explode(sliding_starts("arrived_ms", HOT_WINDOW_MS, HOT_SLIDE_MS)))
    return v.groupBy("window_start_ms", "product_id").agg(F.count(F.lit(1)).alias("view_count"))


def sliding_product_views(spark: SparkSession, base: str) -> DataFrame:
    """Views per product in every 60 s window sliding every 30 s (by arrival time):
    the count table behind the hot-product ranking and the latest-count hash."""
    counts = sliding_view_counts(actions(spark, base))
    return counts.select(
        ms_to_timestamp("window_start_ms").alias("window_start"),
        ms_to_timestamp(F.col("window_start_ms") + F.lit(HOT_WINDOW_MS)).alias("window_end"),
        "product_id", "view_count")


def hot_products_top3(spark: SparkSession, base: str) -> DataFrame:
    """The three highest distinct view counts per sliding window, one product each."""
    counts = sliding_view_counts(actions(spark, base))
    top = top_distinct_values(counts, ["window_start_ms"], "view_count", "product_id", 3)
    return top.select(
        ms_to_timestamp("window_start_ms").alias("window_start"),
        ms_to_timestamp(F.col("window_start_ms") + F.lit(HOT_WINDOW_MS)).alias("window_end"),
        F.col("rank").cast("int").alias("rank"), "product_id", "view_count")


def product_latest_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per product, the count of the latest window it appeared in (a hash of latest
    values: a product that goes quiet keeps its last count)."""
    counts = sliding_view_counts(actions(spark, base))
    latest = counts.groupBy("product_id").agg(F.max_by(
        F.struct("window_start_ms", "view_count"), F.col("window_start_ms")).alias("l"))
    return latest.select(
        "product_id",
        ms_to_timestamp(F.col("l.window_start_ms") + F.lit(HOT_WINDOW_MS)).alias("window_end"),
        F.col("l.view_count").alias("view_count"))


def channel_purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Daily distinct viewers, cart adders and buyers per channel (exact type names)."""
    a = actions(spark, base).where(F.col("user_id").isNotNull() & F.col("channel").isNotNull())

    kinds = {"viewers": "VIEW_PRODUCT", "adders": "ADD_TO_CART", "buyers": "PURCHASE"}
    # one row of flags per user first, so that users are counted without tripling the rows
    users = a.groupBy("channel", utc_day("arrived_at").alias("day"), "user_id").agg(
        *(F.coalesce(F.bool_or(F.col("event_type") == kind), F.lit(False)).alias(name)
          for name, kind in kinds.items()))
    return users.groupBy("channel", "day").agg(*(F.count_if(name).alias(name) for name in kinds))


def repeat_view_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Users viewing the hot product on two adjacent events; matches overlap."""
    a = actions(spark, base).where(F.col("user_id").isNotNull())
    product = payload_fields(parse_object("data"))[0]
    rows = a.select("user_id", "seq", product.alias("product_id"), "event_type")
    hit = (F.col("event_type") == "VIEW_PRODUCT") & (F.col("product_id") == HOT_PRODUCT)
    return consecutive_hits(rows, ["user_id"], "seq", hit).select("user_id", "seq")


# --- Purchase paths ---------------------------------------------------------------

def _accepted(df: DataFrame) -> Column:
    ok = (F.col("user_id").isNotNull() & F.col("channel").isNotNull()
          & F.col("event_type").isin(EVENT_TYPES))
    return F.coalesce(ok, F.lit(False))


def accepted_actions(df: DataFrame) -> DataFrame:
    """Events that may touch a path: user, channel and an exact event type."""
    return df.where(_accepted(df))


def rejected_actions(df: DataFrame) -> DataFrame:
    """Events that touch no path; they go to their own output."""
    return df.where(~_accepted(df))


def action_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The purchase-path job's reject output: events with no user, no channel or an
    event type other than the four known ones (exact case)."""
    return rejected_actions(actions(spark, base)).select(
        "seq", "user_id", "channel", "event_type", "event_time", "arrived_at")


def closed_paths(df: DataFrame) -> DataFrame:
    """Closed purchase paths per (user, channel) in arrival order: every accepted
    event since the previous purchase, through the purchase; repeats count.

    The path number of a row is the number of earlier purchases of its key (a
    blocked running count), so paths are plain groups and open paths simply
    have no purchase. Event counts are aggregated per type first, so no path's
    events are ever collected.
    """
    a = accepted_actions(df).select("user_id", "channel", "seq", "event_type", "arrived_at")
    is_buy = (F.col("event_type") == "PURCHASE").cast("int")
    a = running(a.withColumn("_buy", is_buy), ["user_id", "channel"], "seq", "_buy", "path_no",
                how="sum", inclusive=False)
    keys = ["user_id", "channel", "path_no"]
    per_type = a.groupBy(*keys, "event_type").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.max(F.when(F.col("_buy") == 1, F.col("seq"))).alias("purchase_seq"),
        F.max(F.when(F.col("_buy") == 1, F.col("arrived_at"))).alias("purchase_at"))
    paths = per_type.groupBy(*keys).agg(
        F.sum("n").cast("int").alias("purchase_path_length"),
        F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("event_type_counts"),
        F.max("purchase_seq").alias("purchase_seq"),
        F.max("purchase_at").alias("purchase_at"))
    return paths.where(F.col("purchase_seq").isNotNull())


def path_alerts(paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Paths longer than the channel's rule at purchase time allows.

    The rule is the channel's latest (by arrival, ties by rule_seq) at or before
    the purchase's arrival; a channel without one uses the default rule.
    """
    facts = paths.withColumn("purchase_ms", epoch_ms("purchase_at"))
    versions = rules.select("channel", epoch_ms("arrived_at").alias("rule_ms"), "rule_seq",
                            "history_purchase_times", "max_purchase_path_length")
    ruled = asof_join(facts, versions, on=["channel"], fact_time="purchase_ms",
                      version_time="rule_ms",
                      payload=["history_purchase_times", "max_purchase_path_length"],
                      tiebreak="rule_seq")
    has_rule = F.col("rule_ms").isNotNull()
    history = F.when(has_rule, F.col("history_purchase_times")).otherwise(DEFAULT_HISTORY)
    limit = F.when(has_rule, F.col("max_purchase_path_length")).otherwise(DEFAULT_PATH_LIMIT)
    alerts = ruled.where((history < MAX_HISTORY) & (F.col("purchase_path_length") > limit))
    return alerts.select("purchase_seq", "user_id", "channel", "purchase_path_length",
                         "event_type_counts")


def purchase_path_alerts(spark: SparkSession, base: str) -> DataFrame:
    return path_alerts(closed_paths(actions(spark, base)),
                       read_table(spark, base, "channel_rules"))


def purchase_path_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and longest closed path per channel, regardless of rules."""
    paths = closed_paths(actions(spark, base))
    return paths.groupBy("channel").agg(
        F.count(F.lit(1)).alias("paths"), F.avg("purchase_path_length").alias("avg_length"),
        F.max("purchase_path_length").alias("max_length"))


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

_TYPED_SQL = """
t AS (SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(data) THEN json_type(data) END = 'OBJECT', false) THEN data END AS j
      FROM user_actions)"""

ACTION_JSON_DECODE_SQL = f"""
WITH {_TYPED_SQL}
SELECT seq, user_id, channel, event_type,
       CASE WHEN event_time IS NULL OR event_time = '' THEN 0
            ELSE epoch_ms(try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) END AS event_ms,
       TRY_CAST(j ->> 'productId' AS INTEGER) AS product_id,
       TRY_CAST(j ->> 'price' AS DECIMAL(18, 2)) AS price,
       TRY_CAST(j ->> 'amount' AS DECIMAL(18, 2)) AS amount,
       data IS NOT NULL AND j IS NULL AS is_reject
FROM t
"""

_VIEW_COUNTS_SQL = f"""
{_TYPED_SQL},
v AS (
  SELECT TRY_CAST(j ->> 'productId' AS INTEGER) AS product_id, epoch_ms(arrived_at) AS ms
  FROM t WHERE event_type = 'VIEW_PRODUCT'),
c AS (
  SELECT ws, product_id, count(*) AS view_count
  FROM v, LATERAL (SELECT (ms // 30000) * 30000 - o AS ws FROM (VALUES (0), (30000)) AS x(o))
  WHERE product_id IS NOT NULL GROUP BY ws, product_id)"""

SLIDING_PRODUCT_VIEWS_SQL = f"""
WITH {_VIEW_COUNTS_SQL}
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       product_id, view_count
FROM c
"""

ACTION_REJECTS_SQL = """
SELECT seq, user_id, channel, event_type, event_time, arrived_at FROM user_actions
WHERE NOT coalesce(user_id IS NOT NULL AND channel IS NOT NULL
                   AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE'),
                   false)
"""

HOT_PRODUCTS_TOP3_SQL = f"""
WITH {_VIEW_COUNTS_SQL},
d AS (SELECT ws, view_count, max(product_id) AS product_id FROM c GROUP BY ws, view_count)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY view_count DESC) AS INTEGER) AS rank,
       product_id, view_count
FROM d QUALIFY rank <= 3
"""

PRODUCT_LATEST_VIEW_COUNTS_SQL = f"""
WITH {_VIEW_COUNTS_SQL}
SELECT product_id, make_timestamp((max(ws) + 60000) * 1000) AS window_end,
       arg_max(view_count, ws) AS view_count
FROM c GROUP BY product_id
"""

CHANNEL_PURCHASE_FUNNEL_SQL = """
SELECT channel, CAST(arrived_at AS DATE) AS day,
       count(DISTINCT CASE WHEN event_type = 'VIEW_PRODUCT' THEN user_id END) AS viewers,
       count(DISTINCT CASE WHEN event_type = 'ADD_TO_CART' THEN user_id END) AS adders,
       count(DISTINCT CASE WHEN event_type = 'PURCHASE' THEN user_id END) AS buyers
FROM user_actions WHERE user_id IS NOT NULL AND channel IS NOT NULL
GROUP BY ALL
"""

REPEAT_VIEW_PATTERN_SQL = f"""
WITH {_TYPED_SQL},
h AS (
  SELECT user_id, seq,
         coalesce(event_type = 'VIEW_PRODUCT'
                  AND TRY_CAST(j ->> 'productId' AS INTEGER) = 10042, false) AS hit
  FROM t WHERE user_id IS NOT NULL),
p AS (SELECT *, lag(hit) OVER (PARTITION BY user_id ORDER BY seq) AS prev_hit FROM h)
SELECT user_id, seq FROM p WHERE hit AND prev_hit
"""

_PATHS_SQL = """
a AS (
  SELECT user_id, channel, seq, event_type, arrived_at FROM user_actions
  WHERE user_id IS NOT NULL AND channel IS NOT NULL
    AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')),
n AS (
  SELECT *, coalesce(sum(CASE WHEN event_type = 'PURCHASE' THEN 1 ELSE 0 END)
                     OVER (PARTITION BY user_id, channel ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path_no
  FROM a),
e AS (
  SELECT user_id, channel, path_no, event_type, count(*)::INTEGER AS c
  FROM n GROUP BY ALL),
m AS (
  SELECT user_id, channel, path_no, sum(c)::INTEGER AS len,
         map(list(event_type), list(c)) AS counts
  FROM e GROUP BY ALL),
b AS (
  SELECT user_id, channel, path_no, seq AS purchase_seq, arrived_at AS purchase_at
  FROM n WHERE event_type = 'PURCHASE'),
paths AS (SELECT m.*, b.purchase_seq, b.purchase_at FROM m JOIN b USING (user_id, channel, path_no))"""

PURCHASE_PATH_STATS_SQL = f"""
WITH {_PATHS_SQL}
SELECT channel, count(*) AS paths, avg(len) AS avg_length, max(len) AS max_length
FROM paths GROUP BY channel
"""

PURCHASE_PATH_ALERTS_SQL = f"""
WITH {_PATHS_SQL},
r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel, arrived_at
                                              ORDER BY rule_seq DESC) AS rn
                 FROM channel_rules) WHERE rn = 1),
j AS (
  SELECT p.*, r.arrived_at AS rule_at, r.history_purchase_times, r.max_purchase_path_length
  FROM paths p ASOF LEFT JOIN r ON p.channel = r.channel AND p.purchase_at >= r.arrived_at)
SELECT purchase_seq, user_id, channel, len AS purchase_path_length, counts AS event_type_counts
FROM j
WHERE CASE WHEN rule_at IS NULL THEN 0 ELSE history_purchase_times END < 10
  AND len > CASE WHEN rule_at IS NULL THEN 20 ELSE max_purchase_path_length END
"""
