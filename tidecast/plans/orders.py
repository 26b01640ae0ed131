"""Order jobs: goods and city enrichment, order matching, count windows and rankings.

``order_events`` carries two order streams, ``big`` and ``small``, keyed by
``order_id``; ``seq`` is the arrival offset and ``order_time`` the event time in
epoch ms. ``goods_changes`` is a changelog of goods with removals and
``city_loads`` the rows of each periodic reload of the city dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.times import epoch_ms, hour_start_of_ms
from tidecast.operators.joins import asof_join, latest_per_key, lookup, range_join
from tidecast.operators.rank import net_changes, top_n
from tidecast.operators.scan import running
from tidecast.operators.sequences import count_windows, greedy_pairs
from tidecast.sources.tables import read_table

MATCH_TIMEOUT_MS = 60_000
PENDING_TTL_MS = 10_000
RELOAD_TTL_MS = 86_400_000


def orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events")


def big_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders(spark, base).where(F.col("side") == "big")


# --- Goods names from the changelog -----------------------------------------------

def goods_versions(changes: DataFrame) -> DataFrame:
    """Each change is a version of its goods; a removal is a version with no name."""
    return changes.select(
        "goods_id", "change_time", "change_seq",
        F.when(~F.col("is_removed"), F.col("goods_name")).alias("goods_name"))


def with_goods_name(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``goods_name``: the goods' state at ``order_time`` (latest change not
    after it, ties by change_seq); NULL when removed, unknown or goods_id NULL.
    Re-sent changes repeat a version and change nothing."""
    joined = asof_join(facts, goods_versions(changes), on=["goods_id"], fact_time="order_time",
                       version_time="change_time", payload=["goods_name"], tiebreak="change_seq")
    return joined.drop("change_time")


def order_goods_name_enrich(spark: SparkSession, base: str) -> DataFrame:
    """The default entry job: every order with the goods name valid when it was placed."""
    facts = orders(spark, base).select("seq", "order_id", "goods_id", "order_time")
    out = with_goods_name(facts, read_table(spark, base, "goods_changes"))
    return out.select("seq", "order_id", "goods_id", "goods_name")


def goods_sales_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Big-order count and revenue per goods name as named when each order was placed."""
    facts = big_orders(spark, base).select("goods_id", "order_time", "price")
    named = with_goods_name(facts, read_table(spark, base, "goods_changes"))
    return named.groupBy("goods_name").agg(F.count(F.lit(1)).alias("orders"),
                                           F.sum("price").cast("long").alias("revenue"))


def goods_current_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalog after the whole changelog: goods whose last change is not a removal."""
    changes = read_table(spark, base, "goods_changes")
    last = latest_per_key(changes, ["goods_id"], ["change_time", "change_seq"],
                          ["goods_name", "is_removed", "change_time"])
    return last.where(~F.col("is_removed")).select(
        "goods_id", "goods_name", F.col("change_time").alias("since_ms"))


# --- City dimension ---------------------------------------------------------------

def city_versions(loads: DataFrame) -> DataFrame:
    """Each reload row sets the city's desc at the reload time (epoch ms)."""
    return loads.select("city_id", epoch_ms("loaded_at").alias("loaded_ms"), "city_desc")


def reload_snapshot(loads: DataFrame, which: str) -> DataFrame:
    """The rows of the first (``min``) or last (``max``) reload, one per city."""
    pick = F.min if which == "min" else F.max
    moment = loads.agg(pick("loaded_at")).scalar()
    rows = loads.where(F.col("loaded_at") == moment)
    return rows.dropDuplicates(["city_id"]).select("city_id", "city_desc")


def with_city_desc(facts: DataFrame, loads: DataFrame, how: str = "left",
                   ttl: int | None = None) -> DataFrame:
    """Add ``city_desc`` from the latest reload at or before ``order_time`` listing
    the city; with ``ttl`` the entry expires that long after that reload."""
    joined = asof_join(facts, city_versions(loads), on=["city_id"], fact_time="order_time",
                       version_time="loaded_ms", payload=["city_desc"], how=how, ttl=ttl)
    return joined.drop("loaded_ms")


def _order_city(spark: SparkSession, base: str) -> DataFrame:
    return orders(spark, base).select("seq", "city_id", "order_time")


def city_enrich_preloaded(spark: SparkSession, base: str) -> DataFrame:
    """Cities from the dimension as read once at start (the first reload); miss NULL."""
    dim = reload_snapshot(read_table(spark, base, "city_loads"), "min")
    return lookup(orders(spark, base).select("seq", "city_id"), dim, ["city_id"]).select(
        "seq", "city_id", "city_desc")


def city_enrich_refreshed(spark: SparkSession, base: str) -> DataFrame:
    """Cities from a reloaded dimension where reloads only add or overwrite."""
    out = with_city_desc(_order_city(spark, base), read_table(spark, base, "city_loads"))
    return out.select("seq", "city_id", "city_desc")


def city_enrich_expiring(spark: SparkSession, base: str) -> DataFrame:
    """As the refreshed enrichment, but an entry dies a day after its last listing."""
    out = with_city_desc(_order_city(spark, base), read_table(spark, base, "city_loads"),
                         ttl=RELOAD_TTL_MS)
    return out.select("seq", "city_id", "city_desc")


def city_enrich_changelog_inner(spark: SparkSession, base: str) -> DataFrame:
    """Inner join to the change-fed city dimension: orders of unknown cities drop."""
    out = with_city_desc(_order_city(spark, base), read_table(spark, base, "city_loads"),
                         how="inner")
    return out.select("seq", "city_id", "city_desc")


def lookup_seen_keys(facts: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """The rows of ``source`` whose key occurs in ``facts`` (a semi join in Spark; for a
    table in a database, ``sources.jdbc.lookup_jdbc`` leaves the join to it)."""
    seen = facts.select(key).where(F.col(key).isNotNull()).distinct()
    return source.join(seen, key, "left_semi")


def city_enrich_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Look up only the city ids seen against the current source; a miss gives ''."""
    facts = orders(spark, base).select("seq", "city_id")
    current = reload_snapshot(read_table(spark, base, "city_loads"), "max")
    dim = lookup_seen_keys(facts, current, "city_id")
    return lookup(facts, dim, ["city_id"], defaults={"city_desc": ""}).select(
        "seq", "city_id", "city_desc")


def current_cities(loads: DataFrame) -> DataFrame:
    """The keyed city table after upserting every reload: each city's latest desc."""
    last = latest_per_key(loads, ["city_id"], ["loaded_at"], ["city_desc", "loaded_at"])
    return last.select("city_id", "city_desc", F.col("loaded_at").alias("last_loaded_at"))


def city_dim_current(spark: SparkSession, base: str) -> DataFrame:
    return current_cities(read_table(spark, base, "city_loads"))


def city_hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Hourly big-order count and revenue per city name (refreshed dimension)."""
    facts = big_orders(spark, base).select("city_id", "order_time", "price")
    named = with_city_desc(facts, read_table(spark, base, "city_loads"))
    return named.groupBy("city_desc", hour_start_of_ms("order_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("long").alias("revenue"))


# --- Price bands ------------------------------------------------------------------

# Price bands (name, low, high), overlapping on purpose; both bounds are strict.
PRICE_BANDS = [
    ("b1", 0, 100),
    ("b2", 50, 500),
    ("b3", 300, 2000),
    ("b4", 1000, 10000),
    ("b5", 5000, 100000),
]


def price_band_range_join(spark: SparkSession, base: str) -> DataFrame:
    """Every order price against every band with ``low < price < high``."""
    bands = spark.createDataFrame(PRICE_BANDS, "band string, low int, high int")
    points = orders(spark, base).select("seq", "price")
    out = range_join(points, bands, "price", "low", "high", bin_size=1000,
                     constant=True)
    return out.select("seq", "band", "price")


# --- Order matching ---------------------------------------------------------------

def match_orders(df: DataFrame, timeout_ms: int = MATCH_TIMEOUT_MS,
                 with_heads: bool = True) -> DataFrame:
    """Pair big and small rows of an order id one-to-one: per order id in arrival
    order a row pairs with the waiting row of the other side when their times
    are at most ``timeout_ms`` apart; otherwise it waits and the row waiting
    before becomes unmatched. Adds ``pair_tail``, ``in_pair`` and ``prev_*``."""
    return greedy_pairs(
        df, ["order_id"], "seq", ["seq", "side", "order_time"],
        lambda waiting, row: (waiting("side") != row("side"))
        & (F.abs(row("order_time") - waiting("order_time")) <= timeout_ms),
        with_heads=with_heads)


def _matched(spark: SparkSession, base: str, with_heads: bool = True) -> DataFrame:
    rows = orders(spark, base).select("seq", "side", "order_id", "order_time", "city_id")
    return match_orders(rows, with_heads=with_heads)


def order_match_with_timeout(spark: SparkSession, base: str) -> DataFrame:
    """One row per matched pair, identified by its big row."""
    tails = _matched(spark, base, with_heads=False).where("pair_tail")
    big_last = F.col("side") == "big"
    return tails.select(
        F.when(big_last, F.col("seq")).otherwise(F.col("prev_seq")).alias("big_seq"),
        F.when(big_last, F.col("prev_seq")).otherwise(F.col("seq")).alias("small_seq"),
        "order_id",
        F.when(big_last, F.col("order_time")).otherwise(F.col("prev_order_time")).alias("big_time"),
        F.when(big_last, F.col("prev_order_time")).otherwise(F.col("order_time")).alias("small_time"))


def unmatched_orders(spark: SparkSession, base: str) -> DataFrame:
    """Rows of either side that found no partner: replaced while waiting, too far
    apart in time, or still waiting at the end."""
    return _matched(spark, base).where(~F.col("in_pair")).select(
        "seq", "side", "order_id", "order_time")


def order_match_rate_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Share of big orders per city that found their small partner in time.

    Every pair holds exactly one big row: the pair's closing row or the row before
    it, whose city the pairing carries along. So matches per city come from the
    closing rows alone, and the totals per city are a plain count; the two small
    aggregates are joined on the city (NULL is its own city).
    """
    rows = orders(spark, base).select("seq", "side", "order_id", "order_time", "city_id")
    paired = greedy_pairs(
        rows, ["order_id"], "seq", ["seq", "side", "order_time", "city_id"],
        lambda waiting, row: (waiting("side") != row("side"))
        & (F.abs(row("order_time") - waiting("order_time")) <= MATCH_TIMEOUT_MS),
        with_heads=False)
    big_city = F.when(F.col("side") == "big", F.col("city_id")).otherwise(F.col("prev_city_id"))
    matched = paired.where("pair_tail").groupBy(big_city.alias("city_id")).agg(
        F.count(F.lit(1)).alias("matched"))
    totals = rows.where(F.col("side") == "big").groupBy("city_id").agg(
        F.count(F.lit(1)).alias("big_orders"))
    out = totals.join(matched, totals["city_id"].eqNullSafe(matched["city_id"]), "left").select(
        totals["city_id"], "big_orders", F.coalesce("matched", F.lit(0)).alias("matched"))
    return out.withColumn("match_rate", F.col("matched") / F.col("big_orders"))


# --- Count windows and running totals ---------------------------------------------

def _user_big(spark: SparkSession, base: str) -> DataFrame:
    return big_orders(spark, base).where(F.col("user_id").isNotNull())


def order_count_window_avg(spark: SparkSession, base: str) -> DataFrame:
    """Every two big orders of a user: their integer mean price."""
    rows = _user_big(spark, base).select("user_id", "seq", "price")
    pairs = count_windows(rows, ["user_id"], "seq", "price", size=2)
    return pairs.select("user_id", F.col("window_no").cast("int").alias("window_no"),
                        F.expr("total div 2").alias("avg_price"))


def order_count_window_expiry(spark: SparkSession, base: str,
                              ttl_ms: int = PENDING_TTL_MS) -> DataFrame:
    """Two-order count window where a pending order expires ``ttl_ms`` after it was
    seen: the next order pairs with it only if placed at most that much later."""
    rows = _user_big(spark, base).select("user_id", "seq", "price", "order_time")
    paired = greedy_pairs(rows, ["user_id"], "seq", ["seq", "price", "order_time"],
                          lambda waiting, row: row("order_time") - waiting("order_time") <= ttl_ms,
                          with_heads=False)
    tails = paired.where("pair_tail")
    return tails.select("user_id", F.col("prev_seq").alias("first_seq"),
                        F.expr("(cast(price as bigint) + prev_price) div 2").alias("avg_price"))


def user_running_spend(spark: SparkSession, base: str) -> DataFrame:
    """Running total of each user's big-order spend, one row per order."""
    rows = _user_big(spark, base).select("seq", "user_id", "price")
    out = running(rows, ["user_id"], "seq", "price", "running_total", how="sum")
    return out.select("seq", "user_id", F.col("running_total").cast("long").alias("running_total"))


# --- Rankings and snapshots -------------------------------------------------------

def goods_sales(df: DataFrame) -> DataFrame:
    rows = df.where(F.col("city_id").isNotNull() & F.col("goods_id").isNotNull())
    return rows.groupBy("city_id", "goods_id").agg(F.sum("price").cast("long").alias("sales"))


def city_top3_goods(spark: SparkSession, base: str) -> DataFrame:
    """Top three goods by big-order sales in each city."""
    sales = goods_sales(big_orders(spark, base))
    return top_n(sales, ["city_id"], [F.desc("sales"), F.asc("goods_id")], 3)


TOP3_BEFORE_MS = 1588291200000  # 2020-05-01 00:00 UTC
TOP3_AFTER_MS = 1588377600000   # 2020-05-02 00:00 UTC


def top3_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Add and retract rows turning the per-city top 3 at one moment into the next.

    One pass over the orders sums the sales up to both moments."""
    early = F.col("order_time") < TOP3_BEFORE_MS
    sold = (big_orders(spark, base)
            .where((F.col("order_time") < TOP3_AFTER_MS) & F.col("city_id").isNotNull() & F.col("goods_id").isNotNull())
            .groupBy("city_id", "goods_id").agg(
                F.count_if(early).alias("early_orders"), F.sum(F.when(early, F.col("price"))).alias("early_sales"),
                F.sum("price").alias("sales")))
    moments = F.array(
        F.struct(F.lit(False).alias("is_add"), (F.col("early_orders") > 0).alias("sold"), F.col("early_sales").alias("sales")),
        F.struct(F.lit(True).alias("is_add"), F.lit(True).alias("sold"), F.col("sales").alias("sales")))
    sales = (sold.select("city_id", "goods_id", F.explode(moments).alias("m")).where("m.sold")
             .select("m.is_add", "city_id", "goods_id", F.col("m.sales").cast("long").alias("sales")))
    return net_changes(top_n(sales, ["is_add", "city_id"], [F.desc("sales"), F.asc("goods_id")], 3))


def goods_totals_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One row: big-order revenue per goods as a map, plus the grand total. The map
    has one entry per goods, so its size follows the catalog, not the orders."""
    rows = big_orders(spark, base).where(F.col("goods_id").isNotNull())
    per_goods = rows.groupBy("goods_id").agg(F.sum("price").cast("long").alias("total"))
    return per_goods.agg(
        F.map_from_entries(F.collect_list(F.struct("goods_id", "total"))).alias("totals"),
        F.sum("total").alias("grand_total"))


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

_GOODS_VERSIONS_SQL = """
g AS (
  SELECT goods_id, change_time,
         CASE WHEN is_removed THEN NULL ELSE goods_name END AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY goods_id, change_time
                                     ORDER BY change_seq DESC) AS rn
        FROM goods_changes)
  WHERE rn = 1)"""

ORDER_GOODS_NAME_ENRICH_SQL = f"""
WITH {_GOODS_VERSIONS_SQL}
SELECT o.seq, o.order_id, o.goods_id, g.name AS goods_name
FROM order_events o ASOF LEFT JOIN g
  ON o.goods_id = g.goods_id AND o.order_time >= g.change_time
"""

GOODS_SALES_BY_NAME_SQL = f"""
WITH {_GOODS_VERSIONS_SQL},
b AS (SELECT * FROM order_events WHERE side = 'big')
SELECT g.name AS goods_name, count(*) AS orders, sum(b.price)::BIGINT AS revenue
FROM b ASOF LEFT JOIN g ON b.goods_id = g.goods_id AND b.order_time >= g.change_time
GROUP BY g.name
"""

GOODS_CURRENT_CATALOG_SQL = """
SELECT goods_id, goods_name, change_time AS since_ms
FROM (SELECT *, row_number() OVER (PARTITION BY goods_id
                                   ORDER BY change_time DESC, change_seq DESC) AS rn
      FROM goods_changes)
WHERE rn = 1 AND NOT is_removed
"""

_CITY_VERSIONS_SQL = """
c AS (SELECT DISTINCT city_id, epoch_ms(loaded_at) AS lms, city_desc FROM city_loads)"""

CITY_ENRICH_REFRESHED_SQL = f"""
WITH {_CITY_VERSIONS_SQL}
SELECT o.seq, o.city_id, c.city_desc
FROM order_events o ASOF LEFT JOIN c ON o.city_id = c.city_id AND o.order_time >= c.lms
"""

CITY_ENRICH_EXPIRING_SQL = f"""
WITH {_CITY_VERSIONS_SQL}
SELECT o.seq, o.city_id,
       CASE WHEN o.order_time < c.lms + 86400000 THEN c.city_desc END AS city_desc
FROM order_events o ASOF LEFT JOIN c ON o.city_id = c.city_id AND o.order_time >= c.lms
"""

CITY_ENRICH_CHANGELOG_INNER_SQL = f"""
WITH {_CITY_VERSIONS_SQL}
SELECT o.seq, o.city_id, c.city_desc
FROM order_events o ASOF JOIN c ON o.city_id = c.city_id AND o.order_time >= c.lms
"""

CITY_ENRICH_PRELOADED_SQL = """
WITH d AS (SELECT DISTINCT city_id, city_desc FROM city_loads
           WHERE loaded_at = (SELECT min(loaded_at) FROM city_loads))
SELECT o.seq, o.city_id, d.city_desc FROM order_events o LEFT JOIN d ON o.city_id = d.city_id
"""

CITY_ENRICH_LOOKUP_SQL = """
WITH d AS (SELECT DISTINCT city_id, city_desc FROM city_loads
           WHERE loaded_at = (SELECT max(loaded_at) FROM city_loads))
SELECT o.seq, o.city_id, CASE WHEN d.city_id IS NULL THEN '' ELSE d.city_desc END AS city_desc
FROM order_events o LEFT JOIN d ON o.city_id = d.city_id
"""

CITY_DIM_CURRENT_SQL = """
SELECT city_id, city_desc, loaded_at AS last_loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY loaded_at DESC) AS rn
      FROM city_loads)
WHERE rn = 1
"""

CITY_HOURLY_SALES_SQL = f"""
WITH {_CITY_VERSIONS_SQL},
b AS (SELECT * FROM order_events WHERE side = 'big')
SELECT c.city_desc, make_timestamp((b.order_time // 3600000) * 3600000 * 1000) AS hour_start,
       count(*) AS orders, sum(b.price)::BIGINT AS revenue
FROM b ASOF LEFT JOIN c ON b.city_id = c.city_id AND b.order_time >= c.lms
GROUP BY ALL
"""

PRICE_BAND_RANGE_JOIN_SQL = """
WITH b(band, low, high) AS (VALUES ('b1', 0, 100), ('b2', 50, 500), ('b3', 300, 2000),
                                   ('b4', 1000, 10000), ('b5', 5000, 100000))
SELECT o.seq, b.band, o.price FROM order_events o JOIN b ON o.price > b.low AND o.price < b.high
"""

_PAIRS_SQL = """
r AS (
  SELECT *, row_number() OVER w AS rn, lead(seq) OVER w AS nseq, lead(side) OVER w AS nside,
         lead(order_time) OVER w AS ntime
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY seq)),
k AS (
  SELECT *, coalesce(nseq IS NOT NULL AND nside <> side
                     AND abs(ntime - order_time) <= 60000, false) AS ok FROM r),
s AS (
  SELECT *, ok AND NOT coalesce(lag(ok) OVER (PARTITION BY order_id ORDER BY seq), false) AS st
  FROM k),
f AS (
  SELECT *, max(CASE WHEN st THEN rn END) OVER (PARTITION BY order_id ORDER BY seq
                                                ROWS UNBOUNDED PRECEDING) AS rf FROM s),
h AS (SELECT *, ok AND (rn - rf) % 2 = 0 AS head FROM f),
p AS (SELECT *, head OR coalesce(lag(head) OVER (PARTITION BY order_id ORDER BY seq), false)
                AS in_pair FROM h)"""

ORDER_MATCH_WITH_TIMEOUT_SQL = f"""
WITH {_PAIRS_SQL}
SELECT CASE WHEN side = 'big' THEN seq ELSE nseq END AS big_seq,
       CASE WHEN side = 'big' THEN nseq ELSE seq END AS small_seq,
       order_id,
       CASE WHEN side = 'big' THEN order_time ELSE ntime END AS big_time,
       CASE WHEN side = 'big' THEN ntime ELSE order_time END AS small_time
FROM p WHERE head
"""

UNMATCHED_ORDERS_SQL = f"""
WITH {_PAIRS_SQL}
SELECT seq, side, order_id, order_time FROM p WHERE NOT in_pair
"""

ORDER_MATCH_RATE_BY_CITY_SQL = f"""
WITH {_PAIRS_SQL}
SELECT city_id, count(*) AS big_orders, sum(in_pair::BIGINT)::BIGINT AS matched,
       sum(in_pair::BIGINT) / count(*) AS match_rate
FROM p WHERE side = 'big' GROUP BY city_id
"""

ORDER_COUNT_WINDOW_AVG_SQL = """
WITH r AS (
  SELECT user_id, price, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn
  FROM order_events WHERE side = 'big' AND user_id IS NOT NULL)
SELECT user_id, CAST((rn - 1) // 2 + 1 AS INTEGER) AS window_no,
       CAST(trunc(sum(price) / 2.0) AS BIGINT) AS avg_price
FROM r GROUP BY user_id, (rn - 1) // 2 HAVING count(*) = 2
"""

USER_RUNNING_SPEND_SQL = """
SELECT seq, user_id, sum(price) OVER (PARTITION BY user_id ORDER BY seq
                                      ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM order_events WHERE side = 'big' AND user_id IS NOT NULL
"""

CITY_TOP3_GOODS_SQL = """
WITH s AS (
  SELECT city_id, goods_id, sum(price)::BIGINT AS sales FROM order_events
  WHERE side = 'big' AND city_id IS NOT NULL AND goods_id IS NOT NULL GROUP BY ALL)
SELECT city_id, goods_id, sales FROM s
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY sales DESC, goods_id) <= 3
"""

TOP3_CHANGELOG_SQL = """
WITH t AS (
  SELECT m, city_id, goods_id, sum(price)::BIGINT AS sales
  FROM order_events, (VALUES (1588291200000), (1588377600000)) AS ms(m)
  WHERE side = 'big' AND city_id IS NOT NULL AND goods_id IS NOT NULL AND order_time < m
  GROUP BY m, city_id, goods_id
  QUALIFY row_number() OVER (PARTITION BY m, city_id ORDER BY sales DESC, goods_id) <= 3),
b AS (SELECT city_id, goods_id, sales FROM t WHERE m = 1588291200000),
a AS (SELECT city_id, goods_id, sales FROM t WHERE m = 1588377600000)
SELECT true AS is_add, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT false AS is_add, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""

GOODS_TOTALS_SNAPSHOT_SQL = """
WITH s AS (
  SELECT goods_id, sum(price)::BIGINT AS total FROM order_events
  WHERE side = 'big' AND goods_id IS NOT NULL GROUP BY goods_id)
SELECT map(list(goods_id), list(total)) AS totals, sum(total)::BIGINT AS grand_total FROM s
"""
