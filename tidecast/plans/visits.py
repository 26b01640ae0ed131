"""Visits cut from page views, and the orders that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.times import DAY_MS, floor_ms, ms_to_timestamp, utc_day_of_ms
from tidecast.operators.joins import asof_join
from tidecast.plans.orders import big_orders
from tidecast.plans.page_views import page_views

PAUSE_MS = 1_800_000


def _join_close(spans: DataFrame, keys: list[str], pause_ms: int) -> DataFrame:
    """Merge spans (start, end, events) of the same keys that lie less than ``pause_ms`` apart."""
    order = Window.partitionBy(*keys).orderBy("start")
    opens = F.coalesce(F.col("start") - F.lag("end").over(order) >= pause_ms, F.lit(True))
    number = F.count_if("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spans.withColumn("opens", opens).withColumn("number", number).groupBy(*keys, "number")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"))
            .drop("number"))


def visits(views: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Per user (user_id, start, end in epoch ms, events), rows less than ``pause_ms`` apart.

    Visits are cut within each day first and joined over midnight afterwards. A user with
    very many views thus spreads over days, and the second step sees a bounded number of
    spans a day.
    """
    moments = views.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).groupBy(
        "user_id", F.col("ts").alias("start")).agg(F.count("*").alias("events"))
    daily = moments.withColumn("end", F.col("start")).withColumn("day", floor_ms("start", DAY_MS))
    return _join_close(_join_close(daily, ["user_id", "day"], pause_ms).drop("day"), ["user_id"], pause_ms)


def page_view_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each user's visits, ended by 30 minutes without activity."""
    return visits(page_views(spark, base)).select(
        "user_id", ms_to_timestamp("start").alias("visit_start"), ms_to_timestamp("end").alias("visit_end"), "events")


def order_platform_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Daily orders and revenue per platform of the user's last page view before the order."""
    views = page_views(spark, base).where(F.col("platform").isNotNull()).select("user_id", "ts", "view_id", "platform")
    facts = big_orders(spark, base).select("user_id", "order_time", "price")
    seen = asof_join(facts, views, on=["user_id"], fact_time="order_time", version_time="ts",
                     payload=["platform"], tiebreak="view_id")
    return seen.groupBy(utc_day_of_ms("order_time").alias("day"), "platform").agg(
        F.count("*").alias("orders"), F.sum("price").cast("long").alias("revenue"))


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

PAGE_VIEW_VISITS_SQL = """
WITH v AS (
  SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
  FROM page_views WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (
  SELECT user_id, ts, count(*) FILTER (pause IS NULL OR pause >= 1800000)
           OVER (PARTITION BY user_id ORDER BY ts) AS visit
  FROM v)
SELECT user_id, make_timestamp(min(ts) * 1000) AS visit_start, make_timestamp(max(ts) * 1000) AS visit_end,
       count(*) AS events
FROM n GROUP BY user_id, visit
"""

ORDER_PLATFORM_ATTRIBUTION_SQL = """
WITH v AS (
  SELECT user_id, ts, arg_max(platform, view_id) AS platform FROM page_views
  WHERE user_id IS NOT NULL AND platform IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts)
SELECT CAST(make_timestamp(o.order_time * 1000) AS DATE) AS day, v.platform, count(*) AS orders,
       CAST(sum(o.price) AS BIGINT) AS revenue
FROM (SELECT * FROM order_events WHERE side = 'big') o
ASOF LEFT JOIN v ON o.user_id = v.user_id AND o.order_time >= v.ts
GROUP BY ALL
"""
