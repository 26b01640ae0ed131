"""Shop reports over behaviour events: daily products, products bought together,
abandoned carts and purchase paths still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.jsonfields import parse_object, with_parsed
from tidecast.functions.times import DAY_MS, epoch_ms, utc_day
from tidecast.operators.rank import top_n
from tidecast.operators.sequences import step_sequences
from tidecast.plans.actions import _TYPED_SQL, EVENT_TYPES, accepted_actions, actions, payload_fields
from tidecast.plans.orders import GOODS_CURRENT_CATALOG_SQL, goods_current_catalog

BOUGHT_TOGETHER = 10
CART_EVENTS = ["ADD_TO_CART", "REMOVE_FROM_CART", "PURCHASE"]


def product_events(df: DataFrame, event_types: list[str]) -> DataFrame:
    """Events of the given types whose payload names a product, with ``product_id`` and ``amount``."""
    product, _, amount = payload_fields(F.col("_payload"))
    parsed = with_parsed(df.where(F.col("event_type").isin(event_types)), {"_payload": parse_object("data")})
    found = parsed.withColumns({"product_id": product, "amount": amount}).drop("_payload")
    return found.where(F.col("product_id").isNotNull())


EVENT_CONTENT = ["user_id", "channel", "event_type", "event_time", "data", "arrived_at"]
DIRECT_STEPS = ["VIEW_PRODUCT", "ADD_TO_CART", "PURCHASE"]


def events_with_product(df: DataFrame) -> DataFrame:
    """Events of known users whose payload names a product, with ``product_id``."""
    parsed = with_parsed(df.where(F.col("user_id").isNotNull()), {"_payload": parse_object("data")})
    return parsed.withColumn("product_id", payload_fields(F.col("_payload"))[0]).drop("_payload").where(
        F.col("product_id").isNotNull())


def direct_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Purchases made directly: a user views a product, puts it in the cart and buys it,
    without any other event of theirs on that product in between. An event sent again, equal
    in all but its offset, counts once."""
    events = events_with_product(actions(spark, base)).groupBy(*EVENT_CONTENT, "product_id").agg(F.min("seq").alias("seq"))
    steps = [F.col("event_type") == kind for kind in DIRECT_STEPS]
    found = step_sequences(events, ["user_id", "product_id"], "seq", steps, ["seq", "arrived_at"], out="path")
    return found.select(F.col("seq").alias("purchase_seq"), F.col("path")[1]["seq"].alias("cart_seq"),
                        F.col("path")[0]["seq"].alias("view_seq"), "user_id", "product_id",
                        F.col("path")[0]["arrived_at"].alias("viewed_at"), F.col("arrived_at").alias("purchased_at"))


def product_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """Views, cart changes, purchases and revenue per product and day, under the current name.

    An event sent again, equal in all but its offset, counts once.
    """
    df = actions(spark, base)
    once = df.where(F.col("event_type").isin(EVENT_TYPES)).drop("seq").distinct()
    kinds = dict(zip(["views", "cart_adds", "cart_removals", "purchases"], EVENT_TYPES))
    sold = F.when(F.col("event_type") == "PURCHASE", F.col("amount"))
    days = product_events(once, EVENT_TYPES).groupBy("product_id", utc_day("arrived_at").alias("day")).agg(
        *(F.count_if(F.col("event_type") == kind).alias(name) for name, kind in kinds.items()),
        F.coalesce(F.sum(sold), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    names = goods_current_catalog(spark, base).select(F.col("goods_id").alias("product_id"), "goods_name")
    return days.join(names, "product_id", "left").select("product_id", "day", "goods_name", *kinds, "revenue")


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Per product, the ten others that most of its buyers also bought, with their share.

    Repeated purchases are folded first, so the pairs of a user are bounded by the
    products of the shop, not by the user's events; each pair is counted once and then
    reported for both products.
    """
    bought = (product_events(actions(spark, base).where(F.col("user_id").isNotNull()), ["PURCHASE"])
              .select("user_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("all_buyers"))
    a, b = bought.alias("a"), bought.alias("b")
    pairs = (a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.product_id") < F.col("b.product_id")))
             .groupBy(F.col("a.product_id").alias("low"), F.col("b.product_id").alias("high"))
             .agg(F.count("*").alias("buyers")))
    both = pairs.select("buyers", F.inline(F.array(
        F.struct(F.col("low").alias("product_id"), F.col("high").alias("other_product_id")),
        F.struct(F.col("high").alias("product_id"), F.col("low").alias("other_product_id")))))
    top = top_n(both, ["product_id"], [F.desc("buyers"), F.asc("other_product_id")], BOUGHT_TOGETHER, "rank")
    return top.join(buyers, "product_id").select(
        "product_id", F.col("rank").cast("int").alias("rank"), "other_product_id", "buyers",
        (F.col("buyers") / F.col("all_buyers")).alias("share"))


def cart_abandonment(spark: SparkSession, base: str) -> DataFrame:
    """Products put in a cart and neither touched nor bought for more than a day."""
    df = actions(spark, base)
    end = df.agg(F.max(epoch_ms("arrived_at"))).scalar()
    events = product_events(df.where(F.col("user_id").isNotNull()), CART_EVENTS)
    order = Window.partitionBy("user_id", "product_id").orderBy("seq")
    rows = events.select("seq", "user_id", "product_id", "event_type", "arrived_at",
                         F.lead(epoch_ms("arrived_at")).over(order).alias("next_ms"))
    waited = F.coalesce("next_ms", end) - epoch_ms("arrived_at")
    return rows.where((F.col("event_type") == "ADD_TO_CART") & (waited > DAY_MS)).select(
        "seq", "user_id", "product_id", F.col("arrived_at").alias("added_at"))


def purchase_path_open_state(spark: SparkSession, base: str) -> DataFrame:
    """Events per user and channel since the last purchase: what a restarted path job must still hold."""
    events = accepted_actions(actions(spark, base)).select("user_id", "channel", "seq", "event_type")
    keys = ["user_id", "channel"]
    bought = events.where(F.col("event_type") == "PURCHASE").groupBy(*keys).agg(F.max("seq").alias("closed_at"))
    later = F.col("closed_at").isNull() | (F.col("seq") > F.col("closed_at"))
    kinds = (events.where(F.col("event_type") != "PURCHASE").join(bought, keys, "left").where(later)
             .groupBy(*keys, "event_type").agg(F.count("*").cast("int").alias("n")))
    return kinds.groupBy(*keys).agg(
        F.sum("n").cast("int").alias("path_length"),
        F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("event_type_counts"))


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

PRODUCT_DAILY_REPORT_SQL = f"""
WITH {_TYPED_SQL},
d AS (SELECT DISTINCT user_id, channel, event_type, event_time, data, arrived_at, j FROM t),
e AS (
  SELECT TRY_CAST(j ->> 'productId' AS INTEGER) AS product_id, CAST(arrived_at AS DATE) AS day, event_type,
         TRY_CAST(j ->> 'amount' AS DECIMAL(18, 2)) AS amount
  FROM d WHERE event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')),
g AS ({GOODS_CURRENT_CATALOG_SQL})
SELECT product_id, day, any_value(goods_name) AS goods_name,
       count(*) FILTER (event_type = 'VIEW_PRODUCT') AS views,
       count(*) FILTER (event_type = 'ADD_TO_CART') AS cart_adds,
       count(*) FILTER (event_type = 'REMOVE_FROM_CART') AS cart_removals,
       count(*) FILTER (event_type = 'PURCHASE') AS purchases,
       coalesce(sum(amount) FILTER (event_type = 'PURCHASE'), 0) AS revenue
FROM e LEFT JOIN g ON product_id = goods_id WHERE product_id IS NOT NULL GROUP BY product_id, day
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_TYPED_SQL},
b AS (
  SELECT DISTINCT user_id, TRY_CAST(j ->> 'productId' AS INTEGER) AS p FROM t
  WHERE event_type = 'PURCHASE' AND user_id IS NOT NULL AND TRY_CAST(j ->> 'productId' AS INTEGER) IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
c AS (SELECT x.p AS p, y.p AS o, count(*) AS buyers FROM b x JOIN b y ON x.user_id = y.user_id AND x.p <> y.p
      GROUP BY ALL)
SELECT c.p AS product_id,
       CAST(row_number() OVER (PARTITION BY c.p ORDER BY buyers DESC, o) AS INTEGER) AS rank,
       o AS other_product_id, buyers, buyers / n.n AS share
FROM c JOIN n ON c.p = n.p QUALIFY rank <= 10
"""

CART_ABANDONMENT_SQL = f"""
WITH {_TYPED_SQL},
r AS (
  SELECT seq, user_id, TRY_CAST(j ->> 'productId' AS INTEGER) AS product_id, event_type, arrived_at
  FROM t WHERE user_id IS NOT NULL AND event_type IN ('ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')),
n AS (
  SELECT *, lead(arrived_at) OVER (PARTITION BY user_id, product_id ORDER BY seq) AS next_at
  FROM r WHERE product_id IS NOT NULL)
SELECT seq, user_id, product_id, arrived_at AS added_at FROM n
WHERE event_type = 'ADD_TO_CART'
  AND coalesce(next_at, (SELECT max(arrived_at) FROM user_actions)) > arrived_at + INTERVAL 24 HOUR
"""

PURCHASE_PATH_OPEN_STATE_SQL = """
WITH a AS (
  SELECT user_id, channel, event_type, seq,
         max(CASE WHEN event_type = 'PURCHASE' THEN seq END) OVER (PARTITION BY user_id, channel) AS closed_at
  FROM user_actions
  WHERE user_id IS NOT NULL AND channel IS NOT NULL
    AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')),
k AS (
  SELECT user_id, channel, event_type, CAST(count(*) AS INTEGER) AS n FROM a
  WHERE closed_at IS NULL OR seq > closed_at GROUP BY ALL)
SELECT user_id, channel, CAST(sum(n) AS INTEGER) AS path_length,
       map_from_entries(list((event_type, n))) AS event_type_counts
FROM k GROUP BY user_id, channel
"""

DIRECT_PURCHASES_SQL = f"""
WITH {_TYPED_SQL},
e AS (
  SELECT user_id, TRY_CAST(j ->> 'productId' AS INTEGER) AS product_id, event_type, arrived_at, min(seq) AS seq
  FROM t WHERE user_id IS NOT NULL AND TRY_CAST(j ->> 'productId' AS INTEGER) IS NOT NULL
  GROUP BY user_id, channel, event_type, event_time, data, arrived_at, j),
s AS (
  SELECT *, lag(event_type) OVER w AS type_1, lag(event_type, 2) OVER w AS type_2, lag(seq) OVER w AS cart_seq,
         lag(seq, 2) OVER w AS view_seq, lag(arrived_at, 2) OVER w AS viewed_at
  FROM e WINDOW w AS (PARTITION BY user_id, product_id ORDER BY seq))
SELECT seq AS purchase_seq, cart_seq, view_seq, user_id, product_id, viewed_at, arrived_at AS purchased_at
FROM s WHERE event_type = 'PURCHASE' AND type_1 = 'ADD_TO_CART' AND type_2 = 'VIEW_PRODUCT'
"""
