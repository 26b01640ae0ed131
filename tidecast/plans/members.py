"""Shop members and their coupons, read from the binlog messages of the mirrored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.plans.cdc import _CDC_CELLS_SQL, _applicable, messages, route_changes

MEMBERS = "shop_t_member"
COUPONS = "shop_t_coupon_record"


def supplied(name: str) -> Column:
    """The column's value in ``data`` as a one-field struct, NULL if the message doesn't supply it.

    Names are compared without case; of several spellings the last one counts.
    """
    named = F.filter(F.map_entries("data"), lambda e: F.lower(e["key"]) == name)
    last = F.try_element_at(named, F.lit(-1))
    return F.when((F.col("op") != "delete") & last.isNotNull(), F.struct(last["value"].alias("value")))


def current_rows(routed: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """The rows of ``target`` that exist after the last message: id and the text of ``columns``.

    One grouped pass: a column's last value holds unless the row was deleted after it.
    """
    offset = F.col("msg_offset")
    rows = _applicable(routed).where(F.col("target") == target).select(
        "id", "op", "msg_offset", *(supplied(c).alias(c) for c in columns))
    last = rows.groupBy("id").agg(
        F.max(F.when(F.col("op") == "delete", offset)).alias("deleted_at"),
        F.max(F.when(F.col("op") != "delete", offset)).alias("written_at"),
        *(F.max_by(F.struct(offset.alias("at"), F.col(c)["value"].alias("value")),
                   F.when(F.col(c).isNotNull(), offset)).alias(c) for c in columns))

    def holds(at: Column) -> Column:
        return at > F.coalesce("deleted_at", F.lit(-1))

    return last.where(holds(F.col("written_at"))).select(
        "id", *(F.when(holds(F.col(c)["at"]), F.col(c)["value"]).alias(c) for c in columns))


def coupon_use_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Coupons held and used per member level, and the amount of the used ones."""
    routed = route_changes(messages(spark, base))
    levels = current_rows(routed, MEMBERS, ["level"]).select(
        F.col("id").alias("member"), F.col("level").try_cast("int").alias("level"))
    coupons = current_rows(routed, COUPONS, ["member_id", "state", "amount"]).select(
        F.col("member_id").try_cast("long").alias("member"), F.col("state").eqNullSafe("USED").alias("is_used"),
        F.col("amount").try_cast("decimal(18,2)").alias("amount"))
    used = F.count_if("is_used")
    return coupons.join(levels, "member", "left").groupBy("level").agg(
        F.count("*").alias("coupons"), used.alias("used"),
        F.coalesce(F.sum(F.when(F.col("is_used"), F.col("amount"))), F.lit(0)).cast("decimal(18,2)")
        .alias("used_amount"),
        (used / F.count("*")).alias("use_rate"))


def member_versions(routed: DataFrame) -> DataFrame:
    """One dated version per change of a member's nickname or level, in message order.

    A delete ends the member's life; the columns of an earlier life don't carry over.
    """
    rows = _applicable(routed).where(F.col("target") == MEMBERS).dropDuplicates(["id", "msg_offset"]).select(
        "id", "msg_offset", "op", F.timestamp_seconds("ts").alias("ts"),
        supplied("nickname").alias("nickname"), supplied("level").alias("level"))
    member = Window.partitionBy("id").orderBy("msg_offset")
    life = Window.partitionBy("id", "life").orderBy("msg_offset")
    rows = rows.withColumn("life", F.count_if(F.col("op") == "delete").over(member)).select(
        "id", "life", "msg_offset", "op", "ts",
        F.struct(F.last("nickname", True).over(life)["value"].alias("nickname"),
                 F.last("level", True).over(life)["value"].try_cast("int").alias("level")).alias("state"))
    same = F.lag("state").over(life).eqNullSafe(F.col("state")) & (F.lag("op").over(life) != "delete")
    turns = rows.withColumn("same", F.coalesce(same, F.lit(False))).where(~F.col("same"))
    return (turns.withColumn("next", F.lead(F.struct("ts")).over(member)).where(F.col("op") != "delete")
            .select("id", F.col("msg_offset").alias("start_offset"), "state.nickname", "state.level",
                    F.col("ts").alias("valid_from"), F.col("next.ts").alias("valid_to"),
                    F.col("next").isNull().alias("is_current")))


def member_history(spark: SparkSession, base: str) -> DataFrame:
    """The full history of every shop member, one row per version."""
    return member_versions(route_changes(messages(spark, base)))


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

COUPON_USE_BY_LEVEL_SQL = f"""
WITH {_CDC_CELLS_SQL},
live AS (
  SELECT e.target, e.id, lower(key) AS c, arg_max_null(value, e.msg_offset) AS value
  FROM e LEFT JOIN d ON e.target = d.target AND e.id = d.id
  WHERE d.deleted_at IS NULL OR e.msg_offset > d.deleted_at GROUP BY ALL),
r AS (
  SELECT target, id, max(value) FILTER (c = 'level') AS level, max(value) FILTER (c = 'member_id') AS member_id,
         max(value) FILTER (c = 'state') AS state, max(value) FILTER (c = 'amount') AS amount
  FROM live GROUP BY target, id)
SELECT TRY_CAST(m.level AS INTEGER) AS level, count(*) AS coupons, count(*) FILTER (c.state = 'USED') AS used,
       coalesce(sum(TRY_CAST(c.amount AS DECIMAL(18, 2))) FILTER (c.state = 'USED'), 0) AS used_amount,
       count(*) FILTER (c.state = 'USED') / count(*) AS use_rate
FROM (SELECT * FROM r WHERE target = 'shop_t_coupon_record') c
LEFT JOIN (SELECT * FROM r WHERE target = 'shop_t_member') m ON TRY_CAST(c.member_id AS BIGINT) = m.id
GROUP BY ALL
"""
