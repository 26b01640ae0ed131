"""Payment jobs: currency conversion by latest rate and by the rate valid at payment time.

``fx_rates`` holds versioned rates (JPY per unit) keyed by currency and
``valid_from``; ``fx_payments`` the payments in many currencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.times import epoch_ms, utc_day
from tidecast.operators.joins import asof_join, latest_per_key, lookup
from tidecast.sources.tables import read_table


def latest_rates(rates: DataFrame) -> DataFrame:
    """The rate map: per currency the rate of its newest version."""
    return latest_per_key(rates, ["currency"], ["valid_from"], ["rate"])


def payment_rate_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """Each payment's currency looked up in the small latest-rate map; a miss gives 0.
    The map is broadcast only after a count proves it small."""
    payments = read_table(spark, base, "fx_payments").select("payment_id", "currency")
    rates = latest_rates(read_table(spark, base, "fx_rates"))
    return lookup(payments, rates, ["currency"], defaults={"rate": 0}).select(
        "payment_id", "currency", F.col("rate").cast("long").alias("rate"))


def convert_payments(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner as-of join: each payment with the version of its currency valid at
    ``paid_at`` (same instant included), and ``jpy_amount = amount * rate``."""
    facts = payments.select("payment_id", "currency", "amount", "paid_at",
                            epoch_ms("paid_at").alias("paid_ms"))
    versions = rates.select("currency", "rate", epoch_ms("valid_from").alias("valid_ms"))
    joined = asof_join(facts, versions, on=["currency"], fact_time="paid_ms",
                       version_time="valid_ms", payload=["rate"], how="inner")
    return joined.withColumn("jpy_amount", F.col("amount") * F.col("rate"))


def fx_asof_conversion(spark: SparkSession, base: str) -> DataFrame:
    out = convert_payments(read_table(spark, base, "fx_payments"),
                           read_table(spark, base, "fx_rates"))
    return out.select("payment_id", "currency", "amount", "rate", "jpy_amount")


def fx_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily converted totals per currency; refunds subtract."""
    out = convert_payments(read_table(spark, base, "fx_payments"),
                           read_table(spark, base, "fx_rates"))
    return out.groupBy("currency", utc_day("paid_at").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("jpy_amount").alias("jpy_total"))


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

PAYMENT_RATE_BROADCAST_SQL = """
WITH r AS (
  SELECT currency, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY valid_from DESC) AS rn
    FROM fx_rates) WHERE rn = 1)
SELECT p.payment_id, p.currency, coalesce(r.rate, 0) AS rate
FROM fx_payments p LEFT JOIN r ON p.currency = r.currency
"""

FX_ASOF_CONVERSION_SQL = """
WITH r AS (SELECT DISTINCT currency, rate, valid_from FROM fx_rates)
SELECT p.payment_id, p.currency, p.amount, r.rate, p.amount * r.rate AS jpy_amount
FROM fx_payments p ASOF JOIN r ON p.currency = r.currency AND p.paid_at >= r.valid_from
"""

FX_DAILY_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT currency, rate, valid_from FROM fx_rates),
c AS (
  SELECT p.currency, p.paid_at, p.amount * r.rate AS jpy_amount
  FROM fx_payments p ASOF JOIN r ON p.currency = r.currency AND p.paid_at >= r.valid_from)
SELECT currency, CAST(paid_at AS DATE) AS day, count(*) AS payments,
       sum(jpy_amount)::BIGINT AS jpy_total
FROM c GROUP BY ALL
"""
