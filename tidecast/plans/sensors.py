"""Sensor jobs: coldest reading per sliding window with allowed lateness, late
readings, hot-reading patterns and k-means profiles.

``sensor_readings``: ``reading_id`` is the arrival offset, ``ts`` the event time
in epoch ms and ``temperature`` may be NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.times import floor_ms, ms_to_timestamp
from tidecast.operators.cluster import kmeans_assign
from tidecast.operators.scan import previous, running
from tidecast.operators.sequences import consecutive_hits
from tidecast.operators.windows import on_time, sliding_starts, with_watermark
from tidecast.sources.tables import read_table

WINDOW_MS = 10_000
SLIDE_MS = 5_000
DELAY_MS = 5_000
LATENESS_MS = 5_000
HOT_CELSIUS = 35.0
BLOCK_READINGS = 10


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def readings_with_windows(df: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                          delay_ms: int = DELAY_MS, seen_ms: int | None = None) -> DataFrame:
    """Each reading with its stream watermark (all readings count) and one row per
    sliding window holding it: ``window_start_ms``, ``joins`` (the window was
    still open when the reading arrived)."""
    d = with_watermark(df, "reading_id", "ts", delay_ms, seen_ms=seen_ms)
    d = d.withColumn("window_start_ms", F.explode(sliding_starts("ts", size_ms, slide_ms)))
    end = F.col("window_start_ms") + F.lit(size_ms)
    return d.withColumn("joins", on_time(F.col("watermark_ms"), end, LATENESS_MS - 1))


def coldest_per_window(df: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                       delay_ms: int = DELAY_MS, seen_ms: int | None = None) -> DataFrame:
    """Per sensor and window, the whole reading with the lowest temperature (ties:
    smallest reading_id) among readings that joined; the final value after all
    late firings."""
    d = readings_with_windows(df, size_ms, slide_ms, delay_ms, seen_ms)
    d = d.where(F.col("joins") & F.col("temperature").isNotNull())
    best = d.groupBy("sensor_id", "window_start_ms").agg(F.min_by(
        F.struct("reading_id", "ts", "temperature"),
        F.struct("temperature", "reading_id")).alias("r"))
    return best.select(
        "sensor_id",
        ms_to_timestamp("window_start_ms").alias("window_start"),
        ms_to_timestamp(F.col("window_start_ms") + F.lit(size_ms)).alias("window_end"),
        "r.reading_id", "r.ts", "r.temperature")


def sensor_coldest_with_lateness(spark: SparkSession, base: str) -> DataFrame:
    return coldest_per_window(readings(spark, base))


def late_readings(df: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                  delay_ms: int = DELAY_MS, seen_ms: int | None = None) -> DataFrame:
    """Readings too late for every window holding them: the watermark had passed the
    latest such window's end plus the allowed lateness."""
    d = with_watermark(df, "reading_id", "ts", delay_ms, seen_ms=seen_ms)
    last_end = floor_ms("ts", slide_ms) + F.lit(size_ms)
    late = d.where(~on_time(F.col("watermark_ms"), last_end, LATENESS_MS - 1))
    return late.select("reading_id", "sensor_id", "ts", F.col("watermark_ms").alias("watermark"))


def sensor_late_readings(spark: SparkSession, base: str) -> DataFrame:
    return late_readings(readings(spark, base))


def sensor_threshold_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Two hot readings (>= 35.0) in a row from one sensor; matches overlap and a NULL
    temperature breaks a run. One row per match, from its second reading."""
    rows = readings(spark, base).select("sensor_id", "reading_id", "temperature")
    hits = consecutive_hits(rows, ["sensor_id"], "reading_id",
                            F.col("temperature") >= HOT_CELSIUS)
    return hits.select("sensor_id", "reading_id", "temperature")


def sensor_profiles(df: DataFrame) -> DataFrame:
    """Per sensor over non-null temperatures: mean, min, max and population std."""
    t = df.where(F.col("temperature").isNotNull())
    return t.groupBy("sensor_id").agg(
        F.avg("temperature").alias("mean_temp"), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"), F.stddev_pop("temperature").alias("std_temp"))


def kmeans_sensor_profiles(spark: SparkSession, base: str, k: int = 3,
                           seed: int = 7) -> DataFrame:
    """Sensors clustered into ``k`` groups by their temperature profile."""
    profiles = sensor_profiles(readings(spark, base))
    features = ["mean_temp", "min_temp", "max_temp", "std_temp"]
    out = kmeans_assign(profiles, features, k=k, seed=seed)
    return out.select("sensor_id", *features, F.col("prediction").alias("cluster"))


def sensor_block_monitor(spark: SparkSession, base: str) -> DataFrame:
    """One summary per ten consecutive readings of a sensor, with its heat alerts: hot
    readings directly after another hot one, also over the edge of a block."""
    rows = readings(spark, base).select("sensor_id", "reading_id",
                                        F.nanvl("temperature", F.lit(None)).alias("temperature"))
    rows = previous(rows, ["sensor_id"], "reading_id", ["temperature"])
    rows = running(rows, ["sensor_id"], "reading_id", F.lit(1), "place", "count", inclusive=False)
    numbered = rows.withColumn("block_no", F.floor(F.col("place") / BLOCK_READINGS) + 1)
    return block_summaries(numbered).where(F.col("size") == BLOCK_READINGS).drop("size")


def block_summaries(rows: DataFrame) -> DataFrame:
    """One row per (sensor_id, block_no) of readings that know the temperature before theirs."""
    alert = (F.col("temperature") >= HOT_CELSIUS) & (F.col("prev_temperature") >= HOT_CELSIUS)
    return rows.groupBy("sensor_id", "block_no").agg(
        F.count("*").alias("size"), F.max("reading_id").alias("last_reading_id"),
        F.avg("temperature").alias("mean_temp"), F.max("temperature").alias("max_temp"),
        F.count_if(alert).alias("alerts"))


# --- Reference SQL (DuckDB dialect) stating what the jobs return ---------------

_SENSOR_WINDOWS_SQL = """
w AS (
  SELECT *, max(ts) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 5000 AS wm
  FROM sensor_readings),
x AS (
  SELECT w.*, s.ws FROM w,
    LATERAL (SELECT (w.ts // 5000) * 5000 - o AS ws FROM (VALUES (0), (5000)) AS t(o)) AS s)"""

SENSOR_COLDEST_WITH_LATENESS_SQL = f"""
WITH {_SENSOR_WINDOWS_SQL},
j AS (
  SELECT * FROM x
  WHERE temperature IS NOT NULL AND (wm IS NULL OR wm < ws + 10000 + 4999))
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 10000) * 1000) AS window_end,
       arg_min(reading_id, (temperature, reading_id)) AS reading_id,
       arg_min(ts, (temperature, reading_id)) AS ts,
       min(temperature) AS temperature
FROM j GROUP BY sensor_id, ws
"""

SENSOR_LATE_READINGS_SQL = """
WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 5000 AS wm
  FROM sensor_readings)
SELECT reading_id, sensor_id, ts, wm AS watermark FROM w
WHERE wm >= (ts // 5000) * 5000 + 10000 + 4999
"""

SENSOR_THRESHOLD_PATTERN_SQL = """
WITH h AS (
  SELECT sensor_id, reading_id, temperature, coalesce(temperature >= 35.0, false) AS hit,
         lag(coalesce(temperature >= 35.0, false))
           OVER (PARTITION BY sensor_id ORDER BY reading_id) AS prev_hit
  FROM sensor_readings)
SELECT sensor_id, reading_id, temperature FROM h WHERE hit AND prev_hit
"""

SENSOR_BLOCK_MONITOR_SQL = """
WITH r AS (
  SELECT sensor_id, reading_id, CASE WHEN NOT isnan(temperature) THEN temperature END AS t FROM sensor_readings),
b AS (
  SELECT sensor_id, reading_id, t, lag(t) OVER w AS before, (row_number() OVER w - 1) // 10 + 1 AS block_no
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_id))
SELECT sensor_id, block_no, max(reading_id) AS last_reading_id, avg(t) AS mean_temp, max(t) AS max_temp,
       count(*) FILTER (t >= 35 AND before >= 35) AS alerts
FROM b GROUP BY sensor_id, block_no HAVING count(*) = 10
"""
