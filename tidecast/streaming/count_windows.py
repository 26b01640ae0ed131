"""Count windows of a stream: every so many rows of a key, whatever their times.

The rows of a window that isn't full yet wait in the state store, which the query's checkpoint
covers. So a restart in the middle of a window neither loses nor repeats it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)

from tidecast.plans import sensors
from tidecast.plans.orders import PENDING_TTL_MS
from tidecast.streaming.jobs import checkpoint_path, stream_table
from tidecast.streaming.stateful import use_rocksdb_state

ROW = "seq long, time_ms long, value double"


class CountWindows(StatefulProcessor):
    """Emits the rows of each full window, each with the value of the key's row before it.

    With ``expiry_ms``, a row joins the open window only if its time is at most that much later
    than the window's last row; otherwise the open window is thrown away and the row starts
    a new one. A timer clears what no row can join any more.
    """

    def __init__(self, key: str, size: int, expiry_ms: int | None = None) -> None:
        self.key, self.size, self.expiry_ms = key, size, expiry_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", ROW)
        self.past = handle.getValueState("past", "windows long, value double")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows)).sort_values("seq")
        windows, last = self.past.get() if self.past.exists() else (0, None)
        waiting = list(self.open.get())
        if self.expiry_ms is not None and waiting:
            self.handle.deleteTimer(waiting[-1][1] + self.expiry_ms)
        full = []
        for seq, time, value in zip(new["seq"].tolist(), new["time_ms"].tolist(), new["value"].tolist()):
            value = None if value != value else value  # NULL comes as NaN
            if self.expiry_ms is not None and waiting and time - waiting[-1][1] > self.expiry_ms:
                waiting = []
            waiting.append((seq, time, value))
            if len(waiting) == self.size:
                windows += 1
                for s, _, v in waiting:
                    full.append((key[0], windows, s, v, last))
                    last = v
                waiting = []
        self.past.update((windows, last))
        if waiting:
            self.open.put(waiting)
            if self.expiry_ms is not None:
                self.handle.registerTimer(waiting[-1][1] + self.expiry_ms)
        else:
            self.open.clear()
        yield pd.DataFrame(full, columns=[self.key, "window_no", "seq", "value", "value_before"])

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.open.clear()
        yield pd.DataFrame([], columns=[self.key, "window_no", "seq", "value", "value_before"])

    def close(self) -> None:
        pass


def count_windows(rows: DataFrame, key: str, size: int, expiry_ms: int | None = None,
                  delay: str = "10 minutes") -> DataFrame:
    """Rows of all full windows in a stream of (``key``, seq, time_ms, value).

    Returns ``key``, window_no (from 1), seq, value and value_before. Rows of a key count in the
    order of ``seq``, which must not fall from one micro-batch to the next. ``delay`` is how
    far behind a row's time may be; it matters only with ``expiry_ms``.
    """
    use_rocksdb_state(rows.sparkSession)
    columns = [key, "seq", "time_ms", "value"]
    mode = "None"
    if expiry_ms is not None:
        rows = rows.withColumn("event_time", F.timestamp_millis("time_ms")).withWatermark("event_time", delay)
        columns, mode = [*columns, "event_time"], "EventTime"
    return rows.select(*columns).groupBy(key).transformWithStateInPandas(
        statefulProcessor=CountWindows(key, size, expiry_ms), outputMode="Append", timeMode=mode,
        outputStructType=f"{key} string, window_no long, seq long, value double, value_before double")


def block_monitor_stream(spark: SparkSession, base: str, out: str, checkpoint: str | None = None) -> StreamingQuery:
    """One summary per ten readings of a sensor, written once the tenth has arrived."""
    readings = stream_table(spark, base, "sensor_readings").select(
        "sensor_id", F.col("reading_id").alias("seq"), F.col("ts").alias("time_ms"), F.col("temperature").alias("value"))

    def summarise(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("sensor_id", F.col("window_no").alias("block_no"), F.col("seq").alias("reading_id"),
                            F.col("value").alias("temperature"), F.col("value_before").alias("prev_temperature"))
        sensors.block_summaries(rows).drop("size").write.mode("overwrite").parquet(
            os.path.join(out, f"batch={batch_id}"))

    return (count_windows(readings, "sensor_id", sensors.BLOCK_READINGS).writeStream.foreachBatch(summarise)
            .option("checkpointLocation", checkpoint_path(spark, "sensor_blocks", checkpoint)).start())


def order_pairs_stream(spark: SparkSession, base: str, out: str, expiry_ms: int | None = PENDING_TTL_MS,
                       checkpoint: str | None = None) -> StreamingQuery:
    """Mean price of every two big orders of a user; a pending order may expire."""
    big = stream_table(spark, base, "order_events").where("side = 'big' AND user_id IS NOT NULL").select(
        "user_id", "seq", F.col("order_time").alias("time_ms"), F.col("price").cast("double").alias("value"))

    def average(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("user_id", "window_no").agg(
            F.min("seq").alias("first_seq"), F.expr("cast(sum(value) as bigint) div 2").alias("avg_price")
        ).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    return (count_windows(big, "user_id", 2, expiry_ms).writeStream.foreachBatch(average)
            .option("checkpointLocation", checkpoint_path(spark, "order_pairs", checkpoint)).start())
