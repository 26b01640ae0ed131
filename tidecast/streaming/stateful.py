"""Keyed state for stream-only logic: two-stream order matching with timeouts.

Per order id one row may wait. A row from the other side pairs with it when
their times are at most the timeout apart, and nothing waits afterwards;
otherwise the new row waits and the one waiting before is reported unmatched.
A waiting row is also reported unmatched once the event-time watermark passes
its time plus the timeout. State lives in the state store (RocksDB when the
session selects it) and is checkpointed with the query, so a restart keeps
waiting rows.

Rows reach the processor in micro-batch chunks without order, so each key's
rows are sorted by their arrival offset first.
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
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidecast.plans.orders import MATCH_TIMEOUT_MS
from tidecast.session import checkpoint_root
from tidecast.streaming.jobs import stream_table

WAITING_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("side", StringType()),
    StructField("order_time", LongType()),
])

MATCH_OUTPUT = StructType([
    StructField("kind", StringType()),          # 'pair' or 'unmatched'
    StructField("order_id", StringType()),
    StructField("big_seq", LongType()), StructField("small_seq", LongType()),
    StructField("big_time", LongType()), StructField("small_time", LongType()),
    StructField("seq", LongType()), StructField("side", StringType()),
    StructField("order_time", LongType()),
])


def _pair(order_id: str, a: dict, b: dict) -> dict:
    big, small = (a, b) if a["side"] == "big" else (b, a)
    return {"kind": "pair", "order_id": order_id, "big_seq": big["seq"],
            "small_seq": small["seq"], "big_time": big["order_time"],
            "small_time": small["order_time"], "seq": None, "side": None, "order_time": None}


def _unmatched(order_id: str, r: dict) -> dict:
    return {"kind": "unmatched", "order_id": order_id, "big_seq": None, "small_seq": None,
            "big_time": None, "small_time": None, "seq": r["seq"], "side": r["side"],
            "order_time": r["order_time"]}


class OrderMatcher(StatefulProcessor):
    """One waiting row per order id, with an event-time timer at time + timeout."""

    def __init__(self, timeout_ms: int = MATCH_TIMEOUT_MS):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", WAITING_SCHEMA)

    def _frame(self, out: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(out, columns=[f.name for f in MATCH_OUTPUT.fields])

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        order_id = key[0]
        batch = pd.concat(list(rows)).sort_values("seq")
        current = self.waiting.get() if self.waiting.exists() else None
        w = None if current is None else {"seq": current[0], "side": current[1],
                                          "order_time": current[2]}
        out: list[dict] = []
        for r in batch[["seq", "side", "order_time"]].to_dict("records"):
            r = {"seq": int(r["seq"]), "side": r["side"], "order_time": int(r["order_time"])}
            if (w is not None and w["side"] != r["side"]
                    and abs(r["order_time"] - w["order_time"]) <= self.timeout_ms):
                out.append(_pair(order_id, w, r))
                self.handle.deleteTimer(w["order_time"] + self.timeout_ms)
                w = None
            else:
                if w is not None:
                    out.append(_unmatched(order_id, w))
                    self.handle.deleteTimer(w["order_time"] + self.timeout_ms)
                w = r
                self.handle.registerTimer(r["order_time"] + self.timeout_ms)
        if w is None:
            self.waiting.clear()
        else:
            self.waiting.update((w["seq"], w["side"], w["order_time"]))
        yield self._frame(out)

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        out: list[dict] = []
        if self.waiting.exists():
            seq, side, t = self.waiting.get()
            if t + self.timeout_ms <= expiredTimerInfo.getExpiryTimeInMs():
                out.append(_unmatched(key[0], {"seq": seq, "side": side, "order_time": t}))
                self.waiting.clear()
        yield self._frame(out)

    def close(self) -> None:
        pass


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state of arbitrary size needs the RocksDB state store (it spills to local
    disk and checkpoints incrementally); the default in-memory store cannot hold
    the several column families the processor uses."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def match_stream(orders: DataFrame, delay: str = "60 seconds",
                 timeout_ms: int = MATCH_TIMEOUT_MS) -> DataFrame:
    """Pairs and timed-out rows of the two order streams, tagged by ``kind``."""
    rows = orders.select("seq", "side", "order_id", "order_time",
                         F.timestamp_millis("order_time").alias("event_time"))
    rows = rows.withWatermark("event_time", delay)
    return rows.groupBy("order_id").transformWithStateInPandas(
        statefulProcessor=OrderMatcher(timeout_ms), outputStructType=MATCH_OUTPUT,
        outputMode="Append", timeMode="EventTime")


def run_order_matching(spark: SparkSession, base: str, out: str,
                       checkpoint: str | None = None) -> StreamingQuery:
    """Stream both order sides through the matcher; pairs and unmatched rows go to
    their own outputs (``kind=pair`` and ``kind=unmatched``)."""
    use_rocksdb_state(spark)
    result = match_stream(stream_table(spark, base, "order_events"))
    ckpt = checkpoint or os.path.join(checkpoint_root(spark), "streams", "order_matching")
    return (result.writeStream.format("parquet").partitionBy("kind").option("path", out)
            .option("checkpointLocation", ckpt).start())
