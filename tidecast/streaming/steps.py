"""Sequences of different steps in a stream: adjacent rows of a key that fulfil one condition each."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from tidecast.functions.times import epoch_ms
from tidecast.plans import shop_reports
from tidecast.streaming.jobs import checkpoint_path, stream_table
from tidecast.streaming.stateful import use_rocksdb_state


class Steps(StatefulProcessor):
    """Finds ``count`` adjacent rows whose ``steps`` have bit 0, bit 1 and so on.

    The state holds a key's last ``count`` - 1 rows, and those that arrived at the same time as
    the last one: a row with the content of one of them was sent again and is left out.
    """

    def __init__(self, keys: list[str], count: int) -> None:
        self.keys, self.count = keys, count

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rows = handle.getListState("rows", "seq long, at_ms long, steps int, content long")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows)).sort_values("seq")
        last, found = [tuple(r) for r in self.rows.get()], []
        for row in zip(*(new[c].tolist() for c in ("seq", "at_ms", "steps", "content"))):
            if any(r[1] == row[1] and r[3] == row[3] for r in last):
                continue
            last.append(row)
            tail = last[-self.count:]
            if len(tail) == self.count and all(r[2] >> i & 1 for i, r in enumerate(tail)):
                found.append((*key, [r[0] for r in tail], [r[1] for r in tail]))
            last = [r for i, r in enumerate(last) if len(last) - i < self.count or r[1] == row[1]]
        self.rows.put(last)
        yield pd.DataFrame(found, columns=[*self.keys, "seqs", "times_ms"])

    def close(self) -> None:
        pass


def direct_purchase_stream(spark: SparkSession, base: str, out: str, checkpoint: str | None = None) -> StreamingQuery:
    """Direct purchases as they happen; a restart keeps begun sequences."""
    use_rocksdb_state(spark)
    events = shop_reports.events_with_product(stream_table(spark, base, "user_actions"))
    steps = [F.when(F.col("event_type") == kind, 1 << i).otherwise(0)
             for i, kind in enumerate(shop_reports.DIRECT_STEPS)]
    rows = events.select("user_id", "product_id", "seq", epoch_ms("arrived_at").alias("at_ms"),
                         sum(steps[1:], steps[0]).alias("steps"),
                         F.xxhash64(*shop_reports.EVENT_CONTENT).alias("content"))
    found = rows.groupBy("user_id", "product_id").transformWithStateInPandas(
        statefulProcessor=Steps(["user_id", "product_id"], len(steps)), outputMode="Append", timeMode="None",
        outputStructType="user_id string, product_id int, seqs array<long>, times_ms array<long>")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("seqs")[2].alias("purchase_seq"), F.col("seqs")[1].alias("cart_seq"),
                     F.col("seqs")[0].alias("view_seq"), "user_id", "product_id",
                     F.timestamp_millis(F.col("times_ms")[0]).alias("viewed_at"),
                     F.timestamp_millis(F.col("times_ms")[2]).alias("purchased_at")
                     ).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    return (found.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_path(spark, "direct_purchases", checkpoint)).start())
