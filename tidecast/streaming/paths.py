"""Purchase-path alerts as streams.

Three queries share one checkpoint root:

1. the rule stream is upserted into a keyed table of rule versions
   (channel, arrival time; the largest ``rule_seq`` wins);
2. rejected behaviour events (no user, no channel, unknown event type) go to
   their own output;
3. accepted events run through keyed state per (user, channel): the open path
   is a map of event-type counts, so state is bounded by the number of event
   types, not by path length. A purchase closes the path and emits it. Each
   micro-batch of closed paths is joined as of its purchase's arrival to the
   rule versions stored so far, filtered by the rule, and written as JSON
   records to the alert topic. Rule changes therefore apply to later purchases
   only, and a restart keeps open paths in the state store.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import (StatefulProcessor, StatefulProcessorHandle,
                                                      TimerValues)
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidecast.plans import actions
from tidecast.sources.keyed import KeyedTable
from tidecast.streaming.jobs import checkpoint_path, stream_table
from tidecast.streaming.stateful import use_rocksdb_state

COUNT_KEY = StructType([StructField("event_type", StringType())])
COUNT_VALUE = StructType([StructField("n", IntegerType())])

CLOSED_PATH = StructType([
    StructField("purchase_seq", LongType()), StructField("user_id", StringType()),
    StructField("channel", StringType()), StructField("purchase_path_length", IntegerType()),
    StructField("counts_json", StringType()), StructField("purchase_at", TimestampType()),
])


class PathCounter(StatefulProcessor):
    """Counts the open path's events per type; a purchase emits and clears it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("counts", COUNT_KEY, COUNT_VALUE)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        user_id, channel = key
        batch = pd.concat(list(rows)).sort_values("seq")
        counts = {k[0]: v[0] for k, v in self.counts.iterator()}
        out = []
        for r in batch[["seq", "event_type", "arrived_at"]].itertuples(index=False):
            counts[r.event_type] = counts.get(r.event_type, 0) + 1
            if r.event_type == "PURCHASE":
                out.append({"purchase_seq": int(r.seq), "user_id": user_id, "channel": channel,
                            "purchase_path_length": int(sum(counts.values())),
                            "counts_json": json.dumps(counts, sort_keys=True),
                            "purchase_at": r.arrived_at})
                counts = {}
        self.counts.clear()
        for event_type, n in counts.items():
            self.counts.updateValue((event_type,), (int(n),))
        yield pd.DataFrame(out, columns=[f.name for f in CLOSED_PATH.fields])

    def close(self) -> None:
        pass


def closed_paths_stream(events: DataFrame) -> DataFrame:
    """Closed paths of the accepted events, one row per closing purchase."""
    accepted = actions.accepted_actions(events).select(
        "user_id", "channel", "seq", "event_type", "arrived_at")
    return accepted.groupBy("user_id", "channel").transformWithStateInPandas(
        statefulProcessor=PathCounter(), outputStructType=CLOSED_PATH,
        outputMode="Append", timeMode="None")


def run_purchase_paths(spark: SparkSession, base: str, out: str,
                       checkpoint: str | None = None) -> list[StreamingQuery]:
    """Start the rule, reject and alert queries on the stored tables."""
    return start_purchase_paths(spark, stream_table(spark, base, "user_actions"),
                                stream_table(spark, base, "channel_rules"), out, checkpoint)


def start_purchase_paths(spark: SparkSession, events: DataFrame, rule_changes: DataFrame, out: str,
                         checkpoint: str | None = None) -> list[StreamingQuery]:
    """Start the rule, reject and alert queries; alerts land in ``out/alerts`` as JSON
    records, rejected events in ``out/rejects``, rules without a channel in
    ``out/rule_rejects``, rule versions in ``out/_rules``.

    Streams of JSON records are decoded first, by ``actions.events_from_records`` and
    ``actions.rules_from_records``."""
    use_rocksdb_state(spark)
    root = checkpoint_path(spark, "purchase_paths", checkpoint)
    rules = KeyedTable(spark, os.path.join(out, "_rules"), ["channel", "arrived_at"], ["rule_seq"])

    def store_rules(batch: DataFrame, batch_id: int) -> None:
        batch.where("channel is null").write.mode("overwrite").parquet(
            os.path.join(out, "rule_rejects", f"batch={batch_id}"))
        rules.upsert(batch.where("channel is not null").select(
            "channel", "arrived_at", "rule_seq", "history_purchase_times", "max_purchase_path_length"), batch_id)

    rule_query = (rule_changes.writeStream.foreachBatch(store_rules)
                  .option("checkpointLocation", os.path.join(root, "rules")).start())
    rule_query.processAllAvailable()

    reject_query = (actions.rejected_actions(events).writeStream.format("parquet")
                    .option("path", os.path.join(out, "rejects"))
                    .option("checkpointLocation", os.path.join(root, "rejects")).start())

    def alert(batch: DataFrame, batch_id: int) -> None:
        paths = batch.withColumn("event_type_counts",
                                 F.from_json("counts_json", "map<string,int>"))
        stored = rules.read()
        if stored is None:
            stored = spark.createDataFrame(
                [], "channel string, arrived_at timestamp, rule_seq long, "
                    "history_purchase_times int, max_purchase_path_length int")
        hits = actions.path_alerts(paths, stored)
        record = F.to_json(F.struct(
            F.col("user_id").alias("userId"), "channel",
            F.col("purchase_path_length").alias("purchasePathLength"),
            F.col("event_type_counts").alias("eventTypeCounts")))
        hits.select("purchase_seq", F.col("user_id").alias("key"), record.alias("value")) \
            .write.mode("overwrite").json(os.path.join(out, "alerts", f"batch={batch_id}"))

    alert_query = (closed_paths_stream(events).writeStream.foreachBatch(alert)
                   .option("checkpointLocation", os.path.join(root, "alerts")).start())
    return [rule_query, reject_query, alert_query]
