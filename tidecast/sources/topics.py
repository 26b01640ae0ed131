"""Broker topics (Kafka) as streams of keyed text records with a record id.

Needs Spark's Kafka connector on the class path. A record is (seq, key, value); the id
travels in the header ``seq``, so that readers can drop what was delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ID_HEADER = "seq"


def reader_options(brokers: str, topic: str, start: str = "earliest",
                   max_records: int | None = None) -> dict[str, str]:
    """Options of a topic reader; ``start`` counts only until a checkpoint exists."""
    options = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "startingOffsets": start,
               "includeHeaders": "true", "failOnDataLoss": "true"}
    return options if max_records is None else {**options, "maxOffsetsPerTrigger": str(max_records)}


def writer_options(brokers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Options of a topic writer that waits until all replicas hold a record."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic, "kafka.acks": "all",
            "checkpointLocation": checkpoint}


def encode_records(records: DataFrame) -> DataFrame:
    """Rows (seq, key, value) as the columns a topic writer takes."""
    header = F.struct(F.lit(ID_HEADER).alias("key"), F.col("seq").cast("string").cast("binary").alias("value"))
    return records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          F.array(header).alias("headers"))


def decode_records(messages: DataFrame) -> DataFrame:
    """Rows (seq, key, value, arrived_at) of a topic's messages; ``seq`` is NULL without its header."""
    ids = F.filter("headers", lambda h: h["key"] == ID_HEADER)
    return messages.select(F.get(ids, F.lit(0))["value"].cast("string").try_cast("long").alias("seq"),
                           F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                           F.col("timestamp").alias("arrived_at"))


def read_records(spark: SparkSession, brokers: str, topic: str, **options) -> DataFrame:
    """Stream of a topic's records (seq, key, value, arrived_at)."""
    return decode_records(spark.readStream.format("kafka")
                          .options(**reader_options(brokers, topic, **options)).load())


def write_records(records: DataFrame, brokers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Start writing a stream of records (seq, key, value) to a topic, each at least once."""
    return (encode_records(records).writeStream.format("kafka")
            .options(**writer_options(brokers, topic, checkpoint)).start())
