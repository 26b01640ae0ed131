"""Payments converted at the rate valid at payment time, as a stream.

Payments and rate versions arrive on two streams. A payment can only be
converted once no rate version at or before its time can still arrive, so it is
held until the watermark (the latest time seen on either stream minus an
allowed delay) passes it. Each micro-batch:

1. upserts its rate versions into a keyed version table;
2. adds its payments to the held payments of the previous batch;
3. converts the held payments at or before the new watermark with the batch
   as-of join against all stored versions and appends them;
4. writes the rest as the held set of this batch, and the watermark.

Held payments and the watermark are written per batch id, so a replayed batch
rewrites the same files, and a restart resumes from the last batch's held set.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tidecast.functions.times import epoch_ms
from tidecast.plans.payments import convert_payments
from tidecast.sources.keyed import KeyedTable
from tidecast.streaming.jobs import checkpoint_path, stream_table

PAYMENT_SCHEMA = "payment_id long, amount long, currency string, paid_at timestamp"
RATE_SCHEMA = "currency string, rate long, valid_from timestamp, valid_ms long"


def _tagged(spark: SparkSession, base: str) -> DataFrame:
    pay = stream_table(spark, base, "fx_payments").select(
        F.lit("payment").alias("kind"), "payment_id", "amount", "currency", "paid_at",
        F.lit(None).cast("long").alias("rate"), F.lit(None).cast("timestamp").alias("valid_from"))
    rates = stream_table(spark, base, "fx_rates").select(
        F.lit("rate").alias("kind"), F.lit(None).cast("long").alias("payment_id"),
        F.lit(None).cast("long").alias("amount"), "currency",
        F.lit(None).cast("timestamp").alias("paid_at"), "rate", "valid_from")
    return pay.unionByName(rates)


def _last_state(spark: SparkSession, out: str) -> tuple[int, int | None]:
    """(last batch id, its watermark in ms) from the watermark log."""
    try:
        log = spark.read.json(os.path.join(out, "_watermark"))
    except AnalysisException:
        return -1, None
    if "batch" not in log.columns:
        return -1, None
    row = log.orderBy(F.desc("batch")).select("batch", "watermark_ms").first()
    return (int(row["batch"]), row["watermark_ms"]) if row else (-1, None)


def convert_stream(spark: SparkSession, base: str, out: str, delay_ms: int = 600_000,
                   checkpoint: str | None = None) -> StreamingQuery:
    """Convert payments to yen once the watermark passes them; results land in
    ``out/converted/batch=<id>``."""
    # Versions at the same instant are copies; the order column only breaks the tie.
    versions = KeyedTable(spark, os.path.join(out, "_rates"), ["currency", "valid_ms"], ["rate"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        last_batch, last_wm = _last_state(spark, out)
        if batch_id <= last_batch:
            return
        batch = batch.persist()
        try:
            rates = batch.where(F.col("kind") == "rate").select(
                "currency", "rate", "valid_from", epoch_ms("valid_from").alias("valid_ms"))
            versions.upsert(rates, batch_id)
            new = batch.where(F.col("kind") == "payment").select(
                "payment_id", "amount", "currency", "paid_at")
            held = new
            if last_batch >= 0:
                held = spark.read.schema(PAYMENT_SCHEMA).parquet(
                    os.path.join(out, "_held", f"batch={last_batch}")).unionByName(new)
            seen = batch.select(F.greatest(epoch_ms("paid_at"), epoch_ms("valid_from")).alias("t")) \
                .agg(F.max("t")).first()[0]
            candidates = [x for x in (last_wm, None if seen is None else seen - delay_ms)
                          if x is not None]
            wm = max(candidates) if candidates else None
            ready_cond = F.lit(False) if wm is None else epoch_ms("paid_at") <= F.lit(wm)
            ready = held.where(ready_cond)
            stored = versions.read(rates.schema)
            if stored is not None:
                converted = convert_payments(ready, stored.select("currency", "rate", "valid_from"))
                converted.select("payment_id", "currency", "amount", "rate", "jpy_amount") \
                    .write.mode("overwrite").parquet(os.path.join(out, "converted",
                                                                  f"batch={batch_id}"))
            held.where(~ready_cond | F.col("paid_at").isNull()).write.mode("overwrite").parquet(
                os.path.join(out, "_held", f"batch={batch_id}"))
            spark.createDataFrame([(wm,)], "watermark_ms long").coalesce(1).write.mode(
                "overwrite").json(os.path.join(out, "_watermark", f"batch={batch_id}"))
        finally:
            batch.unpersist()

    return (_tagged(spark, base).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_path(spark, "fx_convert", checkpoint))
            .start())
