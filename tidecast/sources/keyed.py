"""A keyed Parquet table with last-write-wins upserts.

Rows are spread over hash buckets of the key. An upsert rewrites only the buckets
its changes touch: it reads their current files, merges the changes (per key,
the row with the largest order wins), writes the merged buckets under a new
batch folder and then records the new bucket locations in a manifest version.
Each row keeps its order value, so merging is idempotent and independent of the
order of batches; a batch id already recorded is skipped, so a replayed
micro-batch changes nothing.

Layout below ``path``:
``data/batch=<id>/bucket=<b>/*.parquet`` and ``manifest/batch=<id>/*.json``
(one row per bucket: where its current files are).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidecast.operators.joins import latest_per_key


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order: Sequence[str], buckets: int = 16):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = list(order)
        self.buckets = buckets

    # --- manifest -------------------------------------------------------------------

    def _manifest(self) -> tuple[int, dict[int, int]]:
        """(last applied batch, bucket -> batch holding its current files)."""
        try:
            versions = self.spark.read.json(os.path.join(self.path, "manifest"))
        except AnalysisException:
            return -1, {}
        if "batch" not in versions.columns:
            return -1, {}
        last = versions.agg(F.max("batch")).first()[0]
        if last is None:
            return -1, {}
        rows = versions.where(F.col("batch") == last).select("bucket", "at").collect()
        return int(last), {int(r["bucket"]): int(r["at"]) for r in rows if r["bucket"] >= 0}

    def last_batch(self) -> int:
        return self._manifest()[0]

    def _paths(self, placement: dict[int, int], only: set[int] | None = None) -> list[str]:
        return [os.path.join(self.path, "data", f"batch={at}", f"bucket={b}")
                for b, at in sorted(placement.items()) if only is None or b in only]

    # --- reads and writes -------------------------------------------------------------

    def read(self, schema=None) -> DataFrame | None:
        """Current rows, or None before the first upsert."""
        _last, placement = self._manifest()
        paths = self._paths(placement)
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def upsert(self, changes: DataFrame, batch_id: int) -> bool:
        """Merge ``changes`` (same columns as the table); False if already applied.

        A batch that was applied before a restart is still computed, since a stateful
        stream commits its state only when its plan runs.
        """
        last, placement = self._manifest()
        if batch_id <= last:
            changes.write.format("noop").mode("overwrite").save()
            return False
        cols = [c for c in changes.columns if c not in self.keys]
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets))
        staged = changes.withColumn("_bucket", bucket)
        touched = {int(r[0]) for r in staged.select("_bucket").distinct().collect()}
        merged_input = staged.drop("_bucket")
        current = self._paths(placement, touched)
        if current:
            existing = self.spark.read.schema(changes.schema).parquet(*current)
            merged_input = existing.select(*changes.columns).unionByName(merged_input)
        value_cols = [c for c in cols if c not in self.order]
        order_cols = [c for c in self.order if c not in self.keys]
        merged = latest_per_key(merged_input, self.keys, self.order, [*order_cols, *value_cols])
        merged = merged.withColumn("bucket", bucket)
        out = os.path.join(self.path, "data", f"batch={batch_id}")
        if touched:
            merged.select(*changes.columns, "bucket").write.mode("overwrite") \
                .partitionBy("bucket").parquet(out)
        for b in touched:
            placement[b] = batch_id
        entries = [(b, at) for b, at in sorted(placement.items())] or [(-1, batch_id)]
        manifest = self.spark.createDataFrame(entries, "bucket int, at long")
        manifest.coalesce(1).write.mode("overwrite").json(
            os.path.join(self.path, "manifest", f"batch={batch_id}"))
        return True
