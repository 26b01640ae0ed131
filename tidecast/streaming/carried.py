"""A small table that every micro-batch hands on to the next one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class Carried:
    """Two folders below ``path`` that batches write in turn.

    A batch reads what the one before it wrote and never changes that, so a batch that failed
    half-way and runs again gives the same result. Only the last two states are ever stored.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path, schema

    def before(self, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left; nothing before the first one."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._slot(batch_id - 1))

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        """Store the state after ``batch_id``; every batch must leave one."""
        rows.write.mode("overwrite").parquet(self._slot(batch_id))

    def _slot(self, batch_id: int) -> str:
        return os.path.join(self.path, f"slot={batch_id % 2}")
