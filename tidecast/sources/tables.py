"""Parquet tables of the platform, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidecast.session import use_utc


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` below ``base``; column pruning and filters reach the scan.

    With ``spread``, an input that yields fewer splits than the cluster has cores
    is dealt round-robin over all cores before CPU-heavy parsing. Large inputs
    already have more splits than cores and are left as they are.
    """
    use_utc(spark)
    df = spark.read.parquet(table_path(base, name))
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_schema(spark: SparkSession, base: str, name: str):
    """The stored schema, used to declare streaming reads of the same table."""
    return read_table(spark, base, name).schema
