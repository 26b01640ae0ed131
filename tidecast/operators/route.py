"""Split one input into named outputs (side outputs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match_route(df: DataFrame, rules: Sequence[tuple[str, Column]],
                      tag: str = "tag") -> DataFrame:
    """Add ``tag``: the name of the first rule whose predicate holds; rows that match
    no rule are dropped. One pass, no per-output rescans."""
    expr = None
    for name, predicate in rules:
        expr = (F.when(predicate, F.lit(name)) if expr is None
                else expr.when(predicate, F.lit(name)))
    return df.withColumn(tag, expr).where(F.col(tag).isNotNull())


def write_routes(df: DataFrame, path: str, tag: str = "tag", mode: str = "overwrite") -> None:
    """Write each tag to its own output folder (``tag=<name>``) in one job."""
    df.write.mode(mode).partitionBy(tag).parquet(path)
