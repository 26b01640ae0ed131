"""Running totals within groups of any size, and names for helper columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 50_000


def running_total(df: DataFrame, group: str, bucket: str, order: Sequence[str], value: str,
                  out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows that come earlier in the same group.

    Rows are ordered by ``bucket`` and then by ``order``. Only one bucket of one group
    is ever sorted in a task; whole buckets are summed first and carried over, so a
    group that holds most of the rows still spreads over many tasks. ``df`` is read
    twice; ``group`` and ``bucket`` must not be NULL.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
               .select(group, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    inside = (Window.partitionBy(group, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn(out, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, [group, bucket]).withColumn(out, F.col(out) + F.col("_offset"))
            .drop("_offset"))


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores appended as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found
