"""Top-N per group and result changelogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``.

    ``row_number() <= n`` is planned as a window-group limit, which keeps only
    ``n`` rows per group in each task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def top_distinct_values(df: DataFrame, keys: Sequence[str], value: str, item: str, n: int,
                        rank_col: str = "rank") -> DataFrame:
    """Top ``n`` distinct ``value``s per group, descending, one ``item`` each.

    Items that tie on a value collapse to one (the largest item), as in a ranking
    map keyed by the value.
    """
    collapsed = df.groupBy(*keys, value).agg(F.max(item).alias(item))
    return top_n(collapsed, keys, [F.desc(value)], n, rank_col)


def net_changes(moments: DataFrame, flag: str = "is_add") -> DataFrame:
    """Add and retract rows between two moments in one table, where ``flag`` is true for
    the later one. A row present equally often at both moments is left out."""
    columns = [c for c in moments.columns if c != flag]
    change = F.count_if(flag) - F.count_if(~F.col(flag))
    return (moments.groupBy(*columns).agg(change.alias("_change"))
            .select((F.col("_change") > 0).alias(flag), *columns,
                    F.explode(F.array_repeat(F.lit(0), F.abs("_change").cast("int"))).alias("_copy"))
            .drop("_copy"))


def changelog(before: DataFrame, after: DataFrame, flag: str = "is_add") -> DataFrame:
    """Add and retract rows turning ``before`` into ``after`` (multiset difference)."""
    return net_changes(before.withColumn(flag, F.lit(False)).unionByName(after.withColumn(flag, F.lit(True))), flag)
