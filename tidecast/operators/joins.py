"""Dimension joins: lookups, as-of (temporal) joins and range joins.

All lookups take one value per key. Dimensions kept as maps overwrite a repeated
key, so each dimension is reduced to one row per key before it is joined, or
the join would multiply facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tidecast.functions.times import floor_ms

DAY_MS = 86_400_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   cols: Sequence[str]) -> DataFrame:
    """One row per key: ``cols`` of the row with the largest ``order`` (compared in
    sequence). A grouped ``max_by`` that combines partial results before the shuffle."""
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    best = df.groupBy(*keys).agg(F.max_by(packed, order_struct).alias("_latest"))
    return best.select(*keys, *[F.col("_latest")[c].alias(c) for c in cols])


def lookup(facts: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
           defaults: dict[str, object] | None = None) -> DataFrame:
    """Equi-lookup of ``facts`` in a one-row-per-key ``dim``.

    A miss keeps the fact with NULL values (``how="left"``), replaces them with
    ``defaults``, or drops the fact (``how="inner"``). Spark broadcasts ``dim`` where
    its size in bytes allows and shuffles both sides otherwise.
    """
    if not defaults:
        return facts.join(dim, on=list(on), how=how)
    marked = dim.withColumn("_lookup_hit", F.lit(True))
    joined = facts.join(marked, on=list(on), how=how)
    for col, value in defaults.items():
        joined = joined.withColumn(
            col, F.when(F.col("_lookup_hit").isNull(), F.lit(value)).otherwise(F.col(col)))
    return joined.drop("_lookup_hit")


def asof_join(facts: DataFrame, versions: DataFrame, on: Sequence[str], fact_time: str,
              version_time: str, payload: Sequence[str], tiebreak: str | None = None,
              how: str = "left", ttl: int | None = None, bucket: int = DAY_MS) -> DataFrame:
    """Join each fact to the latest version of its key with ``version_time <= fact_time``.

    Times are integral (epoch ms). Versions at the same time keep the one with the
    largest ``tiebreak`` (or any, when they are copies). With ``ttl`` a version
    stops applying ``ttl`` after it was set. ``how`` is ``left`` (a miss gives NULL
    payload) or ``inner`` (a miss drops the fact). Adds ``payload`` columns and
    ``version_time``.

    Plan: facts and versions are lined up by time within ``(key, time bucket)``, where
    a window carries the last version forward. What an earlier bucket leaves behind
    comes from a table with one row per key and non-empty bucket. A hot key spreads
    over its buckets, and the rows handled grow with the input alone, however far
    apart the versions lie.
    """
    on, payload = list(on), list(payload)
    keep = [*on, version_time, *payload] + ([tiebreak] if tiebreak else [])
    known = [F.col(c).isNotNull() for c in (version_time, *on)]
    v = versions.select(*keep).where(reduce(and_, known))
    if tiebreak:
        v = latest_per_key(v, [*on, version_time], [tiebreak], payload)
    else:
        v = v.dropDuplicates([*on, version_time])
    version = F.struct(F.col(version_time).alias("at"), *[F.col(p).alias(f"p{i}") for i, p in enumerate(payload)])
    v = v.select(*on, F.col(version_time).cast("long").alias("_time"), version.alias("_version")).withColumn(
        "_bucket", floor_ms("_time", bucket))

    # Facts without a key or time can't match. A hash of the row spreads them over
    # partitions instead of sending all of them to the NULL key's.
    atomic = [f.name for f in facts.schema.fields
              if not isinstance(f.dataType, (MapType, ArrayType, StructType))]
    spread = F.xxhash64(*[F.col(c) for c in atomic]) if atomic else F.lit(0).cast("long")
    has_key = reduce(and_, [F.col(c).isNotNull() for c in (fact_time, *on)])
    f = facts.select(*on, F.col(fact_time).cast("long").alias("_time"), has_key.alias("_has_key"),
                     F.when(has_key, floor_ms(fact_time, bucket)).otherwise(spread).alias("_bucket"),
                     F.struct(*[F.col(f"`{c}`") for c in facts.columns]).alias("_fact"))

    place = Window.partitionBy(*on, "_bucket").orderBy("_time", F.col("_fact").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lined = (f.unionByName(v, allowMissingColumns=True)
             .withColumn("_inside", F.last("_version", ignorenulls=True).over(place))
             .where(F.col("_fact").isNotNull()))
    last = v.groupBy(*on, "_bucket").agg(F.max_by("_version", "_time").alias("_version"))
    used = f.where("_has_key").select(*on, "_bucket").distinct()
    earlier = Window.partitionBy(*on).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.unionByName(used, allowMissingColumns=True).groupBy(*on, "_bucket")
               .agg(F.first("_version", ignorenulls=True).alias("_version"))
               .select(*on, "_bucket", F.last("_version", ignorenulls=True).over(earlier).alias("_before")))
    found = F.when(F.col("_has_key"), F.coalesce("_inside", "_before"))
    out = lined.join(carried, [*on, "_bucket"], "left").select("_fact", "_time", found.alias("_found"))
    if ttl is not None:
        out = out.withColumn("_found", F.when(F.col("_time") < F.col("_found.at") + ttl, F.col("_found")))
    if how == "inner":
        out = out.where(F.col("_found").isNotNull())
    return out.select(*[F.col(f"_fact.`{c}`").alias(c) for c in facts.columns],
                      *[F.col(f"_found.p{i}").alias(p) for i, p in enumerate(payload)],
                      F.col("_found.at").alias(version_time))


def range_join(points: DataFrame, ranges: DataFrame, value: str, low: str, high: str,
               bin_size: int, constant: bool = False) -> DataFrame:
    """Inner join of each point to every range with ``low < value < high`` (both strict).

    Ranges are cut into bins of ``bin_size`` and joined on the bin: an equi-join
    with the bounds as a residual filter, never a nested loop over all pairs.
    The bin table grows with the total width of the ranges divided by
    ``bin_size``; pick ``bin_size`` near the typical width. ``constant`` marks ranges
    written in the code, whose fixed number allows a broadcast at any input size.
    """
    b = "_range_bin"
    r = ranges.withColumn(b, F.explode(F.sequence(floor_ms(low, bin_size), floor_ms(high, bin_size),
                                                  F.lit(bin_size).cast("long"))))
    r = F.broadcast(r) if constant else r
    p = points.where(F.col(value).isNotNull()).withColumn(b, floor_ms(value, bin_size))
    cond = [p[b] == r[b], p[value] > r[low], p[value] < r[high]]
    joined = p.join(r, on=cond, how="inner")
    return joined.select(*[p[c] for c in points.columns],
                         *[r[c] for c in ranges.columns if c not in points.columns])
