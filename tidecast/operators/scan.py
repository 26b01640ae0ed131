"""Ordered scans per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a key holding a third of the rows becomes a single-task funnel, and a
scan with no key at all (a stream-wide watermark) runs in one task. The scans
here cut each key's rows into blocks of the order column (``seq div block``):

1. the running value inside each ``(key, block)`` is a window over that block;
2. each block's total is a grouped aggregate of the window's output, which is
   already partitioned by ``(key, block)`` and needs no new shuffle;
3. the carry into each block is a window over the block totals of the key,
   which has one row per block, not per event;
4. the carry joins back on ``(key, block)`` and combines with step 1.

Order columns must be integral (arrival offsets, sequence numbers, epoch ms) and
unique within a key. NULL keys form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order-column values per block. Each key's block totals are scanned in one task,
# so a block should hold enough rows that a key has at most about a million
# blocks: the default suits tables up to ~10^10 rows; larger deployments raise it
# through the session setting ``tidecast.scan.blockRows``.
DEFAULT_BLOCK = 1 << 14
BLOCK_SETTING = "tidecast.scan.blockRows"


def block_rows(df: DataFrame, block: int | None) -> int:
    """The block size: the argument, else the session setting, else the default."""
    if block is not None:
        return block
    return int(df.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK)))

_PARTIAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, carry: Column, inner: Column) -> Column:
    if how in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
    if how == "max":
        return F.greatest(carry, inner)
    return F.least(carry, inner)


def _block(order: str, block: int) -> Column:
    """Block of the order value, named by its first value: exact, monotone in order."""
    c = F.col(order).cast("long")
    return c - F.pmod(c, F.lit(block).cast("long"))


def _join_carry(d: DataFrame, carries: DataFrame, keys: list[str], blk: str) -> DataFrame:
    """Null-safe join of per-block carries back to the rows."""
    renamed = carries
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_c_{k}")
    renamed = renamed.withColumnRenamed(blk, f"_c_{blk}")
    cond = [d[k].eqNullSafe(renamed[f"_c_{k}"]) for k in keys] + [d[blk] == renamed[f"_c_{blk}"]]
    joined = d.join(renamed, on=cond, how="left")
    return joined.drop(*[f"_c_{k}" for k in keys], f"_c_{blk}")


def running_many(df: DataFrame, keys: Sequence[str], order: str,
                 specs: Sequence[tuple[str | Column, str, str]], inclusive: bool = True,
                 block: int | None = None, last_flag: str | None = None) -> DataFrame:
    """Add one running aggregate per ``(value, out, how)`` in ``specs``: the ``how``
    (sum, count, max, min) of ``value`` over the rows of the same key up to this
    row in ``order`` (``inclusive``) or strictly before it.

    With no keys the scan runs over the whole table, still split into blocks.
    Sums and counts of nothing are 0; a max or min of nothing is NULL. With
    ``last_flag``, that column marks each key's last row (from the block totals,
    without another pass over the rows).
    """
    keys = list(keys)
    blk = "_scan_blk"
    end = Window.currentRow if inclusive else -1
    d = df.withColumn(blk, _block(order, block_rows(df, block)))
    w_in = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    totals_aggs, carry_cols = [], []
    for i, (value, _out, how) in enumerate(specs):
        value = F.col(value) if isinstance(value, str) else value
        d = d.withColumn(f"_scan_v{i}", value)
        d = d.withColumn(f"_scan_in{i}", _PARTIAL[how](f"_scan_v{i}").over(w_in))
        totals_aggs.append(_PARTIAL[how](f"_scan_v{i}").alias(f"_scan_tot{i}"))
    if last_flag:
        totals_aggs.append(F.max(order).alias("_scan_blk_last"))
    totals = d.groupBy(*keys, blk).agg(*totals_aggs)
    w_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    for i, (_value, _out, how) in enumerate(specs):
        carry_cols.append(_MERGE[how](f"_scan_tot{i}").over(w_blocks).alias(f"_scan_carry{i}"))
    if last_flag:
        whole = Window.partitionBy(*keys).orderBy(blk).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        carry_cols.append(F.max("_scan_blk_last").over(whole).alias("_scan_key_last"))
    carries = totals.select(*keys, blk, *carry_cols)
    joined = _join_carry(d, carries, keys, blk)
    drops = [blk]
    if last_flag:
        joined = joined.withColumn(last_flag, F.col(order) == F.col("_scan_key_last"))
        drops.append("_scan_key_last")
    for i, (_value, out, how) in enumerate(specs):
        joined = joined.withColumn(out, _combine(how, F.col(f"_scan_carry{i}"), F.col(f"_scan_in{i}")))
        drops += [f"_scan_v{i}", f"_scan_in{i}", f"_scan_carry{i}"]
    return joined.drop(*drops)


def running(df: DataFrame, keys: Sequence[str], order: str, value: str | Column,
            out: str, how: str = "sum", inclusive: bool = True,
            block: int | None = None) -> DataFrame:
    """One running aggregate; see :func:`running_many`."""
    return running_many(df, keys, order, [(value, out, how)], inclusive, block)


def previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
             prefix: str = "prev_", block: int | None = None,
             keep_block: str | None = None) -> DataFrame:
    """Add ``prefix + c`` for each column ``c``: its value on the previous row of the
    same key in ``order`` (NULL on a key's first row), plus ``prefix + 'exists'``.

    Inside a block this is ``lag``; the first row of a block takes the last row
    of the nearest earlier block of its key. With ``keep_block`` the block column
    stays under that name, so a following window over ``(key, block)`` reuses the
    partitioning instead of shuffling again.
    """
    keys, cols = list(keys), list(cols)
    blk, last, carry = keep_block or "_prev_blk", "_prev_last", "_prev_carry"
    d = df.withColumn(blk, _block(order, block_rows(df, block)))
    w_in = Window.partitionBy(*keys, blk).orderBy(order)
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    d = d.withColumn("_prev_row", packed).withColumn("_prev_in", F.lag("_prev_row").over(w_in))
    d = d.withColumn("_prev_first", F.row_number().over(w_in) == 1)
    lasts = d.groupBy(*keys, blk).agg(F.max_by("_prev_row", F.col(order)).alias(last))
    w_blocks = Window.partitionBy(*keys).orderBy(blk)
    carries = lasts.select(*keys, blk, F.lag(last).over(w_blocks).alias(carry))
    joined = _join_carry(d, carries, keys, blk)
    chosen = F.when(F.col("_prev_first"), F.col(carry)).otherwise(F.col("_prev_in"))
    joined = joined.withColumn("_prev_pick", chosen)
    outs = [F.col("_prev_pick")[c].alias(prefix + c) for c in cols]
    kept = [blk] if keep_block else []
    return joined.select(*df.columns, *kept, *outs,
                         F.col("_prev_pick").isNotNull().alias(prefix + "exists"))
