"""Per-key sequence operators: greedy pairing, count windows, consecutive patterns.

All take an explicit arrival order column that is unique within a key; a
DataFrame has no arrival order of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.scan import previous, running
from tidecast.session import cut_lineage


def greedy_pairs(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                 can_pair: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
                 block: int | None = None, with_heads: bool = True) -> DataFrame:
    """Pair rows the way a one-slot waiting state does, without a per-key state machine.

    Rows of a key are read in ``order``; a row pairs with the waiting row when
    ``can_pair(waiting, row)`` holds, and nothing waits afterwards; otherwise it
    becomes the waiting row. The state after row i is one bit, ``waits_i``: it is
    reset to 1 when row i cannot pair with row i-1 (or is the key's first row)
    and otherwise flips (``waits_i = not waits_(i-1)``). Row i closes a pair
    exactly when ``waits_i`` is 0.

    The bit is computed with the blocked scan layout, so a hot key spreads over
    many tasks: inside each ``(key, block)`` the bit follows from the last reset
    in the block; a block without a reset flips its entry bit once per row, and
    the entry bit of each block comes from the nearest earlier block with a reset
    (its exit bit) flipped by the parity of the rows in between, all windows over
    one row per block.

    Adds, for each column ``c``, ``prev_c`` (the previous row of the key), and
    ``pair_tail`` (this row closes a pair with the previous row); ``prev_<order>``
    is always included. With ``with_heads`` also ``in_pair`` (the row is in a
    pair), found by joining the pairs' first rows back on ``(key, order)``.
    """
    keys = list(keys)
    cols = list(cols) if order in cols else [*cols, order]
    blk = "_pair_blk"
    d = previous(df, keys, order, cols, prefix="prev_", block=block, keep_block=blk)

    def cur(c: str) -> Column:
        return F.col(c)

    def prv(c: str) -> Column:
        return F.col(f"prev_{c}")

    reset = ~(F.col("prev_exists") & F.coalesce(can_pair(prv, cur), F.lit(False)))
    d = d.withColumn("_reset", reset)
    w = Window.partitionBy(*keys, blk).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_rn", F.row_number().over(w))
    d = d.withColumn("_last_reset", F.max(F.when(F.col("_reset"), F.col("_rn"))).over(upto))
    # Bit from a reset inside the block: 1 at the reset row, flipping on each row after it.
    local = ((F.col("_rn") - F.col("_last_reset")) % 2 == 0)
    d = d.withColumn("_local_waits", F.when(F.col("_last_reset").isNotNull(), local))
    # The block summary, the join back and the pairs' first rows all read these
    # rows; materialise them once instead of recomputing the previous-row scan.
    d = cut_lineage(d)

    summary = d.groupBy(*keys, blk).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("_local_waits", F.col(order)).alias("_exit"))
    wb = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    has_reset = F.col("_exit").isNotNull()
    summary = summary.withColumn("_cum", F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.select(
        *keys, blk,
        F.last(F.when(has_reset, F.col("_exit")), ignorenulls=True).over(wb).alias("_j_exit"),
        F.last(F.when(has_reset, F.col("_cum")), ignorenulls=True).over(wb).alias("_j_cum"),
        (F.col("_cum") - F.col("_n")).alias("_before"))
    entry = F.col("_j_exit") != (((F.col("_before") - F.col("_j_cum")) % 2) == 1)
    summary = summary.select(*keys, blk, entry.alias("_entry"))
    d = _join_on(d, summary, keys, blk)
    from_entry = F.col("_entry") != ((F.col("_rn") % 2) == 1)
    waits = F.coalesce(F.col("_local_waits"), from_entry)
    d = d.withColumn("pair_tail", ~waits)
    if not with_heads:
        return d.drop("_reset", blk, "_rn", "_last_reset", "_local_waits", "_entry", "prev_exists")
    heads = d.where("pair_tail").select(*[F.col(k) for k in keys],
                                        F.col(f"prev_{order}").alias(order)
                                        ).withColumn("_is_head", F.lit(True))
    d = _join_on(d, heads, keys, order)
    d = d.withColumn("in_pair", F.col("pair_tail") | F.coalesce(F.col("_is_head"), F.lit(False)))
    return d.drop("_reset", blk, "_rn", "_last_reset", "_local_waits", "_entry", "_is_head",
                  "prev_exists")


def _join_on(d: DataFrame, other: DataFrame, keys: list[str], extra: str) -> DataFrame:
    """Left join on keys (NULL-safe) and one more column, keeping ``d``'s columns."""
    renamed = other
    for c in [*keys, extra]:
        renamed = renamed.withColumnRenamed(c, f"_o_{c}")
    cond = [d[k].eqNullSafe(renamed[f"_o_{k}"]) for k in keys] + [d[extra] == renamed[f"_o_{extra}"]]
    return d.join(renamed, on=cond, how="left").drop(*[f"_o_{c}" for c in [*keys, extra]])


def count_windows(df: DataFrame, keys: Sequence[str], order: str, value: str, size: int = 2,
                  block: int | None = None) -> DataFrame:
    """Every ``size`` consecutive rows of a key form a window: ``window_no`` (from 1),
    ``total`` and ``rows``. A trailing incomplete window is left out.

    Row numbers come from the blocked running count, so a hot key does not
    funnel into one task; the windows are then a plain grouped aggregate.
    """
    keys = list(keys)
    numbered = running(df, keys, order, F.lit(1), "_cw_rn", how="count", block=block)
    numbered = numbered.withColumn("window_no", ((F.col("_cw_rn") - 1) / size).cast("long") + 1)
    out = numbered.groupBy(*keys, "window_no").agg(
        F.sum(value).alias("total"), F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("rows") == size)


def consecutive_hits(df: DataFrame, keys: Sequence[str], order: str, hit: Column,
                     block: int | None = None) -> DataFrame:
    """Rows that are a hit and whose previous row of the same key is also a hit.

    Matches overlap (three hits in a row give two); a row in between of any
    kind breaks the run. Computed with the blocked previous-row scan.
    """
    d = df.withColumn("_hit", F.coalesce(hit, F.lit(False)))
    d = previous(d, keys, order, ["_hit"], prefix="_p", block=block)
    return d.where(F.col("_hit") & F.coalesce(F.col("_p_hit"), F.lit(False))).drop(
        "_hit", "_p_hit", "_pexists")


def step_sequences(df: DataFrame, keys: Sequence[str], order: str, steps: Sequence[Column], cols: Sequence[str],
                   out: str = "rows", block: int | None = None) -> DataFrame:
    """Rows that end a sequence: adjacent rows of a key, each fulfilling one of ``steps`` in turn.

    Adds ``out``, an array with ``cols`` of the sequence's rows, first to last. Each further
    step takes one blocked previous-row scan, so a hot key still spreads over many tasks.
    """
    own = F.array(F.struct(*cols))
    d = df.withColumn(out, F.when(steps[0], own))
    for step in steps[1:]:
        d = previous(d, keys, order, [out], prefix="_before_", block=block)
        d = d.withColumn(out, F.when(step, F.concat(f"_before_{out}", own))).drop(f"_before_{out}", "_before_exists")
    return d.where(F.col(out).isNotNull())
