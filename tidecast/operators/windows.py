"""Event-time windows, watermarks and window aggregates on stored logs.

A stream's watermark is the largest event time seen so far minus a delay. On a
stored log the row's watermark is computed from the rows that arrived before it
(smaller arrival offset), with the blocked scan of :mod:`tidecast.operators.scan`
so that the stream-wide maximum never runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.times import floor_ms
from tidecast.operators.scan import block_rows, running


def with_watermark(df: DataFrame, order: str, event_ms: str, delay_ms: int,
                   out: str = "watermark_ms", block: int | None = None,
                   seen_ms: int | None = None) -> DataFrame:
    """Add ``out``: max ``event_ms`` over rows with a smaller ``order``, minus
    ``delay_ms``; NULL for the first rows (nothing seen yet). ``seen_ms`` is the
    largest event time before all of ``df``, where ``df`` continues a log."""
    seen = running(df, [], order, event_ms, "_wm_seen", how="max", inclusive=False, block=block)
    latest = F.greatest("_wm_seen", F.lit(seen_ms).cast("long"))
    return seen.withColumn(out, latest - F.lit(delay_ms)).drop("_wm_seen")


def on_time(watermark_ms: Column, window_end_ms: Column, close_after_ms: int = 0) -> Column:
    """True while the window is open: it closes when the watermark reaches
    ``window_end + close_after_ms`` (allowed lateness minus 1 ms, or 0)."""
    return watermark_ms.isNull() | (watermark_ms < window_end_ms + F.lit(close_after_ms))


def tumbling_start(event_ms: Column | str, size_ms: int) -> Column:
    return floor_ms(event_ms, size_ms)


def sliding_starts(event_ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding the event, latest first."""
    first = floor_ms(event_ms, slide_ms)
    n = size_ms // slide_ms
    return F.array(*[first - F.lit(i * slide_ms) for i in range(n)])


def pv_uv(df: DataFrame, keys: Sequence[str | Column], user: str) -> DataFrame:
    """Page views (non-null users, repeats included) and exact unique visitors.
    The distinct count is planned as a two-phase aggregate on ``(keys, user)``."""
    return df.groupBy(*keys).agg(F.count(user).alias("pv"), F.countDistinct(user).alias("uv"))


def ordered_fold(df: DataFrame, keys: Sequence[str], order: str, text: Column,
                 head: str, sep: str, block: int | None = None) -> DataFrame:
    """``head`` followed by ``sep + text`` for every row of the group in ``order``.

    Rows are first folded per ``(group, block of order)``, then the block pieces
    are joined in order, so no task sorts all rows of a hot group at once.
    """
    keys = list(keys)
    blk = "_fold_blk"
    d = df.withColumn(blk, floor_ms(order, block_rows(df, block)))
    d = d.withColumn("_fold_item", F.struct(F.col(order).alias("o"),
                                            F.concat(F.lit(sep), text).alias("t")))
    pieces = d.groupBy(*keys, blk).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_fold_item")), lambda x: x["t"]),
                     "").alias("_piece"))
    folded = pieces.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct(F.col(blk).alias("b"), F.col("_piece").alias("p")))).alias("_pieces"))
    return folded.select(*keys, F.concat(F.lit(head), F.array_join(
        F.transform("_pieces", lambda x: x["p"]), "")).alias("folded"))
