"""Streams that SQL can query by name, with computed columns and a watermark."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def declare_stream(rows: DataFrame, name: str, computed: Mapping[str, str] | None = None,
                   watermark: tuple[str, str] | None = None) -> DataFrame:
    """Register a stream as the temporary view ``name`` and return it.

    ``computed`` adds columns by SQL expressions over the stream's own columns. ``watermark``
    names a time column, own or computed, and how far behind its rows may be. Statements over
    the view are streams themselves; their state is cleared by that watermark.
    """
    table = rows.withColumns({column: F.expr(sql) for column, sql in (computed or {}).items()})
    if watermark:
        table = table.withWatermark(*watermark)
    table.createOrReplaceTempView(name)
    return table
