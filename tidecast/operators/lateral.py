"""Lateral table functions: one input row to zero or more output rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lateral_split(df: DataFrame, col: str, sep: str,
                  schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner lateral join with a splitting table function.

    A non-empty value gives one row: the text before the first ``sep`` and the
    text after it, cast to ``schema``'s types (NULL when a cast fails). An empty
    or NULL value gives no row, so its outer row drops out. Runs as ``inline``
    over an array of structs, inside whole-stage code generation.
    """
    (first, first_type), (second, second_type) = schema
    value = F.col(col)
    at = F.instr(value, sep)
    head = F.when(at > 0, F.substring_index(value, sep, 1)).otherwise(value)
    tail = F.when(at > 0, F.expr(f"substr({col}, instr({col}, '{sep}') + {len(sep)})"))
    row = F.struct(head.try_cast(first_type).alias(first), tail.try_cast(second_type).alias(second))
    rows = F.when(value.isNotNull() & (value != ""), F.array(row)).otherwise(
        F.array().cast(f"array<struct<{first}:{first_type},{second}:{second_type}>>"))
    return df.select("*", F.inline(rows))
