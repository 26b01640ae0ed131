"""Keep long rows out of a shuffle when their key can't be in the other table.

A bitmap of fixed size marks the hashes of the wanted keys. It never loses a wanted row;
with more keys than bits it merely lets more others through. The join still decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def key_bitmap(wanted: DataFrame, key: str) -> np.ndarray:
    """Bitmap (8 MB) of the BIGINT hashes in column ``key``."""
    place = F.pmod(F.col(key), F.lit(BITS))
    words = (wanted.select(F.floor(place / 64).cast("int").alias("word"), (place % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    bitmap = np.zeros(BITS // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def marked(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which hashes may be among the wanted keys."""
    place = keys % BITS
    return (bitmap[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


def sift(rows: DataFrame, key: str, bitmap: np.ndarray, found: bool = True) -> DataFrame:
    """Rows whose key may be wanted or, with ``found`` false, the ones whose key isn't."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(batch[key].to_numpy(), bitmap) == found))

    return rows.mapInArrow(run, rows.schema)
