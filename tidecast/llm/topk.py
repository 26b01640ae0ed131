"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Every vector component is a term. Candidates are dealt into blocks; within a block each
term has a posting list of the candidates where it isn't zero. A query block walks the
terms, scatters its weighted postings into dense score rows, keeps the k best of each
row by partition selection, and the blocks' winners are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.session import cut_lineage
from tidecast.sources.tables import read_table

SCALE = 1024
TOP = 10
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 1024
_SCORE_ROWS = 128


def quantise(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, as BIGINT."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """True for a vector without NULL, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def _matrix(rows: list) -> np.ndarray:
    """Vectors as rows of one array; shorter ones end in zeros, which score nothing."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def best_in_block(queries: np.ndarray, items: np.ndarray, query_rows: np.ndarray, item_rows: np.ndarray,
                  item_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, item index, score) of each query's k best items; ties go to the smaller id.

    A query never meets the item with its own row number.
    """
    terms = min(queries.shape[1], items.shape[1])
    postings = [(at, items[at, t]) for t in range(terms) for at in [np.flatnonzero(items[:, t])]]
    found = []
    for begin in range(0, len(queries), _SCORE_ROWS):
        part = queries[begin:begin + _SCORE_ROWS]
        scores = np.zeros((len(part), len(items)), dtype=np.int64)
        for t, (at, weight) in enumerate(postings):
            live = np.flatnonzero(part[:, t])
            if len(at) == len(items) and len(live) == len(part):
                scores += part[:, t, None] * weight
            else:
                scores[np.ix_(live, at)] += part[live, t, None] * weight
        for i, row in enumerate(scores):
            others = np.flatnonzero(item_rows != query_rows[begin + i])
            row = row[others]
            if len(row) > k:
                cut = np.partition(row, len(row) - k)[len(row) - k]
                others, row = others[row >= cut], row[row >= cut]
            order = np.lexsort((item_ids[others], -row))[:k]
            found.append((np.full(len(order), begin + i), others[order], row[order]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def search(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The k best matches of every query row among all other rows of ``vectors``.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the query rows. Returns
    query_id, rank (from 1), vec_id and score, the integer inner product of quantised
    vectors. Rows with a NULL id or an unusable vector take no part. Repeated rows are
    rows of their own: each is a match for the other.
    """
    rows = cut_lineage(
        vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select("vec_id", quantise(F.col("embedding"), scale).alias("v"), is_query.alias("query"),
                F.monotonically_increasing_id().alias("row")))
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks, groups = -(-total // CANDIDATE_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    deal = lambda n, salt: F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    items = rows.select(deal(blocks, 1).alias("block"), every(groups).alias("asking"), "row", "vec_id", "v",
                        F.lit(False).alias("query"))
    queries = rows.where("query").select(every(blocks).alias("block"), deal(groups, 2).alias("asking"), "row",
                                         "vec_id", "v", F.lit(True).alias("query"))

    def match(table: pa.Table) -> pa.Table:
        asks = table["query"].to_numpy()
        vec_id, row = table["vec_id"].to_numpy(), table["row"].to_numpy()
        data = _matrix(table["v"].to_pylist())
        q, i, score = best_in_block(data[asks], data[~asks], row[asks], row[~asks], vec_id[~asks], k)
        return pa.table({"row": row[asks][q], "query_id": vec_id[asks][q], "vec_id": vec_id[~asks][i],
                         "score": score.astype(np.int64)})

    winners = items.union(queries).groupBy("block", "asking").applyInArrow(
        match, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (winners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Ten best matches of every hundredth embedding among all others."""
    return search(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT row_number() OVER () AS r, vec_id,
         list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
  FROM embeddings
  WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
p AS (
  SELECT q.r, q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda x: x[1] * x[2])) AS BIGINT) AS score
  FROM v q JOIN v c ON q.r <> c.r WHERE q.vec_id % 100 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY r ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM p QUALIFY rank <= 10
"""
