"""Text jobs: word counts over document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.sources.tables import read_table

# Separators: every run of characters other than ASCII letters, digits and '_'.
NON_WORD = r"[^a-z0-9_]+"


def words(text: Column, pattern: str = NON_WORD, lowercase: bool = True) -> Column:
    """Tokens of a text: optionally lower-cased, split on ``pattern``, empties dropped."""
    t = F.lower(text) if lowercase else text
    return F.filter(F.split(t, pattern), lambda w: w != "")


def word_count(df: DataFrame, col: str, pattern: str = NON_WORD,
               lowercase: bool = True) -> DataFrame:
    """Occurrences per distinct word; counts combine map-side before the shuffle, so
    frequent words never gather their occurrences in one task."""
    tokens = df.select(F.explode(words(F.col(col), pattern, lowercase)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_documents(spark: SparkSession, base: str) -> DataFrame:
    """Word count over the whole text of every document (repeats included)."""
    return word_count(read_table(spark, base, "documents", spread=True).select("text"), "text")


WORD_COUNT_DOCUMENTS_SQL = """
WITH t AS (
  SELECT unnest(regexp_split_to_array(lower(text), '[^a-z0-9_]+')) AS word
  FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
"""
