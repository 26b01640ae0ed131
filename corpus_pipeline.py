"""From raw documents to packed training sequences, one written stage after another.

Every stage takes (spark, docs, tables): all rows that its predecessor kept, and the
folder of the input tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidecast.llm import jaccard, mixing, packing, secrets, toxicity
from tidecast.session import checkpoint_root
from tidecast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the toxicity classifier doesn't reject; it learns from ``labels``."""
    model = toxicity.fit(docs, read_table(spark, tables, "labels"))
    return toxicity.score_documents(docs, model).where("not toxic_rejected").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.keep_one_per_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep every document, with its secrets replaced by a mark."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place of every document piece in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared checkpoint folder
    and read again, so a lost executor never repeats an earlier stage."""
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
