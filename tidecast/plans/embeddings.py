"""Vector jobs: k-means over embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.cluster import kmeans_vectors
from tidecast.sources.tables import read_table


def kmeans_embeddings(spark: SparkSession, base: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Each embedding's cluster (k = 3) and its distances to all centres."""
    emb = read_table(spark, base, "embeddings").select("vec_id", "label", "embedding")
    out = kmeans_vectors(emb, "embedding", k=k, seed=seed)
    return out.select("vec_id", "label", F.col("prediction").cast("int").alias("prediction"),
                      "distances")
