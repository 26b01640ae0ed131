"""Feature assembly and k-means clustering (MLlib)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITER = 100


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns into one feature vector; rows with a NULL feature are skipped."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def _kmeans(k: int, seed: int, features: str = "features") -> KMeans:
    # tol=0 runs Lloyd's iterations until no centre moves (or MAX_ITER), so each
    # centre is the mean of its members when the fit stops.
    return KMeans(k=k, maxIter=MAX_ITER, tol=0.0, seed=seed, featuresCol=features,
                  predictionCol="prediction", distanceMeasure="euclidean")


def kmeans_assign(df: DataFrame, cols: Sequence[str], k: int = 3, seed: int = 7) -> DataFrame:
    """Fit k-means on the rows' feature columns and assign each row to its centre."""
    model = Pipeline(stages=[VectorAssembler(inputCols=list(cols), outputCol="features",
                                             handleInvalid="skip"),
                             _kmeans(k, seed)]).fit(df)
    return model.transform(df).drop("features")


def centre_distances(vec: Column, centres: list[list[float]]) -> Column:
    """Euclidean distance from an array column to each centre, in centre order.

    The centres are a k x d literal (their size is fixed by k and the dimension,
    not by the data), evaluated with built-in higher-order functions.
    """
    lit_centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return F.transform(lit_centres, lambda c: F.sqrt(F.aggregate(
        F.zip_with(vec, c, lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)),
        F.lit(0.0), lambda acc, x: acc + x)))


def kmeans_vectors(df: DataFrame, array_col: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster rows by an array-of-numbers column; adds ``prediction`` and
    ``distances`` (to centres 0..k-1). Rows with a NULL array get NULLs."""
    vecs = df.withColumn("features", array_to_vector(F.col(array_col)))
    fit_rows = vecs.where(F.col(array_col).isNotNull())
    model = _kmeans(k, seed).fit(fit_rows)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    out = model.transform(fit_rows).drop("features")
    out = out.withColumn("distances", centre_distances(F.col(array_col), centres))
    missing = df.where(F.col(array_col).isNull()).withColumn(
        "prediction", F.lit(None).cast("int")).withColumn(
        "distances", F.lit(None).cast("array<double>"))
    return out.unionByName(missing)
