"""Text and CSV files, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as one ``value`` column; a socket feed yields the same shape."""
    if not streaming:
        return spark.read.text(path)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",",
             header: bool = False, rejects_column: str | None = None) -> DataFrame:
    """Typed CSV with a declared schema, never inferred.

    Without ``rejects_column`` a malformed line fails the job (``FAILFAST``); with
    it, malformed lines are kept with NULL fields and their text in that column.
    """
    reader = spark.read.schema(schema if not rejects_column
                               else f"{schema}, {rejects_column} string")
    reader = reader.option("sep", sep).option("header", str(header).lower())
    if rejects_column:
        reader = reader.option("mode", "PERMISSIVE").option(
            "columnNameOfCorruptRecord", rejects_column)
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path)


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One text line per row of a single string column."""
    df.write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", num_files: int | None = None,
              header: bool = False, mode: str = "overwrite") -> None:
    """CSV without header by default; ``num_files`` narrows the output only on request
    (one file means one writing task, so use it for small results)."""
    out = df.coalesce(num_files) if num_files else df
    out.write.mode(mode).option("sep", sep).option("header", str(header).lower()).csv(path)
