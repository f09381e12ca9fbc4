"""Parquet objects under a prefix and tables stored as several parts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class NoParquetObjects(FileNotFoundError):
    """Raised when a storage prefix holds no Parquet object."""


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other failure is an error."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_parquet_prefix(spark: SparkSession, prefix: str) -> DataFrame:
    """Every ``*.parquet`` object under ``prefix``, at any depth, as one table.

    Other files (CSV copies, markers, text) are ignored.  A prefix without a
    Parquet object is an error rather than an empty table.
    """
    reader = (spark.read.option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.parquet").option("mergeSchema", True))
    try:
        df = reader.parquet(prefix)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise NoParquetObjects(f"no Parquet object under {prefix}") from exc
    if not df.inputFiles():
        raise NoParquetObjects(f"no Parquet object under {prefix}")
    return df


def union_parts(spark: SparkSession, paths: list[str], columns: list[str] | None = None
                ) -> DataFrame:
    """Read table parts whose columns differ as one table, aligned by name.

    A column missing from a part is null for that part's rows.  ``columns``
    fixes the output order; otherwise the merged schema's order is kept.
    """
    if not paths:
        raise ValueError("no parts to read")
    df = spark.read.option("mergeSchema", True).parquet(*paths)
    return df.select(*columns) if columns else df
