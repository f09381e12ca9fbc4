"""Source tables stored as Parquet under one folder, one table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a source table in a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table; Parquet carries the schema and prunes columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None
                 ) -> DataFrame:
    """Read a source table as a stream of its files, oldest first.

    The table may be a single file or a folder of part files that keeps
    receiving new parts; a glob on the table name covers both.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{table_path(tables_dir, name)}*")
