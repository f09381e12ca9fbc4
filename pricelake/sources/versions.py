"""Tables that are replaced as a whole, and stay readable while that happens.

Every write goes to a folder of its own inside the table's path. Only then a
small record in ``_commits`` names this folder as the table's current version.
A job that is stopped while writing leaves the table as it was. Older versions
stay until someone deletes their folders; nothing reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .parquet import read_if_present

COMMIT_SCHEMA = "number long, folder string, source string, committed_at timestamp"


class NoSuchTable(FileNotFoundError):
    """Raised when a table was never written."""


def _commits(spark: SparkSession, path: str) -> DataFrame:
    found = read_if_present(spark, f"{path}/_commits", COMMIT_SCHEMA)
    return spark.createDataFrame([], COMMIT_SCHEMA) if found is None else found


def replace_table(spark: SparkSession, df: DataFrame, path: str, source: str | None = None) -> DataFrame:
    """Write a new version of the table, make it the current one, and return it as written.

    ``source`` says what the rows were made from, for `current_table`. ``df``
    may read the version that it replaces.
    """
    folder = f"_version-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(f"{path}/{folder}")
    number = _commits(spark, path).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    record = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"),
                                   F.lit(source).cast("string").alias("source"), F.current_timestamp().alias("committed_at"))
    record.coalesce(1).write.mode("append").parquet(f"{path}/_commits")
    return spark.read.parquet(f"{path}/{folder}")


def find_table(spark: SparkSession, path: str, source: str | None = None) -> DataFrame | None:
    """The current version, or the newest one made from ``source``; None if there is none."""
    commits = _commits(spark, path)
    newest = (commits if source is None else commits.where(F.col("source") == source)).orderBy(F.desc("number"), "folder").first()
    return None if newest is None else spark.read.parquet(f"{path}/{newest['folder']}")


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table; one that was never written is an error."""
    found = find_table(spark, path)
    if found is None:
        raise NoSuchTable(f"no table has been written to {path}")
    return found
