"""Shared pieces of the jobs: source tables and lazily built silver and gold rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.silver import gold_features, silver_rows
from ..schemas import GOLD_COLUMNS
from ..session import source_lake
from ..sources.tables import read_table
from ..sources.versions import current_table, find_table, replace_table

SILVER_TABLE = "silver/order_lines_reviewed"
GOLD_TABLE = "gold/price_features"
#: The source tables that silver and gold are made of.
SOURCES = ("order_headers", "order_lines", "product_catalog", "order_reviews")


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """The named source tables of a folder, in order."""
    return [read_table(spark, tables_dir, n) for n in names]


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows computed from the source tables (not written)."""
    orders, lines, products, reviews = tables(spark, tables_dir, *SOURCES)
    return silver_rows(orders, lines, products, reviews)


def gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows computed from the source tables (not written)."""
    return gold_features(silver_rows(*tables(spark, tables_dir, *SOURCES), columns=GOLD_COLUMNS))


def source_version(spark: SparkSession, tables_dir: str) -> str | None:
    """Digest of the names, sizes and times of the source tables' files; None if they are not Parquet tables."""
    paths = [f"{tables_dir}/{name}.parquet" for name in SOURCES]
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    mark = F.xxhash64("path", "length", "modificationTime")
    return files.agg(F.concat_ws("-", F.hex(F.bit_xor(mark)), F.count("*"))).first()[0]


def gold(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The gold table of the source folder's lake, the same that `build_gold` writes.

    The training and analysis jobs read gold from storage instead of
    re-running the joins each time.  It is built once for each version of
    the source tables, so changed tables are never answered from an old
    one.  A folder of CSV exports has the gold table that refreshing its
    layers wrote.
    """
    path, version = f"{source_lake(spark, tables_dir, lake)}/{GOLD_TABLE}", source_version(spark, tables_dir)
    if version is None:
        return current_table(spark, path)
    found = find_table(spark, path, version)
    return replace_table(spark, gold_rows(spark, tables_dir), path, version) if found is None else found
