"""Refining jobs: raw CSV exports to bronze, silver and gold tables.

Layout under a lake root: ``bronze/<table>``, ``silver/order_lines_reviewed``
and ``gold/price_features``.  Every write replaces the previous table once it
is complete (see `pricelake.sources.versions`), and each layer is built from
the one written before it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins, silver as silver_ops
from ..operators.silver import gold_features, silver_rows
from ..schemas import MULTILINE_TABLES, SOURCE_SCHEMAS
from ..session import source_lake
from ..sources.csv import header_names, scan_csv
from ..sources.versions import replace_table
from .common import GOLD_TABLE, SILVER_TABLE, silver, source_version, tables

log = logging.getLogger(__name__)

#: The four sources refined into the layers.
LAYER_SOURCES = ["order_headers", "order_lines", "product_catalog", "order_reviews"]


def join_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers attached to their lines; orphans on either side drop out."""
    orders, lines = tables(spark, tables_dir, "order_headers", "order_lines")
    return joins.join_items(orders, lines)


def join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their product attributes (null for unknown products)."""
    lines, products = tables(spark, tables_dir, "order_lines", "product_catalog")
    return joins.join_products(lines, products)


def join_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines times each review of their order (null review columns if none)."""
    lines, reviews = tables(spark, tables_dir, "order_lines", "order_reviews")
    return joins.join_reviews(lines, reviews)


def require_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that carry both a price and a freight value."""
    return silver_ops.require_amounts(*tables(spark, tables_dir, "order_lines"))


def item_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced line's float price and its random 50-80 % cost estimate."""
    return silver_ops.item_cost_estimate(*tables(spark, tables_dir, "order_lines"))


def build_silver(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Write the silver table from the source tables and return it as written."""
    root = source_lake(spark, tables_dir, lake)
    return replace_table(spark, silver(spark, tables_dir), f"{root}/{SILVER_TABLE}")


def build_gold(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Write silver, then the gold table projected from it; return gold as written."""
    root = source_lake(spark, tables_dir, lake)
    version = source_version(spark, tables_dir)
    written_silver = build_silver(spark, tables_dir, root)
    return replace_table(spark, gold_features(written_silver), f"{root}/{GOLD_TABLE}", version)


def raw_path(raw_dir: str, name: str) -> str:
    """A raw export: ``<raw_dir>/<name>.csv``, one file or a folder of parts."""
    return f"{raw_dir.rstrip('/')}/{name}.csv"


def scan_sources(spark: SparkSession, raw_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Read raw CSV exports with their declared schemas."""
    return {n: scan_csv(spark, raw_path(raw_dir, n), SOURCE_SCHEMAS[n], n in MULTILINE_TABLES)
            for n in names}


def scan_csv_sources(spark: SparkSession, raw_dir: str,
                     names: list[str] | None = None) -> DataFrame:
    """Row count and header column names of each raw export, read as typed tables."""
    names = names or LAYER_SOURCES + ["category_names"]
    frames = scan_sources(spark, raw_dir, names)
    parts = []
    for name, df in frames.items():
        header = header_names(spark, raw_path(raw_dir, name))
        if [h.strip() for h in header] != df.columns:
            raise ValueError(f"{name}: header {header} does not match {df.columns}")
        parts.append(df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(h) for h in header]).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_bronze(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Copy each raw table unchanged into ``bronze/<name>``, replacing the old copy."""
    return {name: replace_table(spark, df, f"{root}/bronze/{name}") for name, df in frames.items()}


def refresh_bronze(spark: SparkSession, raw_dir: str, lake: str | None = None) -> DataFrame:
    """Copy the four raw sources to bronze; one row per bronze table with its row count."""
    root = source_lake(spark, raw_dir, lake)
    bronze = write_bronze(spark, scan_sources(spark, raw_dir, LAYER_SOURCES), root)
    out = None
    for name, df in bronze.items():
        part = df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def refresh_layers(spark: SparkSession, raw_dir: str, lake: str | None = None) -> DataFrame:
    """Raw CSV exports to bronze, silver and gold; returns the gold table as written.

    Any failure propagates, so a command-line run exits non-zero.
    """
    root = source_lake(spark, raw_dir, lake)
    bronze = write_bronze(spark, scan_sources(spark, raw_dir, LAYER_SOURCES), root)
    log.info("bronze written under %s", root)
    rows = silver_rows(bronze["order_headers"], bronze["order_lines"], bronze["product_catalog"],
                       bronze["order_reviews"])
    written_silver = replace_table(spark, rows, f"{root}/{SILVER_TABLE}")
    return replace_table(spark, gold_features(written_silver), f"{root}/{GOLD_TABLE}")

