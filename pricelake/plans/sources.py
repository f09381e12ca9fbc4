"""Jobs that read tables stored as parts or under a storage prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ORDER_LINES, PRODUCT_CATALOG
from ..sources.parquet import scan_parquet_prefix, union_parts


def order_line_parts(spark: SparkSession, part_paths: list[str]) -> DataFrame:
    """Order lines stored as several parts with differing columns, aligned by name."""
    return union_parts(spark, part_paths, ORDER_LINES.names)


def product_catalog_under(spark: SparkSession, prefix: str) -> DataFrame:
    """The product catalog stored as Parquet objects anywhere under a prefix."""
    return scan_parquet_prefix(spark, prefix).select(*PRODUCT_CATALOG.names)
