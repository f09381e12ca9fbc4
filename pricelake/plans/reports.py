"""Data-quality and summary reports over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports, sellers
from .common import tables


def order_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: approval and delivery dates and the whole days between them."""
    return reports.order_delivery_days(*tables(spark, tables_dir, "order_headers"))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose delivery time the clean-up rejects, with the reason."""
    return reports.late_delivery_report(*tables(spark, tables_dir, "order_headers"))


def orphan_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids of lines whose order header is missing (the silver join drops them)."""
    return reports.orphan_line_report(*tables(spark, tables_dir, "order_headers", "order_lines"))


def unknown_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold but missing from the catalog (they reach gold with no category)."""
    return reports.unknown_product_report(*tables(spark, tables_dir, "order_lines", "product_catalog"))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines stored more than once under the same order and line number."""
    return reports.duplicate_line_report(*tables(spark, tables_dir, "order_lines"))


def reviews_per_item_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose several reviews multiply their lines in the silver join."""
    return reports.reviews_per_item_fanout(
        *tables(spark, tables_dir, "order_headers", "order_lines", "order_reviews"))


def product_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: lines, orders, sellers, priced lines, revenue and mean price."""
    return reports.product_line_summary(*tables(spark, tables_dir, "order_lines"))


def distinct_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate numbers of distinct products and sellers in the order lines."""
    return reports.distinct_products_approx(*tables(spark, tables_dir, "order_lines"))


def review_score_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored review score text, its number and how many reviews carry it."""
    return reports.review_score_numbers(*tables(spark, tables_dir, "order_reviews"))


def category_names_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog categories without an English name, with their product and line counts."""
    return reports.category_names_coverage(
        *tables(spark, tables_dir, "product_catalog", "order_lines", "category_names"))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: orders, revenue, freight, delivery time, late deliveries and review score."""
    return sellers.seller_scorecard(*tables(spark, tables_dir, "order_headers", "order_lines", "order_reviews"))


def forecast_seller_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's revenue for the next three months, and the same forecast for the last three."""
    return sellers.forecast_sales(*tables(spark, tables_dir, "order_headers", "order_lines"))
