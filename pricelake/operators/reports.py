"""Data-quality and summary reports over the source tables and the training rows.

Aggregations are written so that a hot key (one product can hold a third of
all lines) is pre-aggregated on the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import calendar_day, days_between
from ..functions.numbers import text_to_number
from ..functions.seller import delivery_tier, review_tier
from .cleaning import MAX_DELIVERY_DAYS, MIN_DELIVERY_DAYS


def order_delivery_days(orders: DataFrame) -> DataFrame:
    """Per order: approval and delivery dates and whole days between them."""
    return orders.select(
        "order_id",
        calendar_day("order_approved_at").alias("approved_date"),
        calendar_day("order_delivered_customer_date").alias("delivered_date"),
    ).withColumn("delivery_days", days_between("delivered_date", "approved_date"))


def late_delivery_report(orders: DataFrame) -> DataFrame:
    """Orders whose delivery time the clean-up rejects, with the reason."""
    days = order_delivery_days(orders)
    d = F.col("delivery_days")
    reason = (F.when(d.isNull(), "missing").when(d < MIN_DELIVERY_DAYS, "negative")
              .when(d > MAX_DELIVERY_DAYS, "over_100"))
    return (days.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("order_id", "delivery_days", "reason"))


def orphan_line_report(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order ids of lines whose order is missing from the headers.

    Lines are counted per order first (map-side combine), then the small
    per-order counts are anti-joined with the header keys.
    """
    per_order = lines.groupBy("order_id").agg(F.count("*").alias("lines"),
                                               F.count("price").alias("priced_lines"))
    return per_order.join(orders.select("order_id"), "order_id", "left_anti")


def unknown_product_report(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold in lines but missing from the catalog, with line and order counts.

    Counting per (product, order) first spreads a hot product over many
    tasks; the second level then sums one row per product and task.
    """
    per_order = lines.groupBy("product_id", "order_id").agg(F.count("*").alias("_lines"))
    per_product = per_order.groupBy("product_id").agg(F.sum("_lines").alias("lines"),
                                                      F.count("*").alias("orders"))
    return per_product.join(products.select("product_id"), "product_id", "left_anti")


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """(order, line number) pairs stored more than once, with copies and distinct rows.

    Exact copies are counted per distinct row first, combined on the map side
    so that even a group of copies holding a third of all rows is one row
    per task; the second aggregation then sees one row per distinct line.
    Grouping treats NaN as equal to NaN.
    """
    distinct_rows = lines.groupBy(*lines.columns).agg(F.count("*").alias("_n"))
    return (distinct_rows.groupBy("order_id", "order_item_id")
            .agg(F.sum("_n").alias("copies"), F.count("*").alias("distinct_rows"))
            .filter(F.col("copies") > 1))


def reviews_per_item_fanout(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders whose several reviews multiply their lines in the silver join."""
    line_rows = lines.groupBy("order_id").agg(F.count("*").alias("line_rows"))
    review_rows = (reviews.groupBy("order_id").agg(F.count("*").alias("review_rows"))
                   .filter(F.col("review_rows") >= 2))
    return (line_rows.join(review_rows, "order_id")
            .join(orders.select("order_id"), "order_id", "left_semi")
            .select("order_id", "line_rows", "review_rows",
                    (F.col("line_rows") * F.col("review_rows")).alias("joined_rows")))


def product_line_summary(lines: DataFrame) -> DataFrame:
    """Per product: lines, distinct orders and sellers, priced lines, revenue and mean price.

    Spark plans the distinct counts by expanding each row per distinct
    column and aggregating on (product, value) first, so a hot product is
    spread over many tasks before its final one-row-per-task merge.
    """
    valid = F.col("price").isNotNull() & ~F.isnan("price")
    price = F.when(valid, F.col("price"))
    return lines.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count(price).alias("priced_lines"),
        F.sum(price).alias("revenue"),
        F.avg(price).alias("mean_price"))


def distinct_products_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products and sellers with HyperLogLog++ sketches."""
    return lines.agg(F.approx_count_distinct("product_id", rsd).cast("bigint").alias("products_approx"),
                     F.approx_count_distinct("seller_id", rsd).cast("bigint").alias("sellers_approx"))


def review_score_numbers(reviews: DataFrame) -> DataFrame:
    """Each stored review score text, how it reads as a number, and its row count."""
    return (reviews.groupBy("review_score").agg(F.count("*").alias("reviews"))
            .select("review_score", text_to_number("review_score").alias("score_number"), "reviews"))


def delivery_tier_mix(training: DataFrame) -> DataFrame:
    """Share of fast, standard and slow deliveries per product category."""
    counts = (training.groupBy("product_category_name",
                               delivery_tier("delivery_days").alias("delivery_tier"))
              .agg(F.count("*").alias("rows")))
    per_category = Window.partitionBy("product_category_name")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_category))


def review_tier_mix(training: DataFrame) -> DataFrame:
    """Rows and mean score of excellent, good and low reviews per product category."""
    scored = (training.withColumn("_score", text_to_number("review_score"))
              .filter(F.col("_score").isNotNull()))
    return (scored.groupBy("product_category_name", review_tier("_score").alias("review_tier"))
            .agg(F.count("*").alias("rows"), F.avg("_score").alias("mean_score")))


def stage_counts(loaded: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Row and column counts after loading and after cleaning, as two rows."""
    def stage(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("stage"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))
    return stage("loaded", loaded).unionByName(stage("cleaned", cleaned))


def mean_price_baseline(training: DataFrame) -> DataFrame:
    """Errors of always predicting the mean price: the bar a price model must clear."""
    price = F.col("price").cast("double")
    mean = training.agg(F.avg(price)).first()[0]
    if mean is None:
        return training.agg(F.count("*").alias("rows")).select(
            "rows", *[F.lit(None).cast("double").alias(c) for c in ("mean_price", "mae", "rmse")])
    return training.agg(
        F.count("*").alias("rows"),
        F.lit(mean).alias("mean_price"),
        F.avg(F.abs(price - F.lit(mean))).alias("mae"),
        F.sqrt(F.avg(F.pow(price - F.lit(mean), 2))).alias("rmse"))



def category_names_coverage(products: DataFrame, lines: DataFrame, names: DataFrame) -> DataFrame:
    """Catalog categories (as stored) without an English name, with their products and lines.

    Lines are counted per product first (map-side combined, so a hot product
    is one row per task) and joined to the catalog, which has one row per
    product.
    """
    missing = (products.filter(F.col("product_category_name").isNotNull())
               .join(names.select("product_category_name"), "product_category_name", "left_anti"))
    lines_per_product = lines.groupBy("product_id").agg(F.count("*").alias("_lines"))
    return (missing.join(lines_per_product, "product_id", "left")
            .groupBy("product_category_name")
            .agg(F.count("*").alias("products"),
                 F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines")))
