"""Declared schemas of the marketplace tables and the layers built from them."""

from pyspark.sql.types import (BinaryType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


ORDER_HEADERS = _schema(
    ("order_id", StringType()), ("customer_id", StringType()), ("order_status", StringType()),
    ("order_purchase_timestamp", TimestampNTZType()), ("order_approved_at", TimestampNTZType()),
    ("order_delivered_carrier_date", TimestampNTZType()),
    ("order_delivered_customer_date", TimestampNTZType()),
    ("order_estimated_delivery_date", TimestampNTZType()))

ORDER_LINES = _schema(
    ("order_id", StringType()), ("order_item_id", IntegerType()), ("product_id", StringType()),
    ("seller_id", StringType()), ("shipping_limit_date", TimestampNTZType()),
    ("price", DoubleType()), ("freight_value", DoubleType()))

PRODUCT_CATALOG = _schema(
    ("product_id", StringType()), ("product_category_name", StringType()),
    ("product_name_lenght", IntegerType()), ("product_description_lenght", IntegerType()),
    ("product_photos_qty", IntegerType()), ("product_weight_g", DoubleType()),
    ("product_length_cm", DoubleType()), ("product_height_cm", DoubleType()),
    ("product_width_cm", DoubleType()))

ORDER_REVIEWS = _schema(
    ("review_id", StringType()), ("order_id", StringType()), ("review_score", StringType()),
    ("review_comment_title", StringType()), ("review_comment_message", StringType()),
    ("review_creation_date", TimestampNTZType()), ("review_answer_timestamp", TimestampNTZType()))

CATEGORY_NAMES = _schema(
    ("product_category_name", StringType()), ("product_category_name_english", StringType()))

LANDED_FILES = _schema(
    ("path", StringType()), ("modification_time", TimestampNTZType()), ("length", LongType()),
    ("content", BinaryType()))

PRICE_REQUESTS = _schema(
    ("request_id", LongType()), ("seller_id", StringType()), ("product_id", StringType()),
    ("sent_at", TimestampNTZType()), ("cost_price", DoubleType()), ("freight_value", DoubleType()),
    ("delivery_days", DoubleType()), ("review_score", DoubleType()), ("asking_price", DoubleType()))

#: Source tables by name.
SOURCE_SCHEMAS = {
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "product_catalog": PRODUCT_CATALOG,
    "order_reviews": ORDER_REVIEWS,
    "category_names": CATEGORY_NAMES,
    "landed_files": LANDED_FILES,
    "price_requests": PRICE_REQUESTS,
}

#: Tables that carry free text with line breaks; their CSV exports must be
#: read record by record rather than line by line.
MULTILINE_TABLES = frozenset({"order_reviews"})

#: The six columns of the gold feature table, in order.
GOLD_COLUMNS = ["cost_price", "freight_value", "price", "delivery_days", "review_score",
                "product_category_name"]

GOLD = _schema(("cost_price", FloatType()), ("freight_value", DoubleType()),
               ("price", FloatType()), ("delivery_days", IntegerType()),
               ("review_score", StringType()), ("product_category_name", StringType()))
