"""Silver and gold rows from orders, lines, products and reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import calendar_day, days_between
from ..functions.draws import keyed_uniform
from ..schemas import GOLD_COLUMNS
from .joins import join_products, join_reviews, number_copies

#: Salt of the per-row cost draw.
COST_SALT = "cost"
#: The estimated cost is a uniform share of the price in [COST_SHARE_LOW, COST_SHARE_LOW + COST_SHARE_SPAN).
COST_SHARE_LOW, COST_SHARE_SPAN = 0.5, 0.3

_LINE_COPY, _REVIEW_COPY, _ORDER_HASH = "_line_copy", "_review_copy", "_order_hash"


def require_amounts(lines: DataFrame) -> DataFrame:
    """Keep lines that carry both a price and a freight value (NaN counts as a value)."""
    return lines.filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())


def cost_share(salt: str, *keys: str) -> Column:
    """Per-row cost share of the price, uniform in [0.5, 0.8)."""
    return keyed_uniform(salt, *keys) * COST_SHARE_SPAN + COST_SHARE_LOW


def item_cost_estimate(lines: DataFrame, salt: str = COST_SALT) -> DataFrame:
    """Estimate each priced line's cost as a random 50-80% share of its price.

    Price is narrowed to 32-bit float first.  The share is drawn per row from
    the line's key and its copy number, so exact repeats get their own draws.
    The cost is derived from the price, so a model fed both leaks its label.
    """
    priced = number_copies(require_amounts(lines), ["order_id", "order_item_id"], _LINE_COPY)
    return (priced
            .withColumn("price", F.col("price").cast("float"))
            .withColumn("cost_price_ratio", cost_share(salt, "order_id", "order_item_id", _LINE_COPY))
            .withColumn("cost_price", (F.col("price") * F.col("cost_price_ratio")).cast("float"))
            .select("order_id", "order_item_id", "price", "cost_price_ratio", "cost_price"))


def silver_rows(orders: DataFrame, lines: DataFrame, products: DataFrame, reviews: DataFrame,
                salt: str = COST_SALT, columns: list[str] | None = None) -> DataFrame:
    """Join, date, filter and cost the order lines into silver rows.

    One row per priced line whose order exists, times each review of the
    order (or once with null review columns).  Approval and delivery become
    calendar dates, ``delivery_days`` their difference, price a float and
    ``cost_price`` a per-row random share of it.

    Plan: exact copies of lines and of reviews are numbered for the cost draw
    first, on the narrow tables (collapsed and regenerated, so a hot group of
    copies never lands in one task).  The product lookup comes between two
    shuffles on other keys, so a hot product's partition can be split.  Orders
    meet their reviews before their lines, and the lines come last, through a
    shuffle of their own: no later step needs the lines of one order together,
    so the partition of a hot order can be split too.

    With ``columns`` only these are returned, and no others are shuffled than
    those they are made of.
    """
    def kept(df: DataFrame, *needed: str) -> list[str] | None:
        return None if columns is None else [c for c in df.columns if c in needed or c in columns]

    numbered = number_copies(require_amounts(lines), ["order_id", "order_item_id"], _LINE_COPY,
                             keep=kept(lines, "order_id", "order_item_id", "product_id", "price"))
    priced = join_products(numbered, products)
    numbered_reviews = number_copies(reviews, ["order_id", "review_id"], _REVIEW_COPY,
                                     keep=kept(reviews, "order_id", "review_id"))
    reviewed = join_reviews(orders, numbered_reviews)
    # The second key changes no match; it only keeps Spark from reusing the reviews' partitions, which it could not split.
    order_hash = F.xxhash64("order_id")
    joined = (reviewed.withColumn(_ORDER_HASH, order_hash)
              .join(priced.withColumn(_ORDER_HASH, order_hash), ["order_id", _ORDER_HASH]))
    draw_keys = ("order_id", "order_item_id", _LINE_COPY, "review_id", _REVIEW_COPY)
    out = (joined
           .withColumn("order_approved_at", calendar_day("order_approved_at"))
           .withColumn("order_delivered_customer_date", calendar_day("order_delivered_customer_date"))
           .withColumn("delivery_days", days_between("order_delivered_customer_date", "order_approved_at"))
           .withColumn("price", F.col("price").cast("float"))
           .withColumn("cost_price_ratio", cost_share(salt, *draw_keys))
           .withColumn("cost_price", (F.col("price") * F.col("cost_price_ratio")).cast("float")))
    if columns is not None:
        return out.select(*columns)
    ordered = ([c for c in orders.columns]
               + [c for c in lines.columns if c != "order_id"]
               + [c for c in products.columns if c != "product_id"]
               + [c for c in reviews.columns if c != "order_id"]
               + ["delivery_days", "cost_price_ratio", "cost_price"])
    return out.select(*ordered)


def gold_features(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project silver to the six gold columns (plus any ``keep`` columns)."""
    return silver.select(*GOLD_COLUMNS, *keep)
