"""The three joins that refine order lines into silver rows.

All are equi-joins by column name, so each key appears once.  Adaptive
execution decides from measured bytes whether a side is broadcast, and splits
the skewed partitions of a shuffle join where the next step needs no other
rows of the same key together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _others(df: DataFrame, key: str) -> list[str]:
    return [c for c in df.columns if c != key]


def join_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Attach each order's header to its lines (inner join on ``order_id``).

    Orders without lines and lines without an order drop out.
    """
    joined = orders.join(lines, "order_id", "inner")
    return joined.select("order_id", *_others(orders, "order_id"), *_others(lines, "order_id"))


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Look up each line's product; an unknown product gives null product columns."""
    joined = lines.join(products, "product_id", "left")
    return joined.select(*lines.columns, *_others(products, "product_id"))


def join_reviews(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attach every review of an order to each of its lines.

    Several reviews multiply the line; none gives null review columns.
    """
    joined = df.join(reviews, "order_id", "left")
    return joined.select(*df.columns, *_others(reviews, "order_id"))


#: Copies regenerated by one task at most when a group of exact copies is expanded.
COPY_CHUNK = 10_000


def number_copies(df: DataFrame, keys: list[str], name: str, chunk: int = COPY_CHUNK,
                  keep: list[str] | None = None) -> DataFrame:
    """Number exact copies 1, 2, ... in column ``name``; rows sharing ``keys`` are copies.

    Copies are first collapsed into one counted row (combined on the map
    side, so a group of copies holding a third of all rows costs one row per
    task) and then regenerated with their numbers in chunks of ``chunk``.
    Only the chunks of groups larger than one chunk are shuffled, spreading a
    hot group's expansion over many tasks.  The numbering depends on the data
    alone, not on partitioning or order.

    With ``keep`` only these columns are returned.  The others still tell
    copies apart, but are shuffled as one 64-bit hash.
    """
    others = [c for c in df.columns if keep is not None and c not in keep]
    if others:
        # The hash skips nulls, so it also takes in which columns are null.
        df = df.select(*keep, F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("_others"))
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    last_chunk = F.floor((F.col("_copies") - 1) / chunk)
    chunks = counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    small = chunks.filter(F.col("_copies") <= chunk)
    large = chunks.filter(F.col("_copies") > chunk).repartition(*keys, "_chunk")
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk)
    numbered = small.unionByName(large).withColumn(name, F.explode(F.sequence(first, last)))
    return numbered.drop("_copies", "_chunk", "_others")
