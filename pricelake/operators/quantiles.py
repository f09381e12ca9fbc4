"""Exact and approximate quantiles with linear interpolation.

For n values sorted x1 <= ... <= xn the exact q-quantile is
``x(k) + f * (x(k+1) - x(k))`` with ``h = q(n-1)``, ``k = floor(h) + 1`` and
``f = h - floor(h)`` (the common "linear" definition).

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  These functions avoid that: the whole-table quantile
counts values by 16 bits of their binary form at a time, so four counts of at
most 65,536 rows find any value; the grouped one sorts pre-counted distinct
values within each group.
"""

from __future__ import annotations

import math
import struct

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a value that one count tells apart.
DIGIT_BITS = 16
#: Bits by which values are counted for bins: the sign, the exponent and 12 more.
STEP_BITS = 24


def _ordered_bits(value: Column) -> Column:
    """A double's 64 bits as an integer that sorts as the double does."""
    bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value).cast("long")
    return F.when(bits < 0, bits.bitwiseXOR(F.lit(2**63 - 1))).otherwise(bits)


def _double(key: int) -> float:
    """The double that `_ordered_bits` made ``key`` of."""
    return struct.unpack("<d", struct.pack("<q", key if key >= 0 else key ^ (2**63 - 1)))[0]


def exact_quantile(df: DataFrame, column: str | Column, q: float) -> float | None:
    """Exact q-quantile of a numeric column over the whole table.

    Nulls and NaN are ignored.  Each pass counts the remaining values by their
    next 16 bits, the highest first, and goes on with those that share the
    wanted value's bits; it ends as soon as these are all equal.  Any data
    takes at most four passes, and neither a task nor the driver ever holds
    more than 65,536 counts.  Returns None when there is no value.
    """
    value = (F.col(column) if isinstance(column, str) else column).cast("double")
    keys = (df.select(value.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
            .select(_ordered_bits(F.col("v")).alias("key")).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        rank = part = above = None
        left = keys
        for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
            digits = (left.groupBy(F.shiftright("key", shift).alias("digits"))
                      .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
                      .orderBy("digits").collect())
            if rank is None:
                total = sum(r["n"] for r in digits)
                if not total:
                    return None
                part, rank = math.modf(q * (total - 1))
            at = 0
            while rank >= digits[at]["n"]:
                rank -= digits[at]["n"]
                at += 1
            if at + 1 < len(digits):
                above = digits[at + 1]["low"]
            found = digits[at]
            if found["low"] == found["high"]:
                break
            left = keys.filter(F.shiftright("key", shift) == found["digits"])
        value = _double(found["low"])
        following = value if rank + 1 < found["n"] or above is None else _double(above)
        return value + part * (following - value) if part else value
    finally:
        keys.unpersist()


def bin_edges(df: DataFrame, columns: list[str], bins: int) -> list[list[float]]:
    """Per column, the lower edges of at most ``bins`` bins that hold about as many rows each.

    A column with no more values than that gets a bin for each.  All columns
    are counted in one pass, by the first bits of their values, so the driver
    gets at most 4,096 counts from any value to its double.  An edge lies
    midway between the values beside it, the first one on the smallest value.
    Nulls, NaN and infinite values are ignored.
    """
    values = df.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("column", "v"))
    counts = (values.filter(F.abs("v") < math.inf)
              .groupBy("column", F.shiftright(_ordered_bits(F.col("v")), 64 - STEP_BITS).alias("step"))
              .agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
              .orderBy("column", "step").collect())
    edges = []
    for position in range(len(columns)):
        steps = [r for r in counts if r["column"] == position]
        found, filled, left = [r["low"] for r in steps[:1]], 0, sum(r["n"] for r in steps)
        for at, (step, following) in enumerate(zip(steps, steps[1:]), start=1):
            filled += step["n"]
            free = bins - len(found)
            if free and (len(steps) - at <= free or filled * (free + 1) >= left):
                found.append((step["high"] + following["low"]) / 2)
                filled, left = 0, left - filled
        edges.append(found)
    return edges


def exact_quantiles_by(df: DataFrame, by: list[str], column: str, qs: dict[str, float],
                       count_name: str = "rows", buckets: int = 64) -> DataFrame:
    """Exact quantiles of ``column`` per group, one output column per entry of ``qs``.

    Values are first counted per (group, value), which collapses ties before
    the shuffle.  Each group's value range is then cut into ``buckets``
    ranges at approximate quantiles (a bounded sketch per group), so the
    running counts are computed per (group, bucket): a group holding a third
    of all rows is sorted by many tasks, not one.  Bucket offsets come from
    at most ``buckets`` rows per group.  The two per-group side tables
    (bounds, offsets) are joined normally: adaptive execution broadcasts
    them once their measured size proves them small.
    """
    v = F.col(column).cast("double")
    group = F.struct(*[F.col(c) for c in by]) if by else F.lit(0)
    values = (df.select(group.alias("_g"), v.alias("_v"))
              .filter(F.col("_v").isNotNull() & ~F.isnan("_v")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy("_g").agg(F.percentile_approx("_v", probs, 10 * buckets).alias("_bounds"))
    counts = values.groupBy("_g", "_v").agg(F.count("*").alias("_c"))
    bucketed = (counts.join(bounds, "_g")
                .withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
                .drop("_bounds"))
    per_bucket = bucketed.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
    in_order = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    offsets = (per_bucket.withColumn("_offset", F.sum("_bc").over(in_order) - F.col("_bc"))
               .withColumn("_n", F.sum("_bc").over(Window.partitionBy("_g"))).drop("_bc"))
    within = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)
    walked = (bucketed.join(offsets, ["_g", "_b"])
              .withColumn("_cum", F.col("_offset") + F.sum("_c").over(within))
              .withColumn("_before", F.col("_cum") - F.col("_c")))
    aggs = [F.first("_n").alias(count_name)]
    for name, q in qs.items():
        h = F.lit(q) * (F.col("_n") - 1)
        k = F.floor(h)
        k1 = F.least(k + 1, F.col("_n") - 1)
        at_k = (F.col("_before") <= k) & (k < F.col("_cum"))
        at_k1 = (F.col("_before") <= k1) & (k1 < F.col("_cum"))
        aggs += [F.max(F.when(at_k, F.col("_v"))).alias(f"_{name}_lo"),
                 F.max(F.when(at_k1, F.col("_v"))).alias(f"_{name}_hi"),
                 F.first(h - k).alias(f"_{name}_f")]
    grouped = walked.groupBy("_g").agg(*aggs)
    outputs = [(F.col(f"_{name}_lo") + F.col(f"_{name}_f") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))
                ).alias(name) for name in qs]
    return grouped.select(*[F.col(f"_g.{c}").alias(c) for c in by],
                          F.col(count_name).cast("bigint").alias(count_name), *outputs)


def approx_quantiles_by(df: DataFrame, by: list[str], column: str, qs: dict[str, float],
                        accuracy: int = 10_000, count_name: str = "rows") -> DataFrame:
    """Approximate quantiles per group with a bounded sketch per group.

    Each result is one of the group's values whose rank is within
    ``1 / accuracy`` of the target share.
    """
    v = F.col(column).cast("double")
    names = list(qs)
    grouped = (df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
               .groupBy(*by)
               .agg(F.count("*").alias(count_name),
                    F.percentile_approx("_v", [qs[n] for n in names], accuracy).alias("_q")))
    return grouped.select(*by, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
