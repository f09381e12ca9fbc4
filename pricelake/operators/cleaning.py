"""The training clean-up of the gold table, step by step.

The steps run in this order: drop incomplete rows, trim price outliers,
keep positive costs, keep non-negative freight, keep plausible delivery
times.  Each filter skips itself when its column is absent or not numeric.
Spark treats NaN as larger than any number, so every comparison also
excludes NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from ..schemas import GOLD_COLUMNS
from .quantiles import exact_quantile

#: Quantile of price above which rows count as outliers.
PRICE_OUTLIER_QUANTILE = 0.99
#: Accepted delivery times, in days, both inclusive.
MIN_DELIVERY_DAYS, MAX_DELIVERY_DAYS = 0, 100


def _numeric(df: DataFrame, name: str) -> bool:
    return name in df.columns and isinstance(df.schema[name].dataType, NumericType)


def _not_nan(df: DataFrame, name: str):
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return ~F.isnan(name)
    return F.lit(True)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating-point column, in any listed column."""
    cols = [c for c in (columns or GOLD_COLUMNS) if c in df.columns]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & _not_nan(df, c)
    return df.filter(cond)


def price_bound(df: DataFrame, q: float = PRICE_OUTLIER_QUANTILE) -> float | None:
    """Exact q-quantile of price, the upper bound of the outlier trim."""
    return exact_quantile(df, "price", q)


def trim_price_outliers(df: DataFrame, bound: float | None = None,
                        q: float = PRICE_OUTLIER_QUANTILE) -> DataFrame:
    """Keep ``0 < price < p99``, both strict; p99 is taken over all input rows.

    A table whose prices are all equal keeps nothing.
    """
    if not _numeric(df, "price"):
        return df
    if bound is None:
        bound = price_bound(df, q)
    if bound is None:
        return df.filter(F.lit(False))
    return df.filter((F.col("price") > 0) & (F.col("price") < F.lit(bound)) & _not_nan(df, "price"))


def positive_cost(df: DataFrame) -> DataFrame:
    """Keep rows whose estimated cost is greater than zero."""
    if not _numeric(df, "cost_price"):
        return df
    return df.filter((F.col("cost_price") > 0) & _not_nan(df, "cost_price"))


def nonnegative_freight(df: DataFrame) -> DataFrame:
    """Keep rows whose freight value is zero or more."""
    if not _numeric(df, "freight_value"):
        return df
    return df.filter((F.col("freight_value") >= 0) & _not_nan(df, "freight_value"))


def plausible_delivery(df: DataFrame, low: int = MIN_DELIVERY_DAYS,
                       high: int = MAX_DELIVERY_DAYS) -> DataFrame:
    """Keep rows whose delivery time reads as a number from ``low`` to ``high`` days."""
    if "delivery_days" not in df.columns:
        return df
    days = F.col("delivery_days").try_cast("double")
    return df.filter(days.isNotNull() & ~F.isnan(days) & days.between(low, high))


def training_rows(gold: DataFrame, bound: float | None = None) -> tuple[DataFrame, float | None]:
    """Run the whole clean-up in order; returns the rows and the price bound used."""
    complete = drop_incomplete(gold)
    if bound is None and _numeric(complete, "price"):
        bound = price_bound(complete)
    trimmed = trim_price_outliers(complete, bound=bound) if bound is not None else (
        complete.filter(F.lit(False)) if _numeric(complete, "price") else complete)
    return plausible_delivery(nonnegative_freight(positive_cost(trimmed))), bound
