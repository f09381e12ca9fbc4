"""Seller figures, tiers and display scaling for a price.

``p`` is always the price rounded to cents.  A figure is null when an input
it uses is null; ``least``/``greatest`` skip nulls, so every formula guards
its inputs explicitly.  Spark orders NaN above every number, so the
thresholds exclude NaN to keep the usual floating-point reading of
``x > 0`` and ``x >= 4.5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Delivery-day tier limits: up to 5 days is fast, up to 10 standard, else slow.
FAST_DAYS, STANDARD_DAYS = 5, 10
#: Review-score tier limits: from 4.5 excellent, from 3.5 good, else low.
EXCELLENT_SCORE, GOOD_SCORE = 4.5, 3.5
#: Display caps that scale each request input to [0, 1].
FEATURE_CAPS = [("Cost Price", "cost_price", 500.0), ("Freight Value", "freight_value", 200.0),
                ("Delivery Days", "delivery_days", 60.0), ("Review Score", "review_score", 5.0)]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_profit(price: str | Column, cost: str | Column, freight: str | Column) -> Column:
    """``p - cost - freight``; negative when the sale loses money."""
    return _col(price) - _col(cost) - _col(freight)


def profit_margin(profit: str | Column, price: str | Column) -> Column:
    """Profit as a percentage of price, 0 when the price is not positive (or NaN)."""
    p, g = _col(price), _col(profit)
    return (F.when(p.isNull() | g.isNull(), F.lit(None).cast("double"))
            .when((p > 0) & ~F.isnan(p), g / p * 100.0)
            .otherwise(F.lit(0.0)))


def price_per_day(price: str | Column, days: str | Column) -> Column:
    """Price divided by delivery days, counting at least one day."""
    p, d = _col(price), _col(days)
    return F.when(p.isNotNull() & d.isNotNull(), p / F.greatest(d.cast("double"), F.lit(1.0)))


def is_loss(profit: str | Column) -> Column:
    """True when profit is negative; zero is no loss."""
    return _col(profit) < 0


def delivery_tier(days: str | Column) -> Column:
    """'fast', 'standard' or 'slow'; null days give a null tier."""
    d = _col(days)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d <= FAST_DAYS, "fast")
            .when(d <= STANDARD_DAYS, "standard")
            .otherwise("slow"))


def review_tier(score: str | Column) -> Column:
    """'excellent', 'good' or 'low'; a null score gives a null tier and NaN is 'low'."""
    s = _col(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when((s >= EXCELLENT_SCORE) & ~F.isnan(s), "excellent")
            .when((s >= GOOD_SCORE) & ~F.isnan(s), "good")
            .otherwise("low"))


def scale_to_cap(value: str | Column, cap: float) -> Column:
    """``value / cap`` limited to [0, 1]; null stays null and NaN stays NaN."""
    v = _col(value).cast("double")
    return (F.when(v.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(v), v)
            .otherwise(F.greatest(F.lit(0.0), F.least(v / cap, F.lit(1.0)))))
