"""Seller price requests: de-duplication, validation, typing, figures and display texts.

Retries repeat a request as an exact copy, so every operator first keeps one
row per ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import number_text, round_cents, round_half_up
from ..functions.seller import (FEATURE_CAPS, delivery_tier, gross_profit, is_loss,
                                price_per_day, profit_margin, review_tier, scale_to_cap)

#: The four model inputs of a request, in model order.
REQUEST_INPUTS = ["cost_price", "freight_value", "delivery_days", "review_score"]

#: Form rules: inclusive ranges of each input; delivery days must be whole.
MIN_COST = 0.01
FREIGHT_RANGE = (0.0, 200.0)
DAYS_RANGE = (0.0, 60.0)
SCORE_RANGE = (1.0, 5.0)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (retries are exact copies)."""
    return requests.dropDuplicates(["request_id"])


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def request_errors() -> Column:
    """Names of the inputs that break the form's rules, in input order."""
    cost, freight = F.col("cost_price"), F.col("freight_value")
    days, score = F.col("delivery_days"), F.col("review_score")
    checks = [
        ("cost_price", _missing(cost) | (cost < MIN_COST)),
        ("freight_value", _missing(freight) | ~freight.between(*FREIGHT_RANGE)),
        ("delivery_days", _missing(days) | ~days.between(*DAYS_RANGE) | (days != F.floor(days))),
        ("review_score", _missing(score) | ~score.between(*SCORE_RANGE)),
    ]
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))


def with_validation(requests: DataFrame) -> DataFrame:
    """Add ``errors`` (failing inputs) and ``valid`` (no errors)."""
    return (requests.withColumn("errors", request_errors())
            .withColumn("valid", F.size("errors") == 0))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validity and rejection reasons per distinct request."""
    return with_validation(distinct_requests(requests)).select("request_id", "valid", "errors")


def conform_requests(requests: DataFrame) -> DataFrame:
    """The four inputs in the model's training types: float, double, double, text."""
    return distinct_requests(requests).select(
        "request_id",
        F.col("cost_price").cast("float").alias("cost_price"),
        F.col("freight_value").cast("double").alias("freight_value"),
        F.col("delivery_days").cast("double").alias("delivery_days"),
        number_text("review_score").alias("review_score"))


def seller_figures(df: DataFrame, price: str = "price") -> DataFrame:
    """Gross profit, margin, price per delivery day and loss flag at ``price``."""
    return (df.withColumn("gross_profit", gross_profit(price, "cost_price", "freight_value"))
            .withColumn("profit_margin", profit_margin("gross_profit", price))
            .withColumn("price_per_day", price_per_day(price, "delivery_days"))
            .withColumn("is_loss", is_loss("gross_profit")))


def figures_at_asking_price(requests: DataFrame) -> DataFrame:
    """Seller figures at the seller's own asking price, rounded to cents."""
    asked = (distinct_requests(requests).filter(F.col("asking_price").isNotNull())
             .withColumn("price", round_cents("asking_price")))
    return seller_figures(asked)


def loss_making_by_seller(requests: DataFrame) -> DataFrame:
    """Per seller: requests with a known loss flag, how many lose money, and the share."""
    figures = figures_at_asking_price(requests).filter(F.col("is_loss").isNotNull())
    return (figures.groupBy("seller_id")
            .agg(F.count("*").alias("requests"), F.count_if("is_loss").alias("loss_requests"))
            .withColumn("loss_share", F.col("loss_requests") / F.col("requests")))


def with_tiers(df: DataFrame) -> DataFrame:
    """Add the delivery and review tiers of each request's inputs."""
    return (df.withColumn("delivery_tier", delivery_tier("delivery_days"))
            .withColumn("review_tier", review_tier("review_score")))


def feature_profile(requests: DataFrame) -> DataFrame:
    """Four rows per request: each input and its value scaled to the display cap."""
    distinct = distinct_requests(requests)
    stacked = distinct.select(
        "request_id",
        F.explode(F.array(*[F.struct(F.lit(label).alias("feature"),
                                     F.col(column).cast("double").alias("original_value"),
                                     scale_to_cap(column, cap).alias("normalized_value"))
                            for label, column, cap in FEATURE_CAPS])).alias("_f"))
    return stacked.select("request_id", "_f.feature", "_f.original_value", "_f.normalized_value")


def _text(value: Column, pattern: str) -> Column:
    return F.when(value.isNotNull(), F.format_string(pattern, value))


def format_figures(figures: DataFrame) -> DataFrame:
    """Display texts: money as 'R$ 82.03', '7 days', '4.2/5' and '20.2%'."""
    price = F.col("price")
    return figures.select(
        "request_id",
        _text(round_cents(price), "R$ %.2f").alias("price_text"),
        _text(round_cents("gross_profit"), "R$ %.2f").alias("profit_text"),
        _text(round_cents("price_per_day"), "R$ %.2f").alias("per_day_text"),
        _text(F.col("delivery_days").try_cast("long"), "%d days").alias("days_text"),
        _text(round_half_up("review_score", 1), "%.1f/5").alias("score_text"),
        F.when(~(price <= 0), _text(round_half_up("profit_margin", 1), "%.1f%%")).alias("margin_text"))
