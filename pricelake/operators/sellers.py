"""Figures and forecasts per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import calendar_day
from ..functions.numbers import text_to_number
from .reports import order_delivery_days

#: Months that a forecast learns from, and months forecast, which are also held back to measure it.
HISTORY, AHEAD = 12, 3


def seller_scorecard(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: lines, orders, revenue, freight, delivery time, late share and review score.

    Copies of a line or a review count once.  Everything is brought to one
    row per seller and order before the tables meet, so neither lines nor
    reviews multiply each other.
    """
    amount = lambda c: F.when(~F.isnan(c), F.col(c))
    per_order = (lines.select("order_id", "order_item_id", "seller_id", "price", "freight_value")
                 .dropDuplicates(["order_id", "order_item_id"])
                 .groupBy("seller_id", "order_id")
                 .agg(F.count("*").alias("lines"), F.sum(amount("price")).alias("revenue"),
                      F.sum(amount("freight_value")).alias("freight")))
    late = calendar_day("order_delivered_customer_date") > calendar_day("order_estimated_delivery_date")
    deliveries = (orders.select("order_id", late.cast("int").alias("late"))
                  .join(order_delivery_days(orders).select("order_id", "delivery_days"), "order_id"))
    scores = (reviews.select("order_id", "review_id", text_to_number("review_score").alias("score"))
              .dropDuplicates(["order_id", "review_id"]).filter(F.col("score").between(1, 5))
              .groupBy("order_id").agg(F.sum("score").alias("score"), F.count("*").alias("scores")))
    return (per_order.join(deliveries, "order_id").join(scores, "order_id", "left")
            .groupBy("seller_id")
            .agg(F.sum("lines").alias("lines"), F.count("*").alias("orders"),
                 F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"),
                 F.avg("delivery_days").alias("mean_delivery_days"), F.avg("late").alias("late_share"),
                 (F.sum("score") / F.sum("scores")).alias("mean_review_score")))


def forecast_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each seller's revenue in the last three months of sales and the next three, with predictions.

    The marketplace as a whole is expected to sell what it sold in the same
    month a year before, and each seller to keep the share of it that they had
    over the twelve months before the predicted quarter.  So the totals follow
    the season, which one seller's own months are too few to show.  The last
    three months are predicted from earlier ones only.
    """
    month = F.trunc("order_purchase_timestamp", "month")
    sales = (lines.filter((F.col("price") > 0) & ~F.isnan("price"))
             .select("order_id", "order_item_id", "seller_id", "price").dropDuplicates(["order_id", "order_item_id"])
             .join(orders.select("order_id", month.alias("month")), "order_id")
             .groupBy("seller_id", "month").agg(F.sum("price").alias("revenue")))
    newest = (sales.filter(F.col("month").isNotNull()).groupBy("month").agg(F.sum("revenue").alias("revenue"))
              .orderBy(F.desc("month")).limit(AHEAD + HISTORY).collect())
    months_of = lambda day: 12 * day.year + day.month
    # Revenue of the whole marketplace by how many months ago it was.
    total = {months_of(newest[0]["month"]) - months_of(r["month"]): r["revenue"] for r in newest}
    last = F.lit(newest[0]["month"] if newest else None).cast("date")
    ago = F.months_between(last, "month").cast("int")
    revenue = [F.coalesce(F.sum(F.when(ago == k, F.col("revenue"))), F.lit(0.0)) for k in range(AHEAD + HISTORY)]
    history = sales.groupBy("seller_id").agg(F.array(*revenue).alias("revenue"))

    def share(start: int):
        """The seller's share of all revenue in the year that ended ``start`` months ago."""
        own = F.aggregate(F.slice("revenue", start + 1, HISTORY), F.lit(0.0), lambda a, b: a + b)
        year = sum(total.get(k, 0.0) for k in range(start, start + HISTORY))
        return own / year if year else F.lit(0.0)

    def row(k: int):
        """The month ``k`` months after the last one with sales."""
        past = k <= 0
        return F.struct(F.add_months(last, k).alias("month"), F.lit("backtest" if past else "forecast").alias("kind"),
                        (F.col("revenue")[-k] if past else F.lit(None).cast("double")).alias("actual"),
                        (share(AHEAD if past else 0) * total.get(12 - k, 0.0)).alias("predicted"))

    months = F.array(*(row(k) for k in range(1 - AHEAD, AHEAD + 1)))
    return history.select("seller_id", F.explode(months).alias("_m")).select("seller_id", "_m.*")
