"""Column functions on small rows built here, including odd values."""

import math

import pytest
from pyspark.sql import functions as F

from pricelake.functions import numbers, seller
from pricelake.functions.draws import hashed_uniform, keyed_uniform


def one(spark, expr, value, dtype="double"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text,expected", [
    ("5", 5.0), ("5.0", 5.0), (" 4", 4.0), ("4 ", 4.0), ("-1", -1.0), ("10", 10.0),
    ("", None), ("x", None), ("five", None), (None, None), ("NaN", None), ("1e3", 1000.0)])
def test_text_to_number(spark, text, expected):
    assert one(spark, numbers.text_to_number, text, "string") == expected


@pytest.mark.parametrize("value", [82.03, 2.675, 1.005, -5.5, -0.004, 0.125, -0.006, 1e14 + 0.25])
def test_round_cents_half_up(spark, value):
    # The rule is floor(x * 100 + 0.5) / 100 in double arithmetic, ties going up.
    assert one(spark, numbers.round_cents, value) == math.floor(value * 100 + 0.5) / 100


def test_round_cents_null(spark):
    assert one(spark, numbers.round_cents, None) is None


def test_round_cents_keeps_nan(spark):
    assert math.isnan(one(spark, numbers.round_cents, float("nan")))


def test_number_text_has_decimal_point(spark):
    assert one(spark, numbers.number_text, 4.2) == "4.2"
    assert one(spark, numbers.number_text, 5.0) == "5.0"


@pytest.mark.parametrize("days,tier", [(5.0, "fast"), (6.0, "standard"), (10.0, "standard"),
                                       (11.0, "slow"), (-1.0, "fast"), (10.5, "slow"), (None, None)])
def test_delivery_tier(spark, days, tier):
    assert one(spark, seller.delivery_tier, days) == tier


@pytest.mark.parametrize("score,tier", [(4.5, "excellent"), (4.4, "good"), (3.5, "good"),
                                        (3.4, "low"), (None, None), (float("nan"), "low")])
def test_review_tier(spark, score, tier):
    assert one(spark, seller.review_tier, score) == tier


@pytest.mark.parametrize("value,expected", [(750.0, 1.0), (250.0, 0.5), (-1.0, 0.0), (None, None)])
def test_scale_to_cap(spark, value, expected):
    assert one(spark, lambda c: seller.scale_to_cap(c, 500.0), value) == expected


def test_worked_example_figures(spark):
    df = spark.createDataFrame([(82.03, 50.0, 15.5, 5.0), (0.0, 50.0, 15.5, 5.0), (60.0, 50.0, 15.5, 0.0)],
                               "p double, cost double, freight double, days double")
    out = df.select(seller.gross_profit("p", "cost", "freight").alias("g"), "p", "days")
    out = out.select("g", seller.profit_margin("g", "p").alias("m"),
                     seller.price_per_day("p", "days").alias("d"), seller.is_loss("g").alias("loss"))
    rows = out.collect()
    assert rows[0]["g"] == pytest.approx(16.53) and rows[0]["m"] == pytest.approx(20.15, abs=0.01)
    assert rows[0]["d"] == pytest.approx(16.406) and rows[0]["loss"] is False
    assert rows[1]["g"] == pytest.approx(-65.5) and rows[1]["m"] == 0.0 and rows[1]["d"] == 0.0
    assert rows[2]["g"] == pytest.approx(-5.5) and rows[2]["m"] == pytest.approx(-9.17, abs=0.01)
    assert rows[2]["d"] == 60.0 and rows[2]["loss"] is True


def test_nan_price_has_zero_margin(spark):
    df = spark.createDataFrame([(float("nan"), 5.0)], "p double, g double")
    assert df.select(seller.profit_margin("g", "p")).first()[0] == 0.0


def test_zero_profit_is_no_loss(spark):
    assert one(spark, seller.is_loss, 0.0) is False


def test_draws_are_uniform_and_repeatable(spark):
    df = spark.range(20000).withColumn("u", keyed_uniform("s", "id")).withColumn("h", hashed_uniform(42, "id"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u"), F.min("h"), F.max("h"), F.avg("h")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.01
    assert 0 <= stats[3] and stats[4] < 1 and abs(stats[5] - 0.5) < 0.01
    again = df.repartition(7).select("id", "u", "h").exceptAll(df.select("id", "u", "h"))
    assert again.count() == 0
