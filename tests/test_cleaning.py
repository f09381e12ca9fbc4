"""The training clean-up, step by step, on rows built here."""

import pytest

from pricelake.operators import cleaning

GOLD = "cost_price float, freight_value double, price float, delivery_days int, review_score string, product_category_name string"


def gold(spark, rows):
    return spark.createDataFrame(rows, GOLD)


def row(price=10.0, cost=7.0, freight=1.0, days=5, score="5", category="cat"):
    return (cost, freight, price, days, score, category)


def test_drop_incomplete(spark):
    df = gold(spark, [row(), row(category=None), row(freight=float("nan")), row(score=None), row(days=None),
                      row(cost=float("nan"))])
    assert cleaning.drop_incomplete(df).count() == 1


def test_trim_prices_one_to_hundred(spark):
    df = gold(spark, [row(price=float(i)) for i in range(1, 101)])
    kept = cleaning.trim_price_outliers(df)
    assert kept.count() == 99


def test_trim_all_equal_prices_keeps_nothing(spark):
    df = gold(spark, [row(price=5.0)] * 10)
    assert cleaning.trim_price_outliers(df).count() == 0


def test_trim_counts_nonpositive_prices_in_the_bound(spark):
    df = gold(spark, [row(price=p) for p in [-1.0, 0.0, 1.0, 2.0, 3.0]])
    kept = [r["price"] for r in cleaning.trim_price_outliers(df).collect()]
    assert sorted(kept) == [1.0, 2.0]


@pytest.mark.parametrize("cost,kept", [(0.0, 0), (-1.0, 0), (0.01, 1), (float("nan"), 0), (None, 0)])
def test_positive_cost(spark, cost, kept):
    assert cleaning.positive_cost(gold(spark, [row(cost=cost)])).count() == kept


@pytest.mark.parametrize("freight,kept", [(0.0, 1), (-0.01, 0), (float("nan"), 0), (None, 0)])
def test_nonnegative_freight(spark, freight, kept):
    assert cleaning.nonnegative_freight(gold(spark, [row(freight=freight)])).count() == kept


@pytest.mark.parametrize("days,kept", [(-1, 0), (0, 1), (100, 1), (101, 0), (None, 0)])
def test_plausible_delivery(spark, days, kept):
    assert cleaning.plausible_delivery(gold(spark, [row(days=days)])).count() == kept


def test_plausible_delivery_reads_text(spark):
    df = spark.createDataFrame([("7",), ("x",), ("101",)], "delivery_days string")
    assert [r[0] for r in cleaning.plausible_delivery(df).collect()] == ["7"]


def test_filters_skip_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "other int")
    for step in (cleaning.positive_cost, cleaning.nonnegative_freight, cleaning.plausible_delivery,
                 cleaning.trim_price_outliers):
        assert step(df).count() == 1


def test_training_rows_order(spark):
    rows = [row(price=float(i), cost=float(i) * 0.6) for i in range(1, 101)] + [row(days=200), row(cost=0.0)]
    cleaned, bound = cleaning.training_rows(gold(spark, rows))
    assert bound is not None
    assert all(r["cost_price"] > 0 and 0 <= r["delivery_days"] <= 100 for r in cleaned.collect())
