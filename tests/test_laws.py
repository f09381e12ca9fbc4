"""Jobs without expected SQL, checked against brute force or their laws on the given tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pricelake.plans import reports, training

from .compare import duck

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def rank_ok(values, x, q, err):
    n = len(values)
    below = sum(v < x for v in values) / n
    at_or_below = sum(v <= x for v in values) / n
    return below <= q + err and at_or_below >= q - err


def test_price_quantile_approx_rank_error(spark, tables_dir):
    row = training.price_quantile_approx(spark, tables_dir).first()
    prices = [float(r[0]) for r in training.drop_incomplete(spark, tables_dir).select("price").collect()]
    assert row["rows"] == len(prices)
    assert row["p99_approx"] in set(prices)
    assert rank_ok(prices, row["p99_approx"], 0.99, 0.001)


def test_category_quantiles_approx_rank_error(spark, tables_dir):
    rows = training.category_price_quantiles_approx(spark, tables_dir).collect()
    training_rows = training.training_set(spark, tables_dir).select("product_category_name", "price").collect()
    by_category = {}
    for category, price in training_rows:
        by_category.setdefault(category, []).append(float(price))
    assert {r["product_category_name"] for r in rows} == set(by_category)
    for r in rows:
        values = by_category[r["product_category_name"]]
        assert r["rows"] == len(values)
        assert rank_ok(values, r["p50_approx"], 0.5, 0.01)
        assert rank_ok(values, r["p99_approx"], 0.99, 0.01)


def test_distinct_products_approx_within_five_percent(spark, tables_dir):
    row = reports.distinct_products_approx(spark, tables_dir).first()
    exact = duck(tables_dir).execute(
        "SELECT count(DISTINCT product_id), count(DISTINCT seller_id) FROM order_lines").fetchone()
    assert abs(row["products_approx"] - exact[0]) <= 0.05 * exact[0]
    assert abs(row["sellers_approx"] - exact[1]) <= 0.05 * exact[1]


def test_input_example_is_a_train_row(spark, tables_dir):
    example = training.input_example(spark, tables_dir)
    train = training.split_train_test(spark, tables_dir).filter("split = 'train'").drop("split", "price")
    assert example.count() == 1
    assert example.exceptAll(train).count() == 0


def test_runs_table_keeps_earlier_runs(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    first = training.save_run(spark, tables_dir, lake=scratch).count()
    runs = training.save_run(spark, tables_dir, lake=scratch)
    assert runs.count() == first + 1
    assert runs.select("run_id").distinct().count() == first + 1
    baseline = training.mean_price_baseline_errors(spark, tables_dir).first()
    predictions = training.predict_prices(spark, tables_dir, lake=scratch)
    assert predictions.count() == training.select_features(spark, tables_dir).count()
    test_mae = predictions.filter("split = 'test'").agg(F.avg(F.abs(F.col("prediction") - F.col("price")))).first()[0]
    assert test_mae < baseline["mae"]


def test_model_without_cost(spark, data_root, scratch):
    # Freight, delivery days and review score say little about price, so the test error may lie
    # on either side of the mean price's, within what so many rows leave to chance.
    tables_dir = os.path.join(data_root, "sf0.1")
    honest = training.price_model_without_cost(spark, tables_dir, lake=scratch).first()
    assert honest["features"] == ["freight_value", "delivery_days", "review_score"]
    assert honest["n_estimators"] == 50 and honest["max_depth"] == 10
    assert honest["train_rows"] + honest["test_rows"] == training.select_features(spark, tables_dir).count()
    assert honest["test_mae"] <= honest["test_rmse"]
    baseline = training.mean_price_baseline_errors(spark, tables_dir).first()
    assert honest["train_rmse"] < baseline["rmse"]
    assert honest["test_mae"] < baseline["mae"] + 3 * baseline["rmse"] / honest["test_rows"] ** 0.5
