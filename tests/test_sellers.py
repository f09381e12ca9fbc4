"""Forecasts, comment sentiment and the choice of a model keep what they promise."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pricelake.operators import sellers
from pricelake.plans import comments, reports, training


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    found = reports.forecast_seller_sales(spark, tables_dir).cache()
    lines = spark.read.parquet(f"{tables_dir}/order_lines.parquet").filter("price > 0 and not isnan(price)").dropDuplicates(["order_id", "order_item_id"])
    orders = spark.read.parquet(f"{tables_dir}/order_headers.parquet")
    sales = (lines.join(orders, "order_id").groupBy("seller_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
             .agg(F.sum("price").alias("revenue")))
    assert found.groupBy("seller_id").count().where("count <> 6").isEmpty()
    assert found.select("seller_id").distinct().count() == sales.select("seller_id").distinct().count()
    assert found.where("predicted is null or isnan(predicted) or predicted < 0").isEmpty()
    assert found.where("(kind = 'forecast') <> (actual is null)").isEmpty()
    tested = found.where("kind = 'backtest'").join(sales, ["seller_id", "month"], "left").withColumnRenamed("revenue", "same_month")
    assert tested.where("abs(actual - coalesce(same_month, 0)) > 1e-6").isEmpty()
    year_ago = sales.select("seller_id", F.add_months("month", 12).alias("month"), F.col("revenue").alias("before"))
    error, naive = tested.join(year_ago, ["seller_id", "month"], "left").agg(
        F.sum(F.abs(F.col("predicted") - F.col("actual"))), F.sum(F.abs(F.coalesce("before", F.lit(0)) - F.col("actual")))).first()
    assert error < naive
    if scale == "sf0.1":  # enough sellers for their errors to cancel out
        predicted, actual = tested.agg(F.sum("predicted"), F.sum("actual")).first()
        assert abs(predicted - actual) <= 0.1 * actual


def test_forecast_without_sales_is_empty(spark, data_root):
    lines, orders = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("order_lines", "order_headers"))
    assert sellers.forecast_sales(orders, lines.limit(0)).isEmpty()


def test_sentiment_agrees_with_held_out_scores(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.1")
    found = comments.comment_sentiment(spark, tables_dir, lake=scratch).cache()
    answers = spark.read.parquet(f"{tables_dir}/survey_answers.parquet")
    assert found.count() == answers.where(r"comment rlike '(?U)\\S'").count()
    scored = found.where("split is not null").join(answers, "answer_id")
    n, test = scored.count(), scored.where("split = 'test'")
    t = test.count()
    assert abs(t - 0.2 * n) <= 3 * math.sqrt(0.16 * n)
    assert test.where("(score >= 4) = (sentiment = 'positive')").count() / t >= 0.8 - 1.2 / math.sqrt(t)
    same = found.join(answers, "answer_id").groupBy(F.lower(F.trim("comment"))).agg(F.count_distinct("sentiment").alias("n"))
    assert same.where("n > 1").isEmpty()


def test_a_saved_sentiment_model_labels_new_comments(spark, data_root, scratch):
    path = comments.train_sentiment(spark, os.path.join(data_root, "sf0.01"), lake=scratch)
    new = spark.createDataFrame([("PÉSSIMA qualidade",), (" péssima qualidade ",), ("adorei",)], "comment string")  # made up for this test
    found = [r["sentiment"] for r in comments.label_comments(new, path).collect()]
    assert found == ["negative", "negative", "positive"]


def test_models_are_compared_on_the_same_rows(spark, data_root, scratch):
    rows = {r["model"]: r for r in training.choose_price_model(spark, os.path.join(data_root, "sf0.001"), lake=scratch).collect()}
    assert set(rows) == {"with_cost", "without_cost"}
    assert [name for name, r in rows.items() if r["chosen"]] == ["with_cost"]
    assert len({r["run_id"] for r in rows.values()}) == 2 and len({r["test_rows"] for r in rows.values()}) == 1
    assert all(math.isclose(r["test_mae"], r["recorded_mae"], rel_tol=1e-9) and r["test_mae"] <= r["test_rmse"] for r in rows.values())
