"""The price model: features, split, fit, runs and scoring, checked by their laws on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from pricelake.model import features as feats
from pricelake.model import forest, runs
from pricelake.plans import training


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def lake():
    import tempfile
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_features_need_two(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "cost_price double, price double")
    with pytest.raises(ValueError):
        feats.select_features(df)
    two = spark.createDataFrame([(1.0, 2.0, "4", 3.0)], "cost_price double, freight_value double, review_score string, price double")
    assert feats.select_features(two).columns == ["cost_price", "freight_value", "review_score", "price"]


def test_score_text_that_is_not_a_number_drops(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3, "4.2", 9.0), (1.0, 2.0, 3, "x", 9.0)],
                               "cost_price float, freight_value double, delivery_days int, review_score string, price float")
    out = feats.select_features(df).collect()
    assert len(out) == 1 and out[0]["review_score"] == 4.2


def test_split_is_repeatable_disjoint_and_complete(spark, tables_dir):
    rows = training.select_features(spark, tables_dir)
    a = feats.split_train_test(rows)
    b = feats.split_train_test(rows.repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = rows.count()
    test = a.filter(F.col("split") == "test").count()
    assert a.count() == n
    assert abs(test - 0.2 * n) <= 3 * (0.16 * n) ** 0.5


def test_training_run_laws(spark, tables_dir, lake):
    run_id = training.train_run(spark, tables_dir, lake=lake)
    record = training.run_record(spark, tables_dir, run_id, lake).first()
    assert record["n_estimators"] == 50 and record["max_depth"] == 10
    assert record["features"] == feats.ALL_FEATURES
    assert record["train_rows"] + record["test_rows"] == training.select_features(spark, tables_dir).count()
    assert record["test_mae"] <= record["test_rmse"] and record["train_mae"] <= record["train_rmse"]
    baseline = training.mean_price_baseline_errors(spark, tables_dir).first()
    assert record["test_mae"] < baseline["mae"]
    model = runs.load_run(spark, training.runs_root(spark, tables_dir, lake), run_id)
    rows = training.split_train_test(spark, tables_dir)
    predicted = forest.predict(model, rows)
    train_prices = rows.filter("split = 'train'").agg(F.min("price"), F.max("price")).first()
    bounds = predicted.agg(F.min("prediction"), F.max("prediction")).first()
    assert train_prices[0] - 1e-6 <= bounds[0] and bounds[1] <= train_prices[1] + 1e-6
    with pytest.raises(runs.UnknownRun):
        runs.load_run(spark, training.runs_root(spark, tables_dir, lake), "no-such-run")


def test_saved_model_predicts_the_same(spark, tables_dir, lake):
    run_id = training.latest_run(spark, tables_dir, lake=lake)
    root = training.runs_root(spark, tables_dir, lake)
    model = runs.load_run(spark, root, run_id)
    rows = training.split_train_test(spark, tables_dir)
    before = forest.predict(model, rows)
    copy = f"{lake}/copy"
    model.write().save(copy)
    from pyspark.ml import PipelineModel
    after = forest.predict(PipelineModel.load(copy), rows)
    assert before.exceptAll(after).count() == 0


def test_regression_errors_with_a_fixed_formula(spark):
    # Prices and a stand-in prediction (cost / 0.65) made up for the test.
    rows = [("train", 10.0, 6.0), ("train", 20.0, 13.0), ("test", 30.0, 20.0), ("test", 5.0, 3.5)]
    df = spark.createDataFrame(rows, "split string, price float, cost_price double")
    scored = df.withColumn("prediction", F.col("cost_price") / 0.65)
    got = {r["split"]: r for r in forest.regression_errors(scored).collect()}
    for split in ("train", "test"):
        errs = [c / 0.65 - p for s, p, c in rows if s == split]
        assert got[split]["rows"] == len(errs)
        assert got[split]["mae"] == pytest.approx(sum(abs(e) for e in errs) / len(errs))
        assert got[split]["rmse"] == pytest.approx((sum(e * e for e in errs) / len(errs)) ** 0.5)


def test_the_forest_learns_from_as_many_points_as_there_are_bins(spark):
    # Made-up features in 4 x 3 combinations of values.
    rows = spark.range(20_000).select((F.col("id") % 4).cast("double").alias("delivery_days"),
                                      (F.col("id") % 3).cast("double").alias("review_score"),
                                      F.col("id").cast("float").alias("price"))
    model = forest.fit_price_model(rows, ["delivery_days", "review_score"], trees=2, depth=3)
    binned = model.stages[0].transform(rows)
    for points, most in ((12, 12), (120, 132)):
        found = forest.training_points(binned, ["delivery_days", "review_score"], points)
        total = found.agg(F.count("*"), F.sum("weight"), F.sum(F.col("weight") * F.col("price"))).first()
        assert points / 2 <= total[0] <= most
        assert total[1] == 20_000 and total[2] == pytest.approx(sum(range(20_000)))
    assert forest.training_points(binned, ["delivery_days", "review_score"]).count() > 11_000


def test_the_forest_finds_a_step_between_any_two_values(spark):
    # Made-up prices that only depend on whether the freight is the lowest one.
    rows = spark.range(1_000).select((F.col("id") % 5).cast("double").alias("freight_value"),
                                     F.lit(3.0).alias("review_score"), F.when(F.col("id") % 5 == 0, 10.0).otherwise(20.0).alias("price"))
    model = forest.fit_price_model(rows, ["freight_value", "review_score"], trees=3, depth=2)
    assert forest.predict(model, rows).where(F.abs(F.col("prediction") - F.col("price")) > 1e-9).isEmpty()
    assert "not in" not in model.stages[-1].toDebugString
