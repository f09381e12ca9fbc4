"""Results follow the tables, models and files as they are now."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from pricelake.model import runs
from pricelake.plans import training
from pricelake.session import source_lake
from pricelake.sources import csv
from pricelake.sources.parquet import read_if_present
from pricelake.schemas import CATEGORY_NAMES


@pytest.fixture()
def copied(data_root, scratch):
    """A copy of the smallest source tables that a test may change."""
    folder = f"{scratch}/tables"
    os.mkdir(folder)
    for name in ("order_headers", "order_lines", "product_catalog", "order_reviews"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_gold_follows_its_sources(spark, copied, scratch):
    before = training.drop_incomplete(spark, copied).count()
    spark.read.parquet(f"{copied}/order_lines.parquet").limit(100).write.parquet(f"{scratch}/fewer")
    shutil.copytree(f"{scratch}/fewer", f"{scratch}/more/order_lines.parquet")
    for name in ("order_headers", "product_catalog", "order_reviews"):
        shutil.copyfile(f"{copied}/{name}.parquet", f"{scratch}/more/{name}.parquet")
    lake = f"{scratch}/lake"
    assert training.drop_incomplete(spark, copied).count() == before
    assert training.gold(spark, copied, lake).count() > training.gold(spark, f"{scratch}/more", lake).count()


def test_one_lake_for_a_uri_from_any_folder(spark, monkeypatch, scratch):
    first = source_lake(spark, "s3a://made-up/tables")
    monkeypatch.chdir(scratch)
    assert source_lake(spark, "s3a://made-up/tables/") == first


def test_both_models_share_the_split(spark, data_root):
    folder = f"{data_root}/sf0.001"
    whole = training._model_rows(spark, folder, training.feats.ALL_FEATURES)
    part = training._model_rows(spark, folder, training.feats.FEATURES_WITHOUT_COST)
    assert whole.select(*part.columns).exceptAll(part).isEmpty() and part.count() == whole.count()


def test_model_rows_are_sorted_by_the_features(spark, data_root):
    for features in (training.feats.ALL_FEATURES, training.feats.FEATURES_WITHOUT_COST):
        rows = training._model_rows(spark, f"{data_root}/sf0.001", features)
        parts = rows.select(*features).rdd.map(tuple).glom().collect()
        assert any(len(part) > 1 for part in parts)
        assert all(part == sorted(part) for part in parts)


def test_the_newest_run_is_used(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    ids = [training.train_run(spark, folder, lake=scratch) for _ in range(2)]
    assert training.latest_run(spark, folder, lake=scratch) == ids[1]
    with pytest.raises(runs.UnknownRun):
        training.load_run(spark, folder, run_id="", lake=scratch)


def test_only_a_missing_table_is_empty(spark, scratch):
    assert read_if_present(spark, f"{scratch}/nothing") is None
    with pytest.raises(Exception):
        read_if_present(spark, "no-such-store://bucket/table")
    with pytest.raises(Exception):
        runs.read_runs(spark, "no-such-store://bucket")


def test_csv_columns_are_matched_by_name(spark, scratch):
    # Made-up names in an order of their own.
    with open(f"{scratch}/names.csv", "w") as file:
        file.write("product_category_name_english,product_category_name\ntoys,brinquedos\n")
    row = csv.scan_csv(spark, f"{scratch}/names.csv", CATEGORY_NAMES).first()
    assert row["product_category_name"] == "brinquedos"
    with open(f"{scratch}/other.csv", "w") as file:
        file.write("name,english\na,b\n")
    with pytest.raises(ValueError, match="other.csv"):
        csv.scan_csv(spark, f"{scratch}/other.csv", CATEGORY_NAMES)


def test_an_unreadable_number_is_an_error(spark, scratch):
    with open(f"{scratch}/lines.csv", "w") as file:
        file.write("a,b\n1,2.5\nx,3\n")
    with pytest.raises(Exception, match="lines.csv"):
        csv.scan_csv(spark, f"{scratch}/lines.csv", spark.createDataFrame([], "a int, b double").schema).collect()


def test_orders_stay_on_one_side(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = training.split_by_order(spark, folder).cache()
    sides = rows.groupBy("order_id").agg(F.countDistinct("split").alias("n"), F.first("split").alias("split"))
    orders, test = sides.count(), sides.where("split = 'test'").count()
    assert sides.where("n > 1").isEmpty()
    assert abs(test - 0.2 * orders) <= 3 * (0.16 * orders) ** 0.5
    fixed = ["freight_value", "delivery_days", "review_score", "price"]
    assert rows.select(fixed).exceptAll(training.select_features(spark, folder).select(fixed)).isEmpty()
