"""Replacing tables: interrupted writes, and one gold table for building and training."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from pricelake.plans import layers, training
from pricelake.plans.common import GOLD_TABLE
from pricelake.schemas import ORDER_LINES
from pricelake.sources import csv, versions


def failing(df):
    """The rows, but for an error at the last one."""
    return df.withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))


def test_an_interrupted_write_changes_nothing(spark, scratch):
    path = f"{scratch}/table"
    with pytest.raises(versions.NoSuchTable):
        versions.current_table(spark, path)
    with pytest.raises(Exception, match="stopped"):
        versions.replace_table(spark, failing(spark.range(100)), path)
    assert versions.find_table(spark, path) is None
    versions.replace_table(spark, spark.range(5), path, "a")
    with pytest.raises(Exception, match="stopped"):
        versions.replace_table(spark, failing(spark.range(100)), path)
    assert versions.current_table(spark, path).count() == 5
    versions.replace_table(spark, versions.current_table(spark, path).where("id > 1"), path, "b")
    assert versions.current_table(spark, path).count() == 3
    assert versions.find_table(spark, path, "a").count() == 5 and versions.find_table(spark, path, "c") is None


def test_training_after_an_interrupted_gold_build(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    os.makedirs(f"{scratch}/{GOLD_TABLE}/_version-interrupted/_temporary")
    rows = training.gold(spark, folder, scratch)
    assert rows.count() > 0
    commits = len(os.listdir(f"{scratch}/{GOLD_TABLE}"))
    built = layers.build_gold(spark, folder, scratch)
    assert set(training.gold(spark, folder, scratch).inputFiles()) == set(built.inputFiles()), "training reads what was built"
    assert len(os.listdir(f"{scratch}/{GOLD_TABLE}")) == commits + 1


def test_parts_with_another_header_are_an_error(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/order_lines.parquet").limit(20)
    swapped = [*lines.columns[:-2], lines.columns[-1], lines.columns[-2]]
    for name, columns in (("a", lines.columns), ("b", swapped)):
        csv.write_csv(lines.select(*columns).coalesce(1), f"{scratch}/{name}")
    os.mkdir(f"{scratch}/lines.csv")
    for name in ("a", "b"):
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".csv"))
        shutil.copyfile(f"{scratch}/{name}/{part}", f"{scratch}/lines.csv/{name}.csv")
        assert csv.scan_csv(spark, f"{scratch}/{name}", ORDER_LINES).exceptAll(lines).isEmpty()
    with pytest.raises(Exception, match="header"):
        csv.scan_csv(spark, f"{scratch}/lines.csv", ORDER_LINES).collect()


def test_tables_are_written_compactly(spark, scratch):
    versions.replace_table(spark, spark.range(10), f"{scratch}/numbers")
    files = [f for _, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")]
    assert any(f.endswith(".zstd.parquet") for f in files)
