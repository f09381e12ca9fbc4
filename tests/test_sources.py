"""CSV exports, Parquet prefixes and table parts: exact round trips through files."""

import os

import pytest
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.plans import layers
from pricelake.sources import csv, parquet

from .fixtures import T


def test_csv_round_trip_keeps_text(spark, scratch):
    # Review texts made up for the test: line breaks, quotes, commas, padding and empty text.
    rows = [("r1", "o1", "5", None, 'Line one\nline "two", with comma', T(2023, 1, 1), None),
            ("r2", "o1", " 4", "", "Windows\r\nbreak  ", T(2023, 1, 2), T(2023, 1, 3)),
            ("r3", "o2", None, "Ótimo 👍", "", T(2023, 1, 2), None)]
    df = spark.createDataFrame(rows, schemas.ORDER_REVIEWS)
    path = f"{scratch}/order_reviews.csv"
    csv.write_csv(df, path)
    back = csv.scan_csv(spark, path, schemas.ORDER_REVIEWS, multiline=True)
    assert back.count() == 3
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_bom_header_is_clean(spark, scratch):
    path = os.path.join(scratch, "category_names.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(csv.BYTE_ORDER_MARK + "product_category_name,product_category_name_english\n"
                 "beleza_saude,health_beauty\n")
    assert csv.header_names(spark, path) == ["product_category_name", "product_category_name_english"]
    typed = csv.scan_csv(spark, path, schemas.CATEGORY_NAMES)
    assert typed.first()["product_category_name"] == "beleza_saude"
    inferred = csv.scan_csv(spark, path)
    assert inferred.columns[0] == "product_category_name"


def test_scan_csv_sources_and_bronze(spark, scratch):
    frames = {
        "order_headers": spark.createDataFrame([("o1", "c1", "delivered", T(2023, 1, 1), T(2023, 1, 1), None,
                                                 T(2023, 1, 5), T(2023, 1, 9))], schemas.ORDER_HEADERS),
        "order_lines": spark.createDataFrame([("o1", 1, "p1", "s1", T(2023, 1, 2), 10.0, 1.5)], schemas.ORDER_LINES),
        "product_catalog": spark.createDataFrame([("p1", "cat", 1, 2, 3, 4.0, 5.0, 6.0, 7.0)],
                                                 schemas.PRODUCT_CATALOG),
        "order_reviews": spark.createDataFrame([("r1", "o1", "5", None, "a\nb", T(2023, 1, 6), None)],
                                               schemas.ORDER_REVIEWS),
        "category_names": spark.createDataFrame([("cat", "category")], schemas.CATEGORY_NAMES),
    }
    for name, df in frames.items():
        csv.write_csv(df, layers.raw_path(scratch, name))
    counts = {r["table_name"]: (r["row_count"], r["column_names"])
              for r in layers.scan_csv_sources(spark, scratch).collect()}
    assert counts["order_reviews"] == (1, schemas.ORDER_REVIEWS.names)
    bronze = {r["table_name"]: r["row_count"] for r in layers.refresh_bronze(spark, scratch, f"{scratch}/lake").collect()}
    again = {r["table_name"]: r["row_count"] for r in layers.refresh_bronze(spark, scratch, f"{scratch}/lake").collect()}
    assert bronze == again == {"order_headers": 1, "order_lines": 1, "product_catalog": 1, "order_reviews": 1}
    gold = layers.refresh_layers(spark, scratch, f"{scratch}/lake")
    assert gold.count() == 1 and gold.first()["delivery_days"] == 4


def test_parquet_prefix(spark, scratch):
    df = spark.range(10).select(F.col("id").cast("string").alias("product_id"))
    df.filter("id < 5").write.parquet(f"{scratch}/prefix/a")
    df.filter("id >= 5").write.parquet(f"{scratch}/prefix/deeper/b")
    with open(f"{scratch}/prefix/notes.txt", "w") as fh:
        fh.write("not a table\n")
    assert parquet.scan_parquet_prefix(spark, f"{scratch}/prefix").count() == 10
    os.makedirs(f"{scratch}/empty")
    with open(f"{scratch}/empty/notes.txt", "w") as fh:
        fh.write("not a table\n")
    with pytest.raises(parquet.NoParquetObjects):
        parquet.scan_parquet_prefix(spark, f"{scratch}/empty")


def test_union_parts_aligns_by_name(spark, scratch):
    a = spark.createDataFrame([("o1", 1)], "order_id string, order_item_id int")
    b = spark.createDataFrame([(2, "o2", "s2")], "order_item_id int, order_id string, seller_id string")
    a.write.parquet(f"{scratch}/p1")
    b.write.parquet(f"{scratch}/p2")
    got = parquet.union_parts(spark, [f"{scratch}/p1", f"{scratch}/p2"], ["order_id", "order_item_id", "seller_id"])
    assert sorted(tuple(r) for r in got.collect()) == [("o1", 1, None), ("o2", 2, "s2")]


def test_single_file_layer_write(spark, scratch):
    from pricelake.sources.sinks import write_table
    df = spark.range(1000).repartition(7)
    write_table(df, f"{scratch}/one", single_file=True)
    files = [f for f in os.listdir(f"{scratch}/one") if f.endswith(".parquet")]
    assert len(files) == 1 and spark.read.parquet(f"{scratch}/one").count() == 1000
    write_table(spark.range(5), f"{scratch}/one")
    assert spark.read.parquet(f"{scratch}/one").count() == 5, "a layer write replaces the table"


def test_cli_raw_job(spark, scratch):
    from pricelake import cli
    frames = {
        "order_headers": [("o1", "c1", "delivered", T(2023, 1, 1), T(2023, 1, 1), None, T(2023, 1, 3), T(2023, 1, 9))],
        "order_lines": [("o1", 1, "p1", "s1", T(2023, 1, 2), 10.0, 1.5)],
        "product_catalog": [("p1", "cat", 1, 2, 3, 4.0, 5.0, 6.0, 7.0)],
        "order_reviews": [("r1", "o1", "5", None, "ok", T(2023, 1, 6), None)],
    }
    for name, rows in frames.items():
        csv.write_csv(spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name]), layers.raw_path(scratch, name))
    assert cli.main(["refresh_bronze", scratch, "--out", f"{scratch}/counts"]) == 0
    counts = {r["table_name"]: r["row_count"] for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert counts == {name: 1 for name in frames}
