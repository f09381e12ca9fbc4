"""Silver and gold rules on small tables built here."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelake.operators import joins, silver
from pricelake.operators.reports import order_delivery_days

from .fixtures import T, line, lines, order, orders, product, products, review, reviews


@pytest.fixture()
def tables(spark):
    o = orders(spark, [order("o1", T(2023, 1, 1, 23, 59), T(2023, 1, 2, 0, 1)),
                       order("o2", T(2023, 1, 3), None),
                       order("o3", T(2023, 1, 5), T(2023, 1, 4)),
                       order("o4", None, T(2023, 1, 9))])
    ln = lines(spark, [line("o1", 1, "p1"), line("o1", 2, "p1"), line("o2", 1, "p2"),
                       line("o3", 1, "unknown"), line("o3", 1, "unknown"),  # an exact repeat
                       line("o9", 1, "p1"),                                 # order missing
                       line("o4", 1, "p1", price=None), line("o4", 2, "p1", freight=None),
                       line("o4", 3, "p1", price=0.0), line("o4", 4, "p1", freight=float("nan"))])
    p = products(spark, [product("p1"), product("p2", None)])
    r = reviews(spark, [review("r1", "o1"), review("r2", "o1", "4"), review("r3", "o3"), review("r3", "o3")])
    return o, ln, p, r

def test_fanout_orphans_and_unknown_products(tables):
    o, ln, p, r = tables
    rows = silver.silver_rows(o, ln, p, r)
    per_order = {row["order_id"]: row["n"] for row in rows.groupBy("order_id").agg(F.count("*").alias("n")).collect()}
    # o1: 2 lines x 2 reviews; o2: 1 line, no review; o3: 2 copies x 2 copies; o4: price 0 and NaN freight stay
    assert per_order == {"o1": 4, "o2": 1, "o3": 4, "o4": 2}
    unknown = rows.filter(F.col("product_id") == "unknown").select("product_category_name").distinct().collect()
    assert [u[0] for u in unknown] == [None]
    assert rows.filter(F.col("order_id") == "o2").first()["review_id"] is None

def test_dates_and_delivery_days(tables):
    o = tables[0]
    got = {r["order_id"]: r["delivery_days"] for r in order_delivery_days(o).collect()}
    assert got == {"o1": 1, "o2": None, "o3": -1, "o4": None}

def test_cost_share_is_per_row(tables):
    rows = silver.silver_rows(*tables).collect()
    for r in rows:
        assert 0.5 <= r["cost_price_ratio"] < 0.8
        assert r["cost_price"] == pytest.approx(r["price"] * r["cost_price_ratio"], rel=1e-6)
    repeats = [r["cost_price_ratio"] for r in rows if r["order_id"] == "o3"]
    assert len(set(repeats)) == 4, "exact repeats get their own draws"
    zero = [r for r in rows if r["price"] == 0.0]
    assert zero and all(r["cost_price"] == 0.0 for r in zero)

def test_silver_ignores_partitioning(tables):
    o, ln, p, r = tables
    a = silver.silver_rows(o, ln, p, r)
    b = silver.silver_rows(o.repartition(3), ln.repartition(5), p, r.repartition(2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

def test_gold_is_projected_silver(tables):
    rows = silver.silver_rows(*tables)
    gold = silver.gold_features(rows)
    assert gold.columns == ["cost_price", "freight_value", "price", "delivery_days", "review_score",
                            "product_category_name"]
    assert gold.schema["price"].dataType.simpleString() == "float"
    assert gold.count() == rows.count()

def test_join_column_order(tables):
    o, ln, p, r = tables
    assert joins.join_items(o, ln).columns[:3] == ["order_id", "customer_id", "order_status"]
    assert joins.join_products(ln, p).count() == ln.count()
    assert joins.join_reviews(ln, r).count() == 14

def test_a_hot_product_is_split(spark):
    """Half of the lines name one product; its rows reach several tasks of the product join."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    n = F.col("id")
    lines = spark.range(200_000).select(
        n.cast("string").alias("order_id"), F.lit(1).alias("order_item_id"),
        F.when(n % 2 == 0, "hot").otherwise(n.cast("string")).alias("product_id"),
        F.lit(10.0).alias("price"), F.lit(1.0).alias("freight_value"))
    products = spark.range(1_000).select(n.cast("string").alias("product_id")).unionByName(
        spark.range(1).select(F.lit("hot").alias("product_id"))).withColumn("product_category_name", F.lit("toys"))
    dates = [F.lit("2024-01-01").cast("timestamp_ntz").alias(c) for c in ("order_approved_at", "order_delivered_customer_date")]
    orders = spark.range(200_000).select(n.cast("string").alias("order_id"), *dates)
    reviews = spark.range(10).select(n.cast("string").alias("order_id"), n.cast("string").alias("review_id"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = silver.silver_rows(orders, lines, products, reviews)
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_copy_numbers_for_a_hot_group(spark):
    # One line repeated 25,000 times (a group of copies far larger than a chunk) beside ordinary lines.
    hot = spark.range(25000).select(F.lit("hot").alias("order_id"), F.lit(1).alias("order_item_id"))
    cold = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "order_id string, order_item_id int")
    numbered = joins.number_copies(hot.unionByName(cold), ["order_id", "order_item_id"], "copy", chunk=1000)
    got = {(r["order_id"], r["n"], r["lo"], r["hi"], r["d"])
           for r in numbered.groupBy("order_id").agg(F.count("*").alias("n"), F.min("copy").alias("lo"),
                                                     F.max("copy").alias("hi"),
                                                     F.count_distinct("copy").alias("d")).collect()}
    assert got == {("hot", 25000, 1, 25000, 25000), ("a", 2, 1, 2, 2), ("b", 1, 1, 1, 1)}


def test_copies_differ_in_columns_left_out(spark):
    rows = spark.createDataFrame([("o1", 5, "a", None), ("o1", 5, None, "a"), ("o1", 5, None, "a"), ("o1", 5, None, None)],
                                 "order_id string, score int, title string, message string")
    numbered = joins.number_copies(rows, ["order_id"], "copy", keep=["order_id", "score"])
    assert numbered.columns == ["order_id", "score", "copy"]
    assert sorted(r["copy"] for r in numbered.collect()) == [1, 1, 1, 2]


def test_gold_alone_is_gold_from_silver(tables):
    whole = silver.gold_features(silver.silver_rows(*tables))
    alone = silver.silver_rows(*tables, columns=whole.columns)
    assert alone.schema == whole.schema
    assert Counter(map(str, alone.collect())) == Counter(map(str, whole.collect()))  # as text, NaN equals NaN


def test_a_hot_order_is_split(spark):
    """Half of the lines belong to one order; they are joined and written by several tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    n, rows = F.col("id"), 40_000
    o = orders(spark, [order(f"o{k}", T(2023, 1, 1), T(2023, 1, 2)) for k in range(200)])
    p = products(spark, [product(f"p{k}") for k in range(50)])
    r = reviews(spark, [review("r1", "o0"), review("r2", "o1")])
    ln = spark.range(rows).select(
        F.when(n % 2 == 0, "o0").otherwise(F.concat(F.lit("o"), n % 200)).alias("order_id"), n.alias("order_item_id"),
        F.concat(F.lit("p"), n % 50).alias("product_id"), F.md5(n.cast("string")).alias("seller_id"),
        F.lit(10.0).alias("price"), F.lit(1.0).alias("freight_value"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = silver.silver_rows(o, ln, p, r).select("order_id", "seller_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    hot = Counter(row["task"] for row in found if row["order_id"] == "o0")
    assert len(found) == rows and hot.total() == rows // 2
    assert max(hot.values()) < hot.total() / 2
