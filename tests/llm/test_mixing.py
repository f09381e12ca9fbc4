import pytest
from pyspark.sql import functions as F

from pricelake.llm import mixing


def test_targets_stop_and_are_shared_again():
    sizes = {"a": 100, "b": 10, "c": 1000, None: 0}
    targets = mixing.target_sizes(sizes, mixing.cyclic_weights(sizes))
    assert mixing.cyclic_weights(sizes) == {"a": 1, "b": 2, "c": 3, None: 1}
    assert targets["b"] == 30 and targets[None] == 0
    assert sum(targets.values()) == pytest.approx(1110)
    assert targets["c"] / targets["a"] == pytest.approx(3)


def documents(spark, rows=4000):
    """Sources of very different sizes, one without a name."""
    return spark.range(rows).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 > 0, "a").alias("source"),
        (F.col("id") % 17).alias("size"), mixing.place("id").alias("place"))


def test_sources_come_near_their_targets(spark):
    rows = documents(spark).cache()
    plan = mixing.mixing_plan(rows)
    mixed = mixing.mix_sources(rows, plan)
    assert mixed.count() == rows.count()
    for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"),
                                         F.max("copies").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 16 and r["most"] <= 3
    again = mixing.mix_sources(rows.repartition(7), mixing.mixing_plan(rows.repartition(5)))
    assert again.exceptAll(mixed).isEmpty()


def test_odd_rows(spark):
    # Nulls, texts without words, a repeated row, and columns that the mix uses itself.
    rows = [(1, "a b", "s", 5), (1, "a b", "s", 5), (2, None, "s", None), (3, "", None, 1), (None, "c", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.join(docs, docs.columns, "left_anti").where("text is not null and doc_id is not null and source is not null").isEmpty()
    assert mixing.mixed_documents(docs.limit(0)).isEmpty()
