import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        assert stage(spark, documents, folder).columns == documents.columns, name
    packed = run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()


def test_columns_with_the_names_of_results_stay_as_they_are(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["n_words", "kept", "bad", "words", "fingerprint", "component_id", "n_replaced", "size", "place", "copies",
             "document", "target", "length", "piece", "ids"]
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.col("doc_id") for name in names})
    for name, stage in STAGES[:-1]:
        left = stage(spark, documents, folder)
        assert left.columns == documents.columns, name
        assert not left.isEmpty() and left.where(" or ".join(f"not {n} <=> doc_id" for n in names)).isEmpty(), name
    assert not STAGES[-1][1](spark, documents, folder).isEmpty()
