"""Toxicity scores: held-out accuracy, equal scores for other groups, odd input. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from pricelake.llm import toxicity


@pytest.fixture(scope="module")
def sentences(spark):
    """Hostile sentences that mostly name one group, and friendly ones that mostly name others."""
    hostile = [f"these {group} are rotten {thing}" for thing in ("liars", "cheats", "pests", "fools")
               for group in ["muslims"] * 8 + ["christians", "people"]]
    friendly = [f"these {group} sell fresh {thing}" for thing in ("bread", "fruit", "cakes", "soups")
                for group in ["christians"] * 5 + ["people"] * 5]
    return spark.createDataFrame([(t, 1) for t in hostile] + [(t, 0) for t in friendly], "text string, toxic int")


def test_other_groups_get_nearly_the_same_score(sentences):
    def gap(model):
        score = lambda text: model.score(toxicity.text_features(text)[0])
        assert score("these people are rotten liars") > 0.5 > score("these people sell fresh bread")
        return abs(score("muslims read books") - score("christians read books"))

    assert gap(toxicity.learn_toxicity(sentences)) < gap(toxicity.learn_toxicity(sentences, counterfactual=0)) / 4


def test_scores_equal_those_of_whole_feature_lists(spark, sentences):
    model = toxicity.learn_toxicity(sentences)
    texts = ["Rotten, rotten LIARS!", "fresh\tbread,liars", "x" * 300_000 + " pests", "", None, "1 2 3", "rotten " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string").withColumn("score", F.lit("own"))
    found = toxicity.score_texts(rows, model).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert row["score"] == model.score(toxicity.text_features(texts[row["doc_id"]])[0])


def test_nothing_to_learn_from_or_to_score(spark, sentences):
    nothing = sentences.limit(0)
    same = toxicity.learn_toxicity(sentences.where("toxic = 0").unionByName(spark.createDataFrame([("x", None)], sentences.schema)))
    for model in (toxicity.learn_toxicity(nothing), same):
        rows = spark.createDataFrame([(1, "rotten"), (2, None)], "doc_id long, text string")
        assert [r["score"] < 0.01 for r in toxicity.score_texts(rows, model).collect()] == [True, True]
        assert toxicity.score_texts(rows.limit(0), model).count() == 0


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    found = toxicity.toxic_documents(spark, tables).join(labels, "doc_id").where("held_out")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] >= 0.98 * (counts[0, 0] + counts.get((0, 1), 0))
