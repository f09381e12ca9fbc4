import os
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import languages


def longest_matches(known, text):
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in known and text[at:end] in known:
            end += 1
        count, at = count + 1, end
    return count


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=30), min_size=1, max_size=3), st.lists(st.text("abc ", max_size=20), max_size=5),
       st.sampled_from([0, 2, 100]))
def test_phrases_are_the_longest_matches(known, texts, few):
    with mock.patch.object(languages, "FEW_TEXTS", few):  # side by side, both ways, or one by one
        assert languages.PhraseCounter(known).count(texts).tolist() == [[longest_matches(k, text) for k in known] for text in texts]


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = languages.document_languages(spark, folder).where("held_out")
    right = found.join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("lang_pred = lang").count()
    assert right >= 0.95 * found.count() > 0


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr"), (3, None, "en"), (4, "12 !", None)],
                                 "doc_id long, text string, lang string")
    texts = languages.training_texts(docs)
    got = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(docs, texts).collect()}
    assert got == {1: "en", 2: "fr", 3: "und", 4: "und"}
    assert {r["lang_pred"] for r in languages.identify_languages(docs, ()).collect()} == {"und"}


def test_phrases_cross_words(spark):
    # Two made-up languages with the same words in another order.
    docs = spark.createDataFrame([(1, "one two three four", "a"), (2, "four three two one", "b")], "doc_id long, text string, lang string")
    model = languages.LanguageModel(languages.training_texts(docs))
    assert [language for language, _ in model.predict(["two three four", "three two one"])] == ["a", "b"]


def test_long_texts_repeated_rows_and_an_empty_table(spark):
    # Made-up texts in two languages.
    docs = spark.createDataFrame([(1, "the cat sat", "en"), (1, "the cat sat", "en"), (2, "le chat dort " * 100_000, "fr")],
                                 "doc_id long, text string, lang string").selectExpr("*", "'own' as score")
    texts = languages.training_texts(docs)
    assert sorted(r["lang_pred"] for r in languages.identify_languages(docs, texts).collect()) == ["en", "en", "fr"]
    assert languages.identify_languages(docs.limit(0), languages.training_texts(docs.limit(0))).count() == 0
