import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelake.llm import quality_rules as rules

WORDS = "the cat sat on a mat and then it ran off to see the sea again with all of us"


def counts(text):
    """The counts, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", WORDS, f"{WORDS} {WORDS}", f"{WORDS}\n{WORDS}\n\n{WORDS}", "x " * 40,
    "é|ü <b> 100% ***\nsame\nsame\n same", f"{WORDS} !! {WORDS[:40]} {WORDS}", "a\x0bb\x0cc\rd\x1fe f", "long " * 5000 + WORDS,
]


def test_counts_match_plain_python(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = rules.with_text_counts(rows).orderBy("doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert [tuple(r) for r in got] == [counts(t) for t in TEXTS]


def test_a_clashing_column_is_replaced(spark):
    row = rules.with_text_counts(spark.createDataFrame([("a b", 99)], "text string, n_words int")).first()
    assert row["n_words"] == 2


def labelled(spark, rows=600):
    """Made-up counts; what has many symbols or exclamation marks is bad."""
    return spark.range(rows).select(
        (100 + F.col("id") % 50).alias("n_words"), F.lit(500).alias("word_chars"),
        F.when(F.col("id") % 6 == 0, 50).otherwise(F.col("id") % 3).alias("n_symbols"),
        F.when(F.col("id") % 10 == 1, 90).otherwise(0).alias("n_exclamations"),
        F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"),
        ((F.col("id") % 6 == 0) | (F.col("id") % 10 == 1)).alias("bad"))


def test_learned_rules_separate_the_labels(spark):
    rows = labelled(spark)
    learned = rules.learn_rules(rows)
    assert len(learned.rules) == 2
    assert rows.where(learned.keeps() == F.col("bad")).count() == 0
    assert "reject if" in str(learned)


@pytest.mark.parametrize("condition", ["bad", "not bad", "false"])
def test_one_kind_of_label_keeps_all(spark, condition):
    assert rules.learn_rules(labelled(spark).where(condition)).rules == ()
