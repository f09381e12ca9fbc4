import numpy as np
import pytest

from pricelake.llm import repeats


def expected(rows):
    """Kept words of each document, by comparing all windows."""
    seen, kept = {}, {}
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        drop, own = set(), [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        for i, window in enumerate(own):
            if window in seen:
                drop |= set(range(i, i + 13))
        seen |= {w: doc_id for w in own}
        kept[doc_id] = " ".join(w for i, w in enumerate(words) if i not in drop)
    return kept


@pytest.mark.parametrize("alphabet", [1, 2, 3, 30])
def test_same_as_comparing_all_windows(spark, alphabet):
    """Texts that share pieces of 10 to 20 words, of few or many different words."""
    random = np.random.default_rng(alphabet)
    draw = lambda n: [f"w{k}" for k in random.integers(0, alphabet, n)]
    shared = [draw(int(random.integers(10, 21))) for _ in range(40)]
    rows = []
    for doc_id in range(300):
        words = draw(int(random.integers(0, 12)))
        for k in random.integers(0, 40, int(random.integers(0, 4))):
            words += shared[k] + draw(int(random.integers(0, 6)))
        rows.append((doc_id, " ".join(words)))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept_text"] for r in got} == expected(rows)
    assert all(r["n_words"] - r["n_removed"] == len(r["kept_text"].split()) for r in got)


def test_odd_rows(spark):
    long = " ".join(map(str, range(20)))
    rows = [(1, long), (1, long), (2, long + " new"), (3, None), (4, ""), (None, long)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["kept_text"]) for r in got) == [(0, long), (1, long), (1, long), (2, "new"), (3, ""), (4, "")]
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_a_passage_of_very_many_documents_meets_as_few(spark):
    """Each batch of texts sends the places of one document to the task of a shared passage."""
    shared = " ".join(f"w{k}" for k in range(13))
    rows = spark.range(3000).repartition(2).selectExpr("id as doc_id", f"concat('{shared} ', id) as text")
    assert repeats.landmarks(rows).groupBy("name").count().agg({"count": "max"}).first()[0] <= 10
    got = repeats.remove_repeats(rows)
    assert got.where("n_removed = 13 and kept_text = string(doc_id)").count() == 2999


def test_texts_are_shuffled_once(spark):
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in settings}
    long = " ".join(f"w{k}" for k in range(20))
    try:
        for name in settings:
            spark.conf.set(name, "-1")
        got = repeats.remove_repeats(spark.createDataFrame([(k, f"{k} {long}") for k in range(50)], "doc_id long, text string"))
        got.collect()
        plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert any("ReusedExchange" in line and "text" in line for line in plan.split("\n"))
