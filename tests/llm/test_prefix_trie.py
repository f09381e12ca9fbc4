"""The trie of conversation beginnings against a plain version. All turns are made up for the tests."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from pricelake.llm.prefix_trie import prefix_trie

ROWS = "conv_id long, turn int, role string, text string"


def expected(conversations):
    """Every beginning of the conversations (conv_id to a list of role and text), counted one by one."""
    beginnings = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            beginnings.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for own, members in beginnings.items():
        subtree = [other for other in beginnings if other[:len(own)] == own]
        children = lambda top: sum(len(other) == len(top) + 1 and other[:len(top)] == top for other in beginnings)
        ends = sorted(c for c in members if len(conversations[c]) == len(own))
        rows.append((min(members), len(own), min(beginnings[own[:-1]]) if own else None, len(members), children(own),
                     sum(children(other) == 0 for other in subtree),
                     sum((len(beginnings[other]) - 1) * len(other[-1][1].split()) for other in subtree if other),
                     sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found(trie):
    return sorted((tuple(row) for row in trie.collect()), key=str)


def test_same_as_one_by_one(spark):
    draw = random.Random(3)
    conversations = {c: [(draw.choice(["user", "assistant"]), draw.choice(["yes", "oh no", ""])) for _ in range(draw.choice([0, 1, 2, 3, 5, 9, 11]))]
                     for c in range(-5, 120)}
    conversations |= {c: [("user", "the same words")] * 7 for c in range(1000, 2000)}
    rows = [(c, at, role, text or None) for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, ROWS).withColumn("depth", F.lit("own"))
    others = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie(turns, others)) == expected(conversations)


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 0, "user", "first"), (2, 1, "", ""), (2, 1, "", ""), (None, 0, "user", "lost")]
    conversations = {1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", ""), ("", "")]}
    assert found(prefix_trie(spark.createDataFrame(rows, ROWS))) == expected(conversations)


def test_nothing_and_no_turns(spark):
    nothing = spark.createDataFrame([], ROWS)
    assert prefix_trie(nothing).count() == 0
    assert found(prefix_trie(nothing, spark.createDataFrame([(4,), (2,)], "conv_id long"))) == expected({4: [], 2: []})


def test_long_conversation(spark):
    rows = spark.range(2_000).select(F.lit(1).alias("conv_id"), F.col("id").cast("int").alias("turn"), F.lit("user").alias("role"),
                                     F.col("id").cast("string").alias("text"))
    trie = prefix_trie(rows.unionByName(rows.withColumn("conv_id", F.lit(2)).where("turn < 1500"))).orderBy("depth").collect()
    assert len(trie) == 2_001 and [r["saved_tokens"] for r in trie[1:1_501]] == list(range(1_500, 0, -1))
