from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pricelake.llm import simhash
from pricelake.llm.components import connected_components


def test_fingerprint_by_definition():
    text = "The Cat sat\ton the mat ÉT é the cat"
    words = "the cat sat on the mat Ét é the cat".replace("Ét", "Ét".encode().lower().decode()).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)]
    assert simhash.fingerprint(text.encode()) == sum(one << b for b, one in enumerate(bits))
    assert simhash.fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def smallest_reachable(values, most_bits=3):
    """The smallest index linked with each value, by comparing all pairs."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if int(a ^ values[j]).bit_count() <= most_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_links_find_all_chains(spark):
    random = np.random.default_rng(3)
    values = [0, 2**64 - 1]
    for _ in range(60):  # chains of fingerprints, each a few bits from the one before
        value = int(random.integers(0, 2**64, dtype=np.uint64))
        for _ in range(int(random.integers(1, 6))):
            values.append(value)
            flips = random.choice(64, int(random.integers(1, 6)), replace=False)
            value = reduce(lambda v, b: v ^ 1 << int(b), flips, value)
    values = list(dict.fromkeys(values))
    signed = [v - (v >> 63 << 64) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    groups = {r["node"]: r["component"] for r in connected_components(simhash.near_links(prints)).collect()}
    expected = smallest_reachable(values)
    for i, a in enumerate(signed):
        for j in range(i):
            assert (groups.get(a, a) == groups.get(signed[j], signed[j])) == (expected[i] == expected[j])


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    parts = connected_components(edges)
    assert parts.count() == 301 and parts.where("component <> 0").isEmpty()


def test_odd_documents(spark):
    same = "one two three four five six seven"
    rows = [(5, same, 1), (3, same.upper(), 2), (9, "", 3), (8, None, 4), (8, None, 4), (None, "other words here now", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 8), (8, 8), (None, None)}
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["component"] for r in kept.collect()) == [2, 4, 5]
    assert simhash.one_of_each_group(docs.limit(0)).isEmpty()
