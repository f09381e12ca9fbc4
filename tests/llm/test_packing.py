import random
from array import array

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm import packing


def test_fullest_combination_is_the_fullest():
    draw = random.Random(2)
    for _ in range(200):
        available = {draw.randint(1, 40): draw.randint(1, 3) for _ in range(draw.randint(1, 6))}
        chosen = packing.fullest_combination(available, 40)
        sums = {max(available)}
        for length, n in available.items():
            for _ in range(n - (length == max(available))):
                sums |= {s + length for s in sums if s + length <= 40}
        assert sum(chosen) == max(sums)
        assert all(chosen.count(length) <= available[length] for length in chosen)


def test_all_pieces_have_places(spark):
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"),
                                      (F.pmod(F.xxhash64("id"), F.lit(60)) + 1).alias("length")).cache()
    packed = packing.pack(pieces, 64).collect()
    taken = {(r["sequence_id"], r["offset"] + k) for r in packed for k in range(r["length"])}
    total = sum(r["length"] for r in packed)
    assert len(packed) == 3000 and len(taken) == total
    bins = {s for s, _ in taken}
    assert len(bins) <= 1.02 * total / 64 + 1
    ends = {s: 0 for s in bins}
    for r in packed:
        ends[r["sequence_id"]] += r["length"]
    assert all(o < ends[s] <= 64 for s, o in taken)


def test_ids_are_those_of_whole_texts(spark):
    texts = [None, "", "It's HERE, isn't it?!", "café naïve x İstanbul…. 12,5 a.b. ...", "x" * 300, "the cat " * 3000, "a\x1fb\x85c <|endoftext|> d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    got = {}
    for r in packing.token_pieces(docs, packing.tokenizer_path()).orderBy("doc_id", "piece").collect():
        assert r["start"] == len(got.setdefault(r["doc_id"], [])) and r["length"] <= 2048
        got[r["doc_id"]] += array("I", r["ids"]).tolist()
    assert got == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}


def test_no_pieces(spark):
    assert packing.packed_tokens(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
