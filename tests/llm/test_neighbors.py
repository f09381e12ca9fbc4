import numpy as np
from pyspark.sql import functions as F

from pricelake.llm import neighbors


def exact(ids, vectors, query, n):
    scores = vectors @ vectors[query]
    order = [k for k in np.lexsort((ids, -scores)) if k != query]
    return [int(ids[k]) for k in order[:n]]


def test_recall_against_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((24, 16)) * 2
    vectors = centres[random.integers(0, 24, 4000)] + random.standard_normal((4000, 16))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbors.nearest(frame, F.col("vec_id") % 50 == 0, 10).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    hits = [len({v for _, v in found[q]} & set(exact(np.arange(4000), vectors, q, 10))) / 10 for q in range(0, 4000, 50)]
    assert np.mean(hits) >= 0.9
    assert all(sorted(rank for rank, _ in rows) == list(range(1, 11)) for rows in found.values())


def test_parts_are_balanced():
    near = neighbors.neighbor_graph(np.random.default_rng(1).standard_normal((1000, 8)), 8)
    sizes = np.bincount(neighbors.balanced_parts(near, 8))
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 3


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (20, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [None, 1.0]), (8, [float("inf"), 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbors.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [
        (0, 1, 3, 1.0), (0, 2, 20, 1.0), (0, 3, 2, 0.0), (20, 1, 0, 1.0), (20, 2, 3, 1.0), (20, 3, 2, 0.0)]
    assert neighbors.nearest(frame.limit(0), F.lit(True)).isEmpty()
