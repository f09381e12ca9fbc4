"""Approximate nearest neighbours by largest inner product, over learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of
equal size with few edges between them, and a small classifier learns the
part of a vector. It sends every row to its most probable part and each query
to several: as many as the sample shows to be needed. There the query meets
all rows, in blocks of bounded size, with exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, stored
from pricelake.llm.texts import send_package

#: Vectors that the partitions are learned from, at most.
SAMPLE_ROWS = 8_192
PARTS = 32
GRAPH_NEIGHBORS = 16
#: Share of true neighbours that the sample's own queries have to find.
WANTED_RECALL = 0.95
#: Rows and queries that one task compares at once.
ROW_BLOCK, QUERY_BLOCK = 8_192, 1_024


def neighbor_graph(vectors: np.ndarray, neighbors: int) -> np.ndarray:
    """The indexes of each vector's nearest others by inner product."""
    near = np.empty((len(vectors), min(neighbors, len(vectors) - 1)), np.int64)
    for at in range(0, len(vectors), 512):
        scores = vectors[at:at + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at:at + 512] = np.argpartition(-scores, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    return near


def balanced_parts(near: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Cut the graph in halves again and again, each at the median of a smooth function on it."""
    random, part = np.random.default_rng(seed), np.zeros(len(near), np.int64)
    sources, targets = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    for _ in range(parts.bit_length() - 1):
        inside = part[sources] == part[targets]
        a, b = np.r_[sources[inside], targets[inside]], np.r_[targets[inside], sources[inside]]
        degree, members = np.bincount(a, minlength=len(near)) + 1.0, np.bincount(part)
        value = random.standard_normal(len(near))
        for _ in range(60):  # averaging over neighbours leaves what varies least along edges
            value = (value + np.bincount(a, value[b], len(near))) / degree
            value -= (np.bincount(part, value * degree) / np.bincount(part, degree))[part]
            value /= np.sqrt(np.bincount(part, value**2) / members + 1e-30)[part]
        order = np.lexsort((value, part))
        place = np.empty(len(near), np.int64)
        place[order] = np.arange(len(near)) - (np.cumsum(members) - members)[part[order]]
        part = 2 * part + (place >= members[part] // 2)
    return part


@dataclass(frozen=True)
class Router:
    """A linear classifier of parts, and to how many parts a query goes."""

    weights: np.ndarray
    probes: int

    def parts(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The most probable parts of each vector, the best first."""
        return np.argsort(-_scores(vectors, self.weights), axis=1, kind="stable")[:, :most]


def _scores(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([unit, np.ones((len(unit), 1))]) @ weights


def learn_router(sample: np.ndarray, parts: int = PARTS, neighbors: int = 20) -> Router:
    """Learn parts from sample vectors (double, finite, not zero). Few vectors make one part."""
    while parts > 1 and len(sample) < 64 * parts:
        parts //= 2
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    part = balanced_parts(neighbor_graph(sample, GRAPH_NEIGHBORS), parts)
    weights, moment, wanted = np.zeros((sample.shape[1] + 1, parts)), 0.0, np.eye(parts)[part]
    unit = np.hstack([sample / np.linalg.norm(sample, axis=1, keepdims=True), np.ones((len(sample), 1))])
    for _ in range(300):
        odds = np.exp((s := unit @ weights) - s.max(1, keepdims=True))
        moment = 0.9 * moment + unit.T @ (wanted - odds / odds.sum(1, keepdims=True)) / len(sample)
        weights = weights + 5.0 * moment
    ranked = np.argsort(-(unit @ weights), axis=1, kind="stable")
    queries = np.arange(0, len(sample), max(1, len(sample) // 1_000))
    near = neighbor_graph(sample, neighbors)[queries]
    rank_of = np.argsort(ranked[queries], axis=1)  # of each part, for each query
    needed = np.take_along_axis(rank_of, ranked[:, 0][near], axis=1) + 1
    return Router(weights, int(np.quantile(needed, WANTED_RECALL, method="higher")))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor zero and has only finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query, neighbors: int = 20) -> DataFrame:
    """Find for each query the rows with the largest inner product, the query itself apart.

    ``vectors`` has vec_id and embedding (arrays of one length); ``is_query``
    is a condition on vec_id. Returns query_id, rank from 1, vec_id and
    score, ties to the smaller vec_id. Vectors that `usable` drops take no
    part. With fewer rows than ``neighbors``, or with one part, all are found.
    """
    rows = stored(usable(vectors).select("vec_id", F.col("embedding").cast("array<double>").alias("vector")))
    count = rows.count()
    share = SAMPLE_ROWS / max(count, 1)
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy(F.xxhash64("vec_id"))
    sample = [r["vector"] for r in chosen.select("vector").limit(SAMPLE_ROWS).collect()]
    found = "query_id long, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = learn_router(np.array(sample))
    send_package(vectors.sparkSession)

    def routed(most: int):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    parts = router.parts(_matrix(batch["vector"]), most)
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"], batch["vector"], pa.array(parts.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                        ["vec_id", "vector", "parts"])
        return route

    def in_parts(frame: DataFrame, most: int) -> DataFrame:
        return stored(frame.mapInArrow(routed(most), "vec_id long, vector array<double>, parts array<int>")
                      .select("vec_id", "vector", F.explode("parts").alias("part")))

    base, queries = in_parts(rows, 1), in_parts(rows.where(is_query), router.probes)

    def blocks(frame: DataFrame, size: int, name: str) -> DataFrame:
        return frame.groupBy("part").agg(F.floor(F.count("*") / size + 1).alias(name))

    sizes = F.broadcast(blocks(base, ROW_BLOCK, "row_blocks").join(blocks(queries, QUERY_BLOCK, "query_blocks"), "part"))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    left = base.join(sizes, "part").select("part", own("row_blocks").alias("row_block"),
                                           every("query_blocks").alias("query_block"), "vec_id", "vector")
    right = queries.join(sizes, "part").select("part", every("row_blocks").alias("row_block"),
                                               own("query_blocks").alias("query_block"), "vec_id", "vector")

    def compare(own_rows: pa.Table, asked: pa.Table) -> pa.Table:
        best: list[tuple[np.ndarray, ...]] = []
        if own_rows.num_rows and asked.num_rows:
            ids, matrix = own_rows["vec_id"].to_numpy(), _matrix(own_rows["vector"])
            for query_id, query in zip(asked["vec_id"].to_numpy(), _matrix(asked["vector"])):
                about = matrix @ query
                about[ids == query_id] = -np.inf
                if len(about) > neighbors:
                    edge = np.partition(about, len(about) - neighbors)[len(about) - neighbors]
                    near = np.flatnonzero(about >= edge - 1e-9 * max(1.0, abs(edge)))
                else:
                    near = np.arange(len(about))
                near = near[ids[near] != query_id]
                scores = (matrix[near] * query).sum(1)  # equal vectors get equal scores
                order = np.lexsort((ids[near], -scores))[:neighbors]
                best.append((np.full(len(order), query_id), ids[near][order], scores[order]))
        columns = [np.concatenate(c) for c in zip(*best)] if best else [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        ["query_id", "vec_id", "score"])

    keys = ["part", "row_block", "query_block"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, found)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= neighbors)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
