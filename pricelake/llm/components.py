"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (a, b) to the smallest node that it is linked with, itself included.

    Each round ties the larger neighbours of a node to the smallest, then the
    smaller ones, until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of the longest chain. No
    task ever holds a whole component.
    """
    def tied(links: DataFrame) -> DataFrame:
        """Link each node's neighbours in ``links`` (node, to) to the smallest of them and the node."""
        least = links.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        return links.join(least, "node")

    def mark(frame: DataFrame):
        return frame.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()

    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    before = mark(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = tied(both).where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        small = tied(large)
        stars = stored(small.select(F.explode(F.array(
            F.struct(F.col("node"), F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to"))))
            .alias("link")).select("link.*").where("node <> to").distinct())
        now = mark(stars)
        if now == before:
            break
        before = now
    return stars.select("node", F.col("to").alias("component")).unionByName(
        stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
