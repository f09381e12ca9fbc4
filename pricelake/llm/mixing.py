"""Mixing sources to target weights by hash thresholds.

Every document has a fixed place on a line of hash values. A source takes the
documents below a threshold, which a histogram of its words over hash buckets
locates: the bucket in which the budget runs out is split into finer buckets
until it holds one place only. Documents are never sorted, a larger budget
takes a superset of a smaller one, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.tables import WORD, read_table, stored

PLACE_BITS = 60
BUCKET_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: dict, weights: dict, most_repeats: int = 3) -> dict:
    """Share the sum of all sizes by weight.

    A target stops at ``most_repeats`` times its source's size; what is left
    over is shared again among the others, by weight.
    """
    targets, left, open_sources = {}, float(sum(sizes.values())), dict(weights)
    while open_sources:
        share = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if share * w > most_repeats * sizes[s]]
        if not full:
            return targets | {s: share * w for s, w in open_sources.items()}
        for s in full:
            targets[s] = float(most_repeats * sizes[s])
            left -= targets[s]
            del open_sources[s]
    return targets


def cyclic_weights(sources) -> dict:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: 1 + k % 3 for k, s in enumerate(ordered)}


def _bucket(level: int) -> Column:
    return F.shiftright("place", PLACE_BITS - BUCKET_BITS * (level + 1))


def place(*identity: str) -> Column:
    """A row's fixed place on the line of hash values; rows that agree in ``identity`` share one."""
    return F.shiftrightunsigned(F.xxhash64(*identity), 64 - PLACE_BITS)


def mixing_plan(sized: DataFrame, weights=cyclic_weights, most_repeats: int = 3) -> DataFrame:
    """Where to cut each source: one row with its size, target, whole repeats and threshold.

    ``sized`` has the columns source, place and size (words, not null) and is
    read several times, so pass a stored table. ``weights`` turns the list of
    sources into a weight for each; sources and weights are a setting of the
    mix, and the driver holds one row for each. A source whose target exceeds
    its size is taken whole as often as fits, and in part for the rest. A
    source of size 0 has target 0; an empty table gives an empty plan.
    """
    spark = sized.sparkSession
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    targets = target_sizes(sizes, weights(list(sizes)), most_repeats) if sizes else {}
    plan = {}
    for name, total in sizes.items():
        whole = min(int(targets[name] // total), most_repeats) if total else 0
        plan[name] = {"whole": whole, "left": targets[name] - whole * total, "below": 0}

    searching = {name for name, p in plan.items() if p["left"] > 0}
    schema = "_source string, _bucket long, _left double"
    for level in range(PLACE_BITS // BUCKET_BITS):
        if not searching:
            break
        edges = spark.createDataFrame(
            [(s, plan[s]["below"] >> (PLACE_BITS - BUCKET_BITS * level), plan[s]["left"]) for s in searching], schema)
        inside = sized.join(edges, F.col("source").eqNullSafe(F.col("_source")) & (_bucket(level - 1) == F.col("_bucket")))
        histogram = inside.groupBy("_source", "_left", _bucket(level).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"))
        running = F.sum("words").over(Window.partitionBy("_source").orderBy("bucket"))
        crossing = (histogram.withColumn("through", running)
                    .where((F.col("through") > F.col("_left")) & (F.col("through") - F.col("words") <= F.col("_left"))))
        found = {r["_source"]: r for r in crossing.collect()}
        for s in list(searching):
            if s not in found:  # rounding left a budget of all words
                plan[s] |= {"below": 1 << PLACE_BITS}
                searching.discard(s)
                continue
            edge = found[s]
            plan[s]["left"] -= edge["through"] - edge["words"]
            plan[s]["below"] = edge["bucket"] << (PLACE_BITS - BUCKET_BITS * (level + 1))
            if edge["first"] == edge["last"]:
                taken = 2 * plan[s]["left"] >= edge["words"]  # the nearer side of the budget
                plan[s]["below"] = edge["last"] + 1 if taken else edge["first"]
                searching.discard(s)

    return spark.createDataFrame(
        [(s, sizes[s], float(targets[s]), p["whole"], p["below"]) for s, p in plan.items()],
        "_source string, source_size long, target double, _whole int, _below long")


def mix_sources(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the row, to rows with source and place.

    The plan has a row for each source of the setting, so it is sent to all tasks.
    """
    return (placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("_whole") + (F.col("place") < F.col("_below")).cast("int"))
            .drop("_source", "_whole", "_below"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources, weighted 1, 2, 3 in turn, takes."""
    sized = stored(read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count().alias("size"), place("doc_id").alias("place")))
    return mix_sources(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    spot = place("doc_id", "text")
    plan = mixing_plan(stored(documents.select("source", word_count().alias("size"), spot.alias("place"))))
    placed = documents.select("source", spot.alias("place"), F.struct("*").alias("document"))
    return (mix_sources(placed, plan).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))
