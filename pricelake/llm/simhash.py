"""Near-duplicates by SimHash, found with pivot distance tables.

Texts whose 64-bit fingerprints differ in a few bits are linked. Two such
fingerprints agree in at least half of six bit blocks, so equal fingerprints
are merged first and the rest meets under every choice of three blocks. There
each fingerprint has a row in a table of Hamming distances to many reference
fingerprints: a pair whose rows differ by more than the bound in any column
cannot be near, and only the survivors are compared bit by bit.

Each meeting place hands on a spanning tree of what it links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.tables import read_table, stored
from pricelake.llm.texts import map_rows, send_package

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
#: Reference fingerprints: random, so that their distances tell little about one another.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, np.uint64)
#: Bits of the six blocks.
BLOCKS = [0x7FF << 53, 0x7FF << 42, 0x7FF << 31, 0x7FF << 20, 0x3FF << 10, 0x3FF]


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half the shingles' hashes.

    ASCII letters are lower-cased. A text with fewer words than a shingle is
    one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every row."""
    def row(doc_id: int, text: bytes | None):
        value = fingerprint(text, shingle_words)
        yield doc_id, value - (value >> 63 << 64)

    return map_rows(documents.select("doc_id", "text"), row, "doc_id long, fingerprint long")


def spanning_links(prints: np.ndarray, most_bits: int = MOST_BITS) -> Iterator[tuple[int, int]]:
    """Links that connect the distinct fingerprints wherever a chain of near pairs does."""
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest, ready = np.arange(len(prints)), []
    while len(rest):
        if not ready:
            ready, rest = [rest[0]], rest[1:]
        one = ready.pop()
        close = np.abs(distances[rest] - distances[one]).max(1, initial=0) <= most_bits
        close[close] = np.bitwise_count(prints[rest[close]] ^ prints[one]) <= most_bits
        for other in rest[close]:
            yield one, other
        ready.extend(rest[close])
        rest = rest[~close]


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints; they connect whatever chains of near pairs connect.

    ``most_bits`` is 3 at most, as near fingerprints have to agree in three blocks.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("most_bits must be from 0 to 3")
    masks = [sum(blocks) - (sum(blocks) >> 63 << 64) for blocks in combinations(BLOCKS, 3)]
    places = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                       for k, m in enumerate(masks)))
    meeting = (prints.select("fingerprint", F.explode(places).alias("at")).select("at.choice", "at.bits", "fingerprint")
               .repartition("choice", "bits").sortWithinPartitions("choice", "bits"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0), np.int64)  # the last place so far, which may go on

        def links(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)])
            ends = np.r_[starts[1:], rows.shape[1]]
            found = []
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                own = rows[2, start:end]
                found.extend((own[a], own[b]) for a, b in spanning_links(own.view(np.uint64), most_bits))
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            rows = np.hstack([kept, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
            if rows.shape[1]:
                last = (rows[:2] == rows[:2, -1:]).all(0)
                kept = np.ascontiguousarray(rows[:, last])
                if not last.all():
                    yield links(np.ascontiguousarray(rows[:, ~last]))
        if kept.shape[1]:
            yield links(kept)

    send_package(prints.sparkSession)
    return meeting.mapInArrow(linked, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Every row's doc_id, fingerprint and component_id, the smallest doc_id that near links reach from it.

    Rows without words share fingerprint 0 and are linked like any others.
    Null ids are passed over as component ids unless a component has no other.
    """
    members = stored(fingerprints(documents, shingle_words))
    classes = stored(members.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    parts = connected_components(near_links(classes.select("fingerprint"), most_bits))
    joined = classes.join(parts, classes["fingerprint"] == parts["node"], "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(joined.join(smallest, "component").select("fingerprint", "component_id"))
    return members.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its group of near-duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, with its own columns.

    Of rows that share that id, one stays. Rows without an id cannot be told
    apart and stay. Only the ids of what goes meet the texts: they are far
    fewer than those of what stays.
    """
    grouped = near_duplicates(documents).where("doc_id is not null")
    dropped = stored(grouped.where("doc_id <> component_id").select("doc_id").distinct())
    kept = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    repeated = grouped.groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))
