"""The trie of all conversation beginnings, with what sharing them saves.

Turns are known by hashes. A van Emde Boas recursion builds the trie: all
sequences are cut at half the height, and the name of the part above the cut
names the tree that the part below belongs to. Equal upper parts become one.
The upper trie and all lower trees then grow together, by the same rule, until
every part is a single turn. On the way back, the totals of each lower tree
are grafted onto the nodes above its cut. A trie of height h so takes log2(h)
steps, whatever its width.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.tables import WORD, stored

#: The name of the node without turns.
ROOT = bytes(16)
#: Ids of equal conversations that are put into one text at most, before it is hashed with the others.
IDS_AT_ONCE = 256


def _name(above: Column, turn: Column) -> Column:
    """The name of the node that a turn leads to."""
    return F.unhex(F.md5(F.concat(above, turn["name"])))


def sequences(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """conv_id and its turns (name, words) in order, from rows of conv_id, turn, role and text.

    A null turn comes first, a null role or text is empty. Rows of the same
    turn are ordered by role, then by the hash of their text. ``others`` names
    conversations that count even if they have no turns. A null conv_id does
    not count.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.unhex(F.md5(F.concat(F.md5(role), text).cast("binary"))).alias("name"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if others is not None:
        rows = rows.unionByName(others.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))  # leaves out nulls
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["name"].alias("name"), t["words"].alias("words"))).alias("turns"))


def _grown(parts: DataFrame, height: int) -> DataFrame:
    """The nodes of all trees, from different parts of sequences with at most ``height`` turns.

    A part has the name and depth of its tree's root, turns, the smallest
    conv_id, and the numbers of conversations in it and of those that end with
    it. A node has n_leaves and saved_tokens of its whole subtree.
    """
    members = [F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")]
    if height == 1:
        turn = F.col("turn")
        return (parts.groupBy("tree", "depth", F.col("turns")[0].alias("turn")).agg(*members, F.sum("n_ends").alias("n_ends"))
                .select(_name(F.col("tree"), turn).alias("name"), F.col("tree").alias("parent"), (F.col("depth") + 1).alias("depth"),
                        "conv_id", "n_convs", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * turn["words"]).alias("saved_tokens")))

    half, goes_on = height // 2, F.size("turns") > height // 2
    top = F.slice("turns", 1, half)
    upper = parts.groupBy("tree", "depth", top.alias("turns")).agg(
        *members, F.sum(F.when(goes_on, 0).otherwise(F.col("n_ends"))).alias("n_ends"), F.bool_or(goes_on).alias("is_cut"))
    lower = parts.where(goes_on).select(
        F.aggregate(top, F.col("tree"), _name).alias("tree"), (F.col("depth") + half).alias("depth"),
        F.slice("turns", half + 1, height).alias("turns"), "conv_id", "n_convs", "n_ends", F.lit(False).alias("is_cut"))
    both = stored(upper.unionByName(lower))
    nodes = stored(_grown(both.drop("is_cut"), half))

    path = F.aggregate("turns", F.array("tree"), lambda names, turn: F.array_append(names, _name(F.element_at(names, -1), turn)))
    cuts = both.where("is_cut").select(path.alias("path")).withColumn("parent", F.element_at("path", -1))
    sums = lambda: [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    below = nodes.groupBy("parent").agg(*sums())
    grafts = (cuts.join(below, "parent").select(F.explode(F.slice("path", 2, half)).alias("name"), "n_leaves", "saved_tokens")
              .groupBy("name").agg(*sums()).toDF("name", "_leaves", "_saved"))
    added = lambda own, more: (F.col(own) + F.coalesce(more, F.lit(0))).alias(own)
    return nodes.join(grafts, "name", "left").select(
        "name", "parent", "depth", "conv_id", "n_convs", added("n_leaves", "_leaves"), added("saved_tokens", "_saved"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each name, the SHA-256 digest of its conv_ids, ascending and joined by commas.

    Ids are joined in short ranges first, so a conversation that very many
    others equal needs no list of them; their text passes one hash in order.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()):
                if own != name:
                    if name is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield _digests(done)
        if name is not None:
            yield _digests([(name, digest.hexdigest())])

    def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                          ["name", "ends_sha256"])

    first = (F.col("conv_id") - F.pmod("conv_id", F.lit(IDS_AT_ONCE))).alias("first")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return (ends.groupBy("name", first).agg(ids.alias("ids")).repartition("name").sortWithinPartitions("name", "first")
            .select("name", "ids").mapInArrow(hashed, "name binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations; see `sequences` for the input.

    conv_id is the smallest conversation that begins so, depth the number of
    turns, parent_conv_id that of the beginning one turn shorter. n_convs
    counts conversations, n_children the beginnings one turn longer, n_leaves
    those in the subtree that nothing continues. saved_tokens adds up, over
    the subtree, the words of each last turn for every conversation but one.
    ends_sha256 digests the conversations that end here. Without conversations
    there is no row. The turns of one conversation have to fit into a task's
    memory, at some 24 bytes each.
    """
    whole = stored(sequences(turns, others))
    longest = whole.agg(F.max(F.size("turns"))).first()[0] or 0
    root = F.lit(ROOT)
    parts = whole.where(F.size("turns") > 0).groupBy("turns").agg(
        root.alias("tree"), F.lit(0).cast("long").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.count("*").alias("n_ends"))
    grown = stored(_grown(parts, 1 << max(longest - 1, 0).bit_length()))
    top = grown.where(F.col("parent") == root).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    start = (whole.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").join(F.broadcast(top))
             .select(root.alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id",
                     "n_convs", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens")))
    nodes = grown.unionByName(start)
    above = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = grown.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    ends = _end_digests(whole.select("conv_id", F.aggregate("turns", root, _name).alias("name")))
    return (nodes.join(above, "parent", "left").join(children, "name", "left").join(ends, "name", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
