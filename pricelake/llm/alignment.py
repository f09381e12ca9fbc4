"""Which tokens of two tokenizers stand for the same text, and how often.

A text is encoded by both tokenizers, whose tokens a worker remembers by word.
Places where a token of each ends and the next of each starts with a space are
anchors; they split the text into short windows. A window's tokens are aligned
byte by byte once, and the worker remembers the outcome.

Bytes between two places where tokens of both end form a group. Tokens that
share a group are linked. The links of all documents are counted in Spark.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.tables import read_table, stored
from pricelake.llm.texts import send_package

#: How the byte-level tokenizer splits a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are aligned at once, by number and code points.
BATCH_TEXTS, BATCH_CHARS = 512, 2_000_000
#: Bytes of windows that a worker remembers.
KNOWN_BYTES = 150_000_000
#: Links of a group that are listed one by one, at most.
FEW_LINKS = 64
#: Stands for the window of a word that the second tokenizer changes.
CHANGED = -1
#: Id pairs whose counts are sent to all tasks, at most.
SENT_PAIRS = 1_000_000


class ByteTokenizer:
    """The byte-level tokenizer (A). Texts get a space in front."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow_path = os.path.join(folder, "byte_bpe_50k.json")
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    @functools.cached_property
    def slow(self) -> Tokenizer:
        """The same vocabulary in a library that takes any text."""
        tokenizer = Tokenizer.from_file(self.slow_path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode_ordinary(text)
        except BaseException as error:
            if type(error).__name__ != "PanicException":  # raised where white space goes on for very long
                raise
            return self.slow.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """The tokenizer of word pieces (B), which adds the space in front itself."""

    def __init__(self, folder: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.tokens = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(k) else name.replace("▁", " ").encode()
                       for k, name in enumerate(names)]


def anchored_words(text: str) -> list[str]:
    """Cut a text, with a space in front, before spaces where both tokenizers start a token; the words lack that space.

    They do so at a space after any character that is no white space, and at
    a single space after other white space. Their tokens of the whole text are
    those of its words in a row.
    """
    parts = text.split(" ")
    if "" not in parts:
        return parts
    words: list[str] = []
    spaces = ""
    for part in [*parts, None]:
        if part == "":
            spaces += " "
            continue
        word = spaces[:-1] if part is None else spaces + part
        if spaces and words and (not word or words[-1][-1:].isspace()):
            words[-1] += f" {word}"
        elif spaces or part is not None:
            words.append(word)
        spaces = ""
    return words


class Aligner:
    """Aligns texts in batches and remembers the windows of their words."""

    def __init__(self, folder: str):
        self.a, self.b = ByteTokenizer(folder), PieceTokenizer(folder)
        self.size_a, self.size_b = (np.array([len(t) for t in x.tokens], np.int64) for x in (self.a, self.b))
        # Each id as text, with what can follow it: another of its side, the other side, or the next group.
        of = lambda size, end: [b"%d%s" % (i, end) for i in range(len(size))]
        self.names = of(self.size_a, b",") + of(self.size_a, b"|") + of(self.size_b, b",") + of(self.size_b, b";")
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}  # the window of each word, or CHANGED
        self.known_bytes = 0
        self.texts: list[bytes] = []
        # Of each window: tokens of A and B, groups, links, entries in pairs. Then all windows' pairs in a row.
        self.counts, self.pairs, self.times = array("q"), array("q"), array("q")

    def encode(self, words: list[str]) -> None:
        """Find the windows of new words, each with a space in front."""
        new, ids_a, ids_b = len(self.texts), [], []
        for word, b in zip(words, self.b.pieces.encode(words, num_threads=1)):
            whole = f" {word}"
            if b"".join(map(self.b.tokens.__getitem__, b)) != whole.encode():
                self.words[word] = CHANGED
                continue
            self.words[word] = new + len(ids_a)
            ids_a.append(self.a.encode(whole))
            ids_b.append(b)
            self.known_bytes += 5 * len(word) + 400
        if ids_a:
            self.learn(ids_a, ids_b)

    def learn(self, ids_a: list[list[int]], ids_b: list[list[int]]) -> None:
        """Align windows, given as the ids of A and B that stand for the same bytes."""
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        of_a, of_b = np.bincount(group_a), np.bincount(group_b)
        from_a, from_b = np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b

        names = np.empty(len(a) + len(b), np.int64)  # each group's ids of A, then those of B
        names[np.arange(len(a)) + from_b[group_a]] = a + len(self.size_a) * (ends_a == cuts[group_a])
        names[np.arange(len(b)) + (from_a + of_a)[group_b]] = b + 2 * len(self.size_a) + len(self.size_b) * (ends_b == cuts[group_b])
        parts, edges = list(map(self.names.__getitem__, names.tolist())), [0, *np.cumsum(n_a + n_b).tolist()]
        self.texts += [b"".join(parts[start:end])[:-1] for start, end in zip(edges, edges[1:])]

        window = np.repeat(np.arange(len(n_a)), n_a)
        links, few = of_a * of_b, of_a * of_b <= FEW_LINKS
        sizes = np.where(few[group_a], of_b[group_a], 0)
        other = np.arange(sizes.sum()) + np.repeat(from_b[group_a] - (np.cumsum(sizes) - sizes), sizes)
        pairs, times, owner = np.repeat(a * len(self.size_b), sizes) + b[other], np.ones(len(other), np.int64), np.repeat(window, sizes)
        for g in np.flatnonzero(~few):  # count equal links of long groups before they are listed
            (x, n), (y, m) = (np.unique(ids[start[g]:start[g] + size[g]], return_counts=True)
                              for ids, start, size in ((a, from_a, of_a), (b, from_b, of_b)))
            pairs = np.append(pairs, (x[:, None] * len(self.size_b) + y).ravel())
            times = np.append(times, (n[:, None] * m).ravel())
            owner = np.append(owner, np.full(len(x) * len(y), window[from_a[g]]))
        order = np.argsort(owner, kind="stable")
        first = np.searchsorted(from_a, np.append(0, np.cumsum(n_a)))  # each window's first group
        sums = np.append(0, np.cumsum(links))[first]
        counts = np.stack([n_a, n_b, np.diff(first), np.diff(sums), np.bincount(owner, minlength=len(n_a))], axis=1)
        for own, values in ((self.counts, counts), (self.pairs, pairs[order]), (self.times, times[order])):
            own.frombytes(np.ascontiguousarray(values, np.int64).tobytes())

    def align(self, texts: list[str | None]) -> list[np.ndarray | list]:
        """Of each text: numbers of A's and B's tokens, of groups and links, the groups' digest; then its different
        links as offsets, pairs and how often each occurs."""
        if self.known_bytes > KNOWN_BYTES:
            self.forget()
        words = [anchored_words(text) if text else [] for text in texts]
        self.encode(list(set().union(*words).difference(self.words)))
        found = [list(map(self.words.__getitem__, own)) for own in words]
        found = [[] if CHANGED in own else own for own in found]
        digests = [hashlib.sha256(b";".join(map(self.texts.__getitem__, own))).hexdigest() if own else "" for own in found]

        sizes = np.array([len(own) for own in found], np.int64)
        windows, text = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), np.repeat(np.arange(len(texts)), sizes)
        counts = np.frombuffer(self.counts, np.int64).reshape(-1, 5)
        edges = np.append(0, np.cumsum(sizes))
        n_a, n_b, groups, links = (np.diff(np.append(0, np.cumsum(counts[windows, k]))[edges]) for k in range(4))

        # Each text's windows once, with how often they occur; then their links, summed by text and pair.
        once, repeated = np.unique(text * len(counts) + windows, return_counts=True)
        text, windows = np.divmod(once, max(len(counts), 1))
        ends, sizes = np.cumsum(counts[:, 4]), counts[windows, 4]
        place = np.arange(sizes.sum()) + np.repeat((ends - counts[:, 4])[windows] - (np.cumsum(sizes) - sizes), sizes)
        pairs, text = np.frombuffer(self.pairs, np.int64)[place], np.repeat(text, sizes)
        times = np.frombuffer(self.times, np.int64)[place] * np.repeat(repeated, sizes)
        order = np.lexsort((pairs, text))
        pairs, text = pairs[order], text[order]
        new = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]) | (text[1:] != text[:-1])][:len(pairs)])
        times = np.add.reduceat(times[order], new) if len(new) else times
        return [n_a, n_b, groups, links, digests, np.searchsorted(text[new], np.arange(len(texts) + 1)), pairs[new], times]


@functools.cache
def aligner(folder: str) -> Aligner:
    return Aligner(folder)


def _batches(column: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """The texts of a column in batches, each with the place of its first."""
    texts, chars = [], 0
    for at, text in enumerate(column):
        texts.append(text.as_py())
        chars += len(texts[-1] or "")
        if len(texts) >= BATCH_TEXTS or chars >= BATCH_CHARS:
            yield at + 1 - len(texts), texts
            texts, chars = [], 0
    if texts:
        yield len(column) - len(texts), texts


def align_tokens(documents: DataFrame, folder: str) -> DataFrame:
    """Align the tokens of every text, and count links within it.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256, and the
    different links as pairs (A's id times the number of B's ids, plus B's id)
    with the times that each occurs. A text that is null or empty, or that a
    tokenizer changes, has no tokens.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in _batches(batch["text"]):
                *columns, offsets, pairs, times = aligner(folder).align(texts)
                offsets = pa.array(offsets, pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64())) for values in (pairs, times)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), *map(pa.array, columns), *lists],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    send_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "pairs array<long>, times array<long>")


def count_links(aligned: DataFrame, size_b: int, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Add to aligned texts what the links of all texts say: n_best and count_sum.

    A pair's count is the number of rows that hold it. n_best counts links
    whose pair has the highest count of its A id, count_sum adds the counts of
    all links. ``aligned`` has to be a stored table.

    Counts of the most frequent pairs, fewer than ``sent_pairs`` at any size,
    go to all tasks; only links of the others are shuffled.
    """
    spark = aligned.sparkSession
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")))
    of_a = F.floor(F.col("pair") / size_b)
    highest = counts.groupBy(of_a.alias("a")).agg(F.max("texts").alias("highest"))  # as many rows as A has ids
    counts = stored(counts.withColumn("a", of_a).join(F.broadcast(highest), "a").select(
        "pair", "texts", (F.col("texts") == F.col("highest")).alias("best")))
    least = F.lit((counts.agg(F.sum("texts")).first()[0] or 0) // sent_pairs)
    frequent = counts.where(F.col("texts") > least).toPandas().sort_values("pair")
    sent = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "texts", "best")))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts, best = sent.value
        for batch in batches:
            lists = batch["pairs"]
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            pairs, times = lists.flatten().to_numpy(), batch["times"].flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            own, n, at = text[found], times[found], at[found]
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], own, n * best[at])
            np.add.at(sums[1], own, n * texts[at])
            offsets = pa.array(np.searchsorted(text[~found], np.arange(batch.num_rows + 1)), pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(values[~found])) for values in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *map(pa.array, sums), *rest], [*kept, "n_best", "count_sum", "pairs", "times"])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    types = dict(aligned.dtypes)
    first = stored(aligned.select(*kept, "pairs", "times").mapInArrow(
        looked_up, ", ".join([*(f"`{c}` {types[c]}" for c in kept), "n_best long, count_sum long, pairs array<long>, times array<long>"])
    ).withColumn("_row", F.monotonically_increasing_id()))
    rest = (first.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("_row", "link.pairs", "link.times")
            .join(counts.where(F.col("texts") <= least), F.col("pairs") == F.col("pair"))
            .groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                                 F.sum(F.col("times") * F.col("texts")).alias("_sum")))
    return first.join(rest, "_row", "left").select(
        *kept, *((F.col(own) + F.coalesce(other, F.lit(0))).alias(own) for own, other in (("n_best", "_best"), ("count_sum", "_sum"))))


def linked_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of every document align between the two tokenizers, and how common its links are."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = stored(align_tokens(read_table(spark, tables_dir, "documents"), folder))
    return count_links(aligned, len(PieceTokenizer(folder).tokens))
