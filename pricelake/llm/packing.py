"""Best-fit packing of token sequences by minimum bin slack.

For one bin after another, a subset-sum search over the lengths still
available finds the fullest combination that holds the longest of them. Bins
that would come out alike are filled in one step, so the search works on the
histogram of lengths: it has at most as many entries as a bin has places,
whatever the number of documents, and every step uses up one of them. Spark
then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import functools
import os
from array import array

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.tables import read_table, stored
from pricelake.llm.texts import map_rows

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: Words whose ids a worker remembers at once.
KNOWN_WORDS = 1_000_000
#: Pieces of one length that one task numbers.
SLICE_ROWS = 100_000


class WordIds:
    """Token ids of words as little-endian 32-bit integers, remembered from one document to the next.

    The tokenizer lower-cases, drops white space and never joins letters with
    other characters, so the ids of a text are those of its words in a row,
    and a word's are those of its letters and of the marks that end it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def join(self, words: list[bytes]) -> bytes:
        """The ids of all words in a row."""
        known = self.known
        if unknown := set(words).difference(known):
            if len(known) > KNOWN_WORDS:
                known.clear()
                unknown = set(words)
            parts = {word: self._parts(word) for word in unknown}
            new = [p.decode("utf-8", "replace") for p in {p for pair in parts.values() for p in pair}.difference(known)]
            for part, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                known[part.encode()] = array("I", encoded.ids).tobytes()
            for word, (stem, marks) in parts.items():
                known[word] = known[stem] + known[marks]
        return b"".join(map(known.__getitem__, words))

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, bytes]:
        word = word.lower()  # of ASCII letters only; the tokenizer sees to others
        stem = word.rstrip(b".,!?")
        return (stem, word[len(stem):]) if stem.isalnum() else (word, b"")


@functools.cache
def word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
    return WordIds(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of at most ``capacity``.

    ``documents`` has doc_id and text; a null text counts as empty. Returns
    doc_id, piece, start, length and ids (little-endian 32-bit integers). The
    tokenizer has to drop white space, as one with word ends does.
    """
    end, step = END_OF_DOCUMENT.to_bytes(4, "little"), 4 * capacity

    def pieces(doc_id: int, text: bytes | None):
        ids = word_ids(tokenizer).join((text or b"").split()) + end
        for piece, at in enumerate(range(0, len(ids), step)):
            part = ids[at:at + step]
            yield doc_id, piece, at // 4, len(part) // 4, part

    return map_rows(documents.select("doc_id", "text"), pieces,
                    "doc_id long, piece int, start long, length long, ids binary")


def fullest_combination(available: dict[int, int], capacity: int) -> list[int]:
    """The lengths that fill a bin best, among combinations with the longest length available.

    Bit n of a set is 1 if the lengths looked at so far can sum to n.
    """
    longest = max(available)
    room = capacity - longest
    reached, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted(available, reverse=True):
        for _ in range(min(available[length] - (length == longest), room // length)):
            wider = (reached | reached << length) & within
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, [longest]
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def bin_patterns(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How often to fill a bin with which number of pieces of each length, until none is left."""
    available, patterns = dict(histogram), []
    while available:
        pattern: dict[int, int] = {}
        for length in fullest_combination(available, capacity):
            pattern[length] = pattern.get(length, 0) + 1
        times = min(available[length] // n for length, n in pattern.items())
        patterns.append((times, pattern))
        for length, n in pattern.items():
            available[length] -= times * n
            if not available[length]:
                del available[length]
    return patterns


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and length (1 to ``capacity``).

    Other columns are kept. ``pieces`` is read several times, so pass a
    stored table. Equal rows get places of their own. An empty table stays
    empty.
    """
    spark = pieces.sparkSession
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(pieces.count() // SLICE_ROWS + 1)))
    counts = stored(sliced.groupBy("length", "_slice").agg(F.count("*").alias("_rows")))
    before = F.sum("_rows").over(Window.partitionBy("length").orderBy("_slice")) - F.col("_rows")
    numbered = (sliced
                .withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")))
                .join(counts.select("length", "_slice", before.alias("_before")), ["length", "_slice"])
                .withColumn("_rank", F.col("_rank") + F.col("_before") - 1))

    places, used, first_bin = [], {}, 0
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}
    for times, pattern in bin_patterns(histogram, capacity):
        offset = 0
        for length, n in pattern.items():
            start = used.get(length, 0)
            used[length] = start + times * n
            places.append((length, start, used[length], n, first_bin, offset))
            offset += n * length
        first_bin += times
    layout = spark.createDataFrame(places, "_length long, _from long, _to long, _each long, _bin long, _offset long")
    turn = F.col("_rank") - F.col("_from")
    return (numbered.join(F.broadcast(layout), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                          & (F.col("_rank") < F.col("_to")))
            .select(*pieces.columns,
                    (F.col("_bin") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + turn % F.col("_each") * F.col("length")).alias("offset")))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def packed_tokens(documents: DataFrame) -> DataFrame:
    """All pieces of the documents with their token ids and places."""
    return pack(stored(token_pieces(documents, tokenizer_path())))
