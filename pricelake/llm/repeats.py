"""Removing long passages that documents share, found by recompression.

Each text becomes a row of symbols, one for each word. Rounds of renaming
shorten it: a run of equal symbols becomes one, then neighbouring pairs whose
first symbol is in one half of the alphabet and whose second is in the other.
A name is the hash of what it stands for, so all tasks give equal passages
equal names without asking each other, and where a symbol starts depends on
the few words around it. Two occurrences of a long passage therefore hold a
symbol start in the same place.

These starts, with the next few words, are the landmarks that documents are
compared by. Only windows around shared landmarks are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, stored
from pricelake.llm.texts import map_rows, send_package

WINDOW = 13
#: With three rounds, two copies of 13 words agree on a symbol start among the first nine; five words are left.
ROUNDS, LANDMARK_WORDS = 3, 5
REACH = WINDOW - LANDMARK_WORDS


def _mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scattering of 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of two symbols in a row."""
    return _mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def sequence_names(symbols: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """The names of the sequences of ``words`` symbols at ``starts``."""
    names = symbols[starts]
    for k in range(1, words):
        names = _joined(names, symbols[starts + k])
    return names


def symbol_starts(symbols: np.ndarray) -> np.ndarray:
    """Where the symbols start after all rounds, and every place inside a run."""
    new = np.r_[True, symbols[1:] != symbols[:-1]][:len(symbols)]
    starts = np.flatnonzero(new)
    run = np.diff(np.r_[starts, len(symbols)]) > 1
    names = np.where(run, _mixed(symbols[starts] + np.uint64(1)), symbols[starts])
    for turn in range(ROUNDS):
        half = _mixed(names + np.uint64(turn + 2)) >> np.uint64(63) == 1
        first = np.r_[half[:-1] & ~half[1:] & ~run[:-1] & ~run[1:], False][:len(half)]
        names = np.where(first, _joined(names, np.roll(names, -1)), names)
        kept = ~np.r_[False, first[:-1]][:len(first)]
        names, starts, run = names[kept], starts[kept], run[kept]
    marked = ~new
    marked[starts] = True
    return np.flatnonzero(marked)


def _symbols(texts: list[bytes | None], ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, each closed by one of its own, and where each text starts."""
    words, sizes = [], []
    for text, doc_id in zip(texts, ids):
        own = (text or b"").split()
        words += own
        words.append(b"end of %d" % doc_id)  # no word has a space
        sizes.append(len(own) + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.r_[0, np.cumsum(sizes)].astype(np.int64)


def _grouped(name: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of rows sorted by name and document: where names start, each row's name, and if an earlier document has it."""
    starts = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(name)]))
    return starts, group, doc != doc[starts][group]


def _places(names: np.ndarray, at: np.ndarray, edges: np.ndarray, ids: list[int], with_first: bool) -> pa.RecordBatch:
    """Rows for `shared_places`, combined among the texts at hand.

    A place whose name an earlier one of these texts has is known to be
    shared. It takes the name of its document, so that a passage that very
    many documents hold sends one document of each batch to the task of its
    name. Known places are stored as ``~at``.
    """
    text = np.searchsorted(edges, at, "right") - 1
    doc, place = np.array(ids, np.int64)[text], at - edges[text]
    known = np.zeros(len(names), bool)
    if len(names):
        order = np.lexsort((doc, names))
        starts, group, later = _grouped(names[order], doc[order])
        known[order] = np.logical_or.reduceat(later, starts)[group] if with_first else later
        names[order[later]] = _mixed(doc[order[later]].view(np.uint64))
    at = np.where(known, ~place, place).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(doc), pa.array(at)], ["name", "doc_id", "at"])


def landmarks(documents: DataFrame) -> DataFrame:
    """The landmarks (name, doc_id, at) of all texts, ``at`` counting words from 0 as `_places` stores it."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                ids = part["doc_id"].to_pylist()
                symbols, edges = _symbols(part["text"].cast(pa.large_binary()).to_pylist(), ids)
                at = symbol_starts(symbols)
                at = at[at + LANDMARK_WORDS < edges[np.searchsorted(edges, at, "right")]]
                yield _places(sequence_names(symbols, at, LANDMARK_WORDS), at, edges, ids, with_first=True)

    send_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(found, "name long, doc_id long, at int")


def shared_places(named: DataFrame, with_first: bool) -> DataFrame:
    """For each doc_id, the sorted places whose name occurs in a document with a smaller id.

    ``with_first`` adds the places in the smallest document itself. Spark
    sorts the names; the tasks pass over them and remember one document's.
    """
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, doc, at = (np.empty(0, np.int64) for _ in range(3))
        told = np.empty(0, bool)  # rows of the first document that were handed on
        for batch in batches:
            if not batch.num_rows:
                continue
            name, doc, at = (np.r_[old, new.to_numpy()] for old, new in zip((name, doc, at), batch.columns))
            told = np.r_[told, np.zeros(batch.num_rows, bool)]
            starts, group, later = _grouped(name, doc)
            out = (np.logical_or.reduceat(later, starts)[group] if with_first else later) | (at < 0)
            out &= ~told
            place = np.where(at < 0, ~at, at)[out].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(doc[out]), pa.array(place)], ["doc_id", "at"])
            rest = (group == group[-1]) & ~later
            if not with_first:
                rest[starts[-1] + 1:] = False
            name, doc, at, told = name[rest], doc[rest], at[rest], (told | out)[rest]

    together = named.repartition("name").sortWithinPartitions("name", "doc_id")
    return (together.mapInArrow(shared, "doc_id long, at int")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list("at")).alias("places")))


def _windows(suspects: DataFrame) -> DataFrame:
    """All windows (name, doc_id, at) that hold a landmark in ``places``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                ids = part["doc_id"].to_pylist()
                symbols, edges = _symbols(part["text"].cast(pa.large_binary()).to_pylist(), ids)
                places = part["places"]
                marks = places.flatten().to_numpy() + np.repeat(edges[:-1], places.value_lengths().to_numpy())
                change = np.zeros(len(symbols) + 1, np.int64)
                np.add.at(change, np.maximum(marks - REACH, edges[np.searchsorted(edges, marks, "right") - 1]), 1)
                np.add.at(change, marks + 1, -1)
                at = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                at = at[at + WINDOW < edges[np.searchsorted(edges, at, "right")]]
                yield _places(sequence_names(symbols, at, WINDOW), at, edges, ids, with_first=False)

    return suspects.select("doc_id", "text", "places").mapInArrow(found, "name long, doc_id long, at int")


def _texts(documents: DataFrame) -> DataFrame:
    """The rows that can be compared. All steps read them through this one frame, so that Spark shuffles texts once."""
    return documents.where("doc_id is not null").select("doc_id", "text")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """For each document with any, the starts of its 13-word windows that also start in one with a smaller id.

    Rows with a null id take no part; rows that share an id have to be equal.
    """
    suspects = stored(shared_places(landmarks(_texts(documents)), with_first=True))
    return shared_places(_windows(_texts(documents).join(suspects, "doc_id")), with_first=False)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text, the words outside repeated windows joined by spaces.

    The document with the smallest id keeps a passage. A null text has no
    words; a row with a null id keeps all of its own.
    """
    def row(doc_id: int, text: bytes | None, places: list[int] | None):
        words = (text or b"").split()
        kept, at = [], 0
        for start in places or ():
            kept += words[at:start]
            at = max(at, start + WINDOW)
        kept += words[at:]
        yield doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()

    compared = _texts(documents).join(repeated_windows(documents), "doc_id", "left")
    others = documents.where("doc_id is null").select("doc_id", "text")
    return map_rows(compared.unionByName(others, allowMissingColumns=True).select("doc_id", "text", "places"),
                    row, "doc_id long, n_words long, n_removed long, kept_text string")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and the digest of the others."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
