"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds every substring of some labelled
running text. A text is cut greedily into the longest phrases that the
automaton knows, across the ends of words; a language needs few phrases for
texts like its own. The language that needs the fewest wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table
from pricelake.llm.texts import send_package

UNKNOWN = "und"
#: Labelled documents of each language that are looked at, and code points of them that its automaton holds.
SAMPLE_DOCUMENTS = 60
TRAINING_CHARS = 60_000
#: Words whose letters a worker remembers at once.
KNOWN_WORDS = 500_000
#: Texts that are parsed side by side; the last ones, when so few are left, follow one by one.
BATCH_TEXTS, FEW_TEXTS = 2_048, 40


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The automaton of every substring of a text: where each character leads from each state; 0 is the start."""
    following: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        state, at = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and c not in following[at]:
            following[at][c] = state
            at = link[at]
        if at >= 0:
            to = following[at][c]
            if length[to] == length[at] + 1:
                link[state] = to
            else:
                copy = len(following)
                following.append(dict(following[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and following[at].get(c) == to:
                    following[at][c] = copy
                    at = link[at]
                link[to] = link[state] = copy
        last = state
    return following


class PhraseCounter:
    """Cuts texts into the longest phrases that each of some automata knows, all texts and automata at once.

    One table has a row for each state of each automaton and a column for
    each character, the first for all unknown ones. An entry is four times
    the next row, plus the phrases that end on the way there.
    """

    def __init__(self, texts: list[str]):
        alphabet = sorted(set().union(*texts))
        self.column = np.zeros(0x110000, np.uint16)
        self.column[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        automata = [suffix_automaton(text) for text in texts]
        self.starts = np.cumsum([0, *map(len, automata)], dtype=np.int32)[:-1]
        number = {c: k for k, c in enumerate(alphabet, 1)}
        self.table = np.empty((sum(map(len, automata)), len(alphabet) + 1), np.int32)
        for start, following in zip(self.starts.tolist(), automata):
            # A character that continues no phrase ends one and begins the next; an unknown one is a phrase itself.
            begins = np.full(len(alphabet) + 1, 4 * start + 1, np.int32)
            begins[[number[c] for c in following[0]]] = [4 * (start + to) for to in following[0].values()]
            self.table[start] = begins
            self.table[start + 1:start + len(following)] = begins + 1
            for state, steps in enumerate(following[1:], start + 1):
                self.table[state, [number[c] for c in steps]] = [4 * (start + to) for to in steps.values()]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of phrases of each text (row) by each automaton (column)."""
        order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        sizes = np.array([len(texts[k]) for k in order], np.int64)
        codes = self.column[np.frombuffer("".join(texts[k] for k in order).encode("utf-32-le"), np.uint32)]
        at = np.cumsum(sizes) - sizes
        state = np.tile(self.starts, (len(texts), 1))
        phrases = np.zeros(state.shape, np.int64)
        flat, width, step = self.table.ravel(), self.table.shape[1], 0
        for active in np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left").tolist():
            if active < FEW_TEXTS:
                break
            found = flat[state[:active] * np.int64(width) + codes[at[:active] + step][:, None]]
            state[:active] = found >> 2
            phrases[:active] += found & 3
            step += 1
        entries = memoryview(flat)
        for k in range(np.searchsorted(-sizes, -step, "left")):  # the rest of the longest texts, one by one
            rest = codes[at[k] + step:at[k] + sizes[k]].tolist()
            for language, row in enumerate(state[k].tolist()):
                total = 0
                for code in rest:
                    found = entries[row * width + code]
                    row = found >> 2
                    total += found & 3
                state[k, language] = row
                phrases[k, language] += total
        counted = np.empty_like(phrases)
        counted[order] = phrases + (state != self.starts)
        return counted


@functools.lru_cache(maxsize=KNOWN_WORDS)
def letters(word: str) -> str:
    return "".join(filter(str.isalpha, word))


def running(text: str) -> str:
    """The words of a text in lower case, without what is no letter."""
    return " ".join(filter(None, map(letters, text.lower().split())))


class LanguageModel:
    """The automata of all languages."""

    def __init__(self, texts: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in texts]
        self.counter = PhraseCounter([text for _, text in texts])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's language, and by what share the second needs more phrases; ties go to the first by name."""
        words = [running(text or "") for text in texts]
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        found = []
        for own, totals in zip(words, self.counter.count([f" {own} " if own else "" for own in words]).tolist()):
            least, *others = sorted(zip(totals, self.languages))
            found.append((least[1], 1 - least[0] / others[0][0] if others else 1.0) if own else (UNKNOWN, 0.0))
        return found


@functools.lru_cache(maxsize=1)
def language_model(texts: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(texts)


def training_texts(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                   chars: int = TRAINING_CHARS) -> tuple[tuple[str, str], ...]:
    """Running text of each language, up to ``chars`` code points.

    It comes in even parts from at most ``documents`` rows (doc_id, text, lang)
    of a language, chosen by the hash of their id; what short ones leave goes to
    the longer ones.
    """
    known = labelled.where("lang is not null and text is not null")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("lang", "doc_id").withColumn("turn", turn).where(F.col("turn") <= documents)
    found: dict[str, list[str]] = {}
    for row in known.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).select("lang", "text").collect():
        found.setdefault(row["lang"], []).append(f" {running(row['text'])} ")
    samples = []
    for language, texts in sorted(found.items()):
        sample = ""
        for k, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
            sample += text[:(chars - len(sample)) // (len(texts) - k)]
        samples.append((language, sample))
    return tuple(samples)


def identify_languages(documents: DataFrame, texts: tuple[tuple[str, str], ...]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document.

    A text that is null or has no letter is ``und``, as is any text where no
    language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(texts)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                languages, scores = zip(*language_model(shared.value).predict(part["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(languages), pa.array(scores, pa.float64())],
                                                 ["doc_id", "lang_pred", "score"])

    send_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(identified, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(documents, training_texts(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
