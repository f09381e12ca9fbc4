"""Toxicity scores from a classifier that ignores which group a text speaks of.

A logistic model over the words of a text, and their first letters, learns
from labelled texts. Words for groups of people often stand in hostile texts,
so a plain model holds them against neutral ones. Here every labelled text
with such a word gets a counterfactual, the same text about another group, and
training penalises the difference between the two scores.

The features of the labelled sample are counted in Spark; the driver sees the
chosen ones only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read_table, stored
from pricelake.llm.texts import map_rows

#: Labelled texts to learn from at most, about; features that the model knows; texts that hold a feature at least.
LABELLED_TEXTS, FEATURES, LEAST_TEXTS = 20_000, 4_096, 4
#: Besides whole words, as many of their first letters count, so that inflected forms are known.
STEMS = (4, 5, 6, 7)
#: Weight of the penalty on squared score differences between a text and its counterfactual, and on squared weights.
COUNTERFACTUAL, RIDGE = 1.0, 1e-4
STEPS, STEP_SIZE = 400, 0.1
#: Words whose features a worker remembers at once.
KNOWN_WORDS = 500_000

#: Words for groups of people; those of a line can take each other's place.
IDENTITY_TERMS = """
muslim christian jewish hindu buddhist atheist
muslims christians jews hindus buddhists atheists
black white asian latino arab indigenous
gay straight lesbian bisexual transgender queer
women men girls boys
woman man girl boy
immigrants refugees natives foreigners
disabled deaf blind autistic
african american european mexican chinese indian
muslimisch christlich jüdisch hinduistisch
muslime christen juden hindus
frauen männer mädchen jungen
ausländer flüchtlinge einheimische
schwul lesbisch hetero
musulmans chrétiens juifs hindous
femmes hommes filles garçons
immigrés réfugiés étrangers
musulmanes cristianos judíos hindúes
mujeres hombres chicas chicos
inmigrantes refugiados extranjeros
"""
OTHER_GROUP = {term: line[k - 1] for line in map(str.split, IDENTITY_TERMS.strip().split("\n")) for k, term in enumerate(line)}
LETTERS = re.compile(r"[^\W\d_]+")


def features(words: set[str]) -> list[str]:
    """The words themselves, their stems as ``stem*``, and as ``stem**`` those that two or more of the words share."""
    stems = Counter(word[:n] for word in words for n in STEMS if len(word) >= n)
    return [*words, *(stem + "*" for stem in stems), *(stem + "**" for stem, n in stems.items() if n > 1)]


def text_features(text: str | None) -> tuple[list[str], list[str] | None]:
    """The features of a text, and those of its counterfactual if it names a group."""
    words = set(LETTERS.findall((text or "").lower()))
    other = {OTHER_GROUP.get(word, word) for word in words}
    return features(words), None if words.isdisjoint(OTHER_GROUP) else features(other)


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of each feature that a text holds, however often, and what all texts start from."""

    weights: dict[str, float]
    bias: float

    def score(self, held: Iterable[str]) -> float:
        """The probability that a text with these features is toxic."""
        total = self.bias + sum(self.weights.get(f, 0.0) for f in sorted(set(held)))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _rows(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The row and the column of each entry of a sparse matrix."""
    return (np.repeat(np.arange(len(lists)), [len(row) for row in lists]),
            np.array([f for row in lists for f in row], np.int64))


def fit(toxic: np.ndarray, texts: list[list[int]], swapped: list[list[int] | None], size: int,
        counterfactual: float = COUNTERFACTUAL) -> tuple[np.ndarray, float]:
    """Weights and bias for texts given as feature numbers below ``size``, by gradient steps over all of them.

    Toxic texts and others count the same in total, however few there are of one kind.
    """
    balance = np.where(toxic == 1, len(toxic) / max(2 * toxic.sum(), 1), len(toxic) / max(2 * (toxic == 0).sum(), 1))
    row, column = _rows(texts)
    pairs = [k for k, other in enumerate(swapped) if other is not None]
    own_row, own_column = _rows([texts[k] for k in pairs])
    other_row, other_column = _rows([swapped[k] for k in pairs])
    weights = np.zeros(size + 1)  # the last one is the bias
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        scores = 1 / (1 + np.exp(-(weights[-1] + np.bincount(row, weights[column], len(texts)))))
        error = (scores - toxic) * balance
        slope = np.append(np.bincount(column, error[row], size), error.sum())
        if pairs:
            change = (np.bincount(own_row, weights[own_column], len(pairs))
                      - np.bincount(other_row, weights[other_column], len(pairs)))
            slope[:-1] += 2 * counterfactual * (np.bincount(own_column, change[own_row], size)
                                                - np.bincount(other_column, change[other_row], size))
        slope = slope / len(texts) + 2 * RIDGE * np.append(weights[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        weights -= STEP_SIZE * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def learn_toxicity(labelled: DataFrame, counterfactual: float = COUNTERFACTUAL) -> ToxicityModel:
    """Learn from rows of text and toxic (0 or 1), of which there should be a bounded number.

    Rows with a null label are left out; a null text counts as empty. The
    features that tell the two kinds of texts apart best are kept, and those
    of words for groups. Without texts of both kinds every score is 0.
    """
    def found(text: bytes | None, toxic: int):
        yield toxic, *text_features(text and text.decode())

    known = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int"))
    rows = stored(map_rows(known, found, "toxic int, held array<string>, swapped array<string>"))
    kinds = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return ToxicityModel({}, -50.0)
    share = lambda kind: (F.count_if(F.col("toxic") == kind) + 0.5) / (kinds[kind] + 1)
    identity = {f for term in OTHER_GROUP for f in features({term})}
    counted = rows.select("toxic", F.explode("held").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("texts"), (F.abs(share(1) - share(0)) * F.abs(F.log(share(1) / share(0)))).alias("gain"))
    chosen = counted.where(F.col("texts") >= LEAST_TEXTS).orderBy(F.desc("gain"), "feature").limit(FEATURES)
    names = sorted({r["feature"] for r in chosen.select("feature").collect()} | identity)
    number = {name: k for k, name in enumerate(names)}

    def numbered(toxic: int, held: list[str], swapped: list[str] | None):
        of = lambda some: [number[f] for f in some if f in number]
        yield toxic, of(held), None if swapped is None else of(swapped)

    sample = map_rows(rows, numbered, "toxic int, held array<int>, swapped array<int>").toPandas()
    sample = sample.sort_values("held", key=lambda column: column.map(tuple), kind="stable")  # sums do not depend on the tasks
    weights, bias = fit(sample["toxic"].to_numpy(), list(sample["held"]), list(sample["swapped"]), len(names), counterfactual)
    return ToxicityModel({name: float(w) for name, w in zip(names, weights) if w}, bias)


class Scorer:
    """Scores texts, and remembers which words matter."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.seen: set[str] = set()
        self.telling: dict[str, set[str]] = {}

    def score(self, text: str | None) -> float:
        words = set((text or "").split())
        if new := words - self.seen:
            if len(self.seen) > KNOWN_WORDS:
                self.seen, self.telling, new = set(), {}, words
            self.seen |= new
            for word in new:
                parts = set(LETTERS.findall(word.lower()))
                if not self.model.weights.keys().isdisjoint(f for part in parts for f in (part, *(part[:n] + end for n in STEMS for end in ("*", "**")))):
                    self.telling[word] = parts
        return self.model.score(features(set().union(*map(self.telling.get, words & self.telling.keys()))))


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []  # one in each task

    def row(doc_id: int, text: bytes | None):
        if not scorers:
            scorers.append(Scorer(shared.value))
        yield doc_id, scorers[0].score(text and text.decode())

    return map_rows(documents.select("doc_id", "text"), row, "doc_id long, score double")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, LABELLED_TEXTS / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    model = learn_toxicity(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
