"""Quality rules: a learned, readable decision list that says which documents to reject.

Every document gets a few statistics of its whole text. Sequential covering
then learns rules from labelled documents: a rule grows by the threshold
condition with the largest information gain, loses its last conditions where
held-back rows do better without them, and takes the rows that it covers out
of the next rule's sight. The result is an ordered list of conjunctions that
becomes one Spark conditional expression.

Everything runs as built-in Spark expressions. The driver sees histograms
only: a row for each measure and threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import WORD, read_table, stored

REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

#: Ratios that the rules may test, from the counts of `with_text_counts`.
MEASURES = {
    "words": lambda: F.col("n_words").cast("double"),
    "word_length": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbol_share": lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
    "exclamation_share": lambda: F.col("n_exclamations") / F.greatest("n_words", F.lit(1)),
    "duplicate_lines": lambda: F.col("n_dup_lines").cast("double"),
    "repeated_share": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
}
QUANTILES = [0.0, 0.01, 0.05, *(k / 10 for k in range(1, 10)), 0.95, 0.99, 1.0]


def bound_to(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, however often that uses it."""
    return F.transform(F.array(value), body)[0]


def _word_counts(words: Column) -> Column:
    """Of an array of words: its size, and the words in 8-word windows that occur twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(REPEAT_WINDOW))))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(REPEAT_WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated_starts(ranked: Column) -> Column:
        same = lambda e, other: F.coalesce(F.get(ranked, other)["window"] == e["window"], F.lit(False))
        found = F.filter(ranked, lambda e, i: same(e, i + 1) | ((i > 0) & same(e, F.greatest(i - 1, F.lit(0)))))
        return F.sort_array(F.transform(found, lambda e: e["at"]))

    def count(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            bound_to(bound_to(ranked, repeated_starts), covered))

    repeated = F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        bound_to(bound_to(F.transform(words, lambda w: F.xxhash64(w)), windows), count))
    return F.struct(F.size(words).alias("n_words"), repeated.alias("n_repeat_words"))


def with_text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules build on, each over the whole text; a null text counts as empty.

    n_words; word_chars, their code points; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, words in 8-word
    windows that the text holds twice or more; n_exclamations.
    Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    words = F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "")
    without = lambda pattern: F.length(body) - F.length(F.regexp_replace(body, pattern, ""))
    counted = documents.withColumn("_words", bound_to(words, _word_counts)).withColumns({
        "n_words": F.col("_words.n_words"),
        "word_chars": F.length(F.regexp_replace(body, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": without(SYMBOLS),
        "n_dup_lines": bound_to(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": F.col("_words.n_repeat_words"),
        "n_exclamations": without("!+"),
    }).drop("_words")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations"]
    return counted.withColumns({name: F.col(name).cast("long") for name in names})


def fails_base(n_words: str = "n_words", n_repeat_words: str = "n_repeat_words") -> Column:
    """Too short to judge, or more than 30 percent of the words repeated."""
    return (F.col(n_words) < 20) | (100 * F.col(n_repeat_words) > 30 * F.col(n_words))


@dataclass(frozen=True)
class Condition:
    """A measure above a threshold, or not above it."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = MEASURES[self.measure]()
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a document that one of them covers is rejected, any other is kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def keeps(self) -> Column:
        verdict = F.lit(True)
        for rule in reversed(self.rules):
            verdict = F.when(_all(c.column() for c in rule), False).otherwise(verdict)
        return verdict

    def __str__(self) -> str:
        return "\n".join([*("reject if " + " and ".join(map(str, rule)) for rule in self.rules), "else keep"])


def _all(conditions) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def learn_rules(labelled: DataFrame, bad: str = "bad", *, max_rules: int = 8, max_conditions: int = 3,
                least_precision: float = 0.9, least_rows: int = 3) -> DecisionList:
    """Learn a decision list from rows with text counts and a boolean label, true for what to reject.

    A third of the rows is held back to prune and to accept rules: one is
    kept if at least ``least_precision`` of the held-back rows it covers are
    bad, and ``least_rows`` of them. Rows with a null label are left out.
    Without labelled rows of both kinds the list is empty and keeps all.
    """
    measured = labelled.where(F.col(bad).isNotNull()).select(
        F.col(bad).alias("bad"),
        (F.pmod(F.xxhash64(*(F.col(c) for c in labelled.columns if c != bad)), F.lit(3)) == 0).alias("held"),
        *(value().alias(name) for name, value in MEASURES.items()))
    measured = stored(measured)
    quantiles = measured.groupBy("bad").agg(
        *(F.percentile_approx(name, QUANTILES, 1000).alias(name) for name in MEASURES)).collect()
    if len(quantiles) < 2:
        return DecisionList(())
    thresholds = {name: sorted({t for row in quantiles for t in row[name]}) for name in MEASURES}

    def matches(rule) -> Column:
        return _all(F.col(c.measure) > c.threshold if c.above else F.col(c.measure) <= c.threshold for c in rule)

    def best_condition(rows: DataFrame) -> Condition | None:
        """The condition with the largest information gain, from one histogram of all measures."""
        def bin_of(name: str) -> Column:
            return F.size(F.filter(F.array(*map(F.lit, thresholds[name])), lambda t: t < F.col(name)))

        bins = F.array(*(F.struct(F.lit(name).alias("measure"), bin_of(name).alias("bin")) for name in MEASURES))
        histogram = (rows.select("bad", F.explode(bins).alias("at")).groupBy("at.measure", "at.bin")
                     .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect())
        found = (0.0, None)
        for name in MEASURES:
            own = [row for row in histogram if row["measure"] == name]
            all_bad, all_good = sum(r["bad"] for r in own), sum(r["good"] for r in own)
            if not all_bad or not all_good:
                return None
            for k, threshold in enumerate(thresholds[name]):
                high_bad = sum(r["bad"] for r in own if r["bin"] > k)
                high_good = sum(r["good"] for r in own if r["bin"] > k)
                for above, p, n in ((True, high_bad, high_good), (False, all_bad - high_bad, all_good - high_good)):
                    if p:
                        gain = p * (math.log2(p / (p + n)) - math.log2(all_bad / (all_bad + all_good)))
                        if gain > found[0] + 1e-9:
                            found = (gain, Condition(name, above, threshold))
        return found[1]

    rules: list[tuple[Condition, ...]] = []
    rest = measured
    while len(rules) < max_rules:
        rule: list[Condition] = []
        growing = rest.where(~F.col("held"))
        while len(rule) < max_conditions and (condition := best_condition(growing.where(matches(rule)))):
            rule.append(condition)
        if not rule:
            break
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        counts = rest.where("held").agg(*(
            F.count_if(matches(p) & (F.col("bad") == kind)).alias(f"{kind}{len(p)}")
            for p in prefixes for kind in (True, False))).first()
        scored = [(counts[f"True{len(p)}"], counts[f"False{len(p)}"], p) for p in prefixes]
        p, n, pruned = max(scored, key=lambda x: ((x[0] - x[1]) / max(x[0] + x[1], 1), -len(x[2])))
        if p < least_rows or p < least_precision * (p + n):
            break
        rules.append(tuple(pruned))
        rest = rest.where(~matches(pruned))
    return DecisionList(tuple(rules))


def rules_from_labels(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DecisionList:
    """Learn which documents to reject from labels with quality 0.

    At most about ``max_labelled`` labelled documents, chosen by the hash of
    their id, are measured. Documents that fail the base rules are left out,
    as the list never decides on them.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).alias("bad"))
    share = min(1.0, max_labelled / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return learn_rules(with_text_counts(rows).where(~fails_base()).drop("text", "doc_id"))


def judge_documents(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text counts, ``base_failed`` and ``kept`` to every document."""
    return (with_text_counts(documents)
            .withColumn("base_failed", fails_base())
            .withColumn("kept", ~F.col("base_failed") & rules.keeps()))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text counts of every document and whether the base rules and the learned list keep it."""
    documents = read_table(spark, tables_dir, "documents")
    rules = rules_from_labels(documents, read_table(spark, tables_dir, "labels"))
    return judge_documents(documents.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the base rules and the learned list keep, with their own columns."""
    whole = documents.select("text", F.struct("*").alias("document"))  # columns may have the names of the counts
    return judge_documents(whole, rules_from_labels(documents, labels)).where("kept").select("document.*")
