"""Finding licences by canonical digests.

Spelling, case, punctuation, line breaks and copyright lines do not change
what a licence says. They are evened out, and the digest of what is left is
looked up among those of known licences and statements. A text is compared as
a whole, and so is each of its lines, as a statement usually has one of its
own; prose that only mentions a licence does not match.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.license_texts import known_texts
from pricelake.llm.tables import read_table, stored

#: Spellings that licences use for the same word.
EQUIVALENT = (
    ("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
    ("non-infringement", "noninfringement"), ("copyright owner", "copyright holder"), ("organisation", "organization"),
    ("favour", "favor"), ("per cent", "percent"), ("&", " and "), ("https://", "http://"),
)
#: Licences also have a point (c); it is no copyright line.
COPYRIGHT_LINE = r"(?m)^\W*(?:copyright\s*(?:\(c\)|©|\d)|\(c\)\s(?!\s*(?:you\s+must|under\s+patent)\s)|©).*$"


def canonical(text: Column) -> Column:
    """The text without the differences that do not matter."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, usual in (*EQUIVALENT, ("all rights reserved", "")):
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def local_frame(spark: SparkSession, rows: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Rows that are a part of the plan, so that no task handles them until they are joined."""
    first, second = zip(*rows)
    return spark.createDataFrame(pa.table([pa.array(first), pa.array(second)], names=list(names)))


def known_digests(spark: SparkSession) -> DataFrame:
    """The digest and SPDX identifier of all known licences and statements."""
    known = local_frame(spark, known_texts(), ("license", "text"))
    found = known.select(F.sha2(canonical(F.col("text")), 256), "license").collect()
    return local_frame(spark, sorted(dict(sorted(map(tuple, found), reverse=True)).items()), ("digest", "license"))


def find_licenses(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """doc_id, text_license and line_licenses of every document.

    text_license is the licence that the whole text is, else null;
    line_licenses lists, sorted, those that single lines state. A null or
    empty text has none. Rows that share an id are taken as one document.
    """
    known = F.broadcast(known or known_digests(documents.sparkSession))
    texts = documents.select("doc_id", "text")
    whole = F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))
    lines = F.transform(F.array_distinct(F.split("text", "\n", -1)), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part")))
    parts = texts.select("doc_id", F.explode(F.concat(F.array(whole), lines)).alias("at")).select("doc_id", "at.*")
    found = stored(parts.withColumn("digest", F.sha2(canonical(F.col("part")), 256)).join(known, "digest")
                   .groupBy("doc_id").agg(
                       F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
                       F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("line_licenses")))
    return (texts.select("doc_id").distinct().join(found, "doc_id", "left")
            .withColumn("line_licenses", F.coalesce("line_licenses", F.array().cast("array<string>"))))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document is or states."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
