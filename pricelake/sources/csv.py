"""CSV exports: typed reads that keep multi-line quoted text, and writes that read back exactly.

The exports quote fields where needed and double the quote character inside
them; nulls are empty fields and empty text is a quoted empty field, so the
two stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

BYTE_ORDER_MARK = "﻿"
# Unquoted empty fields read as null; the marker never occurs in the data.
_NULL_MARKER = "\u0001"


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a CSV export with a header row.

    With a schema the columns are matched by name and typed as declared: a
    header with other names is an error, and so is a value that does not fit
    its type, or a part whose header differs from the first one's.  Without one, types are inferred.  ``multiline`` reads
    quoted line breaks as part of the field, which makes each file a single
    split, so only tables with free text should use it.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("nullValue", _NULL_MARKER).option("multiLine", multiline)
              .option("encoding", "UTF-8"))
    if schema is not None:
        stored = spark.read.option("header", True).csv(path)
        names = strip_bom_from_names(stored).columns
        if sorted(names) != sorted(schema.names):
            raise ValueError(f"{path} has the columns {names}, not {schema.names}")
        in_file_order = StructType([StructField(own, schema[name].dataType) for own, name in zip(stored.columns, names)])
        df = reader.schema(in_file_order).option("mode", "FAILFAST").option("enforceSchema", False).csv(path)
        return strip_bom_from_names(df).select(*schema.names)
    else:
        df = reader.option("inferSchema", True).csv(path)
    return strip_bom_from_names(df)


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names in file order, without a leading byte-order mark."""
    return strip_bom_from_names(spark.read.option("header", True).csv(path)).columns


def strip_bom_from_names(df: DataFrame) -> DataFrame:
    """Drop a byte-order mark from the first column name."""
    first = df.columns[0] if df.columns else None
    if first and first.startswith(BYTE_ORDER_MARK):
        return df.withColumnRenamed(first, first[len(BYTE_ORDER_MARK):])
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV export that :func:`scan_csv` reads back unchanged; an existing path is an error."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
