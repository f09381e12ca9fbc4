"""Running Python over whole texts in Arrow batches."""

from __future__ import annotations

import functools
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows handed back to Spark at once.
ROWS = 2_000


@functools.cache
def _zipped_package() -> str:
    package = Path(__file__).resolve().parents[1]
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent, package.name)


@functools.lru_cache(maxsize=1)
def _send_package(application: str) -> None:
    SparkSession.active().sparkContext.addPyFile(_zipped_package())


def send_package(spark: SparkSession) -> None:
    """Let this application's Python workers import the package, wherever it is installed."""
    _send_package(spark.sparkContext.applicationId)


def map_rows(frame: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to the values of each row; every tuple that it yields becomes a row of ``schema``.

    Strings arrive as UTF-8 bytes, or None.
    """
    send_package(frame.sparkSession)
    wanted = to_arrow_schema(StructType.fromDDL(schema))
    strings = [kind == "string" for _, kind in frame.dtypes]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in wanted]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, field.type) for c, field in zip(columns, wanted)], schema=wanted)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            columns = [(c.cast(pa.large_binary()) if text else c) for c, text in zip(batch.columns, strings)]
            for at in range(batch.num_rows):
                rows.extend(function(*(c[at].as_py() for c in columns)))
                if len(rows) >= ROWS:
                    yield table(rows)
                    rows = []
        yield table(rows)

    return frame.mapInArrow(mapped, schema)
