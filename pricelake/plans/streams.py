"""Streaming jobs over seller price requests, run until the available requests are handled.

Each job reads ``price_requests`` as a stream of its files, removes retries
with checkpointed de-duplication state, and writes per micro-batch.  Run
again, a job resumes from its checkpoint and handles only new requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..operators import requests as req
from ..schemas import PRICE_REQUESTS
from ..session import source_lake
from ..sources.parquet import read_if_present
from ..sources.tables import stream_table
from ..streaming.requests import dedupe_requests, start_batches
from .requests import REPORT_COLUMNS, load_scoring_model, report_rows, scored_requests

QUARANTINE_SCHEMA = StructType(PRICE_REQUESTS.fields + [StructField("errors", ArrayType(StringType()))])


def _base(spark: SparkSession, tables_dir: str, name: str, lake: str | None) -> str:
    return f"{source_lake(spark, tables_dir, lake)}/streams/{name}"


def _read_output(spark: SparkSession, path: str, columns: list[str],
                 schema: StructType | None = None) -> DataFrame:
    if schema is None:
        return spark.read.parquet(path).select(*columns)
    found = read_if_present(spark, path)
    return (spark.createDataFrame([], schema) if found is None else found).select(*columns)


def _run(query) -> None:
    query.awaitTermination()


def validate_request_stream(spark: SparkSession, tables_dir: str, lake: str | None = None,
                            lateness: str | None = None) -> DataFrame:
    """Route streamed requests: valid ones to the scoring input, invalid ones to quarantine.

    Returns the quarantine table: invalid requests with all their columns
    and the reasons.
    """
    base = _base(spark, tables_dir, "validate_requests", lake)
    checked = req.with_validation(dedupe_requests(stream_table(spark, tables_dir, "price_requests"),
                                                  lateness))
    columns = PRICE_REQUESTS.names
    outputs = {
        "scoring_input": (f"{base}/scoring_input",
                          lambda b: b.filter(F.col("valid")).select(*columns)),
        "quarantine": (f"{base}/quarantine",
                       lambda b: b.filter(~F.col("valid")).select(*columns, "errors")),
    }
    _run(start_batches(checked, outputs, f"{base}/_checkpoint"))
    return _read_output(spark, f"{base}/quarantine", columns + ["errors"], QUARANTINE_SCHEMA)


def score_request_stream(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         lake: str | None = None, lateness: str | None = None) -> DataFrame:
    """Score streamed requests with the saved model (loaded once); return all scores."""
    base = _base(spark, tables_dir, "score_requests", lake)
    model, _ = load_scoring_model(spark, tables_dir, run_id, lake)
    stream = dedupe_requests(stream_table(spark, tables_dir, "price_requests"), lateness)
    outputs = {"scores": (f"{base}/scores", lambda b: scored_requests(model, b))}
    _run(start_batches(stream, outputs, f"{base}/_checkpoint"))
    return _read_output(spark, f"{base}/scores", ["request_id", "predicted_price", "input_features"])


def seller_report_stream(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         lake: str | None = None, lateness: str | None = None) -> DataFrame:
    """Produce the seller report for streamed requests; return the whole report table."""
    base = _base(spark, tables_dir, "seller_report", lake)
    model, _ = load_scoring_model(spark, tables_dir, run_id, lake)
    stream = dedupe_requests(stream_table(spark, tables_dir, "price_requests"), lateness)
    outputs = {"report": (f"{base}/report", lambda b: report_rows(model, b))}
    _run(start_batches(stream, outputs, f"{base}/_checkpoint"))
    return _read_output(spark, f"{base}/report", REPORT_COLUMNS)
