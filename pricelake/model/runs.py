"""The runs table: one row per trained model, with the model saved beside it.

Layout under a runs root: ``runs/`` is an append-only Parquet table and
``models/<run_id>/`` holds each saved pipeline.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from ..sources.parquet import read_if_present

RUN_SCHEMA = StructType([
    StructField("run_id", StringType(), False), StructField("n_estimators", IntegerType()),
    StructField("max_depth", IntegerType()), StructField("features", ArrayType(StringType())),
    StructField("train_rows", LongType()), StructField("test_rows", LongType()),
    StructField("train_mae", DoubleType()), StructField("test_mae", DoubleType()),
    StructField("train_rmse", DoubleType()), StructField("test_rmse", DoubleType())])

#: Column of the stored runs table that orders the runs; not part of a run's record.
SAVED_AT = "saved_at"

# Saved models never change, so the last ones saved or loaded are reused by the application.
KEPT_MODELS = 4
_LOADED: dict[tuple[str, str], PipelineModel] = {}


def _keep(key: tuple[str, str], model: PipelineModel) -> PipelineModel:
    _LOADED[key] = model
    while len(_LOADED) > KEPT_MODELS:
        del _LOADED[next(iter(_LOADED))]
    return model


class UnknownRun(LookupError):
    """Raised when no saved model has the requested run id."""


def model_path(runs_root: str, run_id: str) -> str:
    """Folder of the model saved under ``run_id``."""
    return f"{runs_root}/models/{run_id}"


def runs_path(runs_root: str) -> str:
    """The runs table under a runs root."""
    return f"{runs_root}/runs"


def save_run(spark: SparkSession, model: PipelineModel, record: dict, runs_root: str,
             example: DataFrame | None = None) -> str:
    """Save the model under a new run id and append its record; returns the run id.

    ``example`` (one row of model input) is stored with the model.
    """
    run_id = uuid.uuid4().hex
    model.write().save(model_path(runs_root, run_id))
    if example is not None:
        example.limit(1).write.mode("overwrite").parquet(f"{model_path(runs_root, run_id)}/input_example")
    row = {**{f.name: None for f in RUN_SCHEMA.fields}, **record, "run_id": run_id}
    saved = spark.createDataFrame([row], RUN_SCHEMA).withColumn(SAVED_AT, F.current_timestamp())
    saved.write.mode("append").parquet(runs_path(runs_root))
    return run_id


def read_runs(spark: SparkSession, runs_root: str) -> DataFrame:
    """All recorded runs (empty when none has been saved)."""
    return _saved(spark, runs_root).drop(SAVED_AT)


def _saved(spark: SparkSession, runs_root: str) -> DataFrame:
    schema = StructType([*RUN_SCHEMA.fields, StructField(SAVED_AT, TimestampType())])
    found = read_if_present(spark, runs_path(runs_root), schema)
    return spark.createDataFrame([], schema) if found is None else found


def newest_run(spark: SparkSession, runs_root: str, features: list[str]) -> str | None:
    """Id of the run with these features that was saved last, if any."""
    newest = (_saved(spark, runs_root).filter(F.col("features") == F.array(*[F.lit(f) for f in features]))
              .orderBy(F.desc_nulls_last(SAVED_AT), "run_id").select("run_id").first())
    return newest["run_id"] if newest else None


def load_run(spark: SparkSession, runs_root: str, run_id: str) -> PipelineModel:
    """Load the model saved under ``run_id``; an unknown id is an error."""
    path = model_path(runs_root, run_id)
    cache_key = (spark.sparkContext.applicationId, path)
    if cache_key in _LOADED:
        return _LOADED[cache_key]
    known = read_runs(spark, runs_root).filter(F.col("run_id") == run_id).limit(1).count()
    if not run_id or not known:
        raise UnknownRun(f"no saved run {run_id!r}")
    return _keep(cache_key, PipelineModel.load(path))


def input_example(spark: SparkSession, runs_root: str, run_id: str) -> DataFrame:
    """The input example stored with the model of ``run_id``."""
    return spark.read.parquet(f"{model_path(runs_root, run_id)}/input_example")
