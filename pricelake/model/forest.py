"""Random-forest price regression on MLlib, its errors, and scoring of requests."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import round_cents
from ..operators.quantiles import bin_edges
from .features import LABEL

#: Forest settings: 50 trees of depth 10, seed 42, every feature at each split.
TREES, DEPTH, SEED = 50, 10, 42
MAX_BINS = 128
#: About how many points the forest learns from when there are more rows, and how they are dealt out.
POINTS, PARTITION_POINTS, LEAST_PARTITIONS = 2_000_000, 500_000, 8
#: Share of a task's heap the split statistics of one pass may take, and the budget's bounds in MB.
STATS_HEAP_SHARE, MIN_STATS_MB, MAX_STATS_MB = 0.25, 16, 256

_UNITS = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}


def _megabytes(size: str) -> float:
    size = size.strip().lower().rstrip("b")
    if size and size[-1] in _UNITS:
        return float(size[:-1]) * _UNITS[size[-1]]
    return float(size)


def stats_budget_mb(spark) -> int:
    """Memory each training task may spend on split statistics.

    Every concurrent task holds its own statistics, so the heap of an
    executor (the driver in local mode) is shared by its cores.
    """
    conf = spark.sparkContext.getConf()
    local = spark.sparkContext.master.startswith("local")
    memory = _megabytes(conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g"))
    cores = spark.sparkContext.defaultParallelism if local else int(conf.get("spark.executor.cores", "1"))
    budget = memory * STATS_HEAP_SHARE / max(cores, 1)
    return int(min(MAX_STATS_MB, max(MIN_STATS_MB, budget)))


def _bin(feature: str) -> str:
    return f"{feature}_bin"


def training_points(binned: DataFrame, features: list[str], points: int = POINTS) -> DataFrame:
    """The rows as weighted points: the bins of the features, the mean label and the number of rows.

    No split can part rows that share the bins of all features, so their mean
    label and number say all that a tree needs of them.  Each tree draws its
    own sample of the points.  Rows in the same bins are therefore spread over
    as many points as ``points`` leaves room for: with far fewer rows than
    that, hardly any share one.  The same rows, dealt out in the same way, give the
    same points in the same order, as the trees' samples depend on both.
    """
    bins = [_bin(f) for f in features]
    # The bucketizer marks its bins as categories; as integers they are numbers again, which a split cuts in order.
    binned = binned.withColumns({b: F.col(b).cast("int") for b in bins})
    size = binned.agg(F.count("*").alias("rows"), F.approx_count_distinct(F.struct(*bins)).alias("cells")).first()
    spread = max(1, points // max(1, size["cells"]))
    parts = min(size["rows"], max(points, size["cells"])) // PARTITION_POINTS + LEAST_PARTITIONS
    shared = binned.withColumn("share", F.pmod(F.monotonically_increasing_id(), F.lit(spread)))
    grouped = shared.groupBy(*bins, "share").agg(F.avg(LABEL).alias(LABEL), F.count("*").cast("double").alias("weight"))
    return grouped.repartition(parts, *bins, "share").sortWithinPartitions(*bins, "share")


def fit_price_model(train: DataFrame, features: list[str], trees: int = TREES, depth: int = DEPTH,
                    seed: int = SEED, max_bins: int = MAX_BINS) -> PipelineModel:
    """Fit the forest on the train rows.

    MLlib grows all trees level by level in distributed passes.  It passes
    over weighted points instead of rows (see `training_points`), whose number
    is bounded by the bins and not by the rows.
    """
    bins = [_bin(f) for f in features]
    # Values below all train rows have a bin of their own.
    edges = bin_edges(train, features, max_bins - 1)
    bucketizer = Bucketizer(inputCols=features, outputCols=bins, handleInvalid="keep",
                            splitsArray=[[-math.inf, *e, math.inf] for e in edges])
    assembler = VectorAssembler(inputCols=bins, outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, weightCol="weight", numTrees=trees,
                                   maxDepth=depth, seed=seed, maxBins=max_bins,
                                   featureSubsetStrategy="all", subsamplingRate=1.0,
                                   maxMemoryInMB=stats_budget_mb(train.sparkSession))
    points = assembler.transform(training_points(bucketizer.transform(train), features))
    return PipelineModel([bucketizer, assembler, forest.fit(points)])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction``; the bins and the assembled vector are dropped again."""
    return model.transform(rows).drop("features", *[_bin(f) for f in model.stages[0].getInputCols()])


def regression_errors(scored: DataFrame, by: str = "split") -> DataFrame:
    """Rows, mean absolute and root mean squared error per ``by`` value, in one pass."""
    err = F.col("prediction") - F.col(LABEL).cast("double")
    return scored.groupBy(by).agg(F.count("*").alias("rows"), F.avg(F.abs(err)).alias("mae"),
                                  F.sqrt(F.avg(err * err)).alias("rmse"))


def feature_importances(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """Each feature's share of the forest's split gains."""
    forest = model.stages[-1]
    weights = forest.featureImportances.toArray().tolist()
    return list(zip(features, weights))


def score_requests(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Add ``predicted_price``: the model's prediction rounded half up to cents."""
    return predict(model, inputs).withColumn("predicted_price", round_cents("prediction")).drop(
        "prediction")
