"""Training jobs: clean-up steps, quantiles, features, split, forest and runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import features as feats
from ..model import forest, runs
from ..operators import cleaning, reports
from ..operators.quantiles import approx_quantiles_by, exact_quantiles_by
from ..operators.silver import gold_features
from ..schemas import GOLD_COLUMNS
from ..session import source_lake
from .common import gold, silver

log = logging.getLogger(__name__)

RUNS_DIR = "runs"
#: How the model rows are dealt out.
PARTITION_ROWS, LEAST_PARTITIONS = 2_000_000, 16

# Exact price bounds of written gold tables.  A rewrite produces new file
# names, so a bound is keyed by the application and the files it was taken on.
_BOUNDS: dict[tuple, float | None] = {}


def price_bound_of(spark: SparkSession, gold_table: DataFrame) -> float | None:
    """Exact p99 of price over the complete rows of a written gold table, computed once per table."""
    key = (spark.sparkContext.applicationId, tuple(sorted(gold_table.inputFiles())))
    if key not in _BOUNDS:
        _BOUNDS[key] = cleaning.price_bound(cleaning.drop_incomplete(gold_table))
    return _BOUNDS[key]


# -- the clean-up, one step at a time ------------------------------------------------------

def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows with no missing value in any gold column."""
    return cleaning.drop_incomplete(gold(spark, tables_dir))


def trim_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete gold rows priced strictly between zero and the exact p99."""
    table = gold(spark, tables_dir)
    return cleaning.trim_price_outliers(cleaning.drop_incomplete(table), bound=price_bound_of(spark, table))


def positive_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows whose estimated cost is above zero."""
    return cleaning.positive_cost(gold(spark, tables_dir))


def nonnegative_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows whose freight value is zero or more."""
    return cleaning.nonnegative_freight(gold(spark, tables_dir))


def plausible_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows delivered within 0 to 100 days."""
    return cleaning.plausible_delivery(gold(spark, tables_dir))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold rows that survive the whole clean-up, six gold columns."""
    table = gold(spark, tables_dir)
    rows, bound = cleaning.training_rows(table, price_bound_of(spark, table))
    log.info("price bound (p99) %s", bound)
    return rows


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the gold table as loaded and after the clean-up."""
    loaded = gold(spark, tables_dir)
    cleaned, _ = cleaning.training_rows(loaded, price_bound_of(spark, loaded))
    return reports.stage_counts(loaded, cleaned)


def price_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p99 of price over the complete gold rows, with their count."""
    table = gold(spark, tables_dir)
    complete = cleaning.drop_incomplete(table)
    bound = price_bound_of(spark, table)
    return complete.agg(F.count("*").alias("rows")).select(
        "rows", F.lit(bound).cast("double").alias("p99"))


def price_quantile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p99 of price over the complete gold rows (rank error 1e-4)."""
    complete = cleaning.drop_incomplete(gold(spark, tables_dir))
    return approx_quantiles_by(complete, [], "price", {"p99_approx": 0.99}, accuracy=10_000)


def category_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and p99 of clean prices per category (as stored)."""
    return exact_quantiles_by(training_set(spark, tables_dir), ["product_category_name"], "price",
                              {"p50": 0.5, "p99": 0.99})


def category_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p99 of clean prices per category, for very large inputs."""
    return approx_quantiles_by(training_set(spark, tables_dir), ["product_category_name"], "price",
                               {"p50_approx": 0.5, "p99_approx": 0.99}, accuracy=10_000)


def delivery_tier_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How clean sold lines split into delivery tiers per category."""
    return reports.delivery_tier_mix(training_set(spark, tables_dir))


def review_tier_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How clean sold lines split into review tiers per category, with mean scores."""
    return reports.review_tier_mix(training_set(spark, tables_dir))


def mean_price_baseline_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of always predicting the mean price: the bar a model must clear."""
    return reports.mean_price_baseline(training_set(spark, tables_dir))


# -- features, split and the forest ---------------------------------------------------------

def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's features and label from the training rows."""
    return feats.select_features(training_set(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model rows tagged train or test, repeatably."""
    return feats.split_train_test(select_features(spark, tables_dir))


def split_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model rows with their order, all rows of an order on the same side.

    Several reviews of an order make copies of its lines; a split by rows
    could put one in the train and one in the test part.
    """
    bound = price_bound_of(spark, gold(spark, tables_dir))
    rows, _ = cleaning.training_rows(gold_features(silver(spark, tables_dir), keep=("order_id",)), bound)
    return feats.split_by(feats.select_features(rows, keep=("order_id",)), "order_id")


def input_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One train row's four features, the example stored with a model."""
    split = split_train_test(spark, tables_dir)
    return split.filter(F.col("split") == "train").select(*feats.ALL_FEATURES).limit(1)


def _model_rows(spark: SparkSession, tables_dir: str, features: list[str]) -> DataFrame:
    """Split model rows with some of the features, checkpointed.

    All models share one split, drawn before features are left out.  The rows
    are read for the bins, the forest's points and the errors.  They are
    sorted by the model's features, so that neighbours share bins and take
    the same ways through the trees.
    """
    parts = gold(spark, tables_dir).count() // PARTITION_ROWS + LEAST_PARTITIONS
    rows = split_train_test(spark, tables_dir)
    dealt = rows.repartition(parts, *rows.columns).sortWithinPartitions(*features, *rows.columns)
    return dealt.select(*features, feats.LABEL, "split").checkpoint(eager=True)


def train_run(spark: SparkSession, tables_dir: str, features: list[str] | None = None,
              lake: str | None = None) -> str:
    """Clean, split, fit, measure and save one run; returns its run id."""
    features = feats.present_features(gold(spark, tables_dir).select(*GOLD_COLUMNS),
                                      features or feats.ALL_FEATURES)
    rows = _model_rows(spark, tables_dir, features)
    model = forest.fit_price_model(rows.filter(F.col("split") == "train"), features)
    errors = {r["split"]: r for r in forest.regression_errors(forest.predict(model, rows)).collect()}
    train, test = errors.get("train"), errors.get("test")
    record = {
        "n_estimators": forest.TREES, "max_depth": forest.DEPTH, "features": features,
        "train_rows": train["rows"] if train else 0, "test_rows": test["rows"] if test else 0,
        "train_mae": train["mae"] if train else None, "test_mae": test["mae"] if test else None,
        "train_rmse": train["rmse"] if train else None, "test_rmse": test["rmse"] if test else None,
    }
    example = rows.filter(F.col("split") == "train").select(*features).limit(1)
    run_id = runs.save_run(spark, model, record, runs_root(spark, tables_dir, lake), example)
    log.info("saved run %s: %s", run_id, record)
    return run_id


def runs_root(spark: SparkSession, tables_dir: str, lake: str | None = None) -> str:
    """Where the runs table and saved models of a source folder live."""
    return f"{source_lake(spark, tables_dir, lake)}/{RUNS_DIR}"


def run_record(spark: SparkSession, tables_dir: str, run_id: str, lake: str | None = None
               ) -> DataFrame:
    """The runs-table row of one run."""
    return runs.read_runs(spark, runs_root(spark, tables_dir, lake)).filter(F.col("run_id") == run_id)


def latest_run(spark: SparkSession, tables_dir: str, features: list[str] | None = None,
               lake: str | None = None) -> str:
    """Id of the newest saved run with these features, training one if there is none."""
    features = features or feats.ALL_FEATURES
    newest = runs.newest_run(spark, runs_root(spark, tables_dir, lake), features)
    return newest or train_run(spark, tables_dir, features, lake)


def train_price_model(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Entry job: train the four-feature forest and return its run record."""
    return run_record(spark, tables_dir, train_run(spark, tables_dir, feats.ALL_FEATURES, lake), lake)


def price_model_without_cost(spark: SparkSession, tables_dir: str, lake: str | None = None
                             ) -> DataFrame:
    """The forest without the cost feature, which is derived from the label."""
    run_id = train_run(spark, tables_dir, feats.FEATURES_WITHOUT_COST, lake)
    return run_record(spark, tables_dir, run_id, lake)


def save_run(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Train and save a run, then return the whole runs table, earlier runs included."""
    train_run(spark, tables_dir, feats.ALL_FEATURES, lake)
    return runs.read_runs(spark, runs_root(spark, tables_dir, lake))


def load_run(spark: SparkSession, tables_dir: str, run_id: str | None = None,
             lake: str | None = None) -> DataFrame:
    """Load a saved model by run id and describe it: one row per tree."""
    run_id = latest_run(spark, tables_dir, lake=lake) if run_id is None else run_id
    model = runs.load_run(spark, runs_root(spark, tables_dir, lake), run_id)
    trees = model.stages[-1].trees
    rows = [(run_id, i, t.depth, t.numNodes) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, "run_id string, tree int, depth int, nodes int")


def fit_price_model(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Fit and save the forest; returns its feature importances, one row per feature."""
    run_id = train_run(spark, tables_dir, lake=lake)
    model = runs.load_run(spark, runs_root(spark, tables_dir, lake), run_id)
    features = model.stages[0].getInputCols()
    rows = [(run_id, f, float(w)) for f, w in forest.feature_importances(model, features)]
    return spark.createDataFrame(rows, "run_id string, feature string, importance double")


def predict_prices(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Every train and test row with its price and the saved forest's prediction."""
    run_id = latest_run(spark, tables_dir, lake=lake)
    model = runs.load_run(spark, runs_root(spark, tables_dir, lake), run_id)
    rows = split_train_test(spark, tables_dir)
    return forest.predict(model, rows).select("split", "price", "prediction")


def compare_runs(spark: SparkSession, tables_dir: str, run_ids: dict[str, str], lake: str | None = None) -> DataFrame:
    """Measure saved models, given as name and run id, on the same test rows and choose the one with the least error."""
    test = split_train_test(spark, tables_dir).filter(F.col("split") == "test").checkpoint(eager=True)
    found = []
    for name, run_id in run_ids.items():
        model = runs.load_run(spark, runs_root(spark, tables_dir, lake), run_id)
        record = run_record(spark, tables_dir, run_id, lake).first()
        measured = forest.regression_errors(forest.predict(model, test)).first()
        if measured is None:
            raise ValueError("there are no test rows to compare models on")
        found.append((name, run_id, record["features"], measured["rows"], measured["mae"], measured["rmse"], record["test_mae"]))
    best = min(found, key=lambda row: row[4])
    return spark.createDataFrame(
        [(*row, row is best) for row in found],
        "model string, run_id string, features array<string>, test_rows long, test_mae double, test_rmse double, "
        "recorded_mae double, chosen boolean")


def choose_price_model(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Train the model with and without the cost feature, and compare the saved runs on the same test rows.

    The cost is derived from the price, so the low error of the model with it is no skill.
    """
    run_ids = {"with_cost": train_run(spark, tables_dir, feats.ALL_FEATURES, lake),
               "without_cost": train_run(spark, tables_dir, feats.FEATURES_WITHOUT_COST, lake)}
    return compare_runs(spark, tables_dir, run_ids, lake)
