"""Model features from the training rows, and the repeatable train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.draws import hashed_uniform
from ..functions.numbers import text_to_number

#: Candidate features, in model order, with the type each is fed as.
FEATURE_TYPES = {"cost_price": "float", "freight_value": "double", "delivery_days": "double",
                 "review_score": "double"}
ALL_FEATURES = list(FEATURE_TYPES)
#: Features without the cost, which is derived from the label.
FEATURES_WITHOUT_COST = ["freight_value", "delivery_days", "review_score"]
LABEL = "price"

TEST_FRACTION = 0.2
SPLIT_SEED = 42


def present_features(df: DataFrame, wanted: list[str] | None = None) -> list[str]:
    """The wanted features present in ``df``, in model order; fewer than two is an error."""
    present = [c for c in (wanted or ALL_FEATURES) if c in df.columns]
    if len(present) < 2:
        raise ValueError(f"need at least two features, found {present}")
    return present


def select_features(training: DataFrame, features: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Features and label of the model rows, after any ``keep`` columns.

    The review score is read as a number (never a category: 4.2 lies between
    4 and 5); rows whose score text is not a number drop.
    """
    present = present_features(training, features)
    cols = [(text_to_number(c) if c == "review_score" else F.col(c)).cast(FEATURE_TYPES[c]).alias(c)
            for c in present]
    rows = training.select(*keep, *cols, F.col(LABEL).cast("float").alias(LABEL))
    if "review_score" in present:
        rows = rows.filter(F.col("review_score").isNotNull())
    return rows


def split_train_test(rows: DataFrame, test_fraction: float = TEST_FRACTION,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Tag each row 'train' or 'test'; a row is test with probability ``test_fraction``.

    The draw is a seeded hash of the row's values, so the split does not
    depend on partitioning or order and needs no shuffle.  Equal rows share
    a side; the per-row cost draw makes such rows rare.
    """
    return split_by(rows, *rows.columns, test_fraction=test_fraction, seed=seed)


def split_by(rows: DataFrame, *keys: str, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Tag rows 'train' or 'test' by the hash of their keys, so that rows with equal keys share a side."""
    draw = hashed_uniform(seed, *keys)
    return rows.withColumn("split", F.when(draw < test_fraction, "test").otherwise("train"))
