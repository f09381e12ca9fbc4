"""Sentiment of survey comments."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ..model import sentiment
from ..session import source_lake
from ..sources.tables import read_table


def train_sentiment(spark: SparkSession, tables_dir: str, lake: str | None = None) -> str:
    """Learn from the train part of the scored survey comments; returns the folder of the saved model."""
    scored = sentiment.labelled_split(_comments(spark, tables_dir)).filter("split = 'train'")
    path = f"{source_lake(spark, tables_dir, lake)}/sentiment/{uuid.uuid4().hex}"
    sentiment.fit_sentiment(sentiment.with_words(scored).select("words", "label")).write().save(path)
    return path


def label_comments(comments: DataFrame, model_path: str) -> DataFrame:
    """Add ``sentiment`` to rows with ``comment``, by a saved model."""
    return sentiment.label_comments(PipelineModel.load(model_path), comments)


def comment_sentiment(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Every survey comment as positive or negative, by a model learned from the scored ones."""
    model_path = train_sentiment(spark, tables_dir, lake)
    answers = sentiment.labelled_split(_comments(spark, tables_dir)).select("answer_id", "split", "comment")
    return label_comments(answers, model_path).select("answer_id", "split", "sentiment")


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = read_table(spark, tables_dir, "survey_answers").select("answer_id", "score", "comment")
    return answers.filter(sentiment.has_text("comment")).dropDuplicates(["answer_id"])
