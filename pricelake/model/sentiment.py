"""Whether a comment sounds positive or negative, learned from scored comments."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import keyed_uniform

TEST_FRACTION = 0.2
#: A word, or a single mark such as an emoji.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def has_text(comment: str) -> Column:
    """True if the comment holds more than white space."""
    return F.col(comment).rlike(r"(?U)\S")


def with_words(comments: DataFrame) -> DataFrame:
    """Add the lower-cased ``words`` of ``comment``; white space around it makes no difference."""
    return comments.withColumn("words", F.regexp_extract_all(F.lower("comment"), F.lit(f"(?U){TOKEN}"), F.lit(0)))


def labelled_split(answers: DataFrame) -> DataFrame:
    """Add ``label`` (1 for scores 4 and 5, 0 for 1 and 2) and ``split``; both null for other scores."""
    label = F.when(F.col("score").isin(4, 5), 1.0).when(F.col("score").isin(1, 2), 0.0)
    side = F.when(keyed_uniform("sentiment", "answer_id") < TEST_FRACTION, "test").otherwise("train")
    return answers.withColumn("label", label).withColumn("split", F.when(F.col("label").isNotNull(), side))


def fit_sentiment(train: DataFrame) -> PipelineModel:
    """Fit naive Bayes on words and word pairs of rows with ``words`` and ``label``.

    Its statistics are whole counts, so the order of the rows cannot change the model.
    """
    return Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=1 << 16, inputCol="words", outputCol="word_counts"),
        HashingTF(numFeatures=1 << 18, inputCol="pairs", outputCol="pair_counts"),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label"),
    ]).fit(train)


def label_comments(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add ``sentiment``, 'positive' or 'negative', to rows with ``comment``."""
    judged = model.transform(with_words(comments))
    return judged.select(*comments.columns, F.when(F.col("prediction") == 1, "positive").otherwise("negative").alias("sentiment"))
