"""Learn to tell topic bills from others by their text.

The fixed keyword rule is case-sensitive and literal, so 'Energy' or a
full-width spelling slips through. This job trains a Spark ML pipeline on
bill titles and descriptions, with the keyword rule as the (weak) label, and
scores every bill: the model generalises across case, inflection and
neighbouring vocabulary. Bills are split into training and held-out sets by
a hash of their key, so the split is stable across runs and partitions.

Pipeline: lower-casing regex tokenizer -> hashed term frequencies -> IDF ->
logistic regression. Every stage is a distributed Spark ML stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from billwise.functions import contains_any


def labelled_bills(src: DataFrame, keywords: Sequence[str], holdout_fraction: float = 0.2) -> DataFrame:
    """Source bills with text, the keyword label and a stable train/test split."""
    text = F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("description"), F.lit("")))
    bucket = F.pmod(F.xxhash64("requested_session", "bill_id"), F.lit(1000)) / 1000.0
    return src.select(
        "requested_session",
        "bill_id",
        "number",
        text.alias("text"),
        contains_any(["title", "description"], keywords).cast("double").alias("label"),
        F.when(bucket < holdout_fraction, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def topic_pipeline(num_features: int = 1 << 18, reg: float = 0.01, max_iter: int = 50) -> Pipeline:
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}-]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[tokenizer, tf, idf, lr])


def train_topic_model(labelled: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on the training split."""
    return topic_pipeline(**params).fit(labelled.where(F.col("split") == "train"))


def score_bills(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Every bill with its keyword label, the model's topic probability and prediction."""
    scored = model.transform(labelled)
    return scored.select(
        "requested_session",
        "bill_id",
        "number",
        "split",
        F.col("label").cast("boolean").alias("keyword_match"),
        vector_to_array("probability")[1].cast(DoubleType()).alias("topic_probability"),
        (F.col("prediction") == 1.0).alias("predicted_topic"),
    )


def holdout_accuracy(scored: DataFrame) -> float:
    """Share of held-out bills whose prediction agrees with the keyword label."""
    row = (
        scored.where(F.col("split") == "test")
        .agg(F.avg((F.col("predicted_topic") == F.col("keyword_match")).cast("double")).alias("acc"))
        .first()
    )
    return float(row["acc"]) if row and row["acc"] is not None else float("nan")
