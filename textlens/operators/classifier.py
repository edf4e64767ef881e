"""A document tone classifier learned from human labels with Spark ML.

Training label per article: the human tone with most labels (case
ignored); ties are left out. Features come from the cleaned text alone: its content
words, hashed, weighed by how few of the training articles use them, and scaled to unit
length. The model is a multinomial logistic regression; training and scoring are
distributed Spark ML jobs, and the fitted pipeline is stored so scoring can rerun
without training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.operators.tokens import is_stop_word, token_array

HASHED_WORDS = 1 << 12
TONES = ("Positive", "Neutral", "Negative")


@dataclass
class TrainedTone:
    model: PipelineModel
    holdout_accuracy: float
    holdout_baseline: float
    holdout_size: int


def tone_features(articles: DataFrame) -> DataFrame:
    """``article_id, words``: the content words of every cleaned text in order."""
    words = F.filter(token_array(F.col("clean_text")), lambda word: ~is_stop_word(word))
    return articles.select("article_id", words.alias("words"))


def training_labels(labels: DataFrame) -> DataFrame:
    from textlens.operators.audits import human_tones

    return human_tones(labels).withColumnRenamed("human_tone", "tone")


def train_tone(features: DataFrame, labels: DataFrame, holdout_mod: int = 5) -> TrainedTone:
    """Fit on labelled articles whose id is not 0 modulo ``holdout_mod``; report
    accuracy and the majority baseline on the rest. A held-out tone the
    training part never saw counts as a miss."""
    labelled = features.join(training_labels(labels), "article_id")
    is_holdout = (F.col("article_id") % holdout_mod) == 0
    train, holdout = labelled.filter(~is_holdout), labelled.filter(is_holdout)
    indexer = (
        StringIndexer(inputCol="tone", outputCol="label").setStringOrderType("alphabetAsc").setHandleInvalid("keep")
    )
    pipeline = Pipeline(
        stages=[
            indexer,
            HashingTF(inputCol="words", outputCol="counts", numFeatures=HASHED_WORDS),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            LogisticRegression(family="multinomial", regParam=0.1, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(holdout)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
    ).collect()[0]
    majority = holdout.groupBy("tone").count().agg(F.max("count").alias("m")).collect()[0]["m"] or 0
    n = stats["n"] or 0
    return TrainedTone(model, float(stats["acc"] or 0.0), (majority / n) if n else 0.0, n)


def apply_tone(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``article_id, tone, confidence`` (the predicted class probability)."""
    indexer = model.stages[0]
    to_label = IndexToString(inputCol="prediction", outputCol="tone", labels=indexer.labels)
    scored = to_label.transform(model.transform(features))
    return scored.select(
        "article_id",
        "tone",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
