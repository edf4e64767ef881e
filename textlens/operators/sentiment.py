"""Document sentiment from sentence predictions.

Each label's mean covers only the sentences given that label, is rounded to
four places and is 0.0 when there are none; the three means need not sum to
1. The document tone is the label with the highest mean, not a majority
vote: one negative sentence at 0.99 beats nine positive ones at 0.9. Ties
resolve positive, then neutral, then negative, so a document without
sentences is Positive. Polarity is the positive mean minus the negative mean.

Means are taken over exact decimals, so the order in which partial sums
meet cannot change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens import models
from textlens.functions.bounded import collect_if_small
from textlens.operators.tokens import token_array
from textlens.session import ship_package

LABELS = ("positive", "neutral", "negative")
_EXACT = "decimal(30,12)"


def label_mean(label: str) -> Column:
    """Mean score of the rows labelled ``label``, rounded to 4 places, 0.0 when none."""
    picked = F.when(F.col("label") == label, F.col("score").cast(_EXACT))
    return F.coalesce(F.round(F.avg(picked), 4), F.lit(0)).cast("double").alias(label)


def sentiment_averages(predictions: DataFrame) -> DataFrame:
    """``article_id, positive, neutral, negative, sentence_count`` from raw predictions.

    Exact duplicate rows count once; labels are lower-cased and only the
    three known labels count; rows with a null label or score still count
    their sentence in ``sentence_count`` (distinct ``sent_pos``).
    """
    distinct_rows = predictions.select("article_id", "sent_pos", "label", "score", "model").distinct()
    counted = distinct_rows.select(
        "article_id",
        "sent_pos",
        F.when(F.lower("label").isin(*LABELS) & F.col("score").isNotNull(), F.lower("label")).alias("label"),
        "score",
    )
    return counted.groupBy("article_id").agg(
        *[label_mean(label) for label in LABELS],
        F.countDistinct("sent_pos").alias("sentence_count"),
    )


def tone_columns(averages: DataFrame) -> DataFrame:
    """Add ``tone`` and ``polarity`` to per-article label means."""
    pos, neu, neg = (F.col(c) for c in LABELS)
    tone = (
        F.when((pos >= neu) & (pos >= neg), "Positive")
        .when(neu >= neg, "Neutral")
        .otherwise("Negative")
    )
    polarity = (pos.cast("decimal(12,4)") - neg.cast("decimal(12,4)")).cast("double")
    return averages.withColumn("tone", tone).withColumn("polarity", polarity)


def document_sentiment(averages: DataFrame) -> DataFrame:
    """``article_id, tone, polarity, positive, neutral, negative, sentence_count``."""
    return tone_columns(averages).select(
        "article_id", "tone", "polarity", "positive", "neutral", "negative", "sentence_count"
    )


def lexicon_sentence_counts(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``article_id, sent_pos, w, p, n``: word tokens, and those equal to a
    positive or a negative term, per sentence row.

    Each sentence is tokenized once. A lexicon of checked small size is
    inlined into the expression, so no word-level rows are made; a larger
    one is joined on the word instead.
    """
    tokens = token_array(F.col("sentence"))
    terms = collect_if_small(lexicon.select("term", "polarity"))
    if terms is not None:
        positive = [r.term for r in terms if r.polarity == "positive"]
        negative = [r.term for r in terms if r.polarity == "negative"]
        tokenized = sentences.select("article_id", "sent_pos", tokens.alias("tokens"))
        return tokenized.select(
            "article_id",
            "sent_pos",
            F.size("tokens").alias("w"),
            F.size(F.filter("tokens", lambda t: t.isin(positive))).alias("p"),
            F.size(F.filter("tokens", lambda t: t.isin(negative))).alias("n"),
        )
    words = sentences.select("article_id", "sent_pos", F.explode(tokens).alias("term"))
    per_sentence = (
        words.join(lexicon.select("term", "polarity"), "term", "left")
        .groupBy("article_id", "sent_pos")
        .agg(
            F.count(F.lit(1)).alias("w"),
            F.count(F.when(F.col("polarity") == "positive", 1)).alias("p"),
            F.count(F.when(F.col("polarity") == "negative", 1)).alias("n"),
        )
    )
    return (
        sentences.select("article_id", "sent_pos")
        .join(per_sentence, ["article_id", "sent_pos"], "left")
        .fillna(0, ["w", "p", "n"])
    )


def tones_from_counts(counts: DataFrame) -> DataFrame:
    """Label by the sign of p - n; score = 0.5 + 0.5 * |p - n| / (p + n + 1)."""
    p, n = F.col("p"), F.col("n")
    return counts.select(
        "article_id",
        "sent_pos",
        F.when(p > n, "positive").when(n > p, "negative").otherwise("neutral").alias("label"),
        (F.lit(0.5) + F.lit(0.5) * F.abs(p - n) / (p + n + F.lit(1))).alias("score"),
    )


def lexicon_sentence_tones(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Stand-in sentence tone model from a polarity word list.

    p and n count the sentence's word tokens equal to a positive or negative
    term; label by the sign of p - n, score = 0.5 + 0.5 * |p - n| / (p + n + 1).
    """
    return tones_from_counts(lexicon_sentence_counts(sentences, lexicon))


def lexicon_document_sentiment(articles: DataFrame, tones: DataFrame, sentences: DataFrame) -> DataFrame:
    """Document sentiment from lexicon tones; one row per row of ``articles``."""
    averages = tones.groupBy("article_id").agg(*[label_mean(label) for label in LABELS])
    counts = sentences.groupBy("article_id").agg(F.count(F.lit(1)).alias("sentence_count"))
    joined = (
        articles.select("article_id")
        .join(averages, "article_id", "left")
        .join(counts, "article_id", "left")
        .fillna(0.0, list(LABELS))
        .fillna(0, ["sentence_count"])
    )
    return document_sentiment(joined)


MODEL_MAX_TOKENS = 512


def model_sentence_tones(sentences: DataFrame, factory, max_tokens: int = MODEL_MAX_TOKENS) -> DataFrame:
    """Batch inference of a supplied sentence tone model over every non-blank sentence.

    The model input is cut to its first ``max_tokens`` white-space tokens;
    the model is loaded once per Python worker and sees Arrow batches.
    Output: ``article_id, sent_pos, label, score``.
    """
    ship_package(sentences.sparkSession)

    @F.pandas_udf("struct<label:string, score:double>")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = models.load(factory)
        for texts in batches:
            cut = [" ".join((t or "").split()[:max_tokens]) for t in texts.tolist()]
            result = model(cut)
            yield pd.DataFrame({"label": [r[0] for r in result], "score": [float(r[1]) for r in result]})

    blank = F.col("sentence").rlike(r"^\s*$")
    return (
        sentences.filter(~blank)
        .withColumn("p", classify(F.col("sentence")))
        .select("article_id", "sent_pos", F.col("p.label").alias("label"), F.col("p.score").alias("score"))
    )
