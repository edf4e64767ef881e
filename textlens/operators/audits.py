"""Delivery and model-output audits: what arrived, what repeats, what conflicts.

Every audit here is built from aggregations with partial (map-side)
combining, so a publisher or article holding a large share of the rows is
reduced before any shuffle rather than landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.text import utc_date

ARTICLE_ROW = ("article_id", "file_path", "body", "publisher", "lang", "written_at", "arrived_at")


def edited_flags(keyed: DataFrame) -> DataFrame:
    """Each delivery with ``edited``: an earlier delivery of the article had another body.

    ``fp`` identifies the body. Per article and body only the first arrival matters, so
    the check uses the two earliest (first arrival, body) pairs of each article: a row is an
    edit when a body other than its own first arrived before it.
    """
    firsts = keyed.groupBy("article_id", "fp").agg(F.min("arrived_at").alias("t"))
    earliest = firsts.groupBy("article_id").agg(F.min(F.struct("t", "fp")).alias("e1"))
    second = (
        firsts.join(earliest, "article_id")
        .filter(F.col("fp") != F.col("e1.fp"))
        .groupBy("article_id")
        .agg(F.min("t").alias("t2"))
    )
    per_article = earliest.join(second, "article_id", "left")
    other_first = F.when(F.col("fp") == F.col("e1.fp"), F.col("t2")).otherwise(F.col("e1.t"))
    return keyed.join(per_article, "article_id").withColumn(
        "edited", F.coalesce(other_first < F.col("arrived_at"), F.lit(False))
    ).drop("fp", "e1", "t2")


def delivery_audit(articles: DataFrame) -> DataFrame:
    """Per publisher and UTC arrival day: files, articles, duplicate rows, late files, edits.

    Bodies are hashed where they are read and exact copies become one row with their
    number, so neither texts nor copies are shuffled.
    """
    body_key = F.coalesce(F.sha2("body", 256), F.lit("null")).alias("fp")
    keyed = articles.select(*[name for name in ARTICLE_ROW if name != "body"], body_key)
    flagged = edited_flags(keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n")))
    late = F.col("arrived_at") > F.col("written_at") + F.expr("INTERVAL 24 HOURS")
    return flagged.groupBy("publisher", utc_date(F.col("arrived_at")).alias("day")).agg(
        F.sum("n").alias("files"),
        F.countDistinct("article_id").alias("articles"),
        F.sum(F.col("n") - 1).alias("duplicate_rows"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_files"),
        F.sum(F.when(F.col("edited"), F.col("n")).otherwise(0)).alias("edited"),
    )


def prediction_conflicts(predictions: DataFrame) -> DataFrame:
    """Sentences scored more than once with different (label, score, model)."""
    variants = predictions.select("article_id", "sent_pos", "label", "score", "model").distinct()
    return (
        variants.groupBy("article_id", "sent_pos")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_set("label")).alias("labels"),
            (F.max("score") - F.min("score")).alias("score_range"),
        )
        .filter(F.col("variants") >= 2)
    )


def human_tones(labels: DataFrame) -> DataFrame:
    """``article_id, human_tone``: the capitalized tone with most labels; ties left out."""
    counted = labels.groupBy("article_id", F.initcap(F.lower("tone")).alias("human_tone")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("article_id")
    return (
        counted.withColumn("top", F.max("n").over(w))
        .filter(F.col("n") == F.col("top"))
        .withColumn("ties", F.count(F.lit(1)).over(w))
        .filter(F.col("ties") == 1)
        .select("article_id", "human_tone")
    )


def tone_label_agreement(labels: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Confusion table of human tone against model tone."""
    return (
        human_tones(labels)
        .join(sentiment.select("article_id", F.col("tone").alias("model_tone")), "article_id")
        .groupBy("human_tone", "model_tone")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
