"""A publisher's week in a few sentences, chosen as the article summary chooses them.

All articles of the week count as one text. A sentence that several of them carry is
one row from the first step on, with its number of copies, so wire reports printed
many times are split into words once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.operators.tokens import is_stop_word, token_array

DIGEST_SENTENCES = 5
WEEK = ["publisher", "week"]


def weekly_sentences(sentences: DataFrame, calendar: DataFrame) -> DataFrame:
    """``publisher, week, sentence, copies, articles, first``: one row for each distinct sentence of a week.

    ``calendar`` gives ``article_id, publisher, week, written_at``. ``first`` is the
    sentence's first place (written_at, article_id, sent_pos).
    """
    place = F.struct("written_at", "article_id", "sent_pos")
    within = (
        sentences.join(calendar, "article_id")
        .groupBy(*WEEK, "sentence", "article_id")
        .agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    )
    return within.groupBy(*WEEK, "sentence").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("articles"), F.min("first").alias("first")
    )


def weekly_digest(texts: DataFrame, k: int = DIGEST_SENTENCES) -> DataFrame:
    """The ``k`` best sentences of every publisher's week, each from another article.

    A sentence scores the summed frequency of its content words in all articles of the week, times its copies.
    Questions lend their words to the frequencies but are never chosen. Ties go to the sentence that
    came first. ``texts`` comes from ``weekly_sentences``. It is read three times and should be a stored table.
    """
    words = texts.select(
        *WEEK, "first", "copies", F.col("sentence").endswith("?").alias("asks"), F.explode(token_array(F.col("sentence"))).alias("word")
    ).where(~is_stop_word(F.col("word")))
    frequency = words.groupBy(*WEEK, "word").agg(F.sum("copies").alias("frequency"))
    scored = (
        words.where("not asks")
        .join(frequency, [*WEEK, "word"])
        .groupBy(*WEEK, "first", "copies")
        .agg((F.sum("frequency") * F.col("copies")).alias("score"))
    )
    best_first = [F.desc("score"), "first"]
    of_article = Window.partitionBy(*WEEK, "first.article_id").orderBy(*best_first)
    of_week = Window.partitionBy(*WEEK).orderBy(*best_first)
    chosen = (
        scored.withColumn("rank", F.row_number().over(of_article))
        .where("rank = 1")
        .withColumn("rank", F.row_number().over(of_week))
        .where(F.col("rank") <= k)
    )
    return chosen.join(texts.select(*WEEK, "first", "sentence", "articles"), [*WEEK, "first"]).select(
        *WEEK, "rank", "sentence", F.col("first.article_id").alias("article_id"), "articles", "score"
    )
