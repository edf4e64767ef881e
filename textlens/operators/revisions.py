"""What each re-sent edit of an article changed: its length, readability and keywords.

A version is a distinct pair of arrival and body. Only articles with several versions are
analysed, each version by the rules for current articles. The results are narrow rows,
and only those are put in order, so an article with very many versions is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.operators import cleaning, keywords, readability, tokens
from textlens.operators.ordered import scan_in_order

# Names a version; ``place`` orders those that arrived together.
VERSION = ["article_id", "arrived_at", "place"]


def version_sentences(deliveries: DataFrame) -> DataFrame:
    """``article_id, arrived_at, place, sentences``: every version of the articles that have several.

    Versions that arrived together are ordered by body, a null one first. Null and blank bodies have no sentences.
    """
    body = F.coalesce(F.sha2("body", 256), F.lit(""))
    edited = deliveries.groupBy("article_id").agg(
        ((F.min("arrived_at") < F.max("arrived_at")) | (F.min(body) < F.max(body))).alias("edited")
    )
    distinct = (
        deliveries.join(edited.where("edited"), "article_id", "left_semi").select("article_id", "arrived_at", "body").distinct()
    )
    together = Window.partitionBy("article_id", "arrived_at").orderBy(F.asc_nulls_first("body"))
    sentences = tokens.sentence_array(cleaning.clean_text(F.col("body")))
    return distinct.withColumn("place", F.row_number().over(together)).select(
        *VERSION, F.coalesce(sentences, F.array().cast("array<string>")).alias("sentences")
    )


def edit_effects(versions: DataFrame) -> DataFrame:
    """Each version but an article's first, compared with the one before.

    ``versions`` comes from ``version_sentences``. It is read three times and should be a stored table.
    """
    # The analyses group by article_id, so the whole name of a version takes its place.
    named = versions.select(F.struct(*VERSION).alias("article_id"), "sentences")
    sentences = named.select("article_id", F.posexplode("sentences").alias("sent_pos", "sentence"))
    counts = readability.sentence_counts(sentences)
    frequent = keywords.top_keywords(keywords.term_frequencies(tokens.content_words(tokens.tokenize_words(sentences))))
    listed = frequent.groupBy("article_id").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("keywords"))
    facts = (
        named.select("article_id")
        .join(counts, "article_id", "left")
        .join(listed, "article_id", "left")
        .select(
            "article_id.*",
            F.coalesce("n_words", F.lit(0)).alias("words"),
            readability.reading_ease().alias("score"),
            F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
        )
    )
    compared = scan_in_order(
        facts, "article_id", ["arrived_at", "place"], lag=("words", "score", "keywords"), number="version"
    )
    return compared.where("version > 1").select(
        "article_id",
        F.col("version").cast("int").alias("version"),
        "arrived_at",
        F.col("prev_words").alias("words_before"),
        F.col("words").alias("words_after"),
        F.col("prev_score").alias("score_before"),
        F.col("score").alias("score_after"),
        F.array_except("keywords", "prev_keywords").alias("keywords_gained"),
        F.array_except("prev_keywords", "keywords").alias("keywords_lost"),
    )
