"""Term frequencies, top keywords and corpus-level word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.operators.tokens import content_array

TOP_KEYWORDS = 10
# Rows that one task ranks at a time, about.
RANKED_ROWS = 4_000_000


def article_terms(clean: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """``article_id, terms``: the distinct content words of every text, each with its ``count`` and ``first_pos``.

    The words are counted within the text's own row, as runs of its sorted words. So nothing is shuffled, and a task
    holds one text at a time, however many there are. The values are those of ``term_frequencies``.
    """
    placed = F.transform(content_array(F.col(text_col)), lambda word, pos: F.struct(word.alias("word"), pos.alias("pos")))
    sorted_words = clean.select("article_id", F.sort_array(placed).alias("found"))

    def start(x, i):
        return F.when((i == 0) | (x["word"] != F.get("found", i - 1)["word"]), F.struct(x["word"], i.alias("at"), x["pos"]))

    runs = sorted_words.select(
        "article_id", F.size("found").alias("n"), F.filter(F.transform("found", start), lambda x: x.isNotNull()).alias("runs")
    )
    terms = F.transform(
        "runs",
        lambda x, i: F.struct(
            x["word"].alias("word"),
            (F.coalesce(F.get("runs", i + 1)["at"], F.col("n")) - x["at"]).cast("bigint").alias("count"),
            x["pos"].cast("bigint").alias("first_pos"),
        ),
    )
    return runs.select("article_id", terms.alias("terms"))


def term_rows(terms: DataFrame) -> DataFrame:
    """What ``term_frequencies`` gives, from the rows of ``article_terms``."""
    # The outer form keeps Spark from filtering on the array first, which would build it anew for every word.
    return terms.select("article_id", F.inline_outer("terms")).where("word is not null")


def top_terms(terms: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """What ``top_keywords`` gives, from the rows of ``article_terms``."""
    order = F.transform("terms", lambda t: F.struct((-t["count"]).alias("less"), t["first_pos"], t["word"].alias("word")))
    best = terms.select("article_id", F.posexplode_outer(F.slice(F.sort_array(order), 1, k)).alias("place", "term"))
    return best.where("place is not null").select(
        "article_id", (F.col("place") + 1).cast("int").alias("rank"), "term.word", (-F.col("term.less")).alias("count")
    )


def term_frequencies(content: DataFrame) -> DataFrame:
    """``article_id, word, count, first_pos`` from content-word rows.

    ``first_pos`` is the 0-based rank of the word's first occurrence among the
    article's content-word rows in (sent_pos, word_pos) order. The window and
    the aggregation are both keyed by ``article_id`` first, so on input that is
    already partitioned by article they add no shuffle.
    """
    ordered = Window.partitionBy("article_id").orderBy("sent_pos", "word_pos")
    ranked = content.select("article_id", "word", (F.row_number().over(ordered) - 1).alias("pos"))
    return ranked.groupBy("article_id", "word").agg(
        F.count(F.lit(1)).alias("count"), F.min("pos").cast("bigint").alias("first_pos")
    )


def top_keywords(tf: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """The ``k`` most frequent words per article; ties go to first appearance."""
    w = Window.partitionBy("article_id").orderBy(F.col("count").desc(), F.col("first_pos").asc())
    return (
        tf.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("article_id", F.col("rank").cast("int").alias("rank"), "word", "count")
    )


def weighted_keywords(tf: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """The ``k`` words of each article with the largest ``count * ln(N / articles)``.

    ``articles`` is how many of the ``N`` articles use the word, so a word that all
    of them use weighs 0. Ties go to first appearance. ``tf`` is read three
    times and should be a stored table.
    """
    # Ranking sorts whatever a task holds, so the number of tasks grows with the table.
    spark = tf.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tf.count() // RANKED_ROWS)
    total = tf.agg(F.count_distinct("article_id")).scalar()
    used = tf.groupBy("word").agg(F.count(F.lit(1)).alias("articles"))
    weighted = tf.join(used, "word").withColumn("weight", F.col("count") * F.ln(total / F.col("articles")))
    order = [F.col("weight").desc(), F.col("first_pos").asc()]
    return ranked_per_group(weighted.repartition(tasks, "article_id"), "article_id", order, k).select(
        "article_id", "rank", "word", "count", "articles", "weight"
    )


def corpus_document_frequency(tf: DataFrame) -> DataFrame:
    """Per word: articles using it and total occurrences (partial aggregation first)."""
    return tf.groupBy("word").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("count").cast("bigint").alias("occurrences")
    )


def ranked_per_group(df: DataFrame, group: str, order, k: int) -> DataFrame:
    """Keep the first ``k`` rows of each ``group`` by ``order`` and number them from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def weekly_keyword_trends(tf: DataFrame, weeks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words with the largest total count per week of writing.

    ``weeks`` maps ``article_id`` to ``week``. Counts are summed per
    (week, word) with a partial aggregation before the shuffle, and only the
    per-week top ``k`` survive the window.
    """
    per_week = (
        tf.join(weeks, "article_id")
        .groupBy("week", "word")
        .agg(F.sum("count").cast("bigint").alias("total"), F.count(F.lit(1)).alias("articles"))
    )
    return ranked_per_group(
        per_week, "week", [F.col("total").desc(), F.col("word").asc()], k
    ).select("week", "rank", "word", "total", "articles")
