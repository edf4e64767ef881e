"""Prompts and answers for retrieved chunks.

A prompt puts a question's retrieved chunks, in rank order and separated by
blank lines, in front of the question. The offline answerer replies with
the context sentence that shares most distinct content words with the
question (the earliest on ties) and says it does not know when none shares
any. A supplied chat model runs batch by batch on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens import models
from textlens.functions.text import WS, utc_date
from textlens.operators.tokens import is_stop_word, sentence_array, token_array
from textlens.session import ship_package

NO_ANSWER = "I don't know."


def build_prompts(questions: DataFrame, hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """``question_id, question, context, prompt`` from ranked hits and chunk texts.

    ``questions``: ``question_id, question``; ``hits``: ``question_id, rank,
    chunk_id``; ``chunks``: ``chunk_id, text``. Only the hit rows are joined
    with chunk texts, so the shuffle carries at most k texts per question.
    """
    texts = hits.join(chunks.select("chunk_id", "text"), "chunk_id")
    context = texts.groupBy("question_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("rank", "text")))["text"], "\n\n").alias("context")
    )
    return questions.join(context, "question_id", "left").select(
        "question_id",
        "question",
        F.coalesce("context", F.lit("")).alias("context"),
        F.format_string("Context:\n%s\nQuestion: %s\nAnswer:", F.coalesce("context", F.lit("")), F.coalesce("question", F.lit(""))).alias("prompt"),
    )


def _content(text):
    return F.array_distinct(F.filter(token_array(text), lambda w: ~is_stop_word(w)))


def offline_answers(prompts: DataFrame) -> DataFrame:
    """Prompts plus ``answer``: the best-overlapping context sentence, in Spark expressions.

    The question's content words and the best sentence are columns of their
    own, each computed once per row. The question words are referenced
    twice (also in the empty-question guard), which keeps the optimizer
    from inlining them into the per-sentence lambda, where they would be
    re-tokenized for every sentence.
    """
    with_q = prompts.withColumn("_q", _content(F.col("question")))
    scored = F.transform(
        sentence_array(F.regexp_replace("context", "\n\n", " ")),
        lambda s, i: F.struct(
            (-F.size(F.array_intersect(_content(s), F.col("_q")))).alias("neg_overlap"),
            i.alias("pos"),
            s.alias("sentence"),
        ),
    )
    # Without question words no sentence can overlap, so nothing is scored.
    with_best = with_q.withColumn("_best", F.when(F.size("_q") > 0, F.array_min(scored)))
    best = F.col("_best")
    answer = F.when(best.isNotNull() & (best["neg_overlap"] < 0), best["sentence"]).otherwise(F.lit(NO_ANSWER))
    return with_best.withColumn("answer", answer).drop("_q", "_best")


def chunk_sentences(chunks: DataFrame) -> DataFrame:
    """``chunk_id, sents``: each chunk's sentences with their distinct content
    words, split and tokenized once per chunk however many questions
    retrieve it."""
    return chunks.select(
        "chunk_id",
        F.transform(
            sentence_array(F.col("text")), lambda s: F.struct(s.alias("sentence"), _content(s).alias("words"))
        ).alias("sents"),
    )


def answers_from_hits(questions: DataFrame, hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """The offline answerer over retrieved chunks: ``question_id, answer``.

    ``questions``: ``question_id, question``; ``hits``: ``question_id, rank,
    chunk_id``; ``chunks``: ``chunk_id, text``. The answer is the sentence of
    the retrieved chunks sharing most distinct content words with the
    question, the earliest (by rank, then position in its chunk) on ties, or
    the no-answer reply. Sentences are taken per chunk, so none spans two
    chunks.
    """
    q = questions.select("question_id", _content(F.col("question")).alias("_q"))
    per_hit = hits.select("question_id", "rank", "chunk_id").join(chunk_sentences(chunks), "chunk_id").join(q, "question_id")
    scored = F.transform(
        "sents",
        lambda x, i: F.struct(
            (-F.size(F.array_intersect(x["words"], F.col("_q")))).alias("neg_overlap"),
            F.col("rank").alias("rank"),
            i.alias("pos"),
            x["sentence"].alias("sentence"),
        ),
    )
    # The guard also references the question words a second time, which
    # keeps them a column of their own instead of inlined into the lambda.
    best = per_hit.select("question_id", F.when(F.size("_q") > 0, F.array_min(scored)).alias("b"))
    per_question = best.groupBy("question_id").agg(F.min("b").alias("b"))
    b = F.col("b")
    answer = F.when(b.isNotNull() & (b["neg_overlap"] < 0), b["sentence"]).otherwise(F.lit(NO_ANSWER))
    return questions.select("question_id").join(per_question, "question_id", "left").select("question_id", answer.alias("answer"))


def answer_grounding(pairs: DataFrame, retrieved: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per UTC day of the question: how many answers the retrieved chunks contain.

    ``pairs``: ``conv_id, turn, answer, sent_at``; ``retrieved``: ``conv_id, turn,
    chunk_id``, a few for each question; ``chunks``: ``chunk_id, text``. Questions without
    retrieved chunks don't count. A sentence is grounded when a chunk contains it, any run
    of white space counting as one space. ``grounded`` answers have sentences, all of them
    grounded; ``partly`` grounded ones have some that are and some that aren't.
    """

    def squeezed(text: Column) -> Column:
        return F.regexp_replace(text, WS + "+", " ")

    texts = (
        retrieved.select("conv_id", "turn", "chunk_id")
        .distinct()
        .join(chunks.select("chunk_id", squeezed(F.col("text")).alias("text")), "chunk_id", "left")
        .groupBy("conv_id", "turn")
        .agg(F.collect_list("text").alias("texts"))
    )
    sentences = sentence_array(squeezed(F.coalesce("answer", F.lit(""))))
    found = F.filter("sentences", lambda sentence: F.exists("texts", lambda text: F.contains(text, sentence)))
    judged = (
        pairs.join(texts, ["conv_id", "turn"])
        .select(utc_date(F.col("sent_at")).alias("day"), sentences.alias("sentences"), "texts")
        .select("day", F.size("sentences").alias("all"), F.size(found).alias("found"))
    )
    return (
        judged.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("answered"),
            F.count_if((F.col("all") > 0) & (F.col("found") == F.col("all"))).alias("grounded"),
            F.count_if((F.col("found") > 0) & (F.col("found") < F.col("all"))).alias("partly"),
        )
        .withColumn("share", F.col("grounded") / F.col("answered"))
    )


def generate_answers(prompts: DataFrame, factory: Callable[[], Callable[[list[str]], list[str]]]) -> DataFrame:
    """Prompts plus ``answer`` from a supplied chat model (deterministic settings are the model's)."""

    ship_package(prompts.sparkSession)

    @F.pandas_udf("string")
    def answer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = models.load(factory)
        for batch in batches:
            yield pd.Series(model(batch.tolist()))

    return prompts.withColumn("answer", answer(F.col("prompt")))
