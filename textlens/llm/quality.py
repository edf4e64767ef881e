"""Quality rules: counts every text must pass, then a comparison with trusted texts.

The comparison is a log-likelihood ratio. Hashed n-grams (every three characters in a
row, within words and across them) are
counted once over trusted documents and once over the whole corpus. A document's score
is the mean log ratio of the two shares over its n-grams, so its length doesn't
count, and a fixed threshold decides on every document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.words import SPACES, words

BUCKETS = 1 << 14
# Documents below this mean log ratio read unlike the trusted ones.
LEAST_RATIO = -0.25
# Labelled documents that stand for the trusted target, chosen by a hash of the key.
TRUSTED_ROWS = 20_000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SMOOTHING = 0.5


def _grams(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), F.lit(1))


def _bucket(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(BUCKETS)).cast("int")


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows of three words that occur twice or more.

    ``windows`` holds one hash for each start. Sorting hashes with their
    starts brings equal ones together. Each repeated start then covers three
    words, or fewer when the next repeated start is nearer.
    """

    def starts(ordered: Column) -> Column:
        def again(one: Column, i: Column) -> Column:
            same = (F.get(ordered, i - 1)["h"] == one["h"]) | (F.get(ordered, i + 1)["h"] == one["h"])
            return F.when(same, one["i"])

        return F.sort_array(F.filter(F.transform(ordered, again), lambda start: start.isNotNull()))

    def covered(repeated: Column) -> Column:
        steps = F.transform(
            repeated, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(repeated, i + 1) - start, F.lit(3)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    count = _with(_with(ordered, starts), covered)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(count)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _judgement(text: Column, ratios: list[float]) -> Column:
    """All counts, the mean log ratio and the verdict of one text as a struct.

    One expression binds each intermediate list once, so a filter on the
    verdict that moves towards the scan doesn't repeat the work inside it.
    """
    table = F.split(F.lit(",".join(f"{ratio:.3f}" for ratio in ratios)), ",").cast("array<double>")
    content = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def repeated(text_words: Column) -> Column:
        triples = F.transform(
            text_words, lambda word, i: F.xxhash64(word, F.get(text_words, i + 1), F.get(text_words, i + 2))
        )
        return _with(F.slice(triples, 1, F.greatest(F.size(text_words) - 2, F.lit(0))), _repeat_words)

    def mean_ratio(grams: Column) -> Column:
        total = F.aggregate(grams, F.lit(0.0), lambda total, gram: total + F.get(table, _bucket(gram)))
        return total / F.greatest(F.size(grams), F.lit(1))

    def counts(text_words: Column) -> Column:
        return F.struct(
            F.size(text_words).cast("long").alias("n_words"),
            F.char_length(F.array_join(text_words, "")).cast("long").alias("word_chars"),
            (F.char_length(content) - F.char_length(F.regexp_replace(content, r"[#*$%&|<>]+", "")))
            .cast("long")
            .alias("n_symbols"),
            _with(lines, lambda one: F.size(one) - F.size(F.array_distinct(one))).cast("long").alias("n_dup_lines"),
            repeated(text_words).cast("long").alias("n_repeat_words"),
            _with(_grams(content), mean_ratio).alias("log_ratio"),
        )

    def verdict(counted: Column) -> Column:
        failed = (counted["n_words"] < LEAST_WORDS) | (
            100 * counted["n_repeat_words"] > MOST_REPEATED_PERCENT * counted["n_words"]
        )
        return F.struct(
            *[counted[name].alias(name) for name in COUNTS],
            failed.alias("base_failed"),
            counted["log_ratio"].alias("log_ratio"),
            (~failed & (counted["log_ratio"] >= LEAST_RATIO)).alias("kept"),
        )

    return _with(_with(words(text), counts), verdict)


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> list[float]:
    """Log ratio of trusted and corpus share for each n-gram bucket; counts cover all documents.

    ``trusted`` names the trusted documents by ``key``; at most ``TRUSTED_ROWS``
    of them are used. Without any, all ratios are 0.
    """
    chosen = (
        trusted.select(F.col(key).alias("_trusted"))
        .where(F.col("_trusted").isNotNull())
        .distinct()
        .orderBy(F.xxhash64("_trusted"), "_trusted")
        .limit(TRUSTED_ROWS)
    )
    flagged = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(
        F.broadcast(chosen), F.col("_key") == F.col("_trusted"), "left"
    )
    counted = (
        flagged.select(F.explode(_grams(F.col("_text"))).alias("gram"), F.col("_trusted").isNotNull().alias("good"))
        .groupBy(_bucket(F.col("gram")).alias("bucket"))
        .agg(F.count("*").alias("corpus"), F.count_if("good").alias("target"))
        .collect()  # one row for each bucket
    )
    corpus, target = sum(row.corpus for row in counted), sum(row.target for row in counted)
    ratios = [0.0] * BUCKETS
    if target:
        spread = _SMOOTHING * BUCKETS
        for row in counted:
            ratios[row.bucket] = math.log((row.target + _SMOOTHING) / (target + spread)) - math.log(
                (row.corpus + _SMOOTHING) / (corpus + spread)
            )
    return ratios


def judge_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``quality`` to every document, a struct of its counts and verdict.

    Fields: n_words; word_chars (code points in words); n_symbols; n_dup_lines
    (lines with a word that equal an earlier line); n_repeat_words (words in
    three-word windows that occur twice or more); base_failed; log_ratio; kept.
    A document is kept when it passes the base rules and its mean log ratio
    reaches ``LEAST_RATIO``. Null texts have no words, so they fail the base rules.
    """
    return docs.withColumn("quality", _judgement(F.col(text), log_ratios(docs, trusted, key, text)))
