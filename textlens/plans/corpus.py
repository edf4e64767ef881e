"""The article corpus as the analyses share it.

``ArticleCorpus`` reads the article deliveries of one table folder, keeps the
current version of each article, sets aside articles without text and
derives the cleaned text, sentences and words once. Every DataFrame here is
lazy; an analysis that needs only sentences never tokenizes words.

The current-version step shuffles by ``article_id``; cleaning, sentence
splitting and tokenizing are narrow, so every later per-article aggregation
or window can reuse that one partitioning.

A job that feeds many analyses from the same text (the reports) calls
``staged``: the current articles, the cleaned text and the sentences with
their words are each written once to the shared work folder and read back,
instead of Spark re-running the regex cleaning, splitting and tokenizing in
every branch of the plan. The written stages also cut the lineage, so a lost executor costs a
re-read, not a recomputation from the raw deliveries.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import utc_month, utc_week_monday
from textlens.operators import cleaning, keywords, tokens
from textlens.sources.articles import current_articles, split_blank
from textlens.sources.stages import write_stage
from textlens.sources.tables import read_table


class ArticleCorpus:
    """Lazily derived article tables of one table folder."""

    def __init__(self, spark: SparkSession, root: str, articles: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._articles = articles

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._articles if self._articles is not None else self.table("articles")

    @cached_property
    def current(self) -> DataFrame:
        """One row per article: its current delivery, ``versions`` and ``copies``."""
        return current_articles(self.deliveries)

    @cached_property
    def split(self) -> tuple[DataFrame, DataFrame]:
        return split_blank(self.current)

    @property
    def with_text(self) -> DataFrame:
        return self.split[0]

    @property
    def blank(self) -> DataFrame:
        return self.split[1]

    @cached_property
    def clean(self) -> DataFrame:
        """``article_id, clean_text, raw_chars, clean_chars``."""
        return cleaning.clean_articles(self.with_text)

    @cached_property
    def sentences(self) -> DataFrame:
        return tokens.split_sentences(self.clean)

    @cached_property
    def words(self) -> DataFrame:
        return tokens.tokenize_words(self.sentences)

    @cached_property
    def content(self) -> DataFrame:
        return tokens.content_words(self.words)

    @cached_property
    def terms(self) -> DataFrame:
        """The counted content words of each article, in one row."""
        return keywords.article_terms(self.clean)

    @cached_property
    def tf(self) -> DataFrame:
        return keywords.term_rows(self.terms)

    def staged(self, out: str) -> ArticleCorpus:
        """A corpus over the same tables whose current articles, cleaned text
        and tokenized sentences are stages written once below ``out``."""
        staged = ArticleCorpus(self.spark, self.root, self._articles)
        read = self.spark.read.parquet
        staged.current = read(write_stage(self.current, out, "current_articles"))
        staged.clean = read(write_stage(cleaning.clean_articles(staged.with_text), out, "clean_articles"))
        staged.sentences = read(write_stage(tokens.with_words(tokens.split_sentences(staged.clean)), out, "sentences"))
        # Sentences are dealt out by article before their words are listed. So the words themselves aren't
        # shuffled, and the analyses that count them per article share this one shuffle.
        dealt = tokens.blank_stop_words(staged.sentences).repartition("article_id")
        staged.content = tokens.content_words(tokens.tokenize_words(dealt))
        staged.tf = keywords.term_frequencies(staged.content)
        return staged

    @cached_property
    def calendar(self) -> DataFrame:
        """``article_id, publisher, month, week`` of current articles (by writing time)."""
        return self.current.select(
            "article_id",
            "publisher",
            utc_month(F.col("written_at")).alias("month"),
            utc_week_monday(F.col("written_at")).alias("week"),
        )
