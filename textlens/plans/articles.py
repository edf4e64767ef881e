"""Article jobs over a folder of tables: each function takes (spark, root),
reads the tables it needs from ``root`` and returns its result DataFrame.

Jobs that must leave tables behind (the current-articles table, the cleaned
stage, quarantines, reports) write them below the shared work folder of the
session (see ``textlens.session.work_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions.text import utc_month, utc_week_monday
from textlens.operators import (
    audits,
    cleaning,
    digest,
    entities,
    keywords,
    readability,
    reports,
    revisions,
    sentiment,
    summary,
    tokens,
)
from textlens.operators.tokens import is_stop_word
from textlens.plans.corpus import ArticleCorpus
from textlens.session import remove_run_dir, run_dir
from textlens.sources.articles import CURRENT_COLUMNS, upsert_current_articles
from textlens.sources.stages import read_stage, versions, write_json, write_stage

CLEAN_SCHEMA = "article_id bigint, clean_text string, raw_chars int, clean_chars int"


# --- Loading and cleaning -------------------------------------------------


def current_articles(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Upsert the deliveries into the current-articles table and return it.

    With ``table_path``, the deliveries of ``root`` are merged into the table kept there; each call must
    bring new ones. Without it, a new table is made.
    """
    corpus = ArticleCorpus(spark, root)
    table = upsert_current_articles(spark, corpus.deliveries, table_path or run_dir(spark, "current_articles"))
    return table.select(*CURRENT_COLUMNS)


def blank_article_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current articles without text, written to a quarantine table."""
    corpus = ArticleCorpus(spark, root)
    path = write_stage(corpus.blank, run_dir(spark, "blank_article_quarantine"), "quarantine")
    return spark.read.parquet(path)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.delivery_audit(ArticleCorpus(spark, root).deliveries)


def classify_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.classify_lines(ArticleCorpus(spark, root).current)


def normalize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_whitespace(ArticleCorpus(spark, root).current)


def clean_articles(spark: SparkSession, root: str) -> DataFrame:
    """Clean every current article with text and store the cleaned stage."""
    corpus = ArticleCorpus(spark, root)
    stage_root = run_dir(spark, "clean_articles")
    write_stage(corpus.clean, stage_root, "clean_articles")
    return read_stage(spark, stage_root, "clean_articles", CLEAN_SCHEMA)


def cleaning_stats(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_stats(ArticleCorpus(spark, root).current)


# --- Tokens and keywords --------------------------------------------------


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    return ArticleCorpus(spark, root).sentences


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    return ArticleCorpus(spark, root).words


def content_words(spark: SparkSession, root: str) -> DataFrame:
    return ArticleCorpus(spark, root).content


def syllable_counts(spark: SparkSession, root: str) -> DataFrame:
    return tokens.syllable_counts(ArticleCorpus(spark, root).words)


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return ArticleCorpus(spark, root).tf


def top_keywords(spark: SparkSession, root: str) -> DataFrame:
    return keywords.top_terms(ArticleCorpus(spark, root).terms)


def keyword_idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each article's keywords, words that most articles use weighing little."""
    tf = write_stage(ArticleCorpus(spark, root).tf, run_dir(spark, "keyword_idf_weights"), "term_frequencies")
    return keywords.weighted_keywords(spark.read.parquet(tf))


def corpus_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return keywords.corpus_document_frequency(ArticleCorpus(spark, root).tf)


def weekly_keyword_trends(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    return keywords.weekly_keyword_trends(corpus.tf, corpus.calendar.select("article_id", "week"))


def distinct_words_approx(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct content words per publisher (HyperLogLog++).

    One sketch per publisher, merged across tasks; with a relative standard
    deviation of 0.5% the 2% bound is four deviations wide.
    """
    corpus = ArticleCorpus(spark, root)
    return (
        corpus.content.join(corpus.calendar.select("article_id", "publisher"), "article_id")
        .groupBy("publisher")
        .agg(F.approx_count_distinct("word", rsd).alias("words"))
    )


def frequent_words_approx(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Corpus-wide top ``k`` content words with their counts.

    Counts are combined map-side, so each task ships one row per distinct
    word it saw, and the top ``k`` is taken with a bounded per-task heap
    before the final merge. The counts are exact, which is within any
    allowed error.
    """
    counts = ArticleCorpus(spark, root).content.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    return keywords.ranked_per_group(
        top.withColumn("all", F.lit(1)), "all", [F.col("count").desc(), F.col("word").asc()], k
    ).select("rank", "word", "count")


# --- Summary, snippets, readability ---------------------------------------


def score_sentences(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    return summary.score_sentences(corpus.sentences, corpus.content)


def article_summary(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    scored = summary.score_sentences(corpus.sentences, corpus.content)
    return summary.article_summary(corpus.clean, scored)


def publisher_weekly_digest(spark: SparkSession, root: str) -> DataFrame:
    """Each publisher's week in five sentences from five articles."""
    corpus = ArticleCorpus(spark, root)
    calendar = corpus.current.select("article_id", "publisher", "written_at", utc_week_monday(F.col("written_at")).alias("week"))
    texts = write_stage(digest.weekly_sentences(corpus.sentences, calendar), run_dir(spark, "publisher_weekly_digest"), "sentences")
    return digest.weekly_digest(spark.read.parquet(texts))


def article_edit_effects(spark: SparkSession, root: str) -> DataFrame:
    """What each re-sent edit did to an article's length, readability and keywords."""
    versions = revisions.version_sentences(ArticleCorpus(spark, root).deliveries)
    return revisions.edit_effects(spark.read.parquet(write_stage(versions, run_dir(spark, "article_edit_effects"), "versions")))


def snippet_candidates(spark: SparkSession, root: str) -> DataFrame:
    return summary.snippet_candidates(ArticleCorpus(spark, root).sentences)


def top_snippets(spark: SparkSession, root: str) -> DataFrame:
    return summary.top_snippets(summary.snippet_candidates(ArticleCorpus(spark, root).sentences))


def readability_scores(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    return readability.readability_scores(corpus.clean, corpus.sentences)


def publisher_readability_monthly(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    scores = readability.readability_scores(corpus.clean, corpus.sentences)
    return (
        scores.join(corpus.calendar, "article_id")
        .groupBy("publisher", "month")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.count("score").alias("scored"),
            F.avg("score").alias("mean_score"),
            F.count(F.when(F.col("level") == "Easy", 1)).alias("easy"),
            F.count(F.when(F.col("level") == "Moderate", 1)).alias("moderate"),
            F.count(F.when(F.col("level") == "Difficult", 1)).alias("difficult"),
        )
    )


# --- Sentiment ------------------------------------------------------------


def sentiment_averages(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.sentiment_averages(ArticleCorpus(spark, root).table("sentence_predictions"))


def document_sentiment(spark: SparkSession, root: str) -> DataFrame:
    preds = ArticleCorpus(spark, root).table("sentence_predictions")
    return sentiment.document_sentiment(sentiment.sentiment_averages(preds))


def lexicon_sentence_tones(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    return sentiment.lexicon_sentence_tones(corpus.sentences, corpus.table("sentiment_lexicon"))


def lexicon_document_sentiment(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    tones = sentiment.lexicon_sentence_tones(corpus.sentences, corpus.table("sentiment_lexicon"))
    return sentiment.lexicon_document_sentiment(corpus.clean, tones, corpus.sentences)


def publisher_tone_monthly(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    doc = sentiment.document_sentiment(sentiment.sentiment_averages(corpus.table("sentence_predictions")))
    articles = corpus.clean.select("article_id").join(corpus.calendar, "article_id")
    return (
        doc.join(articles, "article_id")
        .groupBy("publisher", "month")
        .agg(
            F.count(F.when(F.col("tone") == "Positive", 1)).alias("positive"),
            F.count(F.when(F.col("tone") == "Neutral", 1)).alias("neutral"),
            F.count(F.when(F.col("tone") == "Negative", 1)).alias("negative"),
            F.avg("polarity").alias("mean_polarity"),
        )
    )


def prediction_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.prediction_conflicts(ArticleCorpus(spark, root).table("sentence_predictions"))


def tone_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    doc = sentiment.document_sentiment(sentiment.sentiment_averages(corpus.table("sentence_predictions")))
    return audits.tone_label_agreement(corpus.table("tone_labels"), doc)


def article_language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Current articles per publisher, month and declared language, null kept apart.

    ``stop_word_share`` is the share of English stop words among a group's
    words. It shows feeds whose texts drift from the language they declare.
    """
    corpus = ArticleCorpus(spark, root)
    groups = corpus.current.select(
        "article_id", "publisher", utc_month(F.col("written_at")).alias("month"), "lang"
    )
    per_article = corpus.words.groupBy("article_id").agg(
        F.count("*").alias("words"), F.count_if(is_stop_word(F.col("word"))).alias("stop_words")
    )
    month = Window.partitionBy("publisher", "month")
    return (
        groups.join(per_article, "article_id", "left")
        .groupBy("publisher", "month", "lang")
        .agg(
            F.count("*").alias("articles"),
            (F.sum("stop_words") / F.sum("words")).alias("stop_word_share"),
        )
        .withColumn("share", F.col("articles") / F.sum("articles").over(month))
        .select("publisher", "month", "lang", "articles", "share", "stop_word_share")
    )


# --- Entities -------------------------------------------------------------


def filter_mentions(spark: SparkSession, root: str) -> DataFrame:
    return entities.filter_mentions(ArticleCorpus(spark, root).table("entity_spans"))


def group_entities(spark: SparkSession, root: str) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    return entities.group_entities(corpus.clean, entities.filter_mentions(corpus.table("entity_spans")))


def gazetteer_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Known names in every cleaned article. The texts are read more than once, so they are cleaned into a stage."""
    corpus = ArticleCorpus(spark, root)
    clean = spark.read.parquet(write_stage(corpus.clean, run_dir(spark, "gazetteer_mentions"), "clean_articles"))
    return entities.gazetteer_mentions(clean, corpus.table("known_entities"))


def entity_tone_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly tone of the sentences that name each known entity.

    A sentence counts once for an entity, however often it names it.
    """
    corpus = ArticleCorpus(spark, root)
    stage = write_stage(corpus.sentences, run_dir(spark, "entity_tone_monthly"), "sentences")
    sentences = spark.read.parquet(stage)
    # The search for names takes each sentence as a text of its own.
    texts = sentences.select(F.struct("article_id", "sent_pos").alias("article_id"), "sentence")
    named = entities.gazetteer_mentions(texts, corpus.table("known_entities"), "sentence").select(
        "article_id.*", "entity_name", F.col("label").alias("entity_label")
    )
    tones = sentiment.lexicon_sentence_tones(sentences, corpus.table("sentiment_lexicon"))
    counts = [F.count_if(F.col("label") == tone).alias(tone) for tone in sentiment.LABELS]
    return (
        named.join(tones, ["article_id", "sent_pos"])
        .join(corpus.calendar.select("article_id", "month"), "article_id")
        .groupBy("entity_name", "entity_label", "month")
        .agg(F.count_distinct("article_id").alias("articles"), F.count(F.lit(1)).alias("sentences"), *counts)
        .withColumn("net_tone", (F.col("positive") - F.col("negative")) / F.col("sentences"))
        .withColumnRenamed("entity_label", "label")
    )


def entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return entities.entity_cooccurrence(entities.filter_mentions(ArticleCorpus(spark, root).table("entity_spans")))


def publisher_top_entities(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    corpus = ArticleCorpus(spark, root)
    kept = entities.filter_mentions(corpus.table("entity_spans"))
    per_month = (
        kept.select("article_id", "label", "mention")
        .join(corpus.calendar.select("article_id", "publisher", "month"), "article_id")
        .groupBy("publisher", "month", "label", "mention")
        .agg(F.countDistinct("article_id").alias("articles"))
        .withColumn("group", F.struct("publisher", "month"))
    )
    ranked = keywords.ranked_per_group(
        per_month, "group", [F.col("articles").desc(), F.col("label").asc(), F.col("mention").asc()], k
    )
    return ranked.select("publisher", "month", "rank", "label", "mention", "articles")


# --- Reports --------------------------------------------------------------


def _stored_sentiment(corpus: ArticleCorpus) -> DataFrame:
    preds = corpus.table("sentence_predictions")
    doc = sentiment.document_sentiment(sentiment.sentiment_averages(preds))
    models = preds.groupBy("article_id").agg(F.max("model").alias("model"))
    return doc.join(models, "article_id")


def build_reports(
    corpus: ArticleCorpus, sentiment_parts: DataFrame | None = None, mentions: DataFrame | None = None
) -> DataFrame:
    """The six analyses of every cleaned article, merged into one report row.

    Tone and kept entity mentions come from the stored model output unless they are given.
    """
    if mentions is None:
        mentions = entities.filter_mentions(corpus.table("entity_spans"))
    # The words are weighed where they stand; joining their frequencies would read and shuffle all of them once more.
    scored = summary.score_sentences(corpus.sentences, corpus.content)
    return reports.assemble_reports(
        corpus.clean,
        keywords.top_keywords(corpus.tf),
        summary.article_summary(corpus.clean, scored),
        sentiment_parts if sentiment_parts is not None else _stored_sentiment(corpus),
        entities.group_entities(corpus.clean, mentions),
        readability.readability_scores(corpus.clean, corpus.sentences),
        summary.top_snippets(summary.snippet_candidates(corpus.sentences)),
    )


def _staged_corpus(spark: SparkSession, root: str, job: str) -> ArticleCorpus:
    return ArticleCorpus(spark, root).staged(run_dir(spark, job))


def assemble_reports(spark: SparkSession, root: str) -> DataFrame:
    return build_reports(_staged_corpus(spark, root, "assemble_reports"))


def report_failures(spark: SparkSession, root: str) -> DataFrame:
    validated = reports.validate_reports(build_reports(_staged_corpus(spark, root, "report_failures")))
    return validated.select("article_id", "failures", "passed")


def validation_failure_log(spark: SparkSession, root: str) -> DataFrame:
    """Every failed check of the reports with the value that failed."""
    built = build_reports(_staged_corpus(spark, root, "validation_failure_log"))
    return reports.failure_log(reports.validate_reports(built))


def report_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    corpus = _staged_corpus(spark, root, "report_quality_summary")
    validated = reports.validate_reports(build_reports(corpus))
    return reports.report_quality_summary(validated, corpus.calendar)


GATE_DONE = "outcomes/_SUCCESS"


def write_outcomes(spark: SparkSession, validated: DataFrame, target: str, blank: DataFrame | None = None) -> DataFrame:
    """Write passing reports as JSON and failing ones to a quarantine, both below ``target``.

    ``validated`` must be a written table. Articles without text (``blank``) go to a
    quarantine of their own. Returns ``article_id, outcome, n_failures``, which is written last.
    """
    write_json(validated.filter("passed").select("article_id", *reports.REPORT_FIELDS), f"{target}/reports")
    write_stage(validated.filter(~F.col("passed")), target, "quarantine")
    outcomes = validated.select(
        "article_id",
        F.when(F.col("passed"), "written").otherwise("quarantined").alias("outcome"),
        F.size("failures").cast("int").alias("n_failures"),
    )
    if blank is not None:
        blank = spark.read.parquet(write_stage(blank, target, "blank_quarantine"))
        outcomes = outcomes.unionByName(
            blank.select("article_id", F.lit("blank").alias("outcome"), F.lit(1).alias("n_failures"))
        )
    return spark.read.parquet(write_stage(outcomes, target, "outcomes"))


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """What the latest finished run of ``gate_reports`` left below ``out``, one row per article.

    Columns: article_id, outcome, the report's fields and failures. Blank articles have nothing but their outcome.
    """
    latest, _ = versions(spark, out, GATE_DONE)
    if latest is None:
        raise FileNotFoundError(f"no finished reports at {out}")
    outcomes = spark.read.parquet(f"{latest}/outcomes").select("article_id", "outcome")
    fields = ["article_id", *reports.REPORT_FIELDS]
    passed = spark.read.schema(reports.REPORT_SCHEMA).json(f"{latest}/reports").select(fields)
    failed = spark.read.parquet(f"{latest}/quarantine").select(*fields, "failures")
    none = F.array().cast(failed.schema["failures"].dataType)
    found = passed.withColumn("failures", none).unionByName(failed)
    return outcomes.join(found, "article_id", "left").select("article_id", "outcome", *fields[1:], "failures")


def gate_reports(
    spark: SparkSession,
    validated: DataFrame,
    out: str,
    strict: bool = False,
    blank: DataFrame | None = None,
    abort_on_blank: bool = False,
) -> DataFrame:
    """Write reports (see ``write_outcomes``) as a new version below ``out``.

    The latest version that holds ``GATE_DONE`` is in force, so a rerun replaces earlier output. In
    strict mode any failure, and with ``abort_on_blank`` any article without text, aborts
    before anything is written below ``out``.
    """
    if abort_on_blank and blank is not None and not blank.isEmpty():
        raise RuntimeError("articles without text; nothing written")
    scratch = run_dir(spark, "validated_reports")
    try:
        stored = spark.read.parquet(write_stage(validated, scratch, "validated"))
        if strict and not stored.filter(~F.col("passed")).isEmpty():
            raise RuntimeError("reports failed validation; nothing written (strict mode)")
        return write_outcomes(spark, stored, versions(spark, out, GATE_DONE)[1], blank)
    finally:
        remove_run_dir(spark, scratch)


def quality_gate(spark: SparkSession, root: str, strict: bool = False, out: str | None = None) -> DataFrame:
    """Validate the report of every article and write it below ``out``, by default a new folder."""
    scratch = run_dir(spark, "report_stages")
    try:
        validated = reports.validate_reports(build_reports(ArticleCorpus(spark, root).staged(scratch)))
        return gate_reports(spark, validated, out or run_dir(spark, "quality_gate"), strict)
    finally:
        remove_run_dir(spark, scratch)


def article_report_run(
    spark: SparkSession, root: str, strict: bool = False, out: str | None = None, abort_on_blank: bool = False
) -> DataFrame:
    """The whole daily job over the delivered articles.

    Keeps the current version of each article, quarantines those without
    text, stores the cleaned stage, runs the six analyses from it, merges
    and validates the reports, writes passing ones as JSON and quarantines
    the rest, all below ``out`` (by default a new folder). Returns one outcome
    row per article, blank ones included. See ``gate_reports`` for ``strict`` and ``abort_on_blank``.
    """
    scratch = run_dir(spark, "report_stages")
    try:
        staged = ArticleCorpus(spark, root).staged(scratch)
        validated = reports.validate_reports(build_reports(staged))
        out = out or run_dir(spark, "article_report_run")
        return gate_reports(spark, validated, out, strict, staged.blank, abort_on_blank)
    finally:
        remove_run_dir(spark, scratch)


def rerun_from_stage(spark: SparkSession, stage_root: str, analysis: str = "readability") -> DataFrame:
    """Rerun one analysis alone from a stored cleaned stage below ``stage_root``.

    Fails with Spark's PATH_NOT_FOUND error when the stage was never written.
    """
    clean = read_stage(spark, stage_root, "clean_articles", CLEAN_SCHEMA)
    sentences = tokens.split_sentences(clean)
    if analysis == "readability":
        return readability.readability_scores(clean, sentences)
    if analysis == "keywords":
        tf = keywords.term_frequencies(tokens.content_words(tokens.tokenize_words(sentences)))
        return keywords.top_keywords(tf)
    if analysis == "snippets":
        return summary.top_snippets(summary.snippet_candidates(sentences))
    if analysis == "summary":
        content = tokens.content_words(tokens.tokenize_words(sentences))
        tf = keywords.term_frequencies(content)
        return summary.article_summary(clean, summary.score_sentences(sentences, content, tf))
    raise ValueError(f"unknown analysis {analysis!r}")


def rerun_readability_from_stage(spark: SparkSession, root: str) -> DataFrame:
    """Store the cleaned stage of ``root``'s articles, then rerun readability from it alone."""
    stage_root = run_dir(spark, "rerun_from_stage")
    write_stage(ArticleCorpus(spark, root).clean, stage_root, "clean_articles")
    return rerun_from_stage(spark, stage_root, "readability")



def train_tone_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the tone classifier on human labels, store it with its held-out
    accuracy and baseline, and score every cleaned article."""
    import json

    from textlens.operators import classifier

    corpus = ArticleCorpus(spark, root)
    out = run_dir(spark, "train_tone_classifier")
    features = classifier.tone_features(spark.read.parquet(write_stage(corpus.clean, out, "clean_articles")))
    trained = classifier.train_tone(features, corpus.table("tone_labels"))
    trained.model.write().overwrite().save(f"{out}/model")
    metrics = {
        "holdout_accuracy": trained.holdout_accuracy,
        "holdout_baseline": trained.holdout_baseline,
        "holdout_size": trained.holdout_size,
    }
    spark.createDataFrame([metrics]).write.mode("overwrite").json(f"{out}/metrics")
    print("tone classifier:", json.dumps(metrics))
    return classifier.apply_tone(trained.model, features)


def model_sentence_tones(spark: SparkSession, root: str, factory=None) -> DataFrame:
    """Sentence tones from a supplied model; by default the word-list stand-in
    built from the ``sentiment_lexicon`` table, run as a Pandas UDF."""
    from textlens import models
    from textlens.functions.bounded import collect_if_small

    corpus = ArticleCorpus(spark, root)
    if factory is None:
        terms = collect_if_small(corpus.table("sentiment_lexicon").select("term", "polarity"))
        if terms is None:
            raise ValueError("lexicon too large to ship to the model")
        factory = models.lexicon_tone_model(
            [r.term for r in terms if r.polarity == "positive"],
            [r.term for r in terms if r.polarity == "negative"],
        )
    return sentiment.model_sentence_tones(corpus.sentences, factory)


def model_entity_mentions(spark: SparkSession, root: str, factory=None, fallback=None) -> DataFrame:
    """Entity mentions from a supplied recognizer, falling back to a second one
    when the first cannot load; by default a gazetteer recognizer built from
    ``known_entities`` (first label per name)."""
    from textlens import models
    from textlens.functions.bounded import collect_if_small

    corpus = ArticleCorpus(spark, root)
    if factory is None:
        rows = collect_if_small(corpus.table("known_entities").orderBy("entity_name", "label"))
        if rows is None:
            raise ValueError("gazetteer too large to ship to the recognizer")
        gazetteer: dict[str, str] = {}
        for r in rows:
            gazetteer.setdefault(r.entity_name, r.label)
        factory = models.capitalized_span_recognizer(gazetteer)
    return entities.model_entity_mentions(corpus.clean, factory, fallback)
