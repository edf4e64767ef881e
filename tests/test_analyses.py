"""The river sample article: keywords, scores, summary, snippets, readability."""

from pyspark.sql import functions as F

from textlens.functions.text import NON_WS, WS
from textlens.operators import keywords, tokens
from textlens.plans.articles import build_reports
from textlens.plans.corpus import ArticleCorpus
from textlens.sources.tables import SCHEMAS

LINES = [
    "Rivers carry water from the hills to the sea.",
    "Farmers draw water from rivers when the summer rain fails.",
    "Why do rivers flood the valley?",
    "A dam stores water in spring and releases it slowly through the long dry months.",
    "Mills once stood along the valley.",
    "Mills once stood along the valley.",
    "So it is.",
    "Engineers from Lisbon measure the rivers every week and publish their findings for the farmers.",
]


def _corpus(spark):
    clean = spark.createDataFrame([(7, " ".join(LINES))], "article_id long, clean_text string")
    sentences = tokens.split_sentences(clean)
    content = tokens.content_words(tokens.tokenize_words(sentences))
    return clean, sentences, content, keywords.term_frequencies(content)


def test_keywords(spark):
    _, _, _, tf = _corpus(spark)
    rows = keywords.top_keywords(tf).orderBy("rank").collect()
    assert [(r.word, r["count"]) for r in rows] == [
        ("rivers", 4), ("water", 3), ("valley", 3), ("farmers", 2), ("mills", 2),
        ("stood", 2), ("along", 2), ("carry", 1), ("hills", 1), ("sea", 1),
    ]


def _odd_corpora(spark, folder):
    """The same articles, some with odd texts and one delivered twice, as they are and with stored stages."""
    texts = [" ".join(LINES), " ".join(LINES), "Cannot. Can't!", "...", " ", None, "The and of.", "Is it? " * 3 + "So it is. " * 3]
    rows = [(max(i, 1), body) for i, body in enumerate(texts)]
    articles = spark.createDataFrame(rows, "article_id long, body string").selectExpr(
        "article_id", "'f' as file_path", "body", "'p' as publisher", "cast(null as string) as lang",
        "timestamp'2026-01-01' as written_at", "timestamp'2026-01-01' as arrived_at",
    )
    for name in ("sentence_predictions", "entity_spans"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    corpus = ArticleCorpus(spark, str(folder), articles=articles)
    return corpus, corpus.staged(f"{folder}/stages")


def test_stored_sentences_are_not_tokenized_again(spark, tmp_path):
    corpus, staged = _odd_corpora(spark, tmp_path)
    found = build_reports(staged)
    assert sorted(found.collect()) == sorted(build_reports(corpus).collect())
    assert sorted(staged.content.collect()) == sorted(corpus.content.collect())
    assert "can not" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_keywords_and_scores_share_one_shuffle_of_sentences(spark, tmp_path):
    _, staged = _odd_corpora(spark, tmp_path)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", False)  # adaptive plans show what they reuse only after a run
    try:
        plan = build_reports(staged)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "words#" in line and "sent_pos#" in line]
    assert plan.count("Generate posexplode(words") == 2 and len(scans) == 1


def test_white_space_is_that_of_python(spark):
    characters = [chr(n) for n in range(1, 0x10000) if not 0xD800 <= n < 0xE000]
    rows = spark.createDataFrame([(c,) for c in characters], "c string")
    spaces = {r.c for r in rows.where(F.col("c").rlike(WS)).collect()}
    assert spaces == {c for c in characters if c.isspace()}
    assert rows.where(F.col("c").rlike(WS) == F.col("c").rlike(NON_WS)).isEmpty()


def test_words_are_counted_within_the_row_of_their_article(spark):
    texts = ["Deep sea. Sea, salt and deep sea?", "One. " * 30 + "Two two one.", "", "...", "The and of.", None, "Zinc apple zinc apple."]
    clean = spark.createDataFrame(list(enumerate(texts)), "article_id long, clean_text string")
    expected = keywords.term_frequencies(tokens.content_words(tokens.tokenize_words(tokens.split_sentences(clean))))
    terms = keywords.article_terms(clean)
    found = keywords.term_rows(terms)
    assert found.schema.simpleString() == expected.schema.simpleString()
    assert sorted(found.collect()) == sorted(expected.collect())
    best = keywords.top_terms(terms, 2)
    assert sorted(best.collect()) == sorted(keywords.top_keywords(expected, 2).collect())
    assert not any(step in best._jdf.queryExecution().toString() for step in ("Exchange", "Window"))


def test_more_rows_are_ranked_by_more_tasks(spark, monkeypatch):
    tf = spark.range(60).selectExpr("id % 20 as article_id", "concat('w', id) as word", "id as count", "id as first_pos")
    expected = sorted(keywords.weighted_keywords(tf, 2).collect())
    monkeypatch.setattr(keywords, "RANKED_ROWS", 2)
    ranked = keywords.weighted_keywords(tf, 2)
    assert ranked.rdd.getNumPartitions() == 30
    assert sorted(ranked.collect()) == expected
