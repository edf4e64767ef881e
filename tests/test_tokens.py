from pyspark.sql import functions as F

from textlens.functions.stopwords import SPARK_ENGLISH, STOP_WORDS
from textlens.operators import tokens

RIVER = (
    "Rivers carry water from the hills to the sea. "
    "Farmers draw water from rivers when the summer rain fails. "
    "Why do rivers flood the valley? "
    "A dam stores water in spring and releases it slowly through the long dry months. "
    "Mills once stood along the valley. "
    "Mills once stood along the valley. "
    "So it is. "
    "Engineers from Lisbon measure the rivers every week and publish their findings for the farmers."
)


def test_sentences(spark):
    df = spark.createDataFrame([(1, "Dr. Vale came. Why? Yes."), (2, 'He said "Go." Then (quietly.) left e.g. here.')],
                               "article_id long, clean_text string")
    rows = tokens.split_sentences(df).orderBy("article_id", "sent_pos").collect()
    assert [r.sentence for r in rows if r.article_id == 1] == ["Dr. Vale came.", "Why?", "Yes."]
    assert [r.sentence for r in rows if r.article_id == 2] == ['He said "Go."', "Then (quietly.)", "left e.g. here."]


def test_words(spark):
    df = spark.createDataFrame(
        [(1, 0, "Didn't the well-known café's owner cannot say... yes -- no?"), (1, 1, "Ends here.")],
        "article_id long, sent_pos int, sentence string",
    )
    rows = tokens.tokenize_words(df).orderBy("sent_pos", "word_pos").collect()
    assert [r.word for r in rows if r.sent_pos == 0] == ["did", "the", "café", "owner", "can", "not", "say", "yes", "no"]
    assert [r.word_pos for r in rows if r.sent_pos == 0] == list(range(9))
    assert [r.word for r in rows if r.sent_pos == 1] == ["ends", "here"]


def test_stop_list():
    assert len(SPARK_ENGLISH) == 181
    assert "would" not in STOP_WORDS and "couldn" in STOP_WORDS and "the" in STOP_WORDS
    assert len(set(STOP_WORDS)) == len(STOP_WORDS)


def test_syllables(spark):
    expected = {"cat": 1, "love": 1, "beautiful": 3, "a": 1, "rhythm": 1, "emotional": 4, "relationship": 4, "time": 1}
    df = spark.createDataFrame([(1, 0, i, w) for i, w in enumerate(expected)], "article_id long, sent_pos int, word_pos int, word string")
    assert {r.word: r.syllables for r in tokens.syllable_counts(df).collect()} == expected


def test_total_syllables_are_those_of_the_single_words(spark):
    words = ["the", "free", "love", "aee", "eeee", "rhythm", "thee", "café", "beautiful", "bcde", "e", "\U0001d41a\U0001d41be", "hmm"]
    df = spark.createDataFrame([(words,), (["time"],), ([],), (None,)], "words array<string>")
    one_by_one = F.aggregate(F.transform("words", tokens.syllables), F.lit(0), lambda total, n: total + n)
    rows = df.select(tokens.total_syllables(F.col("words")).alias("total"), one_by_one.alias("each")).collect()
    assert [r.total for r in rows[:3]] == [r.each for r in rows[:3]] and rows[1].total == 1 and rows[2].total == 0
