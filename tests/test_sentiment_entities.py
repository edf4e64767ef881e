from textlens.operators import sentiment

FIXTURES = [
    ([("positive", 0.8), ("positive", 0.6), ("neutral", 0.5)], (0.7, 0.5, 0.0), "Positive", 0.7),
    ([("positive", 0.9)] * 9 + [("negative", 0.99)], (0.9, 0.0, 0.99), "Negative", -0.09),
    ([("neutral", 0.7), ("negative", 0.7)], (0.0, 0.7, 0.7), "Neutral", -0.7),
    ([("NEGATIVE", 0.6), ("mixed", 0.9)], (0.0, 0.0, 0.6), "Negative", -0.6),
]


def test_document_sentiment_fixtures(spark):
    rows = [
        (doc, pos, label, score, "m")
        for doc, (preds, *_rest) in enumerate(FIXTURES)
        for pos, (label, score) in enumerate(preds)
    ]
    rows += [(1, 0, "positive", 0.9, "m"), (9, 0, None, None, "m"), (9, 1, "positive", None, "m")]
    df = spark.createDataFrame(rows, "article_id long, sent_pos int, label string, score double, model string")
    got = {r.article_id: r for r in sentiment.document_sentiment(sentiment.sentiment_averages(df)).collect()}
    for doc, (preds, means, tone, polarity) in enumerate(FIXTURES):
        r = got[doc]
        assert (r.positive, r.neutral, r.negative) == means
        assert r.tone == tone and r.polarity == polarity
        assert r.sentence_count == len(preds)
    assert got[9].tone == "Positive" and got[9].polarity == 0.0 and got[9].sentence_count == 2


def test_lexicon_tones(spark):
    sentences = spark.createDataFrame(
        [(1, 0, "A good and great day."), (1, 1, "Bad, bad news but good."), (1, 2, "Nothing here.")],
        "article_id long, sent_pos int, sentence string",
    )
    lexicon = spark.createDataFrame([("good", "positive", 1.0), ("great", "positive", 1.0), ("bad", "negative", 1.0)],
                                    "term string, polarity string, weight double")
    got = {r.sent_pos: (r.label, round(r.score, 6)) for r in sentiment.lexicon_sentence_tones(sentences, lexicon).collect()}
    assert got == {0: ("positive", round(0.5 + 0.5 * 2 / 3, 6)), 1: ("negative", 0.625), 2: ("neutral", 0.5)}
