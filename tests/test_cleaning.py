import datetime as dt

import pytest

from textlens.operators import cleaning
from textlens.sources.articles import current_articles, merge_deliveries, split_blank

CLEAN_CASES = [
    ("Pack these:\n- rope\n• dry socks\n– a map\nThen leave.", "Pack these: rope, dry socks, a map. Then leave."),
    ("One.\n\n\n\nTwo.", "One.\n\nTwo."),
    ("The ferry left\nbefore dawn.", "The ferry left. before dawn."),
    ("# Tides\nThe sea rises.", "# Tides The sea rises."),
    ("  \n  calm sea  \n ", "calm sea."),
    ("Wide \t  gaps   close.", "Wide gaps close."),
    ("One.\n \nTwo.", "One. Two."),
    ("One.\n---\nTwo.", "One. Two."),
    ("---\n---", ", ."),
    ("---", ""),
    ("oak,\nelm,", "oak,, elm."),
    ("* oak\n2. elm", "* oak, 2. elm."),
    ("oak\r\nelm", "oak, elm."),
    ("oak\n\nelm", "oak.\n\nelm."),
    ("x" * 60, "x" * 60 + "."),
    ("x" * 61, "x" * 61),
    ("Tea time next line.", "Tea time. next line."),
]


def test_clean_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEAN_CASES)], "article_id long, body string")
    got = {r.article_id: r.clean_text for r in cleaning.clean_articles(df).collect()}
    for i, (text, expected) in enumerate(CLEAN_CASES):
        assert got[i] == expected, text


def test_clean_drops_blank_and_counts_chars(spark):
    df = spark.createDataFrame([(1, "  \t\n"), (2, None), (3, "café ok.")], "article_id long, body string")
    rows = {r.article_id: r for r in cleaning.clean_articles(df).collect()}
    assert set(rows) == {3}
    assert rows[3].raw_chars == 8 and rows[3].clean_chars == 8


def test_classify_lines_matches_splitlines(spark):
    texts = ["a\r\nb\rc\x0bd\x0ce\x1cf\x85g h", "last\n", "", "\n", "# head\nshort\nends.\n" + "y" * 61]
    df = spark.createDataFrame(list(enumerate(texts)), "article_id long, body string")
    rows = cleaning.classify_lines(df).collect()
    for i, text in enumerate(texts):
        got = [r.line for r in sorted((r for r in rows if r.article_id == i), key=lambda r: r.line_pos)]
        assert got == text.splitlines()
    flags = {(r.article_id, r.line): r.is_item for r in rows}
    assert flags[(4, "# head")] is False and flags[(4, "short")] is True
    assert flags[(4, "ends.")] is False and flags[(4, "y" * 61)] is False


def test_normalize_whitespace_keeps_other_characters(spark):
    df = spark.createDataFrame([(1, " a\r\n\r\n\r\nb\fc  d \n"), (2, None)], "article_id long, body string")
    rows = cleaning.normalize_whitespace(df).collect()
    assert [(r.article_id, r.text) for r in rows] == [(1, "a\n\nb\fc  d")]


T0 = dt.datetime(2026, 1, 1)


def _deliveries(spark, rows):
    return spark.createDataFrame(
        [(a, f"/drop/p/{a:x}.txt", b, "p", "en", T0, T0 + dt.timedelta(hours=h)) for a, b, h in rows],
        "article_id long, file_path string, body string, publisher string, lang string, "
        "written_at timestamp, arrived_at timestamp",
    )


def test_current_articles_latest_then_greatest_body(spark):
    rows = [
        (1, "old", 1), (1, "new", 2), (1, "new", 2),  # exact copy
        (2, "aaa", 5), (2, "bbb", 5), (2, None, 5),  # tie on arrival
        (3, None, 1),
    ]
    got = {r.article_id: r for r in current_articles(_deliveries(spark, rows)).collect()}
    assert got[1].body == "new" and got[1].versions == 2 and got[1].copies == 3
    assert got[2].body == "bbb" and got[2].versions == 3 and got[2].copies == 3
    assert got[3].body is None and got[3].versions == 1


def test_merge_equals_full_recompute(spark):
    first = [(1, "a", 1), (2, "b", 1), (2, "b", 1)]
    later = [(1, "a2", 3), (2, "b", 1), (3, "c", 2)]
    stored = current_articles(_deliveries(spark, first), keep_version_keys=True)
    merged = merge_deliveries(stored, _deliveries(spark, later)).drop("version_keys")
    full = current_articles(_deliveries(spark, first + later))
    assert sorted(merged.collect()) == sorted(full.collect())


def test_split_blank_reasons(spark):
    df = _deliveries(spark, [(1, None, 1), (2, " 　\n", 1), (3, "---", 1), (4, "", 1)])
    kept, rejected = split_blank(current_articles(df))
    assert {r.article_id for r in kept.collect()} == {3}
    assert {(r.article_id, r.reason) for r in rejected.collect()} == {(1, "null"), (2, "blank"), (4, "blank")}


@pytest.mark.parametrize("n", [1, 3])
def test_cleaning_does_not_depend_on_partitioning(spark, n):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEAN_CASES)], "article_id long, body string")
    base = sorted(cleaning.clean_articles(df).collect())
    assert sorted(cleaning.clean_articles(df.repartition(n)).collect()) == base
