"""Article cleaning: line classification, list inlining and white-space rules.

A line is a *list item* when, stripped of white space, it has 1 to 60
characters, does not start with '#', and does not end in . ! ? : " or '
(ASCII only). No bullet is needed, so short titles and wrapped lines are
items too. Each maximal run of consecutive items becomes one line: every
item is stripped of white space and then of space, tab, en dash, bullet and
hyphen at both ends, the pieces are joined with ', ', trailing commas are
removed and a full stop is added; a run whose join is empty vanishes. All
other lines stay as they are. Then, in order: runs of three or more line
feeds become two, a lone line feed becomes a space, runs of spaces and tabs
become one space, and the text is stripped.

Cleaning is one projection per row. The run folding is written as a few
regular-expression passes over the whole text instead of exploding lines and
regrouping them, so it needs no shuffle and stays in generated code: item
lines are wrapped in the markers U+001C and U+001D, which cannot occur
inside a line because both are line breaks, then adjacent markers are
merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.text import NON_WS, normalize_line_breaks, strip_ws

MAX_ITEM_CHARS = 60

_INLINE_WS = r"\t\x1F \xA0[\u1680-\u3000&&[\u1680\u2000-\u200A\u202F\u205F\u3000]]"
_TERMINATORS = r""".!?:"'"""
# Characters stripped from both ends of an item after white space: space,
# tab, en dash, bullet, hyphen.
_BULLETS = r"[ \t\u2013\u2022-]"


def _item_line_pattern(max_len: int) -> str:
    # The stripped content C of an item line: one character that is neither
    # white space, '#' nor a terminator, or 2..max_len characters starting
    # with neither white space nor '#' and ending with neither white space
    # nor a terminator.
    w = f"[{_INLINE_WS}]"
    single = f"[^{_INLINE_WS}\\n#{_TERMINATORS}]"
    longer = f"[^{_INLINE_WS}\\n#][^\\n]{{0,{max_len - 2}}}[^{_INLINE_WS}\\n{_TERMINATORS}]"
    content = f"(?:{single}|{longer})"
    return (
        f"(?md)^{w}*+(?={content}{w}*$)"
        f"{_BULLETS}*([^\\n]*?){_BULLETS}*{w}*$"
    )


def _item_flag(line: Column, max_len: int) -> Column:
    stripped = strip_ws(line)
    return (
        (F.length(stripped) >= 1)
        & (F.length(stripped) <= max_len)
        & ~stripped.startswith("#")
        & ~stripped.rlike(r"""[.!?:"']\z""")
    )


def split_lines(text: Column) -> Column:
    """Lines of a text as Python's ``str.splitlines()`` gives them."""
    unified = normalize_line_breaks(text)
    parts = F.split(unified, "\n", -1)
    drop_last = unified.endswith("\n") | (unified == F.lit(""))
    return F.when(drop_last, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def classify_lines(articles: DataFrame, text_col: str = "body", max_len: int = MAX_ITEM_CHARS) -> DataFrame:
    """One row per line: ``article_id, line_pos, line, is_item`` (null texts give none)."""
    return (
        articles.filter(F.col(text_col).isNotNull())
        .select("article_id", F.posexplode(split_lines(F.col(text_col))).alias("line_pos", "line"))
        .select(
            "article_id",
            F.col("line_pos").cast("int").alias("line_pos"),
            "line",
            _item_flag(F.col("line"), max_len).alias("is_item"),
        )
    )


def inline_lists(text: Column, max_len: int = MAX_ITEM_CHARS) -> Column:
    """Fold each run of list-item lines into one comma-separated sentence."""
    marked = F.regexp_replace(normalize_line_breaks(text), _item_line_pattern(max_len), "\x1c$1\x1d")
    joined = F.regexp_replace(marked, "\x1d\n\x1c", ", ")
    # A run whose join is empty vanishes together with its line break.
    no_empty = F.regexp_replace(joined, "\x1c\x1d\n?", "")
    closed = F.regexp_replace(no_empty, ",*\x1d", ".")
    return F.regexp_replace(closed, "\x1c", "")


def squeeze_whitespace(text: Column) -> Column:
    """The cleaner's white-space rules on LF-separated text."""
    paragraphs = F.regexp_replace(text, "\n{3,}", "\n\n")
    unwrapped = F.regexp_replace(paragraphs, "(?<!\n)\n(?!\n)", " ")
    # Single spaces stay as they are, so only the other runs are matched.
    squeezed = F.regexp_replace(unwrapped, " [ \t]+|\t[ \t]*", " ")
    return strip_ws(squeezed)


def clean_text(text: Column, max_len: int = MAX_ITEM_CHARS) -> Column:
    """The whole cleaning step on one text column."""
    return squeeze_whitespace(inline_lists(text, max_len))


def normalize_whitespace(articles: DataFrame, text_col: str = "body") -> DataFrame:
    """Only the white-space rules: CRLF and CR to LF, then ``squeeze_whitespace``.

    Other characters, form feeds and non-breaking spaces inside the text
    included, stay. Rows with a null text are dropped.
    """
    unified = F.regexp_replace(F.col(text_col), "\r\n?", "\n")
    return articles.filter(F.col(text_col).isNotNull()).select(
        "article_id", squeeze_whitespace(unified).alias("text")
    )


def clean_articles(articles: DataFrame, text_col: str = "body", max_len: int = MAX_ITEM_CHARS) -> DataFrame:
    """``article_id, clean_text, raw_chars, clean_chars`` for articles with text.

    Rows whose text is null or only white space are expected to have been
    set aside already (see ``textlens.sources.articles.split_blank``); any
    left are dropped here. ``clean_text`` may be empty.
    """
    raw = F.col(text_col)
    return (
        articles.filter(raw.isNotNull() & raw.rlike(NON_WS))
        .select("article_id", clean_text(raw, max_len).alias("clean_text"), F.length(raw).alias("raw_chars"))
        .select(
            "article_id",
            "clean_text",
            F.col("raw_chars").cast("int").alias("raw_chars"),
            F.length("clean_text").cast("int").alias("clean_chars"),
        )
    )


def cleaning_stats(current: DataFrame, max_len: int = MAX_ITEM_CHARS) -> DataFrame:
    """Per publisher: articles cleaned, characters before and after, emptied and blank.

    ``current`` holds current article rows (``publisher`` and ``body``). One
    partial aggregation per publisher; a publisher holding a large share of
    rows costs one partial row per map task.
    """
    body = F.col("body")
    has_text = body.isNotNull() & body.rlike(NON_WS)
    cleaned = F.when(has_text, clean_text(body, max_len))
    return (
        current.select("publisher", has_text.alias("has_text"), F.length(body).alias("raw"), F.length(cleaned).alias("clean"))
        .groupBy("publisher")
        .agg(
            F.count(F.when(F.col("has_text"), 1)).alias("articles"),
            F.coalesce(F.sum(F.when(F.col("has_text"), F.col("raw"))), F.lit(0)).cast("bigint").alias("raw_chars"),
            F.coalesce(F.sum(F.when(F.col("has_text"), F.col("clean"))), F.lit(0)).cast("bigint").alias("clean_chars"),
            F.count(F.when(F.col("has_text") & (F.col("clean") == 0), 1)).alias("emptied"),
            F.count(F.when(~F.col("has_text"), 1)).alias("blank"),
        )
    )
