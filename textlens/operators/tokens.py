"""Corpus tokenization: sentences, word tokens, content words and syllables.

The rules approximate a Treebank-style tokenizer with plain regular
expressions, so that they run as built-in Spark expressions.

Sentences: a boundary follows '.', '!' or '?' plus any closing " ' ) ]
when white space comes next, except after the abbreviations mr, mrs, ms, dr,
prof, vs, e.g and i.e (any case) at the start of the text or after a
non-letter. Pieces are stripped and empty ones dropped.

Words, per sentence: lower-case; 'cannot' becomes 'can not'; a final full
stop (with closing quotes or brackets) is deleted; runs of dots, '--' and
punctuation become spaces; the clitics n't 's 'm 'd 'll 're 've and a lone
apostrophe become spaces before white space or the end; split on white
space; keep tokens made only of letters. So 'well-known' is dropped whole,
"didn't" leaves 'did' and "cafe's" leaves 'cafe'.

Sentences are split inside each article row and exploded once with their
positions, and words are tokenized inside each sentence row; no step here
shuffles, so the output keeps the partitioning of its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.stopwords import STOP_WORDS
from textlens.functions.text import NON_WS, WS, strip_ws

# Record separator: a line break, so it cannot survive cleaning and is safe
# as a boundary marker.
_RS = "\x1e"
_CLOSERS = r"""["')\]]"""
ABBREVIATIONS = ("mr", "mrs", "ms", "dr", "prof", "vs", r"e\.g", r"i\.e")
# Quotation marks replaced by spaces: « » “ ” ‘ ’ „ (U+00AB, U+00BB,
# U+201C, U+201D, U+2018, U+2019, U+201E).
_QUOTES = "".join(chr(c) for c in (0xAB, 0xBB, 0x201C, 0x201D, 0x2018, 0x2019, 0x201E))
_PUNCT = r"\.{2,}|--|[,:;@#$%&?!*()\[\]{}<>" + '"' + _QUOTES + "]"
# The apostrophe comes first in all but one, so that other characters fail at once.
_CLITICS = rf"(?:n't|'(?:[smd]|ll|re|ve|))(?!{NON_WS})"


def sentence_array(text: Column) -> Column:
    """The sentences of a cleaned text, in order, as an array of strings."""
    marked = F.regexp_replace(text, rf"([.!?]{_CLOSERS}*)(?={WS})", "$1" + _RS)
    abbrev = "|".join(ABBREVIATIONS)
    unmarked = F.regexp_replace(
        marked, rf"(?i)(^|[^\p{{L}}])({abbrev})(\.{_CLOSERS}*){_RS}", "$1$2$3"
    )
    pieces = F.transform(F.split(unmarked, _RS, -1), lambda s: strip_ws(s))
    return F.filter(pieces, lambda s: s != F.lit(""))


def token_array(sentence: Column) -> Column:
    """The word tokens of one sentence, lower case, letters only."""
    text = F.lower(sentence)
    text = F.replace(text, F.lit("cannot"), F.lit("can not"))
    text = F.regexp_replace(text, rf"\.{_CLOSERS}*\z", "")
    text = F.regexp_replace(text, _PUNCT, " ")
    text = F.regexp_replace(text, _CLITICS, " ")
    return F.filter(F.split(text, WS + "+", -1), lambda t: t.rlike(r"^\p{L}+$"))


def is_stop_word(word: Column, stop_words=STOP_WORDS) -> Column:
    return word.isin(list(stop_words))


def split_sentences(clean: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """``article_id, sent_pos, sentence``: one row per sentence, positions from 0."""
    return clean.select(
        "article_id", F.posexplode(sentence_array(F.col(text_col))).alias("sent_pos", "sentence")
    ).select("article_id", F.col("sent_pos").cast("int").alias("sent_pos"), "sentence")


def with_words(sentences: DataFrame) -> DataFrame:
    """Sentence rows with their word tokens in ``words``, so that no later step tokenizes them again."""
    return sentences.withColumn("words", token_array(F.col("sentence")))


def sentence_tokens(sentences: DataFrame) -> Column:
    """The word tokens of each sentence row, taken from ``words`` where the rows have it."""
    return F.col("words") if "words" in sentences.columns else token_array(F.col("sentence"))


def blank_stop_words(sentences: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Sentence rows with null in place of each stop word in ``words``, so the others keep their positions."""
    kept = F.transform("words", lambda word: F.when(~is_stop_word(word, stop_words), word))
    return sentences.withColumn("words", kept)


def tokenize_words(sentences: DataFrame) -> DataFrame:
    """``article_id, sent_pos, word_pos, word``: the tokens of every sentence row."""
    return sentences.select(
        "article_id", "sent_pos", F.posexplode(sentence_tokens(sentences)).alias("word_pos", "word")
    ).select("article_id", "sent_pos", F.col("word_pos").cast("int").alias("word_pos"), "word")


def content_words(words: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Word rows that are not stop words; ``word_pos`` keeps its token position."""
    return words.filter(~is_stop_word(F.col("word"), stop_words))


def content_array(text: Column, stop_words=STOP_WORDS) -> Column:
    """The content words of a cleaned text, in order, as one array."""
    return F.flatten(
        F.transform(sentence_array(text), lambda s: F.filter(token_array(s), lambda word: ~is_stop_word(word, stop_words)))
    )


def syllables(word: Column) -> Column:
    """Estimated syllables: drop one final 'e' from words over 3 letters, count
    runs of a e i o u (not y, not accented vowels), at least 1."""
    w = F.lower(word)
    cut = F.when((F.length(w) > 3) & w.endswith("e"), F.regexp_replace(w, "e\\z", "")).otherwise(w)
    return F.greatest(F.regexp_count(cut, F.lit("[aeiou]+")), F.lit(1)).cast("int")


def total_syllables(words: Column) -> Column:
    """The sum of ``syllables`` over an array of word tokens, counted in one text of them all."""
    cut = F.regexp_replace(F.array_join(words, " "), "([^ ]{3})e(?![^ ])", "$1")
    # Runs of vowels, and whole words that have none. They are counted by the pieces between them.
    return F.size(F.split(cut, "[aeiou]+|(?<![^ ])[^aeiou ]++(?![^ ])", -1)) - 1


def syllable_counts(words: DataFrame) -> DataFrame:
    """Word rows with their estimated ``syllables``, stop words included."""
    return words.withColumn("syllables", syllables(F.col("word")))
