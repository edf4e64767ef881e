"""Reference SQL (DuckDB) for the article queries, over views named after the
tables. It restates each query's rules in plain SQL with RE2 expressions
(no look-arounds), so the tests can check the Spark plans against an
independent formulation. Building blocks are shared CTEs; each query's SQL
is a top-level constant named for what it computes.
"""

from __future__ import annotations

from textlens.functions.stopwords import stop_words_sql_list

# Python's white space (str.isspace) as an RE2 class body.
_WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _lone_lf_to_space(x: str) -> str:
    # Two passes, because a match consumes the character after its LF.
    once = rf"regexp_replace({x}, '(^|[^\n])\n([^\n]|$)', '\1 \2', 'g')"
    return rf"regexp_replace({once}, '(^|[^\n])\n([^\n]|$)', '\1 \2', 'g')"


def _squeeze(x: str) -> str:
    paragraphs = rf"regexp_replace({x}, '\n{{3,}}', chr(10) || chr(10), 'g')"
    return _strip(rf"regexp_replace({_lone_lf_to_space(paragraphs)}, '[ \t]+', ' ', 'g')")


CURRENT_CTE = r"""
current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY article_id ORDER BY arrived_at DESC, body DESC NULLS LAST) AS rn
        FROM articles)
    WHERE rn = 1
)"""

LINES_CTE = r"""
norm AS (
    SELECT article_id, regexp_replace(body, '\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]', chr(10), 'g') AS t
    FROM current WHERE body IS NOT NULL
),
split AS (
    SELECT article_id,
           CASE WHEN t = '' OR suffix(t, chr(10)) THEN string_split(t, chr(10))[1:len(string_split(t, chr(10))) - 1]
                ELSE string_split(t, chr(10)) END AS parts
    FROM norm
),
lines AS (
    SELECT article_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_pos FROM split
),
flagged AS (
    SELECT article_id, line_pos, line, STRIPPED AS stripped FROM lines
),
classified AS (
    SELECT article_id, line_pos, line, stripped,
           length(stripped) BETWEEN 1 AND 60 AND NOT starts_with(stripped, '#')
           AND NOT regexp_matches(stripped, '[.!?:"'']$') AS is_item
    FROM flagged
)""".replace("STRIPPED", _strip("line"))

CLEAN_CTE = (
    r"""
segments AS (
    SELECT article_id, line_pos,
           CASE WHEN is_item
                THEN chr(28) || regexp_replace(stripped, '^[ \t\x{2013}\x{2022}-]+|[ \t\x{2013}\x{2022}-]+$', '', 'g') || chr(29)
                ELSE line || chr(10) END AS seg
    FROM classified
),
folded AS (
    SELECT article_id, string_agg(seg, '' ORDER BY line_pos) AS f FROM segments GROUP BY article_id
),
inlined AS (
    SELECT article_id,
           regexp_replace(
             replace(
               regexp_replace(
                 replace(replace(f, chr(29) || chr(28), ', '), chr(28) || chr(29), ''),
                 ',*' || chr(29), '.' || chr(10), 'g'),
               chr(28), ''),
             '\n$', '') AS t
    FROM folded
),
clean AS (
    SELECT c.article_id, SQUEEZED AS clean_text, length(c.body) AS raw_chars
    FROM current c JOIN inlined i USING (article_id)
    WHERE c.body IS NOT NULL AND regexp_matches(c.body, '[^WSCLASS]')
)"""
    .replace("SQUEEZED", _squeeze("i.t"))
    .replace("WSCLASS", _WS)
)

SENTENCES_CTE = r"""
marked AS (
    SELECT article_id,
           regexp_replace(
             regexp_replace(clean_text, '([.!?]["'')\]]*)([WSCLASS])', '\1' || chr(30) || '\2', 'g'),
             '(?i)(^|[^\p{L}])(mr|mrs|ms|dr|prof|vs|e\.g|i\.e)(\.["'')\]]*)' || chr(30), '\1\2\3', 'g') AS m
    FROM clean
),
pieces AS (
    SELECT article_id,
           list_filter(list_transform(string_split(m, chr(30)), lambda x: STRIPX), lambda x: x <> '') AS s
    FROM marked
),
sentences AS (
    SELECT article_id, generate_subscripts(s, 1) - 1 AS sent_pos, unnest(s) AS sentence FROM pieces
)""".replace("WSCLASS", _WS).replace("STRIPX", _strip("x"))


def tokens_sql(x: str) -> str:
    """DuckDB list of the word tokens of text expression ``x``."""
    s = f"lower({x})"
    s = f"replace({s}, 'cannot', 'can not')"
    s = rf"""regexp_replace({s}, '\.["'')\]]*$', '')"""
    s = rf"""regexp_replace({s}, '\.{{2,}}|--|[,:;@#$%&?!*()\[\]{{}}<>"«»“”‘’„]', ' ', 'g')"""
    s = rf"""regexp_replace({s}, '(n''t|''s|''m|''d|''ll|''re|''ve|'')([{_WS}]|$)', ' \2', 'g')"""
    return rf"list_filter(regexp_split_to_array({s}, '[{_WS}]+'), lambda t: regexp_full_match(t, '\p{{L}}+'))"


WORDS_CTE = rf"""
toks AS (
    SELECT article_id, sent_pos, {tokens_sql('sentence')} AS tk FROM sentences
),
words AS (
    SELECT article_id, sent_pos, generate_subscripts(tk, 1) - 1 AS word_pos, unnest(tk) AS word FROM toks
),
content AS (
    SELECT * FROM words WHERE NOT list_contains({stop_words_sql_list()}, word)
),
tf AS (
    SELECT article_id, word, count(*) AS count, min(pos) AS first_pos FROM (
        SELECT article_id, word, row_number() OVER (PARTITION BY article_id ORDER BY sent_pos, word_pos) - 1 AS pos
        FROM content)
    GROUP BY article_id, word
)"""

CORPUS = "WITH " + ",".join([CURRENT_CTE, LINES_CTE, CLEAN_CTE, SENTENCES_CTE, WORDS_CTE])

CURRENT_ARTICLES_SQL = (
    "WITH "
    + CURRENT_CTE
    + r""",
versions AS (
    SELECT article_id, count(*) AS versions FROM (SELECT DISTINCT article_id, body, arrived_at FROM articles)
    GROUP BY article_id
),
copies AS (SELECT article_id, count(*) AS copies FROM articles GROUP BY article_id)
SELECT c.article_id, c.file_path, c.body, c.publisher, c.lang, c.written_at, c.arrived_at, v.versions, k.copies
FROM current c JOIN versions v USING (article_id) JOIN copies k USING (article_id)"""
)

BLANK_ARTICLE_QUARANTINE_SQL = (
    "WITH "
    + CURRENT_CTE
    + rf"""
SELECT article_id, file_path, CASE WHEN body IS NULL THEN 'null' ELSE 'blank' END AS reason
FROM current WHERE body IS NULL OR NOT regexp_matches(body, '[^{_WS}]')"""
)

DELIVERY_AUDIT_SQL = r"""
WITH a AS (SELECT *, (arrived_at AT TIME ZONE 'UTC')::DATE AS day FROM articles),
firsts AS (SELECT article_id, body, min(arrived_at) AS t FROM articles GROUP BY article_id, body),
flagged AS (
    SELECT a.*, EXISTS (
        SELECT 1 FROM firsts f
        WHERE f.article_id = a.article_id AND f.body IS DISTINCT FROM a.body AND f.t < a.arrived_at) AS edited
    FROM a
),
dups AS (
    SELECT publisher, day, sum(n - 1) AS duplicate_rows FROM (
        SELECT publisher, day, count(*) AS n FROM a
        GROUP BY article_id, file_path, body, publisher, lang, written_at, arrived_at, day)
    GROUP BY publisher, day
)
SELECT publisher, day, count(*) AS files, count(DISTINCT article_id) AS articles,
       any_value(d.duplicate_rows)::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE arrived_at > written_at + INTERVAL 24 HOURS) AS late_files,
       count(*) FILTER (WHERE edited) AS edited
FROM flagged JOIN dups d USING (publisher, day)
GROUP BY publisher, day"""

NORMALIZE_WHITESPACE_SQL = (
    "WITH "
    + CURRENT_CTE
    + "\nSELECT article_id, "
    + _squeeze(r"regexp_replace(body, '\r\n?', chr(10), 'g')")
    + " AS text FROM current WHERE body IS NOT NULL"
)

CLASSIFY_LINES_SQL = "WITH " + ",".join([CURRENT_CTE, LINES_CTE]) + "\nSELECT article_id, line_pos, line, is_item FROM classified"

CLEAN_ARTICLES_SQL = (
    "WITH " + ",".join([CURRENT_CTE, LINES_CTE, CLEAN_CTE])
    + "\nSELECT article_id, clean_text, raw_chars, length(clean_text) AS clean_chars FROM clean"
)

CLEANING_STATS_SQL = (
    "WITH " + ",".join([CURRENT_CTE, LINES_CTE, CLEAN_CTE])
    + r"""
SELECT c.publisher,
       count(k.article_id) AS articles,
       coalesce(sum(k.raw_chars), 0)::BIGINT AS raw_chars,
       coalesce(sum(length(k.clean_text)), 0)::BIGINT AS clean_chars,
       count(*) FILTER (WHERE k.clean_text = '') AS emptied,
       count(*) FILTER (WHERE k.article_id IS NULL) AS blank
FROM current c LEFT JOIN clean k USING (article_id)
GROUP BY c.publisher"""
)

SPLIT_SENTENCES_SQL = CORPUS + "\nSELECT article_id, sent_pos, sentence FROM sentences"
TOKENIZE_WORDS_SQL = CORPUS + "\nSELECT article_id, sent_pos, word_pos, word FROM words"
CONTENT_WORDS_SQL = CORPUS + "\nSELECT article_id, sent_pos, word_pos, word FROM content"
TERM_FREQUENCIES_SQL = CORPUS + "\nSELECT article_id, word, count, first_pos FROM tf"

SYLLABLE_COUNTS_SQL = CORPUS + r"""
SELECT article_id, sent_pos, word_pos, word,
       greatest(len(regexp_extract_all(
           CASE WHEN length(word) > 3 AND suffix(word, 'e') THEN left(word, length(word) - 1) ELSE word END,
           '[aeiou]+')), 1) AS syllables
FROM words"""

TOP_KEYWORDS_SQL = CORPUS + r"""
SELECT article_id, rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY count DESC, first_pos) AS rank FROM tf)
WHERE rank <= 10"""

CORPUS_DOCUMENT_FREQUENCY_SQL = CORPUS + "\nSELECT word, count(*) AS articles, sum(count)::BIGINT AS occurrences FROM tf GROUP BY word"

KEYWORD_IDF_WEIGHTS_SQL = CORPUS + r""",
used AS (SELECT word, count(*) AS articles FROM tf GROUP BY word),
weighted AS (
    SELECT *, count * ln((SELECT count(DISTINCT article_id) FROM tf) / articles) AS weight FROM tf JOIN used USING (word)
)
SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY weight DESC, first_pos)::INT AS rank,
    word, count, articles, weight
FROM weighted QUALIFY rank <= 10"""

SCORE_SENTENCES_SQL = CORPUS + r""",
per_pos AS (
    SELECT c.article_id, c.sent_pos, sum(t.count) AS score
    FROM content c JOIN tf t USING (article_id, word) GROUP BY c.article_id, c.sent_pos
)
SELECT s.article_id, s.sentence, min(s.sent_pos) AS first_pos, sum(p.score)::BIGINT AS score
FROM sentences s JOIN per_pos p USING (article_id, sent_pos)
GROUP BY s.article_id, s.sentence"""

ARTICLE_SUMMARY_SQL = SCORE_SENTENCES_SQL.replace(
    "SELECT s.article_id, s.sentence, min(s.sent_pos) AS first_pos",
    "SELECT 0 AS unused_marker, s.article_id, s.sentence, min(s.sent_pos) AS first_pos",
)
ARTICLE_SUMMARY_SQL = (
    CORPUS
    + r""",
per_pos AS (
    SELECT c.article_id, c.sent_pos, sum(t.count) AS score
    FROM content c JOIN tf t USING (article_id, word) GROUP BY c.article_id, c.sent_pos
),
scored AS (
    SELECT s.article_id, s.sentence, min(s.sent_pos) AS first_pos, sum(p.score) AS score
    FROM sentences s JOIN per_pos p USING (article_id, sent_pos)
    GROUP BY s.article_id, s.sentence
),
best AS (
    SELECT article_id, string_agg(sentence, ' ' ORDER BY rk) AS summary FROM (
        SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, first_pos) AS rk
        FROM scored WHERE NOT suffix(STRIPPED, '?'))
    WHERE rk <= 5 GROUP BY article_id
)
SELECT c.article_id, coalesce(b.summary, '') AS summary,
       len(regexp_extract_all(coalesce(b.summary, ''), '[^WSCLASS]+'))::INT AS words
FROM clean c LEFT JOIN best b USING (article_id)""".replace("STRIPPED", _strip("sentence")).replace("WSCLASS", _WS)
)

SNIPPET_CANDIDATES_SQL = (
    CORPUS
    + rf""",
flat AS (
    SELECT article_id, sent_pos, {_strip(f"regexp_replace(sentence, '[{_WS}]+', ' ', 'g')")} AS snippet FROM sentences
)
SELECT article_id, sent_pos, snippet, length(snippet) AS chars FROM flat
WHERE len(regexp_extract_all(snippet, '[^{_WS}]+')) > 12 AND NOT contains(snippet, '?')"""
)

TOP_SNIPPETS_SQL = (
    "SELECT article_id, rank, snippet FROM (SELECT *, row_number() OVER "
    "(PARTITION BY article_id ORDER BY chars DESC, sent_pos) AS rank FROM ("
    + SNIPPET_CANDIDATES_SQL
    + ")) WHERE rank <= 3"
)

READING_EASE_CTE = r"""
syl AS (
    SELECT article_id, count(*) AS n_words,
           sum(greatest(len(regexp_extract_all(
               CASE WHEN length(word) > 3 AND suffix(word, 'e') THEN left(word, length(word) - 1) ELSE word END,
               '[aeiou]+')), 1)) AS n_syllables
    FROM words GROUP BY article_id
),
sc AS (SELECT article_id, count(*) AS n_sentences FROM sentences GROUP BY article_id),
totals AS (
    SELECT c.article_id, coalesce(sc.n_sentences, 0)::BIGINT AS n_sentences, coalesce(syl.n_words, 0)::BIGINT AS n_words,
           coalesce(syl.n_syllables, 0)::BIGINT AS n_syllables
    FROM clean c LEFT JOIN sc USING (article_id) LEFT JOIN syl USING (article_id)
),
raw AS (
    SELECT *, CASE WHEN n_words > 0 THEN 206.835 - 1.015 * n_words / n_sentences - 84.6 * n_syllables / n_words END AS r
    FROM totals
)"""

READABILITY_SCORES_SQL = (
    CORPUS
    + ","
    + READING_EASE_CTE
    + r"""
SELECT article_id, n_sentences, n_words, n_syllables, floor(r * 100 + 0.5) / 100 AS score,
       CASE WHEN r >= 70 THEN 'Easy' WHEN r >= 50 THEN 'Moderate' WHEN r IS NOT NULL THEN 'Difficult' END AS level
FROM raw"""
)

WEEKLY_KEYWORD_TRENDS_SQL = (
    CORPUS
    + r""",
wk AS (
    SELECT article_id, date_trunc('week', (written_at AT TIME ZONE 'UTC')::DATE)::DATE AS week FROM current
)
SELECT week, rank, word, total, articles FROM (
    SELECT week, word, sum(count)::BIGINT AS total, count(*) AS articles,
           row_number() OVER (PARTITION BY week ORDER BY sum(count) DESC, word) AS rank
    FROM tf JOIN wk USING (article_id) GROUP BY week, word)
WHERE rank <= 20"""
)

PUBLISHER_READABILITY_MONTHLY_SQL = (
    "SELECT c.publisher, date_trunc('month', (c.written_at AT TIME ZONE 'UTC')::DATE)::DATE AS month, "
    "count(*) AS articles, count(r.score) AS scored, avg(r.score) AS mean_score, "
    "count(*) FILTER (WHERE r.level = 'Easy') AS easy, count(*) FILTER (WHERE r.level = 'Moderate') AS moderate, "
    "count(*) FILTER (WHERE r.level = 'Difficult') AS difficult FROM ("
    + READABILITY_SCORES_SQL
    + ") r JOIN (WITH "
    + CURRENT_CTE
    + " SELECT * FROM current) c USING (article_id) GROUP BY ALL"
)

ARTICLE_LANGUAGE_MIX_SQL = f"""
WITH current_rows AS ({CURRENT_ARTICLES_SQL}),
all_words AS (SELECT article_id, count(*) AS n FROM ({TOKENIZE_WORDS_SQL}) GROUP BY article_id),
kept_words AS (SELECT article_id, count(*) AS n FROM ({CONTENT_WORDS_SQL}) GROUP BY article_id),
grouped AS (
  SELECT publisher, CAST(date_trunc('month', written_at) AS DATE) AS month, lang, count(*) AS articles,
         (sum(w.n) - sum(coalesce(k.n, 0)) FILTER (w.n IS NOT NULL)) / sum(w.n) AS stop_word_share
  FROM current_rows LEFT JOIN all_words w USING (article_id) LEFT JOIN kept_words k USING (article_id)
  GROUP BY ALL
)
SELECT publisher, month, lang, articles,
       articles / sum(articles) OVER (PARTITION BY publisher, month) AS share, stop_word_share
FROM grouped
"""

# The shared steps over all versions of each article; a version's own number stands for the article's.
ARTICLE_EDIT_EFFECTS_SQL = (
    r"""WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY arrived_at, body NULLS FIRST) AS version,
        row_number() OVER (ORDER BY article_id, arrived_at, body NULLS FIRST) AS id
    FROM (SELECT DISTINCT article_id, arrived_at, body FROM articles)
),
current AS (SELECT id AS article_id, body FROM versions),"""
    + ",".join([LINES_CTE, CLEAN_CTE, SENTENCES_CTE, WORDS_CTE, READING_EASE_CTE])
    + r""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY count DESC, first_pos) AS rank FROM tf
),
listed AS (SELECT article_id, list(word ORDER BY rank) AS keywords FROM ranked WHERE rank <= 10 GROUP BY article_id),
facts AS (
    SELECT v.article_id, v.version, v.arrived_at, coalesce(r.n_words, 0) AS words, r.r AS score, coalesce(l.keywords, []) AS keywords
    FROM versions v LEFT JOIN raw r ON r.article_id = v.id LEFT JOIN listed l ON l.article_id = v.id
)
SELECT a.article_id, a.version::INT AS version, a.arrived_at, b.words AS words_before, a.words AS words_after,
    b.score AS score_before, a.score AS score_after,
    list_filter(a.keywords, lambda w: NOT list_contains(b.keywords, w)) AS keywords_gained,
    list_filter(b.keywords, lambda w: NOT list_contains(a.keywords, w)) AS keywords_lost
FROM facts a JOIN facts b ON b.article_id = a.article_id AND b.version = a.version - 1"""
)

PUBLISHER_WEEKLY_DIGEST_SQL = (
    CORPUS
    + r""",
dated AS (
    SELECT article_id, publisher, written_at, date_trunc('week', written_at AT TIME ZONE 'UTC')::DATE AS week FROM current
),
used AS (SELECT publisher, week, article_id, sent_pos, word FROM content JOIN dated USING (article_id)),
frequency AS (SELECT publisher, week, word, count(*) AS f FROM used GROUP BY ALL),
places AS (SELECT article_id, sent_pos, sum(f) AS score FROM used JOIN frequency USING (publisher, week, word) GROUP BY ALL),
texts AS (
    SELECT publisher, week, sentence, sum(score)::BIGINT AS score, count(DISTINCT article_id) AS articles,
        min({'at': written_at, 'article': article_id, 'place': sent_pos}) AS first
    FROM sentences JOIN places USING (article_id, sent_pos) JOIN dated USING (article_id)
    WHERE NOT suffix(sentence, '?')
    GROUP BY publisher, week, sentence
),
best AS (
    SELECT * FROM texts
    QUALIFY row_number() OVER (PARTITION BY publisher, week, first.article ORDER BY score DESC, first) = 1
)
SELECT publisher, week, row_number() OVER (PARTITION BY publisher, week ORDER BY score DESC, first)::INT AS rank,
    sentence, first.article AS article_id, articles, score
FROM best QUALIFY rank <= 5"""
)
