"""Reference SQL (DuckDB) for the tone and entity queries over the stored
model outputs, over views named after the tables. Each constant restates one
query's rules in plain SQL so the tests can check the Spark plans against an
independent formulation.
"""

from __future__ import annotations

from textlens.plans.article_sql import CORPUS

SENTIMENT_AVERAGES_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM sentence_predictions),
counted AS (SELECT article_id, lower(label) AS label, score FROM p WHERE label IS NOT NULL AND score IS NOT NULL),
means AS (
    SELECT article_id,
        round(coalesce(avg(score) FILTER (WHERE label = 'positive'), 0.0), 4) AS positive,
        round(coalesce(avg(score) FILTER (WHERE label = 'neutral'), 0.0), 4) AS neutral,
        round(coalesce(avg(score) FILTER (WHERE label = 'negative'), 0.0), 4) AS negative
    FROM counted GROUP BY article_id
),
sentences AS (SELECT article_id, count(DISTINCT sent_pos) AS sentence_count FROM p GROUP BY article_id)
SELECT s.article_id, coalesce(positive, 0.0) AS positive, coalesce(neutral, 0.0) AS neutral,
    coalesce(negative, 0.0) AS negative, sentence_count
FROM sentences s LEFT JOIN means m USING (article_id)
"""

DOCUMENT_SENTIMENT_SQL = "WITH a AS (" + SENTIMENT_AVERAGES_SQL + r""")
SELECT article_id,
    CASE WHEN positive >= neutral AND positive >= negative THEN 'Positive'
         WHEN neutral >= negative THEN 'Neutral'
         ELSE 'Negative' END AS tone,
    round(positive - negative, 4) AS polarity,
    positive, neutral, negative, sentence_count
FROM a
"""

PREDICTION_CONFLICTS_SQL = r"""
WITH d AS (SELECT DISTINCT article_id, sent_pos, label, score, model FROM sentence_predictions)
SELECT article_id, sent_pos, count(*) AS variants,
    coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)), []) AS labels,
    max(score) - min(score) AS score_range
FROM d GROUP BY article_id, sent_pos
HAVING count(*) >= 2
"""

FILTER_MENTIONS_SQL = r"""
SELECT article_id, start_char, end_char, label, mention, recognizer
FROM entity_spans
WHERE label IN ('PERSON', 'ORG', 'GPE', 'LOC', 'EVENT', 'WORK_OF_ART', 'NORP', 'FAC', 'PRODUCT')
  AND NOT (mention = lower(mention) AND NOT contains(mention, ' '))
"""

ENTITY_COOCCURRENCE_SQL = "WITH kept AS (" + FILTER_MENTIONS_SQL + r"""),
e AS (SELECT DISTINCT article_id, label, mention FROM kept)
SELECT a.label AS label_a, a.mention AS mention_a, b.label AS label_b, b.mention AS mention_b,
    count(*) AS articles
FROM e a JOIN e b ON a.article_id = b.article_id
    AND (a.label < b.label OR (a.label = b.label AND a.mention < b.mention))
GROUP BY ALL
HAVING count(*) >= 2
"""

PUBLISHER_TOP_ENTITIES_SQL = "WITH kept AS (" + FILTER_MENTIONS_SQL + r"""),
current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY arrived_at DESC, body DESC NULLS LAST) AS rn
        FROM articles) WHERE rn = 1
),
counts AS (
    SELECT c.publisher, date_trunc('month', (c.written_at AT TIME ZONE 'UTC')::DATE)::DATE AS month, k.label, k.mention,
        count(DISTINCT k.article_id) AS articles
    FROM kept k JOIN current c USING (article_id)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY publisher, month ORDER BY articles DESC, label, mention) AS rank
    FROM counts
)
SELECT publisher, month, rank::INT AS rank, label, mention, articles FROM ranked WHERE rank <= 5
"""

GROUP_ENTITIES_SQL = CORPUS + r""",
kept AS (""" + FILTER_MENTIONS_SQL + r"""),
per_label AS (
    SELECT article_id, label, list_sort(list(DISTINCT mention)) AS mentions
    FROM kept WHERE article_id IN (SELECT article_id FROM clean)
    GROUP BY article_id, label
),
maps AS (
    SELECT article_id, map_from_entries(list((label, mentions) ORDER BY label)) AS entities
    FROM per_label GROUP BY article_id
)
SELECT c.article_id, coalesce(m.entities, MAP {}::MAP(VARCHAR, VARCHAR[])) AS entities
FROM clean c LEFT JOIN maps m USING (article_id)
"""

PUBLISHER_TONE_MONTHLY_SQL = CORPUS + r""",
doc AS (""" + DOCUMENT_SENTIMENT_SQL + r""")
SELECT c.publisher, date_trunc('month', (c.written_at AT TIME ZONE 'UTC')::DATE)::DATE AS month,
    count(*) FILTER (WHERE d.tone = 'Positive') AS positive,
    count(*) FILTER (WHERE d.tone = 'Neutral') AS neutral,
    count(*) FILTER (WHERE d.tone = 'Negative') AS negative,
    avg(d.polarity) AS mean_polarity
FROM doc d JOIN current c USING (article_id)
WHERE c.article_id IN (SELECT article_id FROM clean)
GROUP BY ALL
"""

TONE_LABEL_AGREEMENT_SQL = "WITH doc AS (" + DOCUMENT_SENTIMENT_SQL + r"""),
votes AS (
    SELECT article_id, upper(left(tone, 1)) || lower(substr(tone, 2)) AS tone, count(*) AS n
    FROM tone_labels GROUP BY ALL
),
top AS (
    SELECT article_id, tone, n, max(n) OVER (PARTITION BY article_id) AS best,
        count(*) FILTER (WHERE n = max_n) OVER (PARTITION BY article_id) AS at_best
    FROM (SELECT *, max(n) OVER (PARTITION BY article_id) AS max_n FROM votes)
),
human AS (SELECT article_id, tone FROM top WHERE n = best AND at_best = 1)
SELECT h.tone AS human_tone, d.tone AS model_tone, count(*) AS articles
FROM human h JOIN doc d USING (article_id)
GROUP BY ALL
"""

LEXICON_SENTENCE_TONES_SQL = CORPUS + r""",
hits AS (
    SELECT w.article_id, w.sent_pos,
        count(*) FILTER (WHERE l.polarity = 'positive') AS p,
        count(*) FILTER (WHERE l.polarity = 'negative') AS n
    FROM words w JOIN sentiment_lexicon l ON l.term = w.word
    GROUP BY ALL
),
counted AS (
    SELECT s.article_id, s.sent_pos, coalesce(h.p, 0) AS p, coalesce(h.n, 0) AS n
    FROM sentences s LEFT JOIN hits h USING (article_id, sent_pos)
)
SELECT article_id, sent_pos::INT AS sent_pos,
    CASE WHEN p > n THEN 'positive' WHEN n > p THEN 'negative' ELSE 'neutral' END AS label,
    0.5 + 0.5 * abs(p - n) / (p + n + 1) AS score
FROM counted
"""

ENTITY_TONE_MONTHLY_SQL = LEXICON_SENTENCE_TONES_SQL.replace("\nSELECT article_id,", ",\ntones AS MATERIALIZED (\nSELECT article_id,", 1) + r"""),
texts AS MATERIALIZED (SELECT * FROM sentences),
near AS MATERIALIZED (
    SELECT * FROM texts s JOIN (SELECT DISTINCT entity_name, label FROM known_entities) k ON k.entity_name <> '' AND contains(s.sentence, k.entity_name)
)
SELECT k.entity_name, k.label, date_trunc('month', (c.written_at AT TIME ZONE 'UTC')::DATE)::DATE AS month,
    count(DISTINCT article_id) AS articles, count(*) AS sentences,
    count(*) FILTER (WHERE t.label = 'positive') AS positive,
    count(*) FILTER (WHERE t.label = 'neutral') AS neutral,
    count(*) FILTER (WHERE t.label = 'negative') AS negative,
    (positive - negative) / sentences AS net_tone
FROM near k
JOIN tones t USING (article_id, sent_pos)
JOIN current c USING (article_id)
WHERE regexp_matches(k.sentence, '(^|[^\p{L}\p{Nd}])' || regexp_escape(k.entity_name) || '($|[^\p{L}\p{Nd}])')
GROUP BY ALL"""

LEXICON_DOCUMENT_SENTIMENT_SQL = (
    LEXICON_SENTENCE_TONES_SQL.replace("\nSELECT article_id, sent_pos::INT AS sent_pos,", ",\ntones AS (\nSELECT article_id, sent_pos::INT AS sent_pos,", 1)
    + r"""),
means AS (
    SELECT article_id,
        round(coalesce(avg(score::DECIMAL(30, 12)) FILTER (WHERE label = 'positive'), 0), 4)::DOUBLE AS positive,
        round(coalesce(avg(score::DECIMAL(30, 12)) FILTER (WHERE label = 'neutral'), 0), 4)::DOUBLE AS neutral,
        round(coalesce(avg(score::DECIMAL(30, 12)) FILTER (WHERE label = 'negative'), 0), 4)::DOUBLE AS negative,
        count(*) AS sentence_count
    FROM tones GROUP BY article_id
),
filled AS (
    SELECT c.article_id, coalesce(positive, 0.0) AS positive, coalesce(neutral, 0.0) AS neutral,
        coalesce(negative, 0.0) AS negative, coalesce(sentence_count, 0) AS sentence_count
    FROM clean c LEFT JOIN means m USING (article_id)
)
SELECT article_id,
    CASE WHEN positive >= neutral AND positive >= negative THEN 'Positive'
         WHEN neutral >= negative THEN 'Neutral'
         ELSE 'Negative' END AS tone,
    round(positive - negative, 4) AS polarity,
    positive, neutral, negative, sentence_count
FROM filled
"""
)
