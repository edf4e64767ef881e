"""Reference SQL (DuckDB) for report validation, over views named after the
tables. Each analysis's own reference statement is wrapped as a subquery,
and the six quality rules are restated on top of them.
"""

from __future__ import annotations

from textlens.plans.article_sql import (
    _WS,
    ARTICLE_SUMMARY_SQL,
    CLEAN_ARTICLES_SQL,
    CURRENT_CTE,
    READABILITY_SCORES_SQL,
    TOP_KEYWORDS_SQL,
    TOP_SNIPPETS_SQL,
)
from textlens.plans.sentiment_sql import DOCUMENT_SENTIMENT_SQL

REPORT_FAILURES_SQL = rf"""
WITH clean AS ({CLEAN_ARTICLES_SQL}),
kw AS (SELECT article_id, count(*) AS n FROM ({TOP_KEYWORDS_SQL}) GROUP BY article_id),
sm AS (
    SELECT article_id, len(regexp_extract_all(summary, '[^{_WS}]+')) AS n FROM ({ARTICLE_SUMMARY_SQL})
),
se AS (SELECT article_id FROM ({DOCUMENT_SENTIMENT_SQL})),
rd AS (SELECT article_id, score FROM ({READABILITY_SCORES_SQL})),
sn AS (SELECT article_id, count(*) AS n FROM ({TOP_SNIPPETS_SQL}) GROUP BY article_id),
checks AS (
    SELECT c.article_id,
        CASE WHEN coalesce(kw.n, 0) < 5 THEN 'failed' END AS keywords,
        CASE WHEN coalesce(sm.n, 0) < 20 THEN 'failed' END AS summary,
        CASE WHEN se.article_id IS NULL THEN 'missing' END AS sentiment,
        CASE WHEN rd.score IS NULL THEN 'missing'
             WHEN round(rd.score, 2) < 0 OR round(rd.score, 2) > 206.835 THEN 'failed' END AS readability,
        CASE WHEN coalesce(sn.n, 0) < 1 THEN 'failed' END AS snippets
    FROM clean c
    LEFT JOIN kw USING (article_id) LEFT JOIN sm USING (article_id) LEFT JOIN se USING (article_id)
    LEFT JOIN rd USING (article_id) LEFT JOIN sn USING (article_id)
),
listed AS (
    SELECT article_id, list_filter([
        CASE WHEN keywords IS NOT NULL THEN {{'field': 'keywords', 'reason': keywords}} END,
        CASE WHEN summary IS NOT NULL THEN {{'field': 'summary', 'reason': summary}} END,
        CASE WHEN sentiment IS NOT NULL THEN {{'field': 'sentiment', 'reason': sentiment}} END,
        CASE WHEN readability IS NOT NULL THEN {{'field': 'readability', 'reason': readability}} END,
        CASE WHEN snippets IS NOT NULL THEN {{'field': 'snippets', 'reason': snippets}} END
    ], lambda x: x IS NOT NULL) AS failures
    FROM checks
)
SELECT article_id, failures, len(failures) = 0 AS passed FROM listed
"""

REPORT_QUALITY_SUMMARY_SQL = rf"""
WITH rf AS ({REPORT_FAILURES_SQL}),
{CURRENT_CTE},
fields AS (SELECT unnest(['keywords', 'summary', 'sentiment', 'entities', 'readability', 'snippets']) AS field),
per_report AS (SELECT c.publisher, rf.* FROM rf JOIN current c USING (article_id)),
totals AS (
    SELECT publisher, count(*) AS reports, count(*) FILTER (WHERE passed) AS passed FROM per_report GROUP BY publisher
),
reasons AS (
    SELECT publisher, f.field, f.reason FROM per_report, unnest(failures) AS u(f)
)
SELECT t.publisher, fl.field, t.reports, t.passed,
    (SELECT count(*) FROM reasons r WHERE r.publisher = t.publisher AND r.field = fl.field AND r.reason = 'missing') AS missing,
    (SELECT count(*) FROM reasons r WHERE r.publisher = t.publisher AND r.field = fl.field AND r.reason = 'failed') AS failed
FROM totals t CROSS JOIN fields fl
"""
