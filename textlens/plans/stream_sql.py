"""Reference SQL (DuckDB) for the final results of the article streaming
jobs, over views named after the tables: what the sink holds once the whole
table has arrived, whatever the micro-batch boundaries were.
"""

from __future__ import annotations

ARTICLE_ARRIVALS_STREAM_SQL = r"""
WITH a AS (SELECT DISTINCT * FROM articles),
d AS (
    SELECT publisher, article_id, (written_at AT TIME ZONE 'UTC')::DATE AS day,
        arrived_at AT TIME ZONE 'UTC' AS arrived
    FROM a
),
flagged AS (SELECT *, arrived > day::TIMESTAMP + INTERVAL 3 DAY AS is_late FROM d)
SELECT publisher, day,
    count(*) FILTER (WHERE NOT is_late) AS files,
    count(DISTINCT article_id) FILTER (WHERE NOT is_late) AS articles,
    count(*) FILTER (WHERE is_late) AS dropped
FROM flagged GROUP BY publisher, day
"""
