"""Reference SQL (DuckDB) for the stored-vector retrieval queries, over views
named after the tables. The nearest-chunk SQL scores every (question,
chunk) pair, which only a small test table can afford; it states the result,
not a plan.
"""

from __future__ import annotations

from textlens.plans.chat_sql import UNANSWERED_QUESTIONS_SQL

INDEX_DIM = 32

INDEX_VECTORS_SQL = rf"""
SELECT chunk_id, file_id,
    CASE WHEN embedding IS NULL THEN 'null'
         WHEN len(embedding) <> {INDEX_DIM} THEN 'wrong_dimension'
         ELSE 'indexed' END AS status,
    CASE WHEN embedding IS NOT NULL AND len(embedding) = {INDEX_DIM}
         THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END AS norm
FROM chunk_vectors
"""

INDEX_VECTOR_AUDIT_SQL = rf"""
WITH v AS (
    SELECT *, embedding IS NOT NULL AND len(embedding) = {INDEX_DIM} AS ok,
        sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
    FROM chunk_vectors
)
SELECT file_id, count(*) AS chunks,
    count(*) FILTER (WHERE ok) AS valid,
    count(*) FILTER (WHERE embedding IS NULL) AS null_vectors,
    count(*) FILTER (WHERE embedding IS NOT NULL AND NOT ok) AS wrong_dimension,
    count(*) FILTER (WHERE ok AND abs(norm - 1.0) > 0.001) AS not_unit,
    count(DISTINCT page) AS pages,
    file_id IN (SELECT file_id FROM resume_files) AS known_file
FROM v GROUP BY file_id
"""

DUPLICATE_CHUNK_VECTORS_SQL = rf"""
SELECT min(chunk_id) AS first_chunk, list_sort(list(chunk_id)) AS chunk_ids, count(DISTINCT file_id) AS files
FROM chunk_vectors
WHERE embedding IS NOT NULL AND len(embedding) = {INDEX_DIM}
GROUP BY embedding
HAVING count(*) >= 2
"""

NEAREST_CHUNKS_SQL = rf"""
WITH idx AS (
    SELECT chunk_id, embedding FROM chunk_vectors WHERE embedding IS NOT NULL AND len(embedding) = {INDEX_DIM}
),
q AS (
    SELECT question_id, embedding FROM question_vectors WHERE embedding IS NOT NULL AND len(embedding) = {INDEX_DIM}
),
d AS (
    SELECT q.question_id, idx.chunk_id,
        list_sum(list_transform(range(1, {INDEX_DIM} + 1),
            lambda i: (q.embedding[i]::DOUBLE - idx.embedding[i]::DOUBLE) * (q.embedding[i]::DOUBLE - idx.embedding[i]::DOUBLE))) AS distance
    FROM q CROSS JOIN idx
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id) AS rank FROM d
)
SELECT question_id, rank::INT AS rank, chunk_id, distance FROM ranked WHERE rank <= 4
"""

QUESTION_RETRIEVAL_BATCH_SQL = (
    "WITH pending AS (" + UNANSWERED_QUESTIONS_SQL + "),\nhits AS (" + NEAREST_CHUNKS_SQL + ")\n"
    + r"""SELECT v.conv_id, v.turn, h.question_id, h.rank, h.chunk_id, h.distance
FROM hits h
JOIN question_vectors v USING (question_id)
WHERE (v.conv_id, v.turn) IN (SELECT (conv_id, turn) FROM pending)
"""
)

RETRIEVED_FILE_POPULARITY_SQL = (
    "WITH hits AS (" + NEAREST_CHUNKS_SQL + ")\n"
    + r"""SELECT c.file_id, any_value(f.path) AS path, count(*) AS hits,
    count(*) FILTER (WHERE h.rank = 1) AS first_hits, count(DISTINCT h.question_id) AS questions
FROM hits h
JOIN chunk_vectors c USING (chunk_id)
LEFT JOIN resume_files f ON f.file_id = c.file_id
GROUP BY c.file_id
"""
)

SCAN_RESUME_FILES_SQL = r"""
WITH matched AS (
    SELECT file_id, path, octet_length(content) AS bytes FROM resume_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '.*\.pdf')
)
SELECT file_id, path, bytes, path = (SELECT min(path) FROM matched) AS is_first FROM matched
"""

STALE_RESUME_INDEX_SQL = """
WITH newest AS (
  SELECT v.file_id, max(t.embedded_at) AS newest_vector_at, count(*) AS vectors
  FROM chunk_vectors v JOIN chunk_texts t USING (chunk_id)
  WHERE v.embedding IS NOT NULL AND len(v.embedding) = 32
  GROUP BY v.file_id
)
SELECT f.file_id, f.path, f.modified_at, n.newest_vector_at, n.vectors
FROM resume_files f JOIN newest n USING (file_id)
WHERE f.modified_at > n.newest_vector_at
"""
