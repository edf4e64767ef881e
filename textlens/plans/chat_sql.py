"""Reference SQL (DuckDB) for the chat queries, over views named after the
tables. Each constant restates one query's rules in plain SQL so the tests
can check the Spark plans against an independent formulation.
"""

from __future__ import annotations

from textlens.functions.stopwords import stop_words_sql_list
from textlens.plans.article_sql import tokens_sql

# One row per (conv_id, turn): redelivered copies are equal in every column.
TURNS_CTE = r"""
turns AS (SELECT DISTINCT * FROM chat_turns),
nexts AS (
    SELECT *,
        lead(role) OVER w AS next_role,
        lead(turn) OVER w AS next_turn,
        lead(text) OVER w AS next_text,
        lead(sent_at) OVER w AS next_sent_at
    FROM turns
    WINDOW w AS (PARTITION BY conv_id ORDER BY turn)
)"""

CHAT_HISTORY_SQL = "WITH " + TURNS_CTE + r"""
SELECT conv_id, turn, role,
    coalesce(list(text ORDER BY turn) FILTER (WHERE role IN ('user', 'assistant')) OVER (
        PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS history
FROM turns
"""

ANSWERED_PAIRS_SQL = "WITH " + TURNS_CTE + r"""
SELECT conv_id, turn, text AS question, next_turn AS answer_turn, next_text AS answer,
    (epoch_us(next_sent_at) - epoch_us(sent_at)) / 1e6 AS latency_s
FROM nexts
WHERE role = 'user' AND next_role = 'assistant'
"""

UNANSWERED_QUESTIONS_SQL = "WITH " + TURNS_CTE + r"""
SELECT conv_id, turn, text AS question, sent_at
FROM nexts
WHERE role = 'user'
  AND regexp_matches(text, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  AND (next_role IS NULL OR next_role <> 'assistant')
"""

CONDENSE_QUESTIONS_SQL = "WITH " + TURNS_CTE + r""",
prev AS (
    SELECT *,
        count(*) FILTER (WHERE role = 'user') OVER (
            PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_users,
        (list(text) FILTER (WHERE role = 'user') OVER (
            PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))[-1] AS prev_text
    FROM turns
)
SELECT conv_id, turn, text AS question,
    CASE WHEN earlier_users = 0 THEN text ELSE prev_text || ' ' || text END AS standalone
FROM prev
WHERE role = 'user'
"""

CONVERSATION_STATS_SQL = r"""
WITH per_turn AS (
    SELECT conv_id, turn, count(*) AS copies, min(role) AS role,
        min(sent_at) AS sent_at, min(received_at) AS received_at
    FROM chat_turns GROUP BY conv_id, turn
)
SELECT conv_id,
    count(*) AS turns,
    count(*) FILTER (WHERE role = 'user') AS user_turns,
    count(*) FILTER (WHERE role = 'assistant') AS assistant_turns,
    count(*) FILTER (WHERE role = 'system') AS system_turns,
    (sum(copies) - count(*))::BIGINT AS redelivered,
    count(*) FILTER (WHERE received_at > sent_at + INTERVAL 60 SECOND) AS late,
    min(sent_at) AS first_sent,
    max(sent_at) AS last_sent,
    arg_max(role, turn) = 'user' AS open
FROM per_turn GROUP BY conv_id
"""

CONVERSATION_SESSIONS_SQL = "WITH " + TURNS_CTE + r""",
gaps AS (
    SELECT *, CASE WHEN lag(sent_at) OVER w IS NULL
                     OR epoch_us(sent_at) - epoch_us(lag(sent_at) OVER w) >= 1800 * 1000000
                   THEN 1 ELSE 0 END AS new
    FROM turns WINDOW w AS (PARTITION BY conv_id ORDER BY sent_at, turn)
),
numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY conv_id ORDER BY sent_at, turn ROWS UNBOUNDED PRECEDING) AS session
    FROM gaps
)
SELECT conv_id, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS turns,
    count(*) FILTER (WHERE role = 'user') AS user_turns, min(turn) AS first_turn
FROM numbered GROUP BY conv_id, session
"""

TURN_DEDUP_STREAM_SQL = r"""
SELECT conv_id, turn, any_value(role) AS role, any_value(text) AS text, any_value(sent_at) AS sent_at,
    any_value(received_at) AS received_at, count(*) AS deliveries
FROM chat_turns GROUP BY conv_id, turn
"""

HOURLY_TURN_COUNTS_SQL = r"""
WITH t AS (
    SELECT DISTINCT conv_id, turn, role, text,
        date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS window_start,
        received_at AT TIME ZONE 'UTC' AS received
    FROM chat_turns
),
flagged AS (SELECT *, received > window_start + INTERVAL 2 HOUR AS is_late FROM t)
SELECT window_start, role,
    count(*) FILTER (WHERE NOT is_late) AS messages,
    count(*) FILTER (WHERE is_late) AS late,
    coalesce(sum(length(text)) FILTER (WHERE NOT is_late), 0)::BIGINT AS chars
FROM flagged GROUP BY window_start, role
"""

QUESTION_WORD_TRENDS_SQL = rf"""
WITH t AS (SELECT DISTINCT * FROM chat_turns),
q AS (
    SELECT conv_id, turn, (sent_at AT TIME ZONE 'UTC')::DATE AS day, {tokens_sql('text')} AS tk
    FROM t WHERE role = 'user' AND text IS NOT NULL
),
w AS (SELECT conv_id, turn, day, unnest(tk) AS word FROM q),
c AS (SELECT * FROM w WHERE NOT list_contains({stop_words_sql_list()}, word)),
per_word AS (
    SELECT day, word, count(*) AS uses, count(DISTINCT (conv_id, turn)) AS questions FROM c GROUP BY day, word
)
SELECT day, rank::INT AS rank, word, uses, questions FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY uses DESC, word) AS rank FROM per_word)
WHERE rank <= 10
"""

# The final state of the chat memory stream is the batch history of every turn.
CHAT_MEMORY_STREAM_SQL = CHAT_HISTORY_SQL
