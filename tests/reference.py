"""Compare a Spark query with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "articles", "chat_turns", "resume_files", "chunk_vectors", "chunk_texts", "question_vectors",
    "sentence_predictions", "entity_spans", "tone_labels", "sentiment_lexicon", "known_entities",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        # A nested struct compares as its field -> value pairs, as DuckDB returns structs.
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def diff(spark_rows: list, sql_rows: list, limit: int = 5) -> list:
    a, b = set(spark_rows), set(sql_rows)
    return [("spark only", r) for r in list(a - b)[:limit]] + [("sql only", r) for r in list(b - a)[:limit]]
