"""Fixed schemas of the input tables and a reader for a folder of Parquet files.

Reading with an explicit schema means no inference on read, and Parquet still
prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "articles": (
        "article_id bigint, file_path string, body string, publisher string, lang string, "
        "written_at timestamp, arrived_at timestamp"
    ),
    "chat_turns": (
        "conv_id bigint, turn bigint, role string, text string, sent_at timestamp, "
        "received_at timestamp"
    ),
    "resume_files": "file_id bigint, path string, content binary, modified_at timestamp",
    "chunk_vectors": (
        "chunk_id bigint, file_id bigint, page int, chunk_pos int, embedding array<float>"
    ),
    "chunk_texts": "chunk_id bigint, text string, embedded_at timestamp",
    "question_vectors": "question_id bigint, conv_id bigint, turn bigint, embedding array<float>",
    "sentence_predictions": (
        "article_id bigint, sent_pos int, label string, score double, model string"
    ),
    "entity_spans": (
        "article_id bigint, start_char int, end_char int, label string, mention string, "
        "recognizer string"
    ),
    "tone_labels": "article_id bigint, tone string, annotator string, labeled_at timestamp",
    "sentiment_lexicon": "term string, polarity string, weight double",
    "known_entities": "entity_name string, label string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
