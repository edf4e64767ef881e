"""Keep a stored chunk index in step with its files without embedding everything again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.operators import chunking, embeddings
from textlens.operators.vectors import INDEX_DIM
from textlens.sources.resumes import extract_pages, file_reason

INDEX_COLUMNS = ("chunk_id", "file_id", "page", "chunk_pos", "text", "embedding", "embedded_at")


def files_to_embed(files: DataFrame, index: DataFrame) -> DataFrame:
    """``file_id, rebuild`` for every file that has pages of text.

    A file is rebuilt when it has no chunk in the index or changed after its newest chunk was embedded.
    """
    newest = index.groupBy("file_id").agg(F.max("embedded_at").alias("newest"))
    readable = files.where(file_reason(F.col("content")).isNull()).select("file_id", "modified_at")
    current = F.coalesce(F.col("modified_at") <= F.col("newest"), F.lit(False))
    return readable.join(newest, "file_id", "left").select("file_id", (~current).alias("rebuild"))


def refresh_index(
    files: DataFrame,
    index: DataFrame,
    factory: Callable[[], Callable[[list[str]], list[list[float]]]] | None = None,
    dim: int = INDEX_DIM,
) -> DataFrame:
    """The index of ``files`` made from an earlier one: its columns (``INDEX_COLUMNS``) and ``action``.

    Chunks of unchanged files are taken over (``kept``). Files that are new or changed are split and embedded
    (``rebuilt``), by the model of ``factory`` or by hashed word counts. Chunks of all other files are left out.
    """
    states = files_to_embed(files, index)
    kept = index.join(states.where("not rebuild"), "file_id", "left_semi").select(*INDEX_COLUMNS, F.lit("kept").alias("action"))
    changed = files.join(states.where("rebuild"), "file_id", "left_semi")
    chunks = chunking.chunk_pages(extract_pages(changed)[0])
    if factory:
        embedded = embeddings.embed_with_model(chunks, factory)
    else:
        embedded = embeddings.with_hashed_embedding(chunks, dim=dim)
    # The time is that of the start, so a file that changes while it is read is embedded again next time.
    # One dated ahead of this clock counts as embedded at its own time.
    seen = files.select("file_id", F.greatest(F.current_timestamp(), "modified_at").alias("embedded_at"))
    rebuilt = embedded.join(seen, "file_id").withColumn("chunk_id", F.xxhash64("file_id", "page", "chunk_pos"))
    return kept.unionByName(rebuilt.select(*INDEX_COLUMNS, F.lit("rebuilt").alias("action")))
