"""The operators applied to the tables of a folder, one function for each.

Every function takes (spark, folder of tables) and covers the whole table. It returns
one row per document, page or vector, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import (
    bpe,
    collocations,
    language,
    license_scan,
    masked_lm,
    mixing,
    near_vectors,
    page_text,
    quality,
    secret_scan,
    shingle_join,
    target_resampling,
    token_files,
)

VOCABULARY = "byte_bpe_50k.json"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer's JSON from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that people labelled as good and not toxic."""
    return read(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets."""
    return secret_scan.scan_secrets(read(spark, root, "documents"))


def packed_token_files(spark: SparkSession, root: str) -> DataFrame:
    """The corpus as packed token files, checked by reading them back."""
    manifest = token_files.write_token_files(read(spark, root, "documents"), read_vocabulary())
    return token_files.read_token_files(manifest).withColumnRenamed("key", "doc_id")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    return bpe.round_trip_digests(read(spark, root, "documents"), read_vocabulary())


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of the documents."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    predicted = language.identify_language(docs, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    judged = quality.judge_quality(read(spark, root, "documents"), trusted_documents(spark, root))
    return judged.select("doc_id", "quality.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized = mixing.measure(read(spark, root, "documents"))
    mixed = mixing.count_copies(sized, mixing.plan_mix(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of each document under a network trained on the corpus."""
    return masked_lm.score_corpus(read(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and classes of vectors that nearly repeat others of their label."""
    return near_vectors.link_vectors(read(spark, root, "embeddings"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_text(read(spark, root, "pages"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates of each document."""
    return shingle_join.join_documents(read(spark, root, "documents"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quarter of the documents that resembles the benchmark texts, drawn by importance."""
    return target_resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))


def strong_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.mine_phrases(read(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes, and how much of their wording it holds."""
    found = license_scan.scan_licenses(read(spark, root, "documents"))
    names = F.filter("passages", lambda passage: passage["named"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(names["start"]).alias("first_word"),
        F.array_max(names["start"]).alias("last_word"),
        license_scan.labels_of(names).alias("base_labels"),
        license_scan.labels_of(F.col("passages")).alias("labels"),
        F.coalesce(F.array_max("passages.share"), F.lit(0.0)).alias("score"),
    )
