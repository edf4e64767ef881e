"""From raw documents to a training corpus: filter, de-duplicate, redact, mix and encode.

``STAGES`` lists the steps in order. Each takes (spark, documents, folder of
tables) and works on all that the step before it kept. ``run`` applies them and
writes each result to the shared folder, from where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import bpe, mixing, quality, queries, secret_scan, shingle_join
from textlens.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts don't pass. Repeated rows stand or fall together, and all columns stay as they are.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    judged = quality.judge_quality(rows, queries.trusted_documents(spark, sf_dir))
    return judged.where("quality.kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id.

    A row given twice comes out once. Ids are expected to be unique: documents that share
    one stay or go together. Documents without words or id have no duplicates and stay.
    """
    classes = stored(
        shingle_join.join_documents(docs.select("doc_id", "text"))
        .where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("kept_id"), F.count("*").alias("n")),
        "corpus/classes",
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    # Most documents have no duplicates. They stay where they are, and only the others' texts are shuffled. An anti or
    # semi join would be moved before the choice of likely ones, and so shuffle all.
    taken = classes.where("kept_id <> doc_id or n > 1").select("doc_id", F.lit(True).alias("taken"))
    alone = shingle_join.likely_in(rows, taken, "doc_id", rest=True)
    single = shingle_join.likely_in(rows, taken, "doc_id").join(taken, "doc_id", "left").where("taken is null")
    repeated = classes.where("kept_id = doc_id and n > 1").select("doc_id")
    again = shingle_join.likely_in(rows, repeated, "doc_id").join(repeated, "doc_id")
    again = again.withColumn("text", F.col("row.text")).dropDuplicates(["doc_id", "text"])
    return alone.select("row.*").unionByName(single.select("row.*")).unionByName(again.select("row.*"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their secrets replaced by the secrets' kinds; null texts stay null."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them; a null source counts as one of its own."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, one row for each time the mix takes it; null and empty texts have none."""
    return bpe.encode_texts(docs, queries.read_vocabulary()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scan", hide_secrets),
    ("source mix", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the encoded corpus."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus/" + name.replace(" ", "_"))
    return docs
