"""Streaming article jobs: daily arrival counts with a lateness cut-off, and the
incremental form of the daily report run.

Both take the folder article deliveries stream from and an output folder for
sink tables and checkpoints; a second call with the same output folder only
processes deliveries that arrived since the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import utc_date
from textlens.operators import reports
from textlens.plans.corpus import ArticleCorpus
from textlens.session import remove_run_dir, run_dir
from textlens.sources.articles import ARTICLE_COLUMNS, changed_articles, current_articles, merge_deliveries
from textlens.sources.stages import read_stage, write_stage
from textlens.streaming.sources import run_to_end, stream_table

ROW_KEY = ["article_id", "file_path", "fp", "publisher", "lang", "written_at", "arrived_at"]


def article_arrivals(spark: SparkSession, source: str, out: str, allowed_days: int = 2) -> DataFrame:
    """Daily article counts per publisher by writing day, from the delivery stream.

    A delivery is late when it arrives more than ``allowed_days`` after the
    end of its writing day; late deliveries are counted as dropped only.
    Exact duplicate deliveries count once. They are dropped when the sink is
    read, by the whole row (the body by its SHA-256), so the stream keeps no
    state and a file that arrives long after newer ones still counts.
    """
    rows = stream_table(spark, source, "articles").withColumn("fp", F.sha2("body", 256))
    day = utc_date(F.col("written_at"))
    day_end = F.timestamp_micros((F.unix_date(day) + 1).cast("bigint") * F.lit(86_400_000_000))
    tagged = rows.select(
        *ROW_KEY,
        day.alias("day"),
        (F.col("arrived_at") > day_end + F.expr(f"INTERVAL {allowed_days} DAYS")).alias("late"),
    )
    q = (
        tagged.writeStream.format("parquet")
        .option("path", f"{out}/deliveries")
        .option("checkpointLocation", f"{out}/checkpoints/deliveries")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return (
        spark.read.parquet(f"{out}/deliveries")
        .dropDuplicates(ROW_KEY)
        .groupBy("publisher", "day")
        .agg(
            F.count(F.when(~F.col("late"), 1)).alias("files"),
            F.countDistinct(F.when(~F.col("late"), F.col("article_id"))).alias("articles"),
            F.count(F.when(F.col("late"), 1)).alias("dropped"),
        )
    )


def incremental_reports(spark: SparkSession, source: str, root: str, out: str) -> DataFrame:
    """Report only the articles whose current version changed since the last run.

    Each micro-batch of deliveries is merged into a table of current articles. Those that it
    changed are cleaned, analysed and validated against the stored model outputs under
    ``root``. Passing reports are written as JSON, failing ones and articles without text
    are quarantined, in folders named by batch id. A delivery older than the current version
    changes nothing. Returns the latest outcome of every article and the batch it comes from.
    """

    def analyse(batch: DataFrame, batch_id: int) -> None:
        from textlens.plans.articles import build_reports, write_outcomes

        # A retried batch starts from the table before it, so it is never merged twice.
        if batch_id == 0:
            before = None
            merged = current_articles(batch, keep_version_keys=True)
        else:
            before = read_stage(spark, f"{out}/current", f"batch={batch_id - 1}")
            merged = merge_deliveries(before, batch)
        current = spark.read.parquet(write_stage(merged, f"{out}/current", f"batch={batch_id}"))
        changed = current if before is None else changed_articles(before, current)
        scratch = run_dir(spark, "report_stages")
        try:
            corpus = ArticleCorpus(spark, root, articles=changed.select(*ARTICLE_COLUMNS)).staged(scratch)
            validated = write_stage(reports.validate_reports(build_reports(corpus)), scratch, "validated")
            write_outcomes(spark, spark.read.parquet(validated), f"{out}/batches/batch={batch_id}", corpus.blank)
        finally:
            remove_run_dir(spark, scratch)

    q = (
        stream_table(spark, source, "articles")
        .writeStream.foreachBatch(analyse)
        .option("checkpointLocation", f"{out}/checkpoints/reports")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    outcomes = spark.read.option("basePath", f"{out}/batches").parquet(f"{out}/batches/*/outcomes")
    latest = F.max_by(F.struct("outcome", "n_failures"), "batch").alias("latest")
    return (
        outcomes.groupBy("article_id")
        .agg(F.max("batch").cast("bigint").alias("batch"), latest)
        .select("article_id", "batch", "latest.*")
    )
