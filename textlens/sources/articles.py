"""Article deliveries: reading files, keeping one current row per article, and
setting aside articles that have no text.

Publishers deliver the same article more than once (exact copies and edited
re-sends). The current version of an article is its delivery with the latest
``arrived_at``; among deliveries tied there, the greatest body (by code
points, which is also UTF-8 byte order), a null body lowest.

The deduplication is a two-level aggregation rather than a window: the first
level groups by (article, arrival, body fingerprint) and the second by
article. Both levels aggregate partially before their shuffle, so an article
delivered millions of times still reaches its final task as one partial row
per map task, and the result comes out hash-partitioned by ``article_id``,
which every per-article step downstream reuses without another shuffle.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import is_blank
from textlens.sources.stages import versions

ARTICLE_COLUMNS = ("article_id", "file_path", "body", "publisher", "lang", "written_at", "arrived_at")

CURRENT_COLUMNS = ARTICLE_COLUMNS + ("versions", "copies")


def _fingerprint(body: Column) -> Column:
    # SHA-256 of the body stands in for the body when counting distinct
    # versions; a null body is its own version.
    return F.coalesce(F.sha2(body, 256), F.lit("null"))


def summarize_deliveries(rows: DataFrame, keep_keys: bool = True) -> DataFrame:
    """One row per article: its current delivery, copy and version counts.

    Output columns: ``article_id``, ``cur`` (struct of ``arrived_at`` and
    ``row``), ``copies``, ``versions`` and, with ``keep_keys``,
    ``version_keys`` (the distinct arrival/body keys, which an incremental
    merge needs to recognise versions it has already counted). Each
    first-level group is one distinct version, so ``versions`` is a count,
    not the size of a collected list.
    """
    per_version = rows.groupBy(
        "article_id", "arrived_at", _fingerprint(F.col("body")).alias("fp")
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(
            F.struct(
                F.col("body").isNotNull().alias("has_body"),
                "body",
                "file_path",
                "publisher",
                "lang",
                "written_at",
            )
        ).alias("row"),
    )
    keys = (
        [F.collect_list(F.concat(F.unix_micros("arrived_at").cast("string"), F.lit(":"), F.col("fp"))).alias("version_keys")]
        if keep_keys
        else []
    )
    return per_version.groupBy("article_id").agg(
        F.max(F.struct("arrived_at", "row")).alias("cur"),
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        *keys,
    )


def _flatten(summary: DataFrame, keep_keys: bool) -> DataFrame:
    cols = [
        "article_id",
        F.col("cur.row.file_path").alias("file_path"),
        F.col("cur.row.body").alias("body"),
        F.col("cur.row.publisher").alias("publisher"),
        F.col("cur.row.lang").alias("lang"),
        F.col("cur.row.written_at").alias("written_at"),
        F.col("cur.arrived_at").alias("arrived_at"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("copies").cast("bigint").alias("copies"),
    ]
    if keep_keys:
        cols.append("version_keys")
    return summary.select(*cols)


def current_articles(articles: DataFrame, keep_version_keys: bool = False) -> DataFrame:
    """One row per ``article_id``: its current delivery plus ``versions`` and ``copies``.

    ``versions`` counts distinct (body, arrived_at) pairs; ``copies`` counts
    input rows. Null, empty and blank bodies are kept as they are.
    """
    return _flatten(summarize_deliveries(articles, keep_version_keys), keep_version_keys)


def merge_deliveries(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fold new deliveries into a stored current table (with ``version_keys``).

    Only the stored table (one row per article) and the new rows are read;
    earlier deliveries are never reread.
    """
    previous = stored.select(
        "article_id",
        F.struct(
            "arrived_at",
            F.struct(
                F.col("body").isNotNull().alias("has_body"),
                "body",
                "file_path",
                "publisher",
                "lang",
                "written_at",
            ).alias("row"),
        ).alias("cur"),
        "copies",
        "version_keys",
    )
    merged = (
        previous.unionByName(summarize_deliveries(deliveries).drop("versions"))
        .groupBy("article_id")
        .agg(
            F.max("cur").alias("cur"),
            F.sum("copies").alias("copies"),
            F.array_distinct(F.flatten(F.collect_list("version_keys"))).alias("version_keys"),
        )
        .withColumn("versions", F.size("version_keys"))
    )
    return _flatten(merged, keep_keys=True)


def changed_articles(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` whose current version is not the one in ``before``."""
    arrival = F.coalesce(F.unix_micros("arrived_at").cast("string"), F.lit("null"))
    version = F.concat_ws(":", arrival, _fingerprint(F.col("body"))).alias("version")
    known = before.select("article_id", version)
    return after.select("*", version).join(known, ["article_id", "version"], "left_anti").drop("version")


def upsert_current_articles(spark: SparkSession, deliveries: DataFrame, table_path: str) -> DataFrame:
    """Merge deliveries into the current-articles table at ``table_path``.

    Each run writes a complete new version of the table and readers take the
    latest finished one, so a run that dies half-way leaves the previous table
    intact. Returns the new table as read back from storage.
    """
    latest, target = versions(spark, table_path)
    if latest is None:
        table = current_articles(deliveries, keep_version_keys=True)
    else:
        table = merge_deliveries(spark.read.parquet(latest), deliveries)
    table.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest finished version written by ``upsert_current_articles``."""
    latest, _ = versions(spark, table_path)
    if latest is None:
        raise FileNotFoundError(f"no current-articles table at {table_path}")
    return spark.read.parquet(latest)


def blank_reason(body: Column) -> Column:
    """'null' for a null body, 'blank' for an empty or white-space body, else null."""
    return F.when(body.isNull(), F.lit("null")).when(is_blank(body), F.lit("blank"))


def split_blank(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current articles into (with text, quarantined for no text).

    The loader rejects a missing or blank text; here one bad article is set
    aside with its reason instead of stopping the whole corpus. A rule-only
    body such as '---' has text and is kept.
    """
    reason = blank_reason(F.col("body"))
    kept = current.filter(reason.isNull())
    rejected = current.filter(reason.isNotNull()).select(
        "article_id", "file_path", reason.alias("reason")
    )
    return kept, rejected


def empty_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """``path, modificationTime`` of the zero-byte files below a folder, which Spark's readers leave out.

    The driver goes through the same listing as for a read and keeps only these files.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed, found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True), []
    while listed.hasNext():
        file = listed.next()
        if not file.getLen() and fnmatchcase(file.getPath().getName(), glob):
            found.append((file.getPath().toString(), file.getModificationTime()))
    return spark.createDataFrame(found, "path string, ms long").select(
        "path", F.timestamp_millis("ms").alias("modificationTime")
    )


def read_article_files(spark: SparkSession, path: str, glob: str = "*.txt", id_base: int = 10) -> DataFrame:
    """Read a drop folder of article files and its subfolders, each file whole, as article rows.

    A file named by a number (in ``id_base``) has that number as its id, and any other a hash of its
    path. The publisher is the name of its folder and ``arrived_at`` its modification time;
    ``written_at`` and ``lang`` are unknown and null. A missing folder raises Spark's
    PATH_NOT_FOUND error. Zero-byte files have an empty body, invalid UTF-8
    is replaced rather than raised, and line ends stay as they are.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    )
    empty = empty_files(spark, path, glob).withColumn("content", F.lit(b""))
    files = files.select(empty.columns).unionByName(empty)
    name = F.regexp_extract("path", r"([^/]+)\.[^./]*$", 1)
    digits = r"^\d{1,18}$" if id_base == 10 else r"^[0-9A-Fa-f]{1,15}$"
    return files.select(
        F.when(name.rlike(digits), F.conv(name, id_base, 10).cast("bigint"))
        .otherwise(F.xxhash64("path"))
        .alias("article_id"),
        F.col("path").alias("file_path"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("publisher"),
        F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("timestamp").alias("written_at"),
        F.col("modificationTime").alias("arrived_at"),
    )
