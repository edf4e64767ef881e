"""Stored stages: each step's result as a table, so a later step can rerun alone.

A stage is a Parquet folder ``{root}/{name}``. Writing replaces the stage;
reading a stage that was never written is an error (Spark's PATH_NOT_FOUND),
as a rerun must not silently start from nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stage_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_stage(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as stage ``name`` below ``root``, replacing an earlier one."""
    path = stage_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_stage(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read stage ``name``; raises when it does not exist."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(stage_path(root, name))


def finished_versions(spark: SparkSession, root: str, done: str = "_SUCCESS") -> list[str]:
    """The finished versions below ``root``, oldest first (see ``versions``)."""
    return [f"{root}/v={number}" for number, finished in sorted(_versions(spark, root, done).items()) if finished]


def versions(spark: SparkSession, root: str, done: str = "_SUCCESS") -> tuple[str | None, str]:
    """The latest finished version below ``root``, if there is one, and the folder for the next.

    A version is a folder ``v=N``, finished once it holds the file ``done``. A run that
    writes a new version and dies half-way leaves the one before it in force.
    """
    numbers = _versions(spark, root, done)
    finished = [number for number, is_finished in numbers.items() if is_finished]
    latest = f"{root}/v={max(finished)}" if finished else None
    return latest, f"{root}/v={max(numbers, default=-1) + 1}"


def _versions(spark: SparkSession, root: str, done: str) -> dict[int, bool]:
    """Whether each version below ``root`` is finished."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    folder = new_path(root)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath() for status in system.listStatus(folder)] if system.exists(folder) else []
    return {int(path.getName()[2:]): system.exists(new_path(path, done)) for path in found if path.getName().startswith("v=")}


def write_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON Lines, replacing earlier output; null fields are written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path
