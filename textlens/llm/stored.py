"""Intermediate tables of the operators, written to the cluster's shared folder.

A written table cuts lineage: a later step, or a retry after a lost executor,
reads it again instead of recomputing what produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from textlens.session import run_dir


def stored(df: DataFrame, name: str, *parts: str, large_rows: bool = False) -> DataFrame:
    """``df`` written once as Parquet below the shared folder, in parts by the columns ``parts``, and read back.

    Parquet's writer looks at the size of its buffer only after a hundred rows, and Spark reads thousands at once. Rows
    of several megabytes (``large_rows``) are therefore written and read one at a time, and packed more tightly.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    options = {"parquet.block.row.count.limit": "1", "compression": "zstd"} if large_rows else {}
    df.write.options(**options).partitionBy(*parts).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
