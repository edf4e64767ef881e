"""Neighbour values in key order that survive a hot key.

A window over one key sends all of its rows to one task. Here the rows are first
range-partitioned by key and order, so a hot key is cut into many blocks, and the
windows run over (key, block). Only keys cut into several blocks need values from
another block. There are at most two such blocks in each partition, so
they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.session import work_dir


def scan_in_order(
    rows: DataFrame,
    key: str,
    order: list[str],
    lead: tuple[str, ...] = (),
    lag: tuple[str, ...] = (),
    carry: tuple[str, str, str] | None = None,
    number: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` plus values of their neighbours of the same ``key``, by ``order``, which must be unique within it.

    ``lead`` adds ``next_<c>``, column ``c`` of the next row, and ``lag`` adds ``prev_<c>``, that of the
    row before. ``carry`` (flag, value, name) adds ``name``, the value of the latest earlier row whose
    flag is true, and ``name_found``, which tells a null value from no such row. ``number`` names a column for
    the row's place within its key, from 1. Keys must not be null.
    """
    spark = rows.sparkSession
    work_dir(spark)  # the checkpoint needs the shared folder registered
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, since another run could cut the blocks elsewhere.
    blocks = rows.repartitionByRange(parts, key, *order).withColumn("_block", F.spark_partition_id()).checkpoint()
    flag, value, name = carry or (None, None, None)
    place = F.struct(*order)
    ahead, behind = F.struct(*lead, F.lit(1).alias("_")), F.struct(*lag, F.lit(1).alias("_"))
    flagged = F.when(F.col(flag), F.struct(F.col(value).alias("v"))) if carry else F.lit(None).cast("struct<v:int>")

    ends = blocks.groupBy(key, "_block").agg(
        F.min_by(ahead, place).alias("first"),
        F.max_by(behind, place).alias("last"),
        F.max_by(flagged, F.when(flagged.isNotNull(), place)).alias("flagged"),
        F.count("*").alias("rows"),
    )
    of_key = Window.partitionBy(key).orderBy("_block")
    earlier_blocks = of_key.rowsBetween(Window.unboundedPreceding, -1)
    outside = ends.select(
        key,
        "_block",
        F.lead("first").over(of_key).alias("_after"),
        F.lag("last").over(of_key).alias("_before"),
        F.last("flagged", ignorenulls=True).over(earlier_blocks).alias("_carried"),
        F.sum("rows").over(earlier_blocks).alias("_rows"),
    ).where("_after is not null or _before is not null")

    in_block = Window.partitionBy(key, "_block").orderBy(*order)
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    near = (
        blocks.join(F.broadcast(outside), [key, "_block"], "left")
        .withColumn("_after", F.coalesce(F.lead(ahead).over(in_block), "_after"))
        .withColumn("_before", F.coalesce(F.lag(behind).over(in_block), "_before"))
        .withColumn("_carried", F.coalesce(F.last(flagged, ignorenulls=True).over(earlier), "_carried"))
    )
    found = [F.col("_carried.v").alias(name), F.col("_carried").isNotNull().alias(f"{name}_found")] if carry else []
    if number:
        place_in_key = F.row_number().over(in_block) + F.coalesce("_rows", F.lit(0))
        near = near.withColumn("_place", place_in_key)
        found.append(F.col("_place").alias(number))
    return near.select(
        *rows.columns,
        *(F.col("_after")[c].alias(f"next_{c}") for c in lead),
        *(F.col("_before")[c].alias(f"prev_{c}") for c in lag),
        *found,
    )
