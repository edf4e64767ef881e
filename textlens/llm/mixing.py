"""Mix sources to target weights without repeating any source too often.

Targets fill like communicating vessels: every source gets its weight's share
until it reaches its cap (a number of epochs), and what it can't take is shared
by weight among the rest. One level then fits all sources: target = min(cap, level * weight).
The whole repetitions of a target go to every document of the source. The fraction
left over goes to the documents that come first in a seeded order, up to the
one at which the source's total comes nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.bounded import is_small
from textlens.llm.stored import stored
from textlens.llm.words import words

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2
SEED = 17
# Slices of the seeded order that are summed before any document is compared.
SLICES = 4096
# Tasks that share one source when there are too many sources for a broadcast.
SOURCE_SLICES = 64


def fill_targets(
    sources: DataFrame, total: Column, most_epochs: float = MOST_EPOCHS, size: str = "source_size"
) -> DataFrame:
    """Add ``target`` to a table of sources with ``weight`` and size, one row for each source.

    In order of cap / weight, the sources before some point are capped; the
    level that fills the others is the lowest over all such points that covers the
    total. Sources without size or weight get 0.
    """
    cap = F.col(size) * most_epochs
    by_cap = Window.orderBy(F.col(size) / F.col("weight"), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # A point is right as soon as its level leaves its own source below the cap.
    fits = F.when(F.col("_level") * F.col("weight") <= cap, F.col("_level"))
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.max(fits).over(everywhere))
        .withColumn("target", F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap)).cast("double"))
        .drop("_level")
    )


def weigh_sources(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, ordered by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*map(F.lit, weights))
    return sources.withColumn("weight", F.get(listed, place % len(weights)).cast("double"))


def measure(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Key, source and size in words of every document, written once for the steps to come."""
    return stored(docs.select(key, F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size"), *_order(key)), "mix_sizes")


def _order(key: str) -> list[Column]:
    """A document's place in the seeded order, and the slice of the order that holds it."""
    place = F.xxhash64(F.col(key).cast("string"), F.lit(SEED))
    return [place.alias("place"), F.shiftright(place, 64 - SLICES.bit_length() + 1).cast("int").alias("slice")]


def plan_mix(
    sized: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_epochs: float = MOST_EPOCHS,
) -> DataFrame:
    """What the mix takes of each source, from the table that ``measure`` gives.

    Columns: source, source_size, target, whole (repetitions of every document)
    and last_place: documents up to that place in the seeded order are taken once more.
    """
    # Slices are summed first, so a source of any size comes down to few rows.
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = weigh_sources(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights)
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * F.lit(total_share)
    targets = (
        fill_targets(sources.withColumn("_total", total), F.col("_total"), most_epochs)
        .withColumn("whole", F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1))))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source", "source_size", "target", "whole", "rest")
    )
    until = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice"))
    # The slice in which the rest runs out: only its documents are looked at one by one.
    cut = (
        slices.withColumn("until", until)
        .alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("slice_size") <= F.col("rest")))
        .where("rest > 0 and slice_size > 0")
        .select("t.source", "slice", "rest", (F.col("until") - F.col("slice_size")).alias("before"))
    )
    ordered = Window.partitionBy("d.source", "d.slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # A document is taken once more when that leaves the total nearer to the target.
    taken = F.col("before") + F.sum("size").over(ordered) - F.col("size") / 2 <= F.col("rest")
    last = (
        sized.alias("d")
        .join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.slice") == F.col("c.slice")))
        .select("c.source", "d.slice", "place", taken.alias("taken"))
        .groupBy("source")
        .agg(
            # Without a document of its own, the cut falls before the slice.
            F.coalesce(
                F.max(F.when(F.col("taken"), F.col("place"))), F.min("place") - 1
            ).alias("last_place")
        )
    )
    return (
        targets.alias("t")
        .join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .select("t.source", "source_size", "target", "whole", "last_place")
    )


def count_copies(docs: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Add the columns of the plan and ``copies``, how often the mix takes a document.

    ``docs`` needs the column ``place``. A plan of usual size goes to every task, so no
    document moves. Documents of more sources than that meet their plan by source and
    slice, so none of the sources gathers in one task.
    """
    plan = stored(plan.withColumnRenamed("source", "_source"), "mix_plan")
    same = F.col(source).eqNullSafe(F.col("_source"))
    if is_small(plan):
        joined = docs.join(F.broadcast(plan), same)
    else:
        spread = plan.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_SLICES - 1))))
        joined = docs.join(spread, same & (F.pmod("place", F.lit(SOURCE_SLICES)) == F.col("_slice"))).drop("_slice")
    extra = F.coalesce((F.col("place") <= F.col("last_place")).cast("long"), F.lit(0))
    return joined.withColumn("copies", F.col("whole") + extra).drop("_source")


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    Null texts have size 0 and follow their source's repetitions. The same
    table gives the same mix on every run.
    """
    plan = plan_mix(measure(docs, key, source, text)).select("source", "whole", "last_place")
    # Rows travel as structs, so their columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), _order(key)[0])
    counted = count_copies(rows, plan).where("copies > 0")
    return counted.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
