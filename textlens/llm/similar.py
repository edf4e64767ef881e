"""Shared steps of similarity joins: candidate clusters, cells and connected components.

A join first puts items into buckets that similar items are bound to share,
links the members of a bucket loosely (``leader_links``), and takes connected items
as a cluster. Each cluster is then compared exactly in cells of two bounded
groups (``in_cells``). Every pair of a cluster meets in exactly one cell, and
a cell returns one row for each item, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.stored import stored


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows (bucket, id) whose bucket holds at least two different ids."""
    spans = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    return members.join(spans.where("low < high").select("bucket"), "bucket", "left_semi")


def leader_links(
    members: DataFrame,
    items: DataFrame,
    dtype: str,
    likeness: Callable[[np.ndarray, np.ndarray], np.ndarray],
    join: float,
    link: float,
) -> DataFrame:
    """Loose links (a, b) between the members of each bucket and its leaders.

    ``items`` holds (id, vector), the vector as the bytes of ``dtype`` values.
    The members of a bucket stream past its leaders. One that is ``join``-like to no
    leader becomes a leader itself. Every member is connected with all leaders that
    it is ``link``-like to, by one link for those that are connected already. When ``link`` is the least likeness that two items
    can have to the same leader if one is ``join``-like to it and the two
    are as similar as the join asks, similar members end up connected. A bucket
    takes memory for its leaders only.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, count = None, 0
        ids = groups = leaders = np.zeros(0)
        for batch in batches:
            found: set[tuple[int, int]] = set()
            if not batch.num_rows:
                continue
            # Vectors are of one length within a bucket, but not within a batch.
            vectors = [np.frombuffer(value, dtype) for value in batch.column(2).to_pylist()]
            for bucket, item, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), vectors):
                if bucket != current:
                    current, count = bucket, 0
                    # Connected leaders share a group number.
                    ids, groups = np.zeros(4, np.int64), np.zeros(4, np.int64)
                    leaders = np.zeros((4, len(vector)), vector.dtype)
                alike = likeness(vector, leaders[:count]) if count else np.zeros(0)
                near = np.flatnonzero(alike >= link)
                met, first = np.unique(groups[near], return_index=True)
                found.update((item, other) for other in ids[near[first]].tolist() if other != item)
                if len(met) > 1:
                    groups[:count][np.isin(groups[:count], met)] = met[0]
                if not (alike >= join).any():
                    if count == len(ids):
                        ids, groups, leaders = np.tile(ids, 2), np.tile(groups, 2), np.tile(leaders, (2, 1))
                    ids[count], leaders[count] = item, vector
                    groups[count] = met[0] if len(met) else count
                    count += 1
            pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (
        members.join(items, "id")
        .select("bucket", "id", "vector")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "id")
        .mapInArrow(scan, "a long, b long")
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id; a component is named by its smallest id.

    Repeats two steps until nothing changes: each id hands its larger neighbours
    to the smallest one, then its smaller neighbours and itself likewise. That
    shortens chains fast and never lets an id gather a whole component.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links"
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")


def in_cells(items: DataFrame, group_weight: int, compare: Callable[[list, list], np.ndarray]) -> DataFrame:
    """Compare all pairs within each cluster; per id and cell: n_links and root.

    ``items`` holds (id, cluster, weight, copies, payload), where an item that
    stands for several equal ones counts as many ``copies``. A cluster is dealt into
    groups of about ``group_weight``, and every two groups, and each group with itself,
    meet in one cell. ``compare`` gets the payloads of two groups and returns the
    matrix of links. ``root`` is the smallest id that links reach within the cell.
    """
    totals = items.groupBy("cluster").agg(
        F.ceil(F.sum("weight") / group_weight).cast("int").alias("groups"), F.count("*").alias("members")
    )
    dealt = (
        items.join(totals.where("members > 1").drop("members"), "cluster")
        .withColumn("slot", F.pmod(F.xxhash64("id"), F.col("groups")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .select(
            "cluster",
            F.least("slot", "other").alias("one"),
            F.greatest("slot", "other").alias("two"),
            "slot",
            "id",
            "copies",
            "payload",
        )
    )

    def cell(table: pa.Table) -> pa.Table:
        slots, ids = table["slot"].to_numpy(), table["id"].to_numpy()
        payload = table["payload"].to_pylist()
        rows = np.flatnonzero(slots == slots.min())
        columns = rows if slots.min() == slots.max() else np.flatnonzero(slots != slots.min())
        if table["one"][0] != table["two"][0] and columns is rows:  # the other group is empty
            linked = np.zeros((len(rows), len(columns)), bool)
        else:
            linked = compare([payload[i] for i in rows], [payload[i] for i in columns])
        if columns is rows:
            np.fill_diagonal(linked, False)
        counts, roots, copies = np.zeros(len(ids), np.int64), ids.copy(), table["copies"].to_numpy()
        counts[rows] += linked @ copies[columns]
        if columns is not rows:
            counts[columns] += copies[rows] @ linked
        a, b = np.nonzero(linked)
        a, b = rows[a], columns[b]
        while True:
            low = np.minimum(roots[a], roots[b])
            if (roots[a] == low).all() and (roots[b] == low).all():
                break
            np.minimum.at(roots, a, low)
            np.minimum.at(roots, b, low)
        some = counts > 0
        return pa.table({"id": ids[some], "n_links": counts[some], "root": roots[some]})

    return dealt.groupBy("cluster", "one", "two").applyInArrow(cell, "id long, n_links long, root long")
