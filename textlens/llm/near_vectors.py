"""Near-duplicate vectors by lattice hashing.

Several random projections take each unit vector to eight dimensions, where the
nearest point of the E8 lattice names its cell. E8 packs eight dimensions as
densely as possible, so its cells are rounder than a grid's and near vectors
share one more often. Each vector also enters the cell of the nearest point of the other half
of the lattice, its likeliest neighbour. Vectors that meet in a cell form
clusters, and the cosine of every pair of a cluster decides on its link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.similar import connected, in_cells, leader_links, shared_buckets
from textlens.llm.stored import stored
from textlens.session import ship_package

LEAST_COSINE = 0.93
TABLES = 12
# Length of the projected unit vectors' lattice step: longer steps make larger cells.
STEP = 1.5
GROUP_VECTORS = 2000


def nearest_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the nearest E8 lattice point and the nearest one of the other half, doubled.

    E8 is the integer points with even sum together with the same points moved by one half.
    """

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        off = x - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(points), even(points - 0.5) + 0.5
    first = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    chosen, other = np.where(first[:, None], whole, half), np.where(first[:, None], half, whole)
    return (2 * chosen).astype(np.int64), (2 * other).astype(np.int64)


def cells_of(units: np.ndarray) -> np.ndarray:
    """Cell numbers of unit vectors: two for each table."""
    draw = np.random.default_rng([7, units.shape[1]])
    factors = draw.integers(1, 1 << 62, 8, np.int64) * 2 + 1
    marks = draw.integers(1, 1 << 62, TABLES, np.int64)
    found = []
    for mark in marks:
        projected = units @ draw.standard_normal((units.shape[1], 8)) / STEP
        for points in nearest_e8(projected):
            mixed = points @ factors ^ mark
            found.append(mixed ^ (mixed >> 31))
    return np.stack(found, axis=1)


def _cosines(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    return others @ vector


def linked_vectors(some: list[bytes], others: list[bytes]) -> np.ndarray:
    """Which vectors of two groups have a cosine of at least ``LEAST_COSINE``, in double precision."""

    def units(group: list[bytes]) -> np.ndarray:
        rows = np.frombuffer(b"".join(group), np.float64).reshape(len(group), -1)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    return units(some) @ units(others).T >= LEAST_COSINE


def link_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Links and classes of near-duplicate vectors with the same label.

    Columns: key, n_links (other vectors linked directly), component_id (the
    smallest key that links reach, itself included) and kept (whether that is its own).
    Vectors that are null, of length zero or with null or non-finite parts, and
    those without label, link with nothing. Vectors of unlike dimensions don't link.
    Keys must be integers.
    """
    ship_package(vectors.sparkSession)
    named = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("string").alias("label"),
        F.col(vector).cast("array<double>").alias("embedding"),
    )
    usable = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    hashed = stored(
        named.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
            "vector", F.when(F.col("usable"), F.xxhash64("label", F.size("embedding"), "embedding"))
        ),
        "vectors",
    )
    # Equal vectors link with each other and with the same others: one stands for all.
    distinct = stored(
        hashed.where("usable")
        .groupBy("vector")
        .agg(
            F.min("id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        ),
        "distinct_vectors",
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(value) for value in batch.column(1)], np.int64)
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                rows = part.column(1).flatten().to_numpy().reshape(-1, length)
                # Scaling by the largest part first keeps extreme lengths finite.
                rows = rows / np.abs(rows).max(axis=1, keepdims=True)
                units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(list(cells_of(units)), pa.list_(pa.int64())),
                        pa.array([row.tobytes() for row in units.astype(np.float32)], pa.binary()),
                        pa.array([row.tobytes() for row in rows], pa.binary()),
                    ],
                    ["id", "cells", "vector", "payload"],
                )

    placed = distinct.select("vector", "embedding").mapInArrow(
        place, "id long, cells array<long>, vector binary, payload binary"
    )
    placed = stored(
        placed.join(distinct.select(F.col("vector").alias("id"), "label", "copies"), "id"), "placed_vectors"
    )
    members = placed.select(
        F.explode("cells").alias("cell"), "id", "label", F.length("vector").alias("length")
    ).select(F.xxhash64("label", "length", "cell").alias("bucket"), "id")
    # 30 degrees to the leader and 21.6 between partners make 51.6 at most.
    loose = leader_links(
        shared_buckets(members.distinct()), placed.select("id", "vector"), "f4", _cosines, 0.867, 0.62
    )
    items = connected(loose).join(placed, "id").select(
        "id", F.col("component").alias("cluster"), F.lit(1).cast("long").alias("weight"), "copies", "payload"
    )
    links = stored(in_cells(items, GROUP_VECTORS, linked_vectors), "vector_links")
    classes = connected(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = (
        distinct.select("vector", "least_id", "copies")
        .join(links.groupBy(F.col("id").alias("vector")).agg(F.sum("n_links").alias("linked")), "vector", "left")
        .join(classes.withColumnRenamed("id", "vector"), "vector", "left")
        .withColumn("class", F.coalesce("component", "vector"))
        .withColumn("n_links", F.coalesce("linked", F.lit(0)) + F.col("copies") - 1)
    )
    least = counted.groupBy("class").agg(F.min("least_id").alias("component_id"))
    found = counted.join(least, "class").select("vector", "n_links", "component_id")
    return (
        hashed.select("id", "vector")
        .join(found, "vector", "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )
