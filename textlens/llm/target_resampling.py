"""Draw the documents that are most like a target collection, by importance resampling.

Texts are described by hashed runs of one and two words. A feature's gain is the
log of how much more common its bucket is in the target than in the raw
documents, and a document's weight is the mean gain of its features. Gumbel noise
drawn from the document's key turns the highest sums of weight and noise into a
sample without replacement, in which likelier documents come more often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from textlens.llm.stored import stored
from textlens.session import ship_package

BUCKETS = 10_000
# What separates words: all ASCII characters but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Gains and scores are whole thousandths of a natural-log unit.
UNIT = 1000


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buckets of all features, positions of their texts, words of each text); null texts have none."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    found = pc.greater(pc.binary_length(words), 0)  # a separator at an end leaves an empty string
    coded = words.filter(found).dictionary_encode()
    owner = owner.filter(found).to_numpy()
    index = coded.indices.to_numpy().astype(np.int64)
    distinct = [word.encode() for word in coded.dictionary.to_pylist()]
    single = np.fromiter(map(crc32, distinct), np.int64, len(distinct))

    # A pair's checksum goes on from that of its first word and the space.
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = pa.array(index[inside] * len(distinct) + index[inside + 1]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(distinct), 1))
    begun = [crc32(b" ", checksum) for checksum in single.tolist()]
    ends = map(distinct.__getitem__, second.tolist())
    double = np.fromiter(map(crc32, ends, map(begun.__getitem__, first.tolist())), np.int64, len(first))

    buckets = np.concatenate([single[index], double[pairs.indices.to_numpy()]]) % BUCKETS
    return buckets, np.concatenate([owner, owner[inside]]), np.bincount(owner, minlength=len(texts))


def encode_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: key, n_words and buckets, the buckets of all features as unsigned 16-bit integers."""
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                buckets, owner, n_words = hashed_features(part.column(1))
                packed = buckets[np.argsort(owner, kind="stable")].astype(np.uint16)
                ends = np.cumsum(np.bincount(owner, minlength=part.num_rows))
                parts = [one.tobytes() for one in np.split(packed, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_words), pa.array(parts, pa.binary())], ["key", "n_words", "buckets"]
                )

    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    encoded = named.mapInArrow(encode, f"key {kind}, n_words long, buckets binary")
    return stored(encoded.withColumnRenamed("key", key), "hashed_features")


def count_features(encoded: DataFrame) -> np.ndarray:
    """How many features of all encoded texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                counts += np.bincount(np.frombuffer(packed.as_py(), np.uint16), minlength=BUCKETS)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["bucket", "n"])

    counted = encoded.select("buckets").mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of the target's share of each bucket over the raw documents', smoothed by one, in whole units."""
    all_raw, all_target = int(raw.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * all_raw / ((s + 1) * all_target) for s, t in zip(raw.tolist(), target.tolist())]
    return np.array([math.floor(UNIT * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_texts(encoded: DataFrame, gains: np.ndarray) -> DataFrame:
    """The encoded texts with n_features and weight, the floored mean gain (0 without features), for their buckets."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(packed.as_py(), np.uint16) for packed in batch.column("buckets")]
            sums = [int(gains.take(buckets).sum()) // max(len(buckets), 1) for buckets in rows]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(map(len, rows), pa.int64()), pa.array(sums, pa.int64())],
                [*batch.schema.names[:2], "n_features", "weight"],
            )

    key = encoded.schema[0]
    return encoded.mapInArrow(
        weigh, StructType([key, *(StructField(name, LongType()) for name in ("n_words", "n_features", "weight"))])
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, the likest to ``target`` most often.

    Columns: key, n_features, weight, score (weight and noise) and rank, which counts the drawn
    documents from 1 by falling score and then by key, and is null for the others.
    Null texts count as empty. Every row of a repeated key is a document of its own
    with the same noise, and null keys share theirs too. Reruns draw the same documents.
    """
    encoded = encode_texts(docs, key, text)
    wanted = encode_texts(target.select(F.lit(0).alias("key"), F.col(text).alias("text")), "key")
    gains = bucket_gains(count_features(encoded), count_features(wanted))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-UNIT * F.log(-F.log((drawn + 0.5) / 2.0**32)))
    scored = stored(weigh_texts(encoded, gains).withColumn("score", F.col("weight") + noise), "resampled_texts")

    # Scores are whole numbers within some ten thousand units, so their counts fit one task at any
    # corpus size, and the noise keeps the documents of one score few.
    able = F.col("n_words") >= least_words
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    quota = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    starts = counts.select(
        "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"), quota.cast("long").alias("quota")
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", able).orderBy(key))
    return scored.join(F.broadcast(starts), "score", "left").select(
        key, "n_features", "weight", "score", F.when(able & (place <= F.col("quota")), place).alias("rank")
    )
