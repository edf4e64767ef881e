"""Join of documents by the Jaccard similarity of their word n-grams.

Documents are first partitioned into clusters of similar ones by MinHash
signatures. Within a cluster, a matrix of tokens and groups holds the union of the
tokens of each bounded group. The tokens that a document shares with a union
bound what it can share with any member, so only groups that could hold a
partner are opened, and their members are compared exactly.

Two documents at the threshold share a signature band except with a
probability of about 1e-8, and more similar ones even less often.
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

WORDS = 5
# Linked when 100 * intersection >= LEAST_PERCENT * union.
LEAST_PERCENT = 75
BANDS, BAND_HASHES = 48, 4
# Shingles of a group that one cell holds twice at most; a document counts as 100 more.
GROUP_SHINGLES = 300_000
# Bits of the map that tells which texts are read again: 8 MB, however many documents there are.
MAP_BITS = 1 << 26

_draw = np.random.default_rng(5)
_BYTE_VALUES = _draw.integers(1, 1 << 63, 256, np.uint64)
# Upper-case ASCII letters hash like lower-case ones; white space marks where words end.
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = _draw.integers(0, 1 << 31, (1, BANDS * BAND_HASHES), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, (1, BANDS * BAND_HASHES), np.uint32)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


def _powers(count: int, base: np.uint64) -> np.ndarray:
    powers = np.full(count, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A text with fewer words than a shingle has one, its whole sequence. Without words it has none.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Words hash as sums of byte values times powers of an odd base that start anew at each word.
    lengths = ends - starts
    powers = _powers(int(lengths.max()), _BASE)
    inside = ~space
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashed = _mix(np.add.reduceat(_BYTE_VALUES[data[inside]] * powers[place], np.cumsum(lengths) - lengths))
    size = min(words, len(hashed))
    found = np.full(len(hashed) - size + 1, np.uint64(size))
    for i in range(size):
        found = found * _BASE + hashed[i : len(hashed) - size + 1 + i]
    return np.unique(_mix(found))


def signature(tokens: np.ndarray) -> np.ndarray:
    """The MinHash values of a set, BANDS * BAND_HASHES of them."""
    low = (tokens >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(_FACTORS.shape[1], np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 256):
        np.minimum(least, (low[at : at + 256] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def _bands(values: np.ndarray) -> np.ndarray:
    """One 64-bit bucket for each band of a signature."""
    grouped = values.reshape(BANDS, BAND_HASHES).astype(np.uint64)
    buckets = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_HASHES):
        buckets = _mix(buckets * _BASE + grouped[:, i])
    return buckets.view(np.int64)


def _equal_share(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (others == one).mean(axis=1)


def compare_sets(queries: list[bytes], members: list[bytes]) -> np.ndarray:
    """Which query sets link with which members of one group."""
    rows = [np.frombuffer(data, np.uint64) for data in queries]
    columns = [np.frombuffer(data, np.uint64) for data in members]
    sizes = np.array([len(tokens) for tokens in columns])
    tokens, owner = np.concatenate(columns), np.repeat(np.arange(len(columns)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    union, first = np.unique(tokens, return_index=True)
    ends = np.append(first[1:], len(tokens))
    linked = np.zeros((len(rows), len(columns)), bool)
    for i, query in enumerate(rows):
        at = np.minimum(np.searchsorted(union, query), len(union) - 1)
        at = at[union[at] == query]
        if 100 * len(at) < LEAST_PERCENT * max(len(query), sizes.min()):
            continue  # no member can share enough
        counts = ends[at] - first[at]
        places = np.repeat(first[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owner[places], minlength=len(columns))
        linked[i] = 100 * shared >= LEAST_PERCENT * (len(query) + sizes - shared)
    return linked


def likely_in(rows: DataFrame, wanted: DataFrame, key: str, rest: bool = False) -> DataFrame:
    """The rows whose key is in ``wanted``, and some others; a join then need not shuffle the ``rest``.

    Each wanted key sets one of MAP_BITS bits. The map is broadcast in pieces of 4 KB. More keys than
    it has room for only let more of the other rows pass.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS))
    piece, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    pieces = wanted.groupBy(piece.alias("piece")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    if rest:
        joined = rows.join(F.broadcast(pieces), piece == F.col("piece"), "left")
        return joined.where(~F.coalesce(is_set, F.lit(False))).select(rows.columns)
    return rows.join(F.broadcast(pieces), piece == F.col("piece")).where(is_set).select(rows.columns)


def join_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of near-duplicate documents for every document.

    Columns: key, n_shingles, component_id (the smallest key that links
    reach, itself included). Texts that are null or without words have no
    shingles and link with nothing. Keys must be integers. Rows that repeat a key are
    returned as often as they come.
    """
    ship_package(docs.sparkSession)
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                tokens = shingles(value.as_py())
                digest = int(np.bitwise_xor.reduce(_mix(tokens * _BASE))) if len(tokens) else 0
                values = signature(tokens) if len(tokens) else None
                rows.append(
                    (
                        len(tokens),
                        int(np.uint64(digest).view(np.int64)),
                        None if values is None else values.astype(np.uint8).tobytes(),
                        None if values is None else _bands(values),
                    )
                )
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(column), kind) for column, kind in zip(zip(*rows), kinds))],
                ["id", "n_shingles", "set", "vector", "bands"],
            )

    sketched = stored(
        named.mapInArrow(sketch, "id long, n_shingles long, set long, vector binary, bands array<long>"), "sketches"
    )
    # Equal sets need comparing once: each is known by its digest and stands in one document.
    first = stored(
        sketched.where("n_shingles > 0 and id is not null")
        .groupBy("set")
        .agg(F.min("id").alias("id"), F.min_by(F.struct("n_shingles", "vector", "bands"), "id").alias("sketch"))
        .select("set", "id", "sketch.*"),
        "first_sketches",
    )
    members = first.select(F.explode("bands").alias("bucket"), F.col("set").alias("id"))
    # A set that is half like a leader and a partner of 0.75 share a quarter with it at
    # least. The lower bounds leave room for what an estimate may be off.
    loose = leader_links(
        shared_buckets(members), first.select(F.col("set").alias("id"), "vector"), "u1", _equal_share, 0.5, 0.15
    )
    clusters = connected(loose).withColumnsRenamed({"id": "set", "component": "cluster"})
    chosen = stored(
        clusters.join(first.select("set", "id", "n_shingles"), "set").select("set", "id", "cluster", "n_shingles"),
        "clusters",
    )

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingles(value.as_py()).tobytes() for value in batch.column(4)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(packed, pa.binary())], ["id", "cluster", "weight", "copies", "payload"]
            )

    items = (
        likely_in(named, chosen, "id")
        .join(chosen, "id")
        .select("set", "cluster", (F.col("n_shingles") + 100).alias("weight"), F.lit(1).cast("long"), "text")
        .mapInArrow(sets_of, "id long, cluster long, weight long, copies long, payload binary")
    )
    links = in_cells(items, GROUP_SHINGLES, compare_sets).select(F.col("id").alias("a"), F.col("root").alias("b"))
    classes = connected(links).withColumnsRenamed({"id": "set", "component": "class"})
    least = (
        first.select("set", F.col("id").alias("least_id"))
        .join(classes, "set", "left")
        .withColumn("class", F.coalesce("class", "set"))
    )
    named_classes = least.groupBy("class").agg(F.min("least_id").alias("component_id"))
    by_set = least.join(named_classes, "class").select("set", "component_id")
    with_set = sketched.withColumn("set", F.when(F.col("n_shingles") > 0, F.col("set")))
    return with_set.join(by_set, "set", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
