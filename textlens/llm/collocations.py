"""Find phrases whose words stand together far more often than their parts would suggest.

Every shard of the corpus gets an FM-index over word numbers: the Burrows-Wheeler
transforms of its text and of its reversed text. A phrase is an interval in both.
The words before it are read off the first transform and the words after it
off the second, with their counts, so phrases grow at either end without another
look at the text. Counts are summed across the shards after each word that phrases
grow by, and only phrases made of frequent ones grow on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.llm.stored import stored
from textlens.session import ship_package

LONGEST = 3
# Words of one shard, about; a longer text makes a longer shard.
SHARD_WORDS = 1 << 20
# Places of an index that are looked at together.
BLOCK_PLACES = 1 << 18
# Bits of the map of frequent phrases: 16 for each, but 64 MB in all at most. With more phrases
# than that, the map lets more rare ones pass, which the sums then drop.
PHRASE_BITS, MOST_BITS = 16, 1 << 29

# ASCII letters in lower case, marks and line ends as full stops, tabs as spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")


class ShardText:
    """Texts of one language as word numbers; 0 stands before, between and after their pieces."""

    def __init__(self):
        self._numbers = defaultdict(count().__next__)
        self._numbers[b"."]
        self._parts = [np.zeros(1, np.int64)]

    def add(self, text: str) -> int:
        words = text.encode().translate(_PLAIN).replace(b".", b" . ").split()
        self._parts.append(np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words)))
        self._parts.append(self._parts[0])
        return len(words)

    def index(self) -> tuple[str, bytes, bytes, bytes]:
        """The distinct words in order of their numbers, their hashes, and the transforms of the text and of its reverse."""
        numbers = np.concatenate(self._parts)
        words = b" ".join(self._numbers).decode()
        halves = [np.fromiter(map(crc32, spelled), np.uint64) for spelled in (self._numbers, (w[::-1] for w in self._numbers))]
        hashes = halves[0] << np.uint64(32) | halves[1]
        return words, hashes.tobytes(), _transform(numbers).tobytes(), _transform(numbers[::-1]).tobytes()


def _transform(numbers: np.ndarray) -> np.ndarray:
    """The number before every place, the places in the order of the two numbers that start there."""
    pairs = numbers * (numbers.max() + 1) + np.append(numbers[1:], 0)
    return numbers[np.argsort(pairs, kind="stable") - 1].astype(np.int32)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all intervals, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _follow(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    mixed = (phrases ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


class PhraseMap:
    """Tells frequent phrases by one bit for their hash; some rare ones look frequent."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits

    @classmethod
    def of(cls, hashes: DataFrame) -> PhraseMap:
        size = 1 << 15
        while size < min(PHRASE_BITS * hashes.count(), MOST_BITS):
            size *= 2
        place = F.pmod("hash", F.lit(size)) + 1
        pieces = hashes.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
        )
        bits = np.zeros((size >> 15, 1 << 12), np.uint8)
        for row in pieces.collect():  # MOST_BITS at most
            bits[row.piece - 1] = np.frombuffer(row.bits, np.uint8)
        return cls(bits.ravel())

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = (hashes % np.uint64(8 * len(self._bits))).astype(np.int64)
        return self._bits[place >> 3] >> (place & 7) & 1 == 1


class ShardIndex:
    """The phrases of one shard and language as intervals of its index."""

    def __init__(self, lang: str, hashes: bytes, before: bytes, after: bytes, words: str = ""):
        self._words = words
        self._hashes = np.frombuffer(hashes, np.uint64)
        self._start = np.uint64(crc32(lang.encode()))
        self._before, self._after = np.frombuffer(before, np.int32), np.frombuffer(after, np.int32)
        self._sizes = np.bincount(self._before, minlength=len(self._hashes))
        self._starts = np.cumsum(self._sizes) - self._sizes

    def _extend(self, transform: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Every word next to each interval, in blocks of intervals.

        Gives (interval, word, how often it is there, how many smaller words are next to the interval).
        """
        ends = np.cumsum(sizes)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, BLOCK_PLACES)))
        for low, high in zip(cuts, [*cuts[1:], len(sizes)]):
            own = sizes[low:high]
            owner = np.repeat(np.arange(low, high), own)
            keys = np.sort(owner * len(self._hashes) + transform[_ranges(starts[low:high], own)])
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            interval, word = np.divmod(keys[first], len(self._hashes))
            before = (ends - sizes)[interval] - (ends - sizes)[low]
            yield interval, word, np.diff(first, append=len(keys)), first - before

    def phrases(self, length: int, frequent: list[PhraseMap]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Phrases of ``length`` words whose shorter parts look frequent: (words in columns, hashes, counts), in blocks.

        ``frequent`` has a map for each shorter length.
        """
        single = _follow(self._start, self._hashes)
        if length == 1:
            yield np.arange(1, len(single))[None], single[1:], self._sizes[1:]
            return
        able = frequent[0].has(single)
        able[0] = False
        ends, grown = np.flatnonzero(able), []
        # To the left: the words before each frequent word.
        for owner, first, sizes, smaller in self._extend(self._before, self._starts[ends], self._sizes[ends]):
            kept = able[first]
            first, last, sizes, smaller = first[kept], ends[owner[kept]], sizes[kept], smaller[kept]
            hashes = _follow(single[first], self._hashes[last])
            if length == 2:
                yield np.stack([first, last]), hashes, sizes
            else:
                grown.append(np.stack([first, last, sizes, smaller])[:, frequent[1].has(hashes)])
        if not grown:
            return

        # To the right: the words after each frequent pair. The pairs that end in a word lie
        # within its interval of the reversed text, in the order of their first words.
        first, last, sizes, smaller = np.concatenate(grown, axis=1)
        pairs = np.sort(first * len(single) + last)
        for owner, third, counts, _ in self._extend(self._after, self._starts[last] + smaller, sizes):
            wanted = last[owner] * len(single) + third
            kept = pairs[np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)] == wanted
            one, two, three = first[owner[kept]], last[owner[kept]], third[kept]
            hashes = _follow(_follow(single[one], self._hashes[two]), self._hashes[three])
            yield np.stack([one, two, three]), hashes, counts[kept]

    def spell(self, columns: np.ndarray) -> pa.Array:
        words = pa.array(self._words.split(" "))
        return pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in columns), " ")


@contextmanager
def _rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """While this is open, Python gets so many rows at once instead of thousands, which bounds its memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def index_shards(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One index for each language of every shard: lang, words, hashes, before, after."""
    ship_package(docs.sparkSession)
    names = ["lang", "words", "hashes", "before", "after"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = defaultdict(ShardText), 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                size += shard[lang.as_py()].add(text.as_py())
                if size >= SHARD_WORDS:
                    yield from closed(shard)
                    shard, size = defaultdict(ShardText), 0
        yield from closed(shard)

    def closed(shard: dict[str, ShardText]) -> Iterator[pa.RecordBatch]:
        for lang, texts in shard.items():
            yield pa.RecordBatch.from_pylist([dict(zip(names, (lang, *texts.index())))], schema)

    schema = pa.schema([(name, pa.string() if name in ("lang", "words") else pa.binary()) for name in names])
    named = docs.select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    with _rows_at_once(docs.sparkSession, 200):
        indexes = named.mapInArrow(build, "lang string, words string, hashes binary, before binary, after binary")
        return stored(indexes, "phrase_indexes", large_rows=True)


def frequent_phrases(shards: DataFrame, least: int) -> DataFrame:
    """All phrases of up to three words that occur ``least`` times in their language: lang, phrase, length, n.

    The empty phrase counts a language's words. For each length, hashes are summed first, by their lower half, which is
    all that a ``PhraseMap`` looks at. Only phrases whose hash is frequent are then spelled out and summed
    exactly, so most phrases travel as one small number.
    """
    spark = shards.sparkSession
    maps: list[PhraseMap] = []
    found = None
    unspelled = shards.select("lang", "hashes", "before", "after")
    for length in range(1, LONGEST + 1):
        hashed = unspelled.mapInArrow(_hashed_counts(spark, length, maps), "hash int, n long").groupBy("hash")
        with _rows_at_once(spark, 1):
            hashes = stored(hashed.agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash"), "phrase_hashes")
        maps.append(PhraseMap.of(hashes))
        spelled = shards.select(*unspelled.columns, "words").mapInArrow(_spelled_counts(spark, length, maps), "lang string, phrase string, n long")
        counted = spelled.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        with _rows_at_once(spark, 1):
            counted = stored(counted.withColumn("length", F.lit(length)), "frequent_phrases")
        found = counted if found is None else found.unionByName(counted)
    return found


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, ShardIndex]]:
    for batch in batches:
        for row in range(batch.num_rows):
            lang, *index = (column[row].as_py() for column in batch.columns)
            yield lang, ShardIndex(lang, *index)


def _hashed_counts(spark: SparkSession, length: int, maps: list[PhraseMap]):
    shared = spark.sparkContext.broadcast(list(maps))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, index in _indexes(batches):
            for _, hashes, counts in index.phrases(length, shared.value):
                for at in range(0, len(hashes), 1 << 15):
                    part = slice(at, at + (1 << 15))
                    made = [pa.array(hashes[part].astype(np.uint32).view(np.int32)), pa.array(counts[part], pa.int64())]
                    yield pa.RecordBatch.from_arrays(made, ["hash", "n"])

    return count


def _spelled_counts(spark: SparkSession, length: int, maps: list[PhraseMap]):
    shared = spark.sparkContext.broadcast(list(maps))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, index in _indexes(batches):
            words = 0
            for columns, hashes, counts in index.phrases(length, shared.value):
                words += int(counts.sum())
                kept = shared.value[length - 1].has(hashes)
                yield made(lang, index.spell(columns[:, kept]), counts[kept])
            if length == 1:
                yield made(lang, pa.array([""]), np.array([words]))

    def made(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    return count


def mine_phrases(
    docs: DataFrame,
    least: int = 10,
    covered_percent: int = 50,
    most: int = 2000,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``most`` strongest phrases of two and three words in each language.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times. Its
    score is a * a / (l * r) in millionths, for the cut where that is least. A phrase is left out when a
    longer one that holds it occurs ``covered_percent`` as often. Columns: lang, rank,
    phrase, a, l, r, n (words of the language) and score. Texts are taken in lower case (ASCII) and split at
    marks and line ends. Null texts count as empty, and a null language as ``und``. Repeated rows count as often as they come.
    """
    counts = frequent_phrases(index_shards(docs, text, lang), least)
    phrases = counts.where("length > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")

    def part(start, size):
        return F.array_join(F.slice(words, start, size), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length")).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("1000000 * cast(a as decimal(16,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(19,0)) * r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    held = phrases.where(F.col("length") > 2).select(
        "lang", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"), F.col("a").alias("longer")
    )
    weakest = weakest.join(held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
    strong = weakest.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = strong.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    total = counts.where("length = 1 and phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("place").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
