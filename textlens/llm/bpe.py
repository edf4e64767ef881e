"""Byte-level BPE by speculation: propose greedily, verify neighbours, merge only what fails.

For each new word, the longest vocabulary entry that fits is taken again and
again. Such a split is the one that BPE merging gives exactly when every two
neighbouring tokens are compatible: merging their bytes would never join
anything across the border between them. NumPy tests all borders of a batch of
words at once, and only words with an incompatible border are merged rank by rank.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.chunks import BYTE_LETTERS, LONG_CHUNK, ChunkEncoder
from textlens.session import ship_package

# The word pattern of the byte-level vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Distinct words that no space precedes, remembered by one Python worker before it starts afresh.
REMEMBERED_MARKS = 50_000
# Words of up to so many bytes are merged by looking at all pairs for each merge.
SCANNED_BYTES = 100
_GONE = -1
_NEVER = 1 << 30
_NO_MERGE = (_NEVER, 0)


class SpeculativeBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers JSON form."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)
        byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        ids = model["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in model.get("added_tokens") or []}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.pieces = [b""] * size
        for letters, i in ids.items():
            self.pieces[i] = bytes(map(byte_of.__getitem__, letters))
        for content, i in self.special.items():
            self.pieces[i] = content.encode()
        self._byte_ids = [ids[BYTE_LETTERS[byte]] for byte in range(256)]

        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["model"]["merges"]]
        self._merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        # How each token came about: its rank (below all merges for bytes) and its two halves.
        self._rank = np.full(size, -1, np.int64)
        self._left, self._right = np.arange(size), np.arange(size)
        for (a, b), (rank, merged) in reversed(self._merges.items()):
            self._rank[merged], self._left[merged], self._right[merged] = rank, a, b
        keys = np.array([a * size + b for a, b in self._merges], np.int64)
        order = np.argsort(keys)
        self._pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.arange(len(keys))[order], _NEVER)
        self._size = size

        special = set(self.special.values())
        # Entries that merging their own bytes doesn't give can't be proposed.
        self._entries = {
            piece: i for i, piece in enumerate(self.pieces) if piece and i not in special and self.merge(piece) == [i]
        }
        # For each start of three bytes, the lengths of its entries, longest first.
        lengths: dict[bytes, set[int]] = {}
        for piece in self._entries:
            lengths.setdefault(piece[:3], {2, 1}).add(len(piece))
        self._lengths = {start: sorted(found, reverse=True) for start, found in lengths.items()}
        self._split_special = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self._marks: dict[str, bytes] = {}
        self._chunks = ChunkEncoder(self._encode_chunks)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word by exact merging, lowest rank first, leftmost on ties."""
        ids = [self._byte_ids[byte] for byte in word]
        if len(ids) > SCANNED_BYTES:
            return self._merge_long(ids)
        find = self._merges.get
        ranks = [find(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) is not _NO_MERGE:
            i = ranks.index(best)
            ids[i : i + 2] = [best[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), _NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for a long word: a heap finds the next merge, and merged neighbours are linked."""
        find, end = self._merges.get, len(ids)
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(*found, i, ids[i], ids[i + 1]) for i in range(end - 1) if (found := find((ids[i], ids[i + 1])))]
        heapify(heap)
        while heap:
            _, merged, i, one, other = heappop(heap)
            j = right[i]
            # Either token may have been merged since the pair was noted.
            if ids[i] != one or j == end or ids[j] != other:
                continue
            ids[i], ids[j], right[i] = merged, _GONE, right[j]
            if right[i] < end:
                left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < end and (found := find((ids[a], ids[b]))):
                    heappush(heap, (*found, a, ids[a], ids[b]))
        return [i for i in ids if i != _GONE]

    def propose(self, word: bytes) -> list[int]:
        """The ids of one word by taking the longest entry each time."""
        find, lengths, at, size, ids = self._entries.get, self._lengths, 0, len(word), []
        while at < size:
            for length in lengths.get(word[at : at + 3], (2, 1)):
                if at + length <= size and (found := find(word[at : at + length])) is not None:
                    break
            ids.append(found)
            at += length
        return ids

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between each left and right token as it is.

        Goes back in time: the younger of the two tokens at a border is undone,
        which shows its half that touched the border before. A merge across the
        border that ranks before the undone one would have come first.
        """
        a, b = np.array(left, np.int64), np.array(right, np.int64)
        before = np.full(len(a), _NEVER)
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * self._size + y
            at = np.searchsorted(self._pair_keys, key)
            joined = np.where(self._pair_keys[at] == key, self._pair_ranks[at], _NEVER) < before[open_]
            good[open_[joined]] = False
            age_x, age_y = self._rank[x], self._rank[y]
            undo_x = age_x > age_y
            # On equal ranks the leftmost merge comes first: the right token's own
            # merge waits for one across the border, the left token's does not.
            before[open_] = np.where(undo_x, age_x, age_y + 1)
            a[open_] = np.where(undo_x, self._right[x], x)
            b[open_] = np.where(undo_x, y, self._left[y])
            open_ = open_[~joined & (np.maximum(age_x, age_y) >= 0)]
        return good

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct words: proposals, one check of all borders, merging where it fails."""
        raw = [word.encode() for word in words]
        proposed = [self.propose(word) for word in raw]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        ids = np.fromiter((i for one in proposed for i in one), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(proposed)), lengths)
        borders = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(ids[borders] * self._size + ids[borders + 1], return_inverse=True)
        good = self.compatible(pairs // self._size, pairs % self._size)[place]
        for i in np.unique(owner[borders[~good]]).tolist():
            proposed[i] = self.merge(raw[i])
        return proposed

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if len(self._marks) > REMEMBERED_MARKS:
            self._marks.clear()
        split = [self._split(chunk) for chunk in chunks]
        recall, marks = self._chunks.recall, self._marks
        # A word behind a space may be known as a chunk of its own.
        known = {
            word: recall(word) if word[0] == " " else marks.get(word) for word in {word for words in split for word in words}
        }
        new = [word for word, ids in known.items() if ids is None]
        for word, ids in zip(new, self.encode_words(new)):
            known[word] = array("I", ids).tobytes()
            if word[0] != " " and len(word) <= LONG_CHUNK:
                marks[word] = known[word]
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _split(self, chunk: str) -> list[str]:
        if self._split_special is None or not self._split_special.search(chunk):
            return WORDS.findall(chunk)
        words = []
        for part in self._split_special.split(chunk):
            if part in self.special:
                self._marks[part] = array("I", [self.special[part]]).tobytes()
                words.append(part)
            else:
                words += WORDS.findall(part)
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts."""
        return [np.frombuffer(ids, "<u4") for ids in self._chunks.encode(texts)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> SpeculativeBpe:
    """One encoder for each Python worker, whose remembered words outlive a task."""
    return SpeculativeBpe(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text.

    Columns: key, ids (array of int). Null texts count as empty and give no ids.
    Repeated rows give repeated results.
    """

    def listed(bpe: SpeculativeBpe, ids: np.ndarray) -> tuple[np.ndarray]:
        return (ids.astype(np.int32),)

    return _over_texts(docs, tokenizer_json, key, text, "ids array<int>", listed, [pa.list_(pa.int32())])


def decode_ids(encoded: DataFrame, tokenizer_json: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts of encoded documents; null ids give a null text. Columns: key, text."""
    spark = encoded.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)
    kind = encoded.schema[key].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if row is None else bpe.decode(row) for row in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["key", "text"])

    named = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return named.mapInArrow(decode, f"key {kind}, text string").withColumnRenamed("key", key)


def round_trip_digests(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every whole text, keeping digests instead of ids and texts.

    Columns: key, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text). Null texts count as empty.
    """

    def digest(bpe: SpeculativeBpe, ids: np.ndarray) -> tuple[int, str, str]:
        ids = ids.tolist()
        listed, decoded = ",".join(map(str, ids)), bpe.decode(ids)
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return _over_texts(
        docs,
        tokenizer_json,
        key,
        text,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        digest,
        [pa.int64(), pa.string(), pa.string()],
    )


def _over_texts(docs, tokenizer_json, key, text, columns, result, types) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                encoded = bpe.encode([value or "" for value in part.column(1).to_pylist()])
                rows = [result(bpe, ids) for ids in encoded]
                made = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *made], ["key", *(c.split(" ")[0] for c in columns.split(", "))]
                )

    kind = docs.schema[key].dataType.simpleString()
    applied = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        apply, f"key {kind}, {columns}"
    )
    return applied.withColumnRenamed("key", key)
