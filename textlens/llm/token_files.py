"""Token ids of a corpus in binary files of fixed-width packed integers.

Every id takes the fewest bits that hold the vocabulary. A file is a header,
blocks of packed ids and a footer with the byte offset of every block and the
first id of every document, so any document or range of ids can be unpacked
on its own with vectorised NumPy steps.

Layout, little-endian: magic ``TIDS``, bits per id, ids per block (two
unsigned 32-bit integers); the blocks; the footer, which is the document keys,
the documents' first ids with the total at the end, and the block offsets with
the end of the last block (signed 64-bit integers); then the number of
documents and of blocks (signed 64-bit integers).
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.llm.chunks import BYTE_LETTERS, ChunkEncoder
from textlens.llm.stored import stored
from textlens.session import run_dir, ship_package

MAGIC = b"TIDS"
HEADER = np.dtype([("magic", "S4"), ("width", "<u4"), ("block", "<u4")])
# Ids per block: a multiple of eight, so that every block starts on a byte.
BLOCK_IDS = 1 << 16
# Stands for a null document key in the footer.
NO_KEY = int(np.iinfo(np.int64).min)


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive ``width``-bit integers, lowest bits first, padded to eight ids."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(groups), width), np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * width, 8)
        value = groups[:, lane] << np.uint64(shift)
        for byte in range(-(-(shift + width) // 8)):
            packed[:, first + byte] |= (value >> np.uint64(8 * byte)).astype(np.uint8)
    return packed.tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, width)
    ids = np.zeros((len(packed), 8), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for lane in range(8):
        first, shift = divmod(lane * width, 8)
        value = np.zeros(len(packed), np.uint64)
        for byte in range(-(-(shift + width) // 8)):
            value |= packed[:, first + byte].astype(np.uint64) << np.uint64(8 * byte)
        ids[:, lane] = (value >> np.uint64(shift)) & mask
    return ids.reshape(-1)[:count]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or an absolute path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class TokenFileWriter:
    """Append documents to one file; memory holds at most one block and the footer."""

    def __init__(self, stream, vocabulary: int, block: int = BLOCK_IDS):
        self._stream, self._width, self._block = stream, bits_for(vocabulary), block
        self._keys: list[int] = []
        self._starts, self._offsets = [0], [HEADER.itemsize]
        self._open = np.zeros(0, np.uint32)
        stream.write(np.array([(MAGIC, self._width, block)], HEADER).tobytes())

    def append(self, key: int, ids: np.ndarray) -> None:
        self._keys.append(key)
        self._starts.append(self._starts[-1] + len(ids))
        self._open = np.concatenate([self._open, ids])
        while len(self._open) >= self._block:
            self._write(self._open[: self._block])
            self._open = self._open[self._block :]

    def _write(self, ids: np.ndarray) -> None:
        data = pack(ids, self._width)
        self._stream.write(data)
        self._offsets.append(self._offsets[-1] + len(data))

    def close(self) -> None:
        if len(self._open):
            self._write(self._open)
        footer = [*self._keys, *self._starts, *self._offsets, len(self._keys), len(self._offsets) - 1]
        self._stream.write(np.array(footer, "<i8").tobytes())
        self._stream.close()


class TokenFile:
    """Random access to a file written by ``TokenFileWriter``."""

    def __init__(self, stream):
        self._stream = stream
        header = np.frombuffer(stream.read_at(HEADER.itemsize, 0), HEADER)[0]
        if header["magic"] != MAGIC:
            raise ValueError("not a token file")
        self.width, self.block = int(header["width"]), int(header["block"])
        end = stream.size()
        documents, blocks = np.frombuffer(stream.read_at(16, end - 16), "<i8")
        size = 8 * (2 * documents + 1 + blocks + 1)
        footer = np.frombuffer(stream.read_at(size, end - 16 - size), "<i8")
        self.keys, self.starts, self.offsets = np.split(footer, [documents, 2 * documents + 1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive) of the file, reading only their blocks."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (stop - 1) // self.block
        begin = int(self.offsets[first])
        data = self._stream.read_at(int(self.offsets[last + 1]) - begin, begin)
        held = unpack(data, self.width, len(data) * 8 // self.width)
        return held[start - first * self.block : stop - first * self.block]

    def runs(self, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray]]:
        """The documents in order as (position, first id, ids); long ones in several runs.

        Neighbouring documents are unpacked together, ``most`` ids at a time.
        """
        total = int(self.starts[-1])
        bounds = self.starts.tolist()
        document = 0
        for begin in range(0, total, most):
            end = min(total, begin + most)
            held = self.ids(begin, end)
            while document < len(self.keys) and bounds[document] < end:
                low, high = max(begin, bounds[document]), min(end, bounds[document + 1])
                yield document, bounds[document], held[low - begin : high - begin]
                if bounds[document + 1] > end:
                    break
                document += 1


def _library_encoder(tokenizer_json: str) -> ChunkEncoder:
    """Encode chunks with the tokenizers library, plain Latin words without its word splitter."""
    import re
    from array import array

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge = tokenizer.model.tokenize
    plain = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)").fullmatch
    ends = {mark: array("I", [token.id for token in merge(mark)]).tobytes() for mark in (".", ",", "")}

    def encode(chunks: list[str]) -> list[bytes]:
        encoded: list[bytes | None] = []
        other = []
        for chunk in chunks:
            if word := plain(chunk):
                body, mark = word.groups()
                # A word before a full stop or comma has often been met without it.
                ids = encoder.recall(body) if mark and body[0] == " " else None
                if ids is None:
                    letters = body.encode().decode("latin-1").translate(BYTE_LETTERS)
                    ids = array("I", [token.id for token in merge(letters)]).tobytes()
                encoded.append(ids + ends[mark])
            else:
                other.append(len(encoded))
                encoded.append(None)
        found = tokenizer.encode_batch_fast([chunks[i] for i in other], add_special_tokens=False)
        for i, one in zip(other, found):
            encoded[i] = array("I", one.ids).tobytes()
        return encoded

    encoder = ChunkEncoder(encode)
    return encoder


def write_token_files(
    docs: DataFrame, tokenizer_json: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode whole texts into token files in ascending ``key`` order; return the manifest.

    Null texts count as empty. ``end_id`` closes every document. Documents are
    range-partitioned by key, so each file follows the one before it. A task
    that runs again writes another file, and the manifest names the files of the tasks
    that counted. Columns: shard (order of the files), path, n_documents,
    n_tokens, start (ids of all files before it). An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "token_files")
    library = spark.sparkContext.broadcast(tokenizer_json)
    vocabulary = 1 + _largest_id(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        encoder = _library_encoder(library.value)
        store, path = open_folder(folder)
        store.create_dir(path)
        path = f"{path}/{uuid.uuid4().hex}.ids"
        writer = TokenFileWriter(store.open_output_stream(path), max(vocabulary, end_id + 1))
        documents = tokens = 0
        while batch is not None:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [value or "" for value in part.column(1).to_pylist()]
                for name, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids = np.append(np.frombuffer(ids, np.uint32), np.uint32(end_id))
                    writer.append(NO_KEY if name is None else name, ids)
                    documents, tokens = documents + 1, tokens + len(ids)
            batch = next(batches, None)
        writer.close()
        row = {"shard": [TaskContext.get().partitionId()], "path": [path]}
        yield pa.RecordBatch.from_pydict(
            row | {"n_documents": [documents], "n_tokens": [tokens]},
            pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]),
        )

    manifest = stored(
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
        .mapInArrow(write, "shard int, path string, n_documents long, n_tokens long"),
        "token_manifest",
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files: key, start (over all files), n_tokens and the crc32 of its ids.

    Null keys come back as null.
    """
    folder = run_dir(manifest.sparkSession, "token_files").rsplit("/", 1)[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(path) as stream:
                    file = TokenFile(stream)
                    sums = np.zeros(len(file.keys), np.int64)
                    for document, _, ids in file.runs():
                        sums[document] = zlib.crc32(ids.astype("<u4").tobytes(), int(sums[document]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.keys, mask=file.keys == NO_KEY),
                        pa.array(file.starts[:-1] + start),
                        pa.array(np.diff(file.starts)),
                        pa.array(sums),
                    ],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    files = manifest.select("path", "start")
    return files.repartition(max(1, manifest.count()), "path").mapInArrow(
        read, "key long, start long, n_tokens long, ids_crc32 long"
    )


def _largest_id(tokenizer_json: str) -> int:
    import json

    stored_form = json.loads(tokenizer_json)
    added = [token["id"] for token in stored_form.get("added_tokens") or []]
    return max([*stored_form["model"]["vocab"].values(), *added])
