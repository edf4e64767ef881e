"""Token ids against the tokenizers library, and token files against what went in."""

import hashlib
import io
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from textlens.llm import bpe, token_files
from textlens.llm.queries import read_vocabulary

# Odd texts: white space of all kinds, marks, scripts, and the special token's own string.
TEXTS = [
    None, "", " ", "a", "a  b", "a \n b", "a\n \n b  ", "  lead", "tail \n", "x  <|endoftext|> y<|endoftext|>",
    "\u00a0 \u00a0z", "it's  'S 's we'll", "form\x0c \x1cfeed", "\tif x:\n    y = 1\n\n\n", "日本語 テスト 😀😀 é́",
    "a\u2003 \u2003b", "1234 12½ ²", '"quoted" --- ...  !!!', "aaaaaaaaaaaaaaaaaaa", "word " * 3000, "ﬁ ǅ ſ",
    "a, a. a", "thonblething reheaterst,", "Äußerungen über ciónmente. Déjà",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def expected(vocabulary):
    library = Tokenizer.from_str(vocabulary)
    return [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, key string")


def test_speculative_ids_equal_the_library(docs, vocabulary, expected):
    encoded = bpe.encode_texts(docs, vocabulary)
    ids = {row.doc_id: list(row.ids) for row in encoded.collect()}
    assert [ids[i] for i in range(len(TEXTS))] == expected
    decoded = {row.doc_id: row.text for row in bpe.decode_ids(encoded, vocabulary).collect()}
    assert [decoded[i] for i in range(len(TEXTS))] == [text or "" for text in TEXTS]


def test_long_words(vocabulary):
    """Words of random letters, made up for this test, as the library encodes them and in about linear time."""
    encoder, library, draw = bpe.SpeculativeBpe(vocabulary), Tokenizer.from_str(vocabulary), random.Random(1)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "的一是在人"):
        for size in (99, 101, 150, 5000):
            word = "".join(draw.choices(letters, k=size))
            assert encoder.merge(word.encode()) == library.encode(word, add_special_tokens=False).ids
    started = time.process_time()
    encoder.encode(["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))])
    assert time.process_time() - started < 60


def test_long_chunks_are_not_remembered(vocabulary):
    encoder, draw = bpe.SpeculativeBpe(vocabulary), random.Random(2)
    texts = ["".join(draw.choices("的一是在人有我他这中", k=3000)) for _ in range(20)]
    first = [ids.tolist() for ids in encoder.encode(texts)]
    assert not any(len(key) > 50 for key in [*encoder._marks, *(key[0] for key in encoder._chunks._known if key)])
    assert [ids.tolist() for ids in encoder.encode(texts)] == first


def test_digests(docs, vocabulary, expected):
    rows = {row.doc_id: row for row in bpe.round_trip_digests(docs, vocabulary).collect()}
    for i, ids in enumerate(expected):
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()


def test_token_files_give_back_all_ids_in_key_order(docs, vocabulary, expected):
    manifest = token_files.write_token_files(docs.repartition(3), vocabulary)
    rows = sorted(token_files.read_token_files(manifest).collect())
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        closed = np.array([*ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(closed), zlib.crc32(closed.tobytes()))
        start += len(closed)


def test_empty_table(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_token_files(token_files.write_token_files(none, vocabulary)).count() == 0
    assert bpe.encode_texts(none, vocabulary).count() == 0


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 31])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003).astype(np.uint32)
    assert np.array_equal(token_files.unpack(token_files.pack(ids, width), width, len(ids)), ids)


def test_random_access_to_a_file():
    class Kept(io.BytesIO):
        def close(self):
            pass

    stream, draw = Kept(), np.random.default_rng(1)
    documents = [draw.integers(0, 50257, size).astype(np.uint32) for size in (1, 100, 1, 37, 64)]
    writer = token_files.TokenFileWriter(stream, 50257, block=16)
    for key, ids in enumerate(documents):
        writer.append(key, ids)
    writer.close()
    file = token_files.TokenFile(pa.BufferReader(stream.getvalue()))
    everything = np.concatenate(documents)
    assert file.width == 16
    for start, stop in ((0, 0), (0, 1), (15, 17), (40, 203), (0, len(everything))):
        assert np.array_equal(file.ids(start, stop), everything[start:stop])
    parts = [[] for _ in documents]
    for document, _, ids in file.runs(most=10):
        parts[document] += ids.tolist()
    assert parts == [ids.tolist() for ids in documents]


def test_vocabulary_folder_is_a_parameter():
    assert read_vocabulary(os.environ["TOKENIZER_DIR"]) == read_vocabulary()
