"""Importance resampling, phrase mining and license scans against plain versions of themselves.

All texts are made up for the tests, apart from license wording.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from textlens.llm import collocations, license_scan, target_resampling

SCHEMA = "doc_id long, text string, lang string, score string, rank string"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " .,\n", "Ünï-Cødé 3x3 日本語 text", "a" * 70_000, "one", "a b\x00c\x1cd", "the same words again\t" * 30]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    listed = ["river", "Stone", "deep", "blue", "of", "the", "and", "sea", "salt", "über", "wind"]
    made = []
    for _ in range(400):
        words = [draw.choice(listed) + draw.choice(["", "", ",", ".", "\n"]) for _ in range(draw.randint(1, 60))]
        made.append(" ".join(words).replace("deep", "deep blue"))
    return made + ODD + ODD[:4]


@pytest.fixture(scope="module")
def docs(spark, texts):
    languages = ["en", "en", "en", "de", None]
    rows = [(i, text, languages[i % 5], "s", "r") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [zlib.crc32(run.encode()) % 10_000 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_equals_a_plain_version(spark, docs, texts):
    target = ["the deep blue sea and the wind", None, "salt of the river"]
    raw = Counter(bucket for text in texts for bucket in features(text)[1])
    wanted = Counter(bucket for text in target for bucket in features(text)[1])
    all_raw, all_wanted = sum(raw.values()) + 10_000, sum(wanted.values()) + 10_000
    expected = {}
    for i, text in enumerate(texts):
        words, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_raw / ((raw[b] + 1) * all_wanted))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(drawn))), None]
    able = sorted((i for i, text in enumerate(texts) if len(features(text)[0]) >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[: len(able) // 4]):
        expected[i][3] = rank + 1
    rows = target_resampling.resample(docs, spark.createDataFrame([(text,) for text in target], "text string")).collect()
    assert {row.doc_id: list(row[1:]) for row in rows} == expected and len(rows) == len(texts)


def test_resampling_of_nothing(spark, docs):
    none = docs.where("false")
    assert target_resampling.resample(none, none).count() == 0
    rows = target_resampling.resample(docs.where("text is null"), none).collect()
    assert {(row.weight, row["rank"]) for row in rows} == {(0, None)} and len(rows) == 2


def plain_phrases(texts, languages, least):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in zip(texts, languages):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            counts[lang].update(tuple(piece[i : i + k]) for k in (1, 2, 3) for i in range(len(piece) - k + 1))
    rows = []
    for lang, n in counts.items():
        phrases = {phrase: a for phrase, a in n.items() if len(phrase) > 1 and a >= least}
        covered = {part for phrase, a in phrases.items() for part in (phrase[:2], phrase[1:]) if len(phrase) == 3 and 2 * a >= n[part]}
        ranked = []
        for phrase, a in phrases.items():
            cuts = [(1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in covered:
                ranked.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        rows += [
            (lang, i + 1, phrase.decode(), -a, l, r, words[lang], -score)
            for i, (score, a, phrase, l, r) in enumerate(sorted(ranked))
        ]
    return rows


@pytest.mark.parametrize("shard_words", [50, 1 << 22])
def test_phrases_equal_a_plain_version(docs, texts, monkeypatch, shard_words):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(collocations, "BLOCK_PLACES", shard_words // 2)
    languages = [["en", "en", "en", "de", "und"][i % 5] for i in range(len(texts))]
    rows = [tuple(row) for row in collocations.mine_phrases(docs, least=4).collect()]
    assert sorted(rows) == sorted(plain_phrases(texts, languages, 4))
    assert any("deep blue" in row[2] for row in rows)


def test_a_full_phrase_map_loses_nothing(docs, monkeypatch):
    expected = sorted(collocations.mine_phrases(docs, least=4).collect())
    monkeypatch.setattr(collocations.PhraseMap, "has", lambda self, hashes: np.ones(len(hashes), bool))
    assert sorted(collocations.mine_phrases(docs, least=4).collect()) == expected
    assert collocations.mine_phrases(docs.where("text is null")).count() == 0
    assert collocations.mine_phrases(docs.where("false")).count() == 0


def test_indexes_are_stored_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 50)
    docs = spark.range(40, numPartitions=1).selectExpr("repeat(concat('word', id, ' '), 60) as text", "'en' as lang")
    files = collocations.index_shards(docs).inputFiles()
    groups = [pq.ParquetFile(unquote(urlparse(file).path)).metadata for file in files]
    assert sum(group.num_rows for group in groups) == 40
    assert all(group.row_group(i).num_rows == 1 for group in groups for i in range(group.num_row_groups))


MIT = """The MIT License. Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {} BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_license_passages(spark):
    texts = {
        "mit": MIT.format("THE AUTHORS OR COPYRIGHT HOLDERS"),
        "changed": MIT.format("THE AUTHORS").replace("free of charge", "for a small fee"),
        "notice": "Code: licensed under the Apache License, Version 2.0.",
        "cc": "Text under CC BY-NC 4.0, GNU General Public License version 3 or (at your option) any later version.",
        "twice": "mit license MIT\nLICENSE apache license",
        "none": "A license to publish. Mit der license.",
        "null": None,
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, text string").withColumnRenamed("name", "passages")
    rows = {row.passages_: row for row in license_scan.scan_licenses(docs.withColumnRenamed("passages", "passages_"), key="passages_").collect()}
    found = {name: {(p.label, p.named) for p in row.passages} for name, row in rows.items()}
    assert found["mit"] == {("mit", True), ("mit", False)}
    assert found["changed"] == {("mit", True)}
    assert found["notice"] == {("apache", True), ("apache-2.0", False)}
    assert found["cc"] == {("cc-by-nc-4.0", False), ("gpl", True), ("gpl-3.0", False)}
    assert [(p.start, p.end) for p in rows["twice"].passages] == [(0, 2), (2, 4), (4, 6)]
    assert not found["none"] and not found["null"] and rows["null"].n_words == 0


def test_automata_accept_what_a_pattern_accepts():
    """Optional, nested and replaceable regions against regular expressions over letters."""
    templates = {
        "a [b] c": "ab?c",
        "a [b [c] d] <x> e": "a(bc?d)?.{0,20}e",
        "a <x> b <y> c": "a.{0,20}b.{0,20}c",
        "[a] b": "a?b",
    }
    draw = random.Random(3)
    for template, pattern in templates.items():
        automaton = license_scan.TokenAutomaton(template)
        for _ in range(500):
            text = "".join(draw.choices("abcde", k=draw.randint(1, 30)))
            ends = [end for end in range(1, len(text) + 1) if re.fullmatch(pattern, text[:end])]
            match = automaton.match([letter.encode() for letter in text], 0)
            assert (match and match[0]) == (ends[-1] if ends else None), (template, text)


def test_very_long_text_of_license_starts():
    scanner = license_scan.LicenseScanner(license_scan.NAMES, license_scan.TEXTS)
    words = license_scan.split_words("redistribution and use in source and binary forms " * 20_000)
    assert scanner.passages(words) == []
