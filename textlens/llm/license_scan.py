"""Find license wording in texts by templates compiled into word automata.

A template is wording with optional and replaceable regions. It becomes an automaton
that reads words: from each state it may skip optional regions and then read the next
word, or any word within a replaceable region. A passage is accepted when all of the
mandatory wording stands there, word for word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.license_templates import NAMES, TEXTS
from textlens.session import ship_package

# Most words of a replaceable region.
REGION_WORDS = 20
# How sure the bare name of a license makes the scan; a whole license text counts 1.
NAME_SHARE = 0.5
PASSAGES = "array<struct<label string, named boolean, start long, end long, share double>>"

# Words are runs of ASCII letters, digits and all other characters beyond ASCII.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
_ANY = b""


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


class TokenAutomaton:
    """One template. State ``i`` has read its first ``i`` elements, skipped ones included."""

    def __init__(self, template: str):
        self._elements: list[bytes] = []
        skips = defaultdict(list)
        opened = []
        for mark, region, wording in re.findall(r"([\[\]])|(<[^>]*>)|([^\[\]<>]+)", template):
            at = len(self._elements)
            if mark == "[":
                opened.append(at)
            elif mark:
                skips[opened.pop()].append(at)
            elif region:
                for i in range(REGION_WORDS):
                    skips[at + i].append(at + REGION_WORDS)
                self._elements += [_ANY] * REGION_WORDS
            else:
                self._elements += split_words(wording)
        self._end = len(self._elements)
        self._wording = sum(element != _ANY for element in self._elements)
        # The states that each state reaches by skipping alone, itself included. Skips lead forwards.
        reached: list[set[int]] = [set() for _ in range(self._end + 1)]
        for state in range(self._end, -1, -1):
            reached[state] = {state}.union(*(reached[other] for other in skips[state]))
        self._reached = [sorted(states) for states in reached]

    def first_words(self) -> set[bytes]:
        return {self._elements[state] for state in self._reached[0]}

    def match(self, words: list[bytes], start: int) -> tuple[int, float] | None:
        """(end, share of the template's wording) of the longest passage from ``start`` on."""
        active, found = dict.fromkeys(self._reached[0], 0), None
        for at in range(start, len(words)):
            word, after = words[at], {}
            for state, read in active.items():
                if state == self._end:
                    continue
                element = self._elements[state]
                if element == word or element == _ANY:
                    read += element != _ANY
                    for other in self._reached[state + 1]:
                        if after.get(other, -1) < read:
                            after[other] = read
            if not after:
                break
            if self._end in after:
                found = at + 1, after[self._end] / self._wording
            active = after
        return found


class LicenseScanner:
    """All templates, found by the words that they start with."""

    def __init__(self, names: dict[str, list[str]], texts: dict[str, list[str]]):
        self._starts = defaultdict(list)
        for named, labelled in ((True, names), (False, texts)):
            for label, templates in labelled.items():
                for template in templates:
                    automaton = TokenAutomaton(template)
                    for word in automaton.first_words():
                        self._starts[word].append((label, named, automaton))

    def passages(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """(label, named, start, end, share) of all passages, by start; those of one template don't overlap."""
        starts, found, ends = self._starts, [], {}
        for at in [i for i, word in enumerate(words) if word in starts]:
            for label, named, automaton in starts[words[at]]:
                if ends.get(automaton, 0) <= at and (match := automaton.match(words, at)):
                    ends[automaton] = match[0]
                    found.append((label, named, at, match[0], NAME_SHARE if named else match[1]))
        return found


def scan_licenses(
    docs: DataFrame,
    names: dict[str, list[str]] = NAMES,
    texts: dict[str, list[str]] = TEXTS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find the license wording in every whole text.

    ``names`` and ``texts`` are templates by label, for bare names and for license texts. Columns: key, n_words
    and passages: label, named (by a name), start and end (in words, end exclusive) and
    share (of the template's wording that is there). Null texts count as empty.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    fields = [("label", pa.string()), ("named", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(names, texts)
        for batch in batches:
            sizes, found = [], []
            for value in batch.column(1):
                words = split_words(value.as_py() or "")
                sizes.append(len(words))
                found.append([dict(zip(dict(fields), passage)) for passage in scanner.passages(words)])
            passages = pa.array(found, pa.list_(pa.struct(fields)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), passages], ["key", "n_words", "passages"]
            )

    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(scan, f"key {kind}, n_words long, passages {PASSAGES}").withColumnRenamed("key", key)


def labels_of(passages: Column) -> Column:
    """The distinct labels of some passages, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(passages["label"])), ",")
