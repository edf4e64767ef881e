"""Secrets in texts: known shapes, plus strings that look drawn at random.

Two Markov models over characters, one trained on random strings and one on
ordinary identifiers, score every long run of credential characters. A run is
reported when the random model explains it better by a wide enough
log-likelihood ratio.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.session import ship_package

# The known shapes in order of precedence: kind, pattern, group measured, least length.
SHAPES = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
# Cheap signs without which a shape can't match: a key word, a prefix, 32 hex digits in a row.
_KEY_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_HEX_MARKS = bytes(ord("h") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256))
RANDOM_KIND = "random"
KINDS = [*(shape[0] for shape in SHAPES), RANDOM_KIND]
# Runs that the models judge.
LEAST_RANDOM = 16
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % LEAST_RANDOM)
# Natural-log units for each character by which the random model must win.
MARGIN = 0.35

_CLASSES = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_INDEX = np.zeros(128, np.int64)
_INDEX[[ord(c) for c in _CLASSES]] = np.arange(1, len(_CLASSES) + 1)

_LONG_WORDS = """
acknowledgement administration characteristics communication comprehensive congratulations consideration
correspondence counterproductive demonstration disproportionately environmental establishment experimentation
extraordinary familiarization identification incomprehensible infrastructure institutionalized internationally
misunderstanding nevertheless notwithstanding organizational photosynthesis rehabilitation representatives
responsibilities straightforward telecommunications thoroughbreds transformation underwhelming whatsoever
arbeitslosigkeit aufmerksamkeit auseinandersetzung berichterstattung beschwerdeverfahren betriebswirtschaft
bundesverfassungsgericht durchschnittlich einverstanden entscheidungen freundschaftlich geschwindigkeit
gesellschaftlich gesundheitswesen haftpflichtversicherung krankenversicherung landwirtschaftlich lebensmittel
menschenrechte nachhaltigkeit rechtsanwalt selbstverständlich sicherheitsvorschrift staatsangehörigkeit
unterscheidung verantwortlichkeit veröffentlichung wahrscheinlichkeit wissenschaftlich zusammenarbeit
approvisionnement bouleversement chaleureusement constitutionnel développement enseignement extraordinairement
fonctionnement gouvernementale heureusement immédiatement malheureusement malheureux merveilleux nombreux
particulièrement professionnelle travaux
quotidiennement renouvellement simultanément travailleuse vraisemblablement
acontecimiento agradecimiento aproximadamente comportamiento constitucionalidad desafortunadamente
descubrimiento electrodoméstico establecimiento funcionamiento independientemente investigaciones
mantenimiento otorrinolaringólogo procedimientos quinceañera responsabilidades trabajadores
""".split()


class RandomStringModel:
    """Log-likelihood ratio per character of a random-string and an identifier Markov model."""

    def __init__(self, random_strings: Iterable[str], identifiers: Iterable[str]):
        self._ratio = self._fit(random_strings) - self._fit(identifiers)

    @staticmethod
    def _fit(samples: Iterable[str]) -> np.ndarray:
        """Log transition probabilities with add-one-half smoothing; 0 is the start."""
        size = len(_CLASSES) + 1
        counts = np.full((size, size), 0.5)
        for sample in samples:
            states = np.concatenate([[0], _INDEX[np.frombuffer(sample.encode("ascii"), np.uint8)]])
            np.add.at(counts, (states[:-1], states[1:]), 1)
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    def score(self, text: str) -> float:
        states = np.concatenate([[0], _INDEX[np.frombuffer(text.encode("ascii"), np.uint8)]])
        return float(self._ratio[states[:-1], states[1:]].mean())


def labelled_samples(count: int = 4000, seed: int = 11) -> tuple[list[str], list[str]]:
    """Made-up training strings: keys drawn at random, and ordinary strings.

    Two thirds of the ordinary strings are identifiers joined from words, in the usual spellings (snake,
    kebab, camel and path forms) with the numbers, versions and dates that identifiers
    carry. The others are long words, long numbers and ruled lines.
    """
    draw = random.Random(seed)
    alphabets = [_CLASSES[:62], _CLASSES[:64], "0123456789abcdef", _CLASSES[26:62], _CLASSES[:26] + "0123456789"]
    alphabets += [_CLASSES[:52], _CLASSES[:26], _CLASSES[26:52]]
    keys = ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(16, 64))) for _ in range(count)]
    words = (
        "access account action article batch block build cache client code column config content count data date "
        "default delete document error event export field file filter folder group handler header image import index "
        "input item job key label language layer line list load local manager message method model module name number "
        "object order output package page parser path process product query queue reader record release report request "
        "response result review row sample schema search section server service session source stage start state status "
        "storage stream string table target task test text thread time title token total train type update user value "
        "version view window worker writer como para este sobre desde entre und nicht auch einer haben wird dans avec "
        "pour cette sont plus"
    ).split()
    spellings = [
        "_".join,
        "-".join,
        "/".join,
        "".join,
        lambda parts: parts[0] + "".join(map(str.capitalize, parts[1:])),
        lambda parts: "_".join(parts).upper(),
    ]
    numbers = [
        lambda: str(draw.randint(0, 99)),
        lambda: f"v{draw.randint(1, 12)}",
        lambda: f"20{draw.randint(10, 29)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}",
        lambda: str(draw.randint(1000, 999999)),
    ]
    identifiers = []
    for _ in range(count):
        parts = draw.choices(words, k=draw.randint(2, 6))
        parts.insert(draw.randint(1, len(parts)), draw.choice(numbers)())
        identifiers.append(draw.choice(spellings)(parts))
    long_words = [word for listed in _LONG_WORDS for word in re.findall("[a-z]{3,}", listed)]
    others = [
        *[lambda: draw.choice([str.lower, str.capitalize, str.upper])("".join(draw.choices(long_words, k=2)))] * 8,
        lambda: "".join(draw.choices("0123456789", k=draw.randint(16, 24))),
        lambda: draw.choice("+/_=-") * draw.randint(16, 80),
    ]
    return keys, identifiers + [draw.choice(others)() for _ in range(count // 2)]


def find_spans(text: str, model: RandomStringModel) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret of one text, by start and then kind; end is exclusive."""
    lowered = text.lower()
    possible = {
        "assign": any(word in lowered for word in _KEY_WORDS),
        "access": "AKIA" in text,
        "hex": b"h" * 32 in text.encode("latin-1", "replace").translate(_HEX_MARKS),
    }
    spans = []
    for kind, pattern, group, least in SHAPES:
        matches = pattern.finditer(text) if possible[kind] else ()
        spans += [(kind, *match.span()) for match in matches if match.end(group) - match.start(group) >= least]
    taken = sorted((start, end) for _, start, end in spans)
    at = 0
    for match in CANDIDATE.finditer(text):
        start, stop = match.span()
        # Of a run that touches known shapes, the parts between them are judged.
        while start < stop:
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            end, after = stop, stop
            if at < len(taken) and taken[at][0] < stop:
                end, after = max(taken[at][0], start), taken[at][1]
            if end - start >= LEAST_RANDOM and model.score(text[start:end]) > MARGIN:
                spans.append((RANDOM_KIND, start, end))
            start = after
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def written(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(
    docs: DataFrame,
    samples: tuple[list[str], list[str]] | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find the secrets in every whole text.

    ``samples`` are (random strings, ordinary identifiers) to train on; the
    default is ``labelled_samples()``. Columns: key, one count per known shape
    (n_assign, n_access, n_hex), base_sha256 (digest of the known shapes'
    spans), spans (all spans) and n_random. Null texts count as empty.
    """
    ship_package(docs.sparkSession)
    model = RandomStringModel(*(samples or labelled_samples()))
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(value.as_py() or "", model) for value in batch.column(1)]
            base = [written([span for span in spans if span[0] != RANDOM_KIND]) for spans in found]
            counts = [pa.array([sum(span[0] == kind for span in spans) for spans in found], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in base]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *counts[:-1],
                    pa.array(digests, pa.string()),
                    pa.array(map(written, found), pa.string()),
                    counts[-1],
                ],
                ["key", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"],
            )

    return (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(
            scan,
            f"key {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long",
        )
        .withColumnRenamed("key", key)
    )


def redact_secrets(
    docs: DataFrame, samples: tuple[list[str], list[str]] | None = None, text: str = "text"
) -> DataFrame:
    """The same rows with every secret of ``text`` replaced by its kind in brackets; null texts stay null."""
    ship_package(docs.sparkSession)
    model = RandomStringModel(*(samples or labelled_samples()))
    place = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (value.as_py() for value in batch.column(place))
            cleaned = [value and redact(value, find_spans(value, model)) for value in texts]
            yield batch.set_column(place, text, pa.array(cleaned, pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with its spans replaced by their kinds; of overlapping ones the first names the gap."""
    kept, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            kept += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*kept, text[at:]])
