"""Language of texts: the family first, then the language within its family.

Every text is a bag of hashed character n-grams. One linear support vector
machine per family (one against the rest) picks the family, and one machine for
every two languages of a family votes on the language, so closely related
languages are told apart by machines that learned nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.session import ship_package

# Language codes by family; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indic": "bn gu hi mr ne pa si ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
# Hashed n-gram features, and the n-grams' lengths in characters.
FEATURES = 1 << 13
LENGTHS = (1, 2, 3)
# Training rows taken of each language.
TRAINING_ROWS = 400


def _hashed(text: str) -> np.ndarray:
    """Feature numbers of all n-grams of a text, its words set off by single spaces."""
    letters = np.frombuffer((" " + " ".join(text.lower().split()) + " ").encode("utf-32-le"), np.uint32)
    found, run = [], np.zeros(len(letters), np.uint32)
    for size in range(1, max(LENGTHS) + 1):
        if len(letters) < size:
            break
        run = run[: len(letters) - size + 1] * np.uint32(0x01000193) + letters[size - 1 :] + np.uint32(size)
        if size in LENGTHS:
            mixed = run * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - FEATURES.bit_length() + 1))
    return np.concatenate(found)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text[:200])) or any(map(str.isalpha, text[200:]))


def features(text: str) -> np.ndarray:
    """Share of each feature among a text's n-grams."""
    hashed = _hashed(text)
    return (np.bincount(hashed, minlength=FEATURES) / len(hashed)).astype(np.float32)


def fit_svm(rows: np.ndarray, sides: np.ndarray, rounds: int = 40, c: float = 1.0, seed: int = 3) -> np.ndarray:
    """Weights (the last is the offset) of a linear SVM by dual coordinate descent.

    ``sides`` holds 1 and -1. Both sides carry the same total cost.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    weights, alphas = np.zeros(rows.shape[1]), np.zeros(len(rows))
    most = np.where(sides > 0, 1 / max(1, (sides > 0).sum()), 1 / max(1, (sides < 0).sum())) * c * len(rows) / 2
    norms = np.einsum("ij,ij->i", rows, rows)
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            slack = 1 - sides[i] * (rows[i] @ weights)
            alpha = min(max(alphas[i] + slack / norms[i], 0), most[i])
            if alpha != alphas[i]:
                weights += (alpha - alphas[i]) * sides[i] * rows[i]
                alphas[i] = alpha
    return weights


class LanguageModel:
    """The trained machines; all are linear in n-gram shares, so a text is read once for all."""

    def __init__(self, rows: np.ndarray, langs: list[str]):
        self.languages = sorted(set(langs))
        if not self.languages:
            return
        families: dict[str, list[str]] = {}
        for lang in self.languages:
            families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
        self.families = list(families.items())
        # Rare n-grams weigh as much as frequent ones.
        self._scale = (1 / np.sqrt(rows.mean(axis=0) + 1e-6)).astype(np.float32)
        scaled = rows * self._scale
        scaled /= np.linalg.norm(scaled, axis=1).mean()
        self._norm = np.linalg.norm(rows * self._scale, axis=1).mean()
        langs_of = np.array(langs)
        weights = []
        for _, members in self.families if len(self.families) > 1 else []:
            weights.append(fit_svm(scaled, np.where(np.isin(langs_of, members), 1, -1)))
        self.pairs = [pair for _, members in self.families for pair in combinations(members, 2)]
        for a, b in self.pairs:
            chosen = np.isin(langs_of, [a, b])
            weights.append(fit_svm(scaled[chosen], np.where(langs_of[chosen] == a, 1, -1)))
        table = np.array(weights).reshape(-1, FEATURES + 1)
        self._table = np.ascontiguousarray((table[:, :-1] * self._scale / self._norm).T)
        self._offsets = table[:, -1]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, confidence from 0 to 1)."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        counts = np.bincount(_hashed(text), minlength=FEATURES)
        margins = counts @ self._table / counts.sum() + self._offsets
        sure = 1 / (1 + np.exp(-np.clip(2 * margins, -50, 50)))
        at, first = 0, len(self.families) if len(self.families) > 1 else 0
        if first:
            at = int(np.argmax(margins[:first]))
        _, members = self.families[at]
        votes = {lang: 0.0 for lang in members}
        for margin, chance, (a, b) in zip(margins[first:], sure[first:], self.pairs):
            if a in votes:
                votes[a if margin >= 0 else b] += 1
                votes[a] += 1e-3 * chance
                votes[b] += 1e-3 * (1 - chance)
        lang = max(members, key=votes.__getitem__)
        chances = [sure[at]] if first else []
        for chance, (a, b) in zip(sure[first:], self.pairs):
            if lang in (a, b):
                chances.append(chance if lang == a else 1 - chance)
        return lang, float(min(chances, default=1.0))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Train on at most about ``TRAINING_ROWS`` labelled rows of each language, chosen by a hash of the key.

    Rows without text, letters or language teach nothing. The n-grams are
    counted on the executors; the driver gets one vector for each chosen row.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    spread = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) / 1_000_000
    totals = {row[lang]: row["count"] for row in labelled.groupBy(lang).count().collect()}
    if not totals:
        return LanguageModel(np.zeros((0, FEATURES), np.float32), [])
    share = F.create_map(*[F.lit(x) for name, n in totals.items() for x in (name, min(1.0, TRAINING_ROWS / n))])
    chosen = labelled.where(spread < share[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(a, t) for a, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if has_letter(t)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in rows], pa.string()), pa.array([features(t).tobytes() for _, t in rows], pa.binary())],
                ["lang", "shares"],
            )

    rows = sorted((row.lang, bytes(row.shares)) for row in chosen.mapInArrow(count, "lang string, shares binary").collect())
    table = np.frombuffer(b"".join(shares for _, shares in rows), np.float32).reshape(-1, FEATURES)
    return LanguageModel(table, [name for name, _ in rows])


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Columns: key, lang_pred (a learned language, or ``und`` for null texts and
    texts without a letter) and score (0 to 1).
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                ["key", "lang_pred", "score"],
            )

    return (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(predict, f"key {kind}, lang_pred string, score double")
        .withColumnRenamed("key", key)
    )
