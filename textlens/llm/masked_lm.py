"""Score texts by masked pseudo-likelihood under a small network trained on the corpus.

The network sees the two words on either side of a hidden word and predicts
it: each position has its own word vectors, their sum is the context, and a
softmax over word classes followed by one over the members of the class gives
the probability. A text's score is the sum of the log probabilities of all its words.

Frequent words have tokens of their own, and all others share hashed ones. A
word's probability is that of its token times the word's own share of the token, so
rare words and misspellings score as rare as they are. The words are counted over the whole corpus, and every document trains the network
once. The documents are dealt into rounds. In each round parallel pieces start from
the same weights, and the average of what they learn starts the next round. A larger
corpus has more pieces and more rounds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.stored import stored
from textlens.session import ship_package

CLASSES, MEMBERS = 64, 64
TOKENS = CLASSES * MEMBERS
# Words with a token of their own. The other tokens are hashed, and the first one pads texts.
KNOWN_WORDS = 2047
# Words whose counts every task holds. The counts of all others are joined.
LISTED_WORDS = 50_000
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
# Words that one parallel piece learns from in a round, about.
PIECE_WORDS = 1_000_000
LEAST_ROUNDS = 3
# Pieces whose weights one task averages, about.
AVERAGED = 64
# Distinct words that one task counts before it passes their counts on.
COUNTED_WORDS = 2_000_000
# Words of one learning step, and words scored at once.
_STEP, _BATCH = 8192, 16384
_CHUNK = 1 << 14


class WindowNetwork:
    """The weights, as views into one flat vector, and the steps that use them."""

    def __init__(self, weights: np.ndarray | None = None):
        shapes = {
            "context": (len(OFFSETS), TOKENS, WIDTH),
            # The last row adds to a choice whatever the context is.
            "classes": (WIDTH + 1, CLASSES),
            "members": (CLASSES, WIDTH + 1, MEMBERS),
        }
        size = sum(int(np.prod(shape)) for shape in shapes.values())
        self.weights = np.zeros(size, np.float32) if weights is None else weights.astype(np.float32)
        at = 0
        for name, shape in shapes.items():
            end = at + int(np.prod(shape))
            setattr(self, name, self.weights[at:end].reshape(shape))
            at = end
        self._squares = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}

    @classmethod
    def started(cls, counts: np.ndarray, seed: int = 2) -> WindowNetwork:
        """Small random vectors, and biases that give each token its share of the corpus."""
        network = cls()
        draw = np.random.default_rng(seed)
        for part in (network.context, network.classes, network.members):
            part[:] = draw.standard_normal(part.shape) * 0.1
        shares = (counts + 1.0).reshape(CLASSES, MEMBERS)
        network.classes[-1] = np.log(shares.sum(axis=1) / shares.sum())
        network.members[:, -1] = np.log(shares / shares.sum(axis=1, keepdims=True))
        return network

    def _step(self, name: str, at, slope: np.ndarray, rate: float) -> None:
        """Move weights against their slope, each by less the steeper its slopes have been so far."""
        squares = self._squares[name]
        squares[at] += slope * slope
        getattr(self, name)[at] -= rate * slope / np.sqrt(squares[at] + 1e-12)

    @staticmethod
    def _against(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(how much likelier each column is than the chosen one, the sum of that) for each row; in place."""
        scores -= scores[np.arange(len(chosen)), chosen][:, None]
        np.minimum(scores, 80, out=scores)  # the greatest power that 32 bits hold, with room for the sum
        np.exp(scores, out=scores)
        return scores, scores @ np.ones(scores.shape[1], np.float32)

    def _pass(self, ids: np.ndarray, places: np.ndarray, rate: float) -> np.ndarray:
        """Log probabilities of the tokens at ``places``; with a ``rate``, also learn from them."""
        around = [ids[places + offset] for offset in OFFSETS]
        hidden = np.ones((len(places), WIDTH + 1), np.float32)
        hidden[:, :-1] = sum(self.context[i].take(tokens, axis=0) for i, tokens in enumerate(around))
        target = ids[places] // MEMBERS
        member = ids[places] - target * MEMBERS
        chances, total = self._against(hidden @ self.classes, target)
        logs = -np.log(total)
        slope = np.zeros_like(hidden)
        if rate:
            chances /= total[:, None]
            chances[np.arange(len(places)), target] -= 1
            slope += chances @ self.classes.T
            self._step("classes", ..., hidden.T @ chances / len(places), rate)
        order = np.argsort(target.astype(np.uint16), kind="stable")
        bounds = np.searchsorted(target[order], np.arange(CLASSES + 1))
        hidden, member = hidden.take(order, axis=0), member[order]
        inner, slopes = np.zeros_like(logs), np.zeros_like(hidden)
        for one in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[one], bounds[one + 1])
            chances, total = self._against(hidden[own] @ self.members[one], member[own])
            inner[own] = np.log(total)
            if rate:
                chances /= total[:, None]
                chances[np.arange(len(total)), member[own]] -= 1
                slopes[own] = chances @ self.members[one].T
                self._step("members", one, hidden[own].T @ chances / len(places), rate)
        logs[order] -= inner
        if rate:
            slope[order] += slopes
            columns = slope.T[:-1].astype(np.float64)
            for i, tokens in enumerate(around):
                met = np.flatnonzero(np.bincount(tokens, minlength=TOKENS))
                steps = np.stack([np.bincount(tokens, column, TOKENS)[met] for column in columns], axis=1)
                self._step("context", (i, met), (steps / len(places)).astype(np.float32), rate)
        return logs

    def score(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        parts = [self._pass(ids, places[at : at + _BATCH], 0) for at in range(0, len(places), _BATCH)]
        return np.concatenate([*parts, np.zeros(0, np.float32)])

    def learn(self, ids: np.ndarray, places: np.ndarray, rate: float = 0.1, seed: int = 4) -> None:
        places = np.random.default_rng(seed).permutation(places)
        for at in range(0, len(places), _STEP):
            self._pass(ids, places[at : at + _STEP], rate)


class Vocabulary:
    """Token numbers of words, and the words' shares of the tokens that they have in common.

    ``listed`` holds the most frequent words and their counts, ``counts`` those of all tokens.
    """

    def __init__(self, listed: list[tuple[str, int]], counts: np.ndarray):
        self._listed = {word: i for i, (word, _) in enumerate(listed)}
        tokens = [i + 1 if i < KNOWN_WORDS else hashed_token(word) for i, (word, _) in enumerate(listed)]
        self._tokens = np.array([*tokens, 0], np.int64)
        logs = np.log([*(count for _, count in listed), 1])
        logs[:KNOWN_WORDS] = 0
        self._log_counts = logs
        # One more than the token's count leaves a share to words that were never counted.
        self.counts = counts
        # Rounds of training. A larger corpus has more of them.
        self.rounds = LEAST_ROUNDS + int(np.log2(1 + counts.sum() / PIECE_WORDS))
        self._log_totals = np.where(np.arange(TOKENS) > KNOWN_WORDS, np.log(counts + 1), 0)

    def texts(self, texts: list[str | None]) -> Encoded:
        margin = max(OFFSETS)
        split = [(text or "").split() for text in texts]
        lengths = np.array([len(listed) for listed in split], np.int64)
        flat = list(chain.from_iterable(split))
        found = np.fromiter(map(self._listed.get, flat, repeat(-1)), np.int64, len(flat))
        tokens = self._tokens[found]
        rare = np.flatnonzero(found < 0)
        words = [flat[i] for i in rare.tolist()]
        tokens[rare] = [hashed_token(word) for word in words]
        places = np.arange(len(flat)) + margin * (1 + np.repeat(np.arange(len(texts)), lengths))
        ids = np.zeros(len(flat) + margin * (1 + len(texts)), np.int64)
        ids[places] = tokens
        known = np.where(found < 0, 0, self._log_counts[found])
        return Encoded(ids, places, lengths, known - self._log_totals[tokens], words, rare)


class Encoded(NamedTuple):
    """Texts as tokens."""

    ids: np.ndarray  # all tokens, with padding between texts
    places: np.ndarray  # where the words are in ``ids``
    lengths: np.ndarray  # words of each text
    log_shares: np.ndarray  # each word's share of its token, without the counts of the words in ``rare``
    rare: list[str]  # the words that aren't listed
    rare_at: np.ndarray  # their positions among all words


def hashed_token(word: str) -> int:
    return KNOWN_WORDS + 1 + zlib.crc32(word.encode()) % (TOKENS - KNOWN_WORDS - 1)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def count_words(docs: DataFrame, text: str = "text") -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of all texts, and the counts of the words that it doesn't list."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in _slices(batches):
            for words in part.column(0):
                counts.update(words.as_py().split())
            if len(counts) > COUNTED_WORDS:
                yield from written(counts)
                counts.clear()
        yield from written(counts)

    def written(counts: Counter[str]) -> Iterator[pa.RecordBatch]:
        words, numbers = pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())
        for at in range(0, len(words), 1 << 16):
            yield pa.RecordBatch.from_arrays([words.slice(at, 1 << 16), numbers.slice(at, 1 << 16)], ["word", "count"])

    texts = docs.where(F.col(text).isNotNull()).select(text)
    counted = texts.mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counted = stored(counted, "word_counts")
    top = stored(counted.orderBy(F.desc("count"), "word").limit(LISTED_WORDS), "listed_words")
    listed = sorted(((row.word, row["count"]) for row in top.collect()), key=lambda pair: (-pair[1], pair[0]))
    counts = np.zeros(TOKENS)
    for i, (word, number) in enumerate(listed):
        counts[i + 1 if i < KNOWN_WORDS else hashed_token(word)] += number
    others = counted.join(F.broadcast(top.select("word")), "word", "left_anti")
    slots = others.groupBy((F.crc32("word") % (TOKENS - KNOWN_WORDS - 1)).alias("slot"))
    for row in slots.agg(F.sum("count").alias("total")).collect():  # one row for each shared token
        counts[KNOWN_WORDS + 1 + row.slot] += row.total
    return Vocabulary(listed, counts), others


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text as tokens, dealt into the rounds of training, for ``fit`` and ``score``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind, rounds = docs.schema[key].dataType.simpleString(), vocabulary.rounds

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, part in enumerate(_slices(batches), TaskContext.get().partitionId()):
            found = shared.value.texts(part.column(1).to_pylist())
            ends = np.cumsum(found.lengths)
            sums = np.concatenate([[0], np.cumsum(found.log_shares)])
            # Each text keeps the padding behind it.
            padded = np.cumsum(found.lengths + max(OFFSETS))[:-1]
            tokens = [one.tobytes() for one in np.split(found.ids[max(OFFSETS) :].astype(np.uint16), padded)]
            rare = pa.array(np.searchsorted(found.rare_at, [0, *ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(found.lengths),
                    pa.array(sums[ends] - sums[ends - found.lengths]),
                    pa.ListArray.from_arrays(rare, pa.array(found.rare, pa.string())),
                    pa.array(tokens, pa.binary()),
                    pa.array(np.full(part.num_rows, turn % rounds, np.int32)),
                ],
                ["key", "n_tokens", "log_share", "rare", "tokens", "round"],
            )

    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    columns = f"key {kind}, n_tokens long, log_share double, rare array<string>, tokens binary, round int"
    return stored(named.mapInArrow(encode, columns), "encoded_texts", "round")


def _joined(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encoded texts as one array with padding between them, and the places of their words."""
    ids = np.frombuffer(bytes(2 * max(OFFSETS)) + b"".join(tokens.to_pylist()), np.uint16).astype(np.int64)
    return ids, np.flatnonzero(ids)


def fit(encoded: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The weights of a network trained once on every encoded text."""
    spark = encoded.sparkSession

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = WindowNetwork(shared.value.copy()), 0
        for part in _slices(batches):
            ids, places = _joined(part.column(0))
            network.learn(ids, places)
            seen += len(places)
        if seen:
            parts = [network.weights[at : at + _CHUNK] for at in range(0, len(network.weights), _CHUNK)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(len(parts)), pa.int32()),
                    pa.array([float(seen)] * len(parts)),
                    pa.array([part.tobytes() for part in parts], pa.binary()),
                ],
                ["part", "seen", "weights"],
            )

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for part, seen, weights in zip(*(batch.column(name).to_pylist() for name in ("part", "seen", "weights"))):
                total = sums.setdefault(part, [0.0, 0.0])
                total[0] += seen
                total[1] = total[1] + seen * np.frombuffer(weights, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(sums), pa.int32()),
                pa.array([total[0] for total in sums.values()], pa.float64()),
                pa.array([(t[1] / t[0]).astype(np.float32).tobytes() for t in sums.values()], pa.binary()),
            ],
            ["part", "seen", "weights"],
        )

    columns = "part int, seen double, weights binary"
    weights = WindowNetwork.started(vocabulary.counts).weights
    for turn in range(vocabulary.rounds):
        shared = spark.sparkContext.broadcast(weights)
        pieces = int(np.ceil(vocabulary.counts.sum() / PIECE_WORDS / vocabulary.rounds)) or 1
        trained = encoded.where(F.col("round") == turn).select("tokens").repartition(pieces).mapInArrow(learn, columns)
        # Pieces are averaged in a tree, so no task reads the weights of more than a few of them.
        while pieces > AVERAGED:
            pieces = -(-pieces // AVERAGED)
            grouped = trained.withColumn("group", F.spark_partition_id() % pieces)
            trained = grouped.repartition("part", "group").mapInArrow(average, columns)
        averaged = trained.repartition("part").mapInArrow(average, columns).collect()  # one set of weights
        if averaged:
            flat = b"".join(bytes(row.weights) for row in sorted(averaged, key=lambda row: row.part))
            weights = np.frombuffer(flat, np.float32)
    return weights


def score(encoded: DataFrame, weights: np.ndarray, others: DataFrame, key: str = "doc_id") -> DataFrame:
    """Score every encoded text.

    Columns: key, n_tokens, log_prob (summed over the words, natural log) and
    mean_log_prob, which is null for texts without words and null texts.
    """
    kind = encoded.schema["key"].dataType.simpleString()
    shared = encoded.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(shared.value)
        for part in _slices(batches):
            ids, places = _joined(part.column("tokens"))
            lengths = part.column("n_tokens").to_numpy()
            sums = np.concatenate([[0], np.cumsum(network.score(ids, places), dtype=np.float64)])
            ends = np.cumsum(lengths)
            totals = sums[ends] - sums[ends - lengths] + part.column("log_share").to_numpy()
            columns = [part.column("key"), part.column("n_tokens"), pa.array(totals), part.column("rare")]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "log_prob", "rare"])

    scored = encoded.drop("round").mapInArrow(predict, f"key {kind}, n_tokens long, log_prob double, rare array<string>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    # A count of one adds nothing, as for words that were never counted.
    added = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(others.where("count > 1"), "word")
        .groupBy("row")
        .agg(F.sum(F.log("count")).alias("added"))
    )
    return (
        scored.join(added, "row", "left")
        .select("key", "n_tokens", (F.col("log_prob") + F.coalesce("added", F.lit(0.0))).alias("log_prob"))
        .withColumn("mean_log_prob", F.when(F.col("n_tokens") > 0, F.col("log_prob") / F.col("n_tokens")))
        .withColumnRenamed("key", key)
    )


def train(docs: DataFrame, text: str = "text") -> tuple[Vocabulary, np.ndarray, DataFrame]:
    """A model of all texts for ``score_texts``: vocabulary, weights, and counts of the words not listed."""
    vocabulary, others = count_words(docs, text)
    encoded = encode_texts(docs.select(F.lit(0).alias("key"), F.col(text).alias("text")), vocabulary, "key")
    return vocabulary, fit(encoded, vocabulary), others


def score_texts(
    docs: DataFrame, model: tuple[Vocabulary, np.ndarray, DataFrame], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every whole text under a trained model; see ``score`` for the columns."""
    vocabulary, weights, others = model
    return score(encode_texts(docs, vocabulary, key, text), weights, others, key)


def score_corpus(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train a model on all texts and score them with it; see ``score`` for the columns. Texts are encoded once."""
    vocabulary, others = count_words(docs, text)
    encoded = encode_texts(docs, vocabulary, key, text)
    return score(encoded, fit(encoded, vocabulary), others, key)
