"""Plug-in models and their offline defaults.

A model is supplied as a *factory*: a picklable, argument-free callable that
returns a batch function. The factory runs on the executors, once per Python
worker (the loaded model is cached), so model weights are never shipped
from the driver. Batch functions take and return plain Python lists:

- sentence tone model: ``list[str] -> list[tuple[label, score]]``
- entity recognizer: ``str -> list[tuple[label, mention]]``
- embedding model: ``list[str] -> list[list[float]]``
- chat model: ``list[str] (prompts) -> list[str] (answers)``

A factory may raise ``ModelUnavailable`` when it cannot load; operators that
accept a fallback then use the second factory, as the entity step does.

The offline defaults below are deterministic stand-ins written with the
standard library and NumPy; they do not reproduce any neural model.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

_CACHE: dict[str, object] = {}


class ModelUnavailable(RuntimeError):
    """Raised by a model factory that cannot load its model."""


def load(factory: Callable[[], object]) -> object:
    """The model of ``factory``, loaded once per Python worker.

    Tasks receive a fresh copy of the factory, so models are keyed by the
    factory's pickled form rather than by object identity.
    """
    key = hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()
    if key not in _CACHE:
        _CACHE[key] = factory()
    return _CACHE[key]


def load_with_fallback(primary: Callable[[], object], fallback: Callable[[], object] | None) -> tuple[object, str]:
    """(model, which) from ``primary``, or from ``fallback`` when the first cannot load."""
    try:
        return load(primary), "primary"
    except ModelUnavailable:
        if fallback is None:
            raise
        return load(fallback), "fallback"


_LETTERS = re.compile(r"^[^\W\d_]+$")


def simple_tokens(text: str) -> list[str]:
    """Lower-case letter-only tokens split on white space (a light tokenizer for stand-ins)."""
    out = []
    for token in re.sub(r"[^\w\s']", " ", (text or "").lower()).split():
        token = token.strip("'")
        if _LETTERS.match(token):
            out.append(token)
    return out


def hashing_embedder(dim: int = 64) -> Callable[[], Callable[[list[str]], list[list[float]]]]:
    """Factory of a feature-hashing embedder: MD5 bucket counts, unit length."""

    def factory():
        def embed(texts: list[str]) -> list[list[float]]:
            out = []
            for text in texts:
                vec = np.zeros(dim, dtype=np.float64)
                for word in simple_tokens(text):
                    vec[int(hashlib.md5(word.encode("utf-8")).hexdigest()[:8], 16) % dim] += 1.0
                norm = float(np.sqrt((vec * vec).sum()))
                out.append((vec / norm if norm > 0 else vec).astype(np.float32).tolist())
            return out

        return embed

    return factory


def lexicon_tone_model(positive: list[str], negative: list[str]) -> Callable[[], Callable[[list[str]], list[tuple[str, float]]]]:
    """Factory of a word-list tone model: sign of positive minus negative hits."""
    pos, neg = frozenset(positive), frozenset(negative)

    def factory():
        def classify(texts: list[str]) -> list[tuple[str, float]]:
            out = []
            for text in texts:
                words = simple_tokens(text)
                p = sum(w in pos for w in words)
                n = sum(w in neg for w in words)
                label = "positive" if p > n else "negative" if n > p else "neutral"
                out.append((label, 0.5 + 0.5 * abs(p - n) / (p + n + 1)))
            return out

        return classify

    return factory


def capitalized_span_recognizer(gazetteer: dict[str, str]) -> Callable[[], Callable[[str], list[tuple[str, str]]]]:
    """Factory of a recognizer that labels known capitalized spans."""
    names = sorted(gazetteer, key=len, reverse=True)
    pattern = re.compile(r"(?<!\w)(" + "|".join(re.escape(n) for n in names) + r")(?!\w)") if names else None

    def factory():
        def recognize(text: str) -> list[tuple[str, str]]:
            if pattern is None or not text:
                return []
            return [(gazetteer[m.group(1)], m.group(1)) for m in pattern.finditer(text)]

        return recognize

    return factory


def unavailable_model() -> Callable[[], object]:
    """Factory that always fails to load (to exercise fallbacks)."""

    def factory():
        raise ModelUnavailable("model not installed")

    return factory


# Prompt that asks a chat model for a standalone question: earlier messages, then the question.
REWRITE_PROMPT = "Earlier messages:\n%s\nRewrite this question so that it can be understood alone: %s\nStandalone question:"


def joining_question_rewriter() -> Callable[[], Callable[[list[str]], list[str]]]:
    """Factory of a deterministic rewriter: the last earlier message, then the question."""

    def factory():
        head, middle, tail = REWRITE_PROMPT.split("%s")

        def rewrite(prompts: list[str]) -> list[str]:
            parts = (prompt.removeprefix(head).removesuffix(tail).rpartition(middle) for prompt in prompts)
            return [f"{earlier.splitlines()[-1]} {question}" for earlier, _, question in parts]

        return rewrite

    return factory


def extractive_chat_model() -> Callable[[], Callable[[list[str]], list[str]]]:
    """Factory of a deterministic answerer over prompts built by ``build_prompts``.

    It answers with the context sentence sharing most words with the
    question (earliest on ties), or says it does not know.
    """

    def factory():
        def answer(prompts: list[str]) -> list[str]:
            out = []
            for prompt in prompts:
                context, _, question = (prompt or "").rpartition("\nQuestion: ")
                question = question.split("\nAnswer:")[0]
                q = set(simple_tokens(question))
                best, best_n = None, 0
                for sentence in re.split(r"(?<=[.!?])\s+", context.replace("Context:\n", "", 1)):
                    n = len(q & set(simple_tokens(sentence)))
                    if n > best_n:
                        best, best_n = sentence.strip(), n
                out.append(best if best else "I don't know.")
            return out

        return answer

    return factory
