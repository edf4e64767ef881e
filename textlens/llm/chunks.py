"""Whole-text encoding by chunks between single spaces, each distinct chunk encoded once.

Byte-level BPE splits a text into words before it merges anything, and a
single space between two visible characters always starts a new word. Texts
can therefore be cut there and the ids of each distinct chunk remembered:
most chunks of a corpus have been met before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

# Distinct chunks remembered by one Python worker before it starts afresh.
REMEMBERED_CHUNKS = 1_000_000
# Longer chunks, such as whole texts in scripts without spaces, are forgotten after their batch.
LONG_CHUNK = 50

# The letters by which byte-level vocabularies write bytes: visible Latin-1
# characters stand for themselves, the others follow in order from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [byte for byte in range(256) if byte not in _VISIBLE]
BYTE_LETTERS = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}

_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


class ChunkEncoder:
    """Encode texts with ``encode_chunks``, which maps whole strings to id bytes.

    The ids of a text come back as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]]):
        self._encode_chunks = encode_chunks
        self._known: dict[str | tuple[str], bytes | None] = {}
        self._long: list[str | tuple[str]] = []

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED_CHUNKS:
            self._known.clear()
        split = [self._keys(text.split(" ")) for text in texts]
        self._learn({key for keys in split for key in keys}.difference(self._known))
        encoded = []
        for text, keys in zip(texts, split):
            ids = list(map(self._known.__getitem__, keys))
            if None in ids:
                ids = self._encode_uneven(text)
            encoded.append(b"".join(ids))
        for key in self._long:
            del self._known[key]
        self._long.clear()
        return encoded

    def recall(self, chunk: str) -> bytes | None:
        """The ids of a chunk that starts with a space, when it has been met before."""
        return self._known.get(chunk[1:])

    @staticmethod
    def _keys(parts: list[str]) -> list:
        """Chunks as dictionary keys; the first one, which no space precedes, as a tuple."""
        parts[0] = (parts[0],)
        return parts

    @staticmethod
    def _chunk(key: str | tuple[str]) -> str:
        return key[0] if isinstance(key, tuple) else " " + key

    def _learn(self, keys: set) -> None:
        """Remember ids; None marks a chunk at whose edge a run of white space may go on."""
        even = []
        for key in keys:
            chunk = key[0] if isinstance(key, tuple) else key
            if len(chunk) > LONG_CHUNK:
                self._long.append(key)
            if key == ("",) or chunk and not chunk[0].isspace() and not chunk[-1].isspace():
                even.append(key)
            else:
                self._known[key] = None
        self._known.update(zip(even, self._encode_chunks([self._chunk(key) for key in even])))

    def _encode_uneven(self, text: str) -> list[bytes]:
        """Ids of a text with runs of white space, cut only at lone inner spaces."""
        keys = self._keys(_INNER_SPACE.split(text))
        ids = [self._known.get(key) for key in keys]
        new = [i for i, known in enumerate(ids) if known is None]
        for i, encoded in zip(new, self._encode_chunks([self._chunk(keys[i]) for i in new])):
            ids[i] = encoded
        return ids
