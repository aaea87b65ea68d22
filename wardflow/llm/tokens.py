"""Whole-text encoding with a public byte-level BPE vocabulary, inside Spark tasks.

Byte-level BPE never merges across the vocabulary's own word boundaries, so a text's ids are the ids of
its words in order. Words repeat far more than texts do; each worker process encodes a word once and
joins remembered ids, which gives exactly the ids of encoding the text in one call.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import numpy as np
import regex

# The vocabulary's word pattern (contractions, letters, digits, other marks, white space).
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORDS_KEPT = 500_000
_CHUNKS_KEPT = 800_000


def _byte_names() -> dict[int, str]:
    """The character that names each byte in the vocabulary: itself if it is visible, else the next one from U+0100."""
    shown = {b for lo, hi in ((33, 126), (161, 172), (174, 255)) for b in range(lo, hi + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Words(dict):
    """Ids, as bytes, of words of the vocabulary's pattern."""

    def __init__(self, model, dtype: np.dtype):
        self._tokenize, self._code, self._names = model.tokenize, "H" if dtype.itemsize == 2 else "I", _byte_names()

    def __missing__(self, word: str) -> bytes:
        found = self._tokenize(word.encode().decode("latin-1").translate(self._names))
        ids = array(self._code, [t.id for t in found]).tobytes()
        if len(self) < _WORDS_KEPT:
            self[word] = ids
        return ids


class _Chunks(dict):
    """Ids, as bytes, of what stands between two spaces, the space before it included; None if they aren't certain."""

    def __init__(self, words: _Words, unsafe):
        self._words, self._unsafe = words, unsafe

    def __missing__(self, chunk: str) -> bytes | None:
        ids = None if self._unsafe(chunk) else b"".join(map(self._words.__getitem__, _WORD.findall(" " + chunk)))
        if len(self) < _CHUNKS_KEPT:
            self[chunk] = ids
        return ids


class Encoder:
    """Encodes texts to little-endian id arrays: 16 bits wide if the vocabulary fits, else 32.

    Null texts encode like empty ones (no ids). Memory is bounded: only the first words met are remembered, among
    which are all frequent ones.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(vocabulary)
        self.dtype = np.dtype("<u2" if self._model.get_vocab_size() <= 65536 else "<u4")
        # Chunks whose ids may depend on what surrounds them: empty ones, those that end in white space or
        # hold a special token, and those with characters that only some regex engines take for white space.
        specials = [re.escape(t.content) for t in self._model.get_added_tokens_decoder().values()]
        self._unsafe = re.compile("|".join([r"^$", r"\s$", "[\x1c-\x1f]", *specials])).search
        self._words = _Words(self._model.model, self.dtype)
        self._chunks = _Chunks(self._words, self._unsafe)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        return [np.frombuffer(self._encode(t) if t else b"", dtype=self.dtype) for t in texts]

    def _encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not (first and self._unsafe(first)):
            try:
                return b"".join([*map(self._words.__getitem__, _WORD.findall(first)), *map(self._chunks.__getitem__, rest)])
            except TypeError:  # an uncertain chunk
                pass
        return np.array(self._model.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()


_ENCODERS: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """This worker process's encoder for a vocabulary (the tokenizer file's text)."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(vocabulary)
    return _ENCODERS[key]


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file, `byte_bpe_50k.json` in $TOKENIZER_DIR unless a path is given.

    Read once where the job is started and sent to the workers, which need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
