"""Token ids of whole texts, with one tokenizer call per distinct word.

Encoding prose spends nearly all its time on words it has just encoded. The
two byte-pair tokenizers used here never join text across a single space, so
a text can be cut before its spaces and each chunk's ids reused. The ids equal
those of ``tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

# Distinct chunks and words remembered by one worker; the memory starts anew when full.
CACHE_ENTRIES = 500_000
# Longer chunks are encoded but not remembered.
CACHE_CHUNK_CHARS = 64
# Cuts before a white-space character that stands alone between two others.
_LONE_SPACE = re.compile(r"(?<=\S)(?=\s\S)")
# One Latin word and the punctuation behind it: both tokenizers split it exactly there.
_LETTERS, _MARKS = r"[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-&(-/:-@\[-`{-~]*"
_SPACED_WORD = re.compile(rf"(\n?)( ?{_LETTERS})({_MARKS})")
_BARE_WORD = re.compile(rf"[ \n]?()({_LETTERS})({_MARKS})")
# Byte-level vocabularies write a printable Latin-1 byte as itself and number the others from 256.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _MixedSpaces(Exception):
    """A chunk holds more than one white-space character in a row."""


class _WordIds(dict):
    """Word or run of punctuation -> its ids as bytes."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__()
        self._model, self._dtype = tokenizer.model, dtype

    def __missing__(self, word: str) -> bytes:
        signs = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(_BYTE_SIGNS)
        ids = np.array([token.id for token in self._model.tokenize(signs)], self._dtype).tobytes()
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = ids
        return ids


class TokenIds(dict):
    """Chunk of text -> its ids as little-endian bytes of type ``dtype``."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._words = _WordIds(self._tokenizer, self.dtype)
        # A tokenizer with a normalizer lower-cases text and drops its white space.
        self._lower = self._tokenizer.normalizer is not None
        self._plain = (_BARE_WORD if self._lower else _SPACED_WORD).fullmatch

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        try:
            if "\0" in text:
                raise _MixedSpaces
            chunks = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
            ids = b"".join(map(self.__getitem__, chunks))
        except _MixedSpaces:
            ids = b"".join(map(self._any_spaces, _LONE_SPACE.split(text)))
        return np.frombuffer(ids, self.dtype)

    def __missing__(self, chunk: str) -> bytes:
        plain = self._plain(chunk.lower() if self._lower else chunk)
        if plain:
            line_end, word, marks = plain.groups()
            ids = self._words[word]
            if marks:
                ids += self._words[marks]
            if line_end:
                ids = self._words[line_end] + ids
        elif chunk.isspace() or chunk[1:2].isspace():
            raise _MixedSpaces
        else:
            ids = self._whole(chunk)
        if len(chunk) <= CACHE_CHUNK_CHARS:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[chunk] = ids
        return ids

    def _any_spaces(self, chunk: str) -> bytes:
        try:
            return self[chunk]
        except _MixedSpaces:
            return self._whole(chunk)

    def _whole(self, chunk: str) -> bytes:
        return np.array(self._tokenizer.encode(chunk, add_special_tokens=False).ids, self.dtype).tobytes()


_LOADED: dict[str, TokenIds] = {}


def load_token_ids(tokenizer_path: str) -> TokenIds:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    if tokenizer_path not in _LOADED:
        _LOADED[tokenizer_path] = TokenIds(tokenizer_path)
    return _LOADED[tokenizer_path]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
