"""Byte-level BPE token ids of whole texts, with a cache of word pieces."""

from __future__ import annotations

import base64
import os
from array import array

import regex
import tiktoken

# The split pattern of the vocabulary; \\s is spelled out, as libraries differ on control characters.
_SPACE = r"\p{White_Space}"
PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACE}+(?!\P{{White_Space}})|{_SPACE}+")
VOCABULARY = "byte_bpe_50k.tiktoken"
_CACHED_PIECES = 400_000


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


class Encoder(dict):
    """Maps a piece of text (a word with its space, a run of signs) to its token
    ids as little-endian 32-bit numbers.  When full, what was used last is kept
    aside and the rest forgotten, so memory is bounded."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._encode = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._older: dict[str, bytes] = {}
        self._split = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _CACHED_PIECES:
            self._older = dict(self)
            self.clear()
        self[piece] = ids = self._older.get(piece) or array("I", self._encode(piece)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._split(text)))
