"""Subword ids of texts, from the rank files of public byte-level tokenizers."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How these vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TOKEN = "<|endoftext|>"
_SPACE_RUN = re.compile(r"\s\s|^\s|\s$")


class _Pieces(dict):
    """Packed ids of text pieces that follow a blank; remembers up to ``limit`` of them."""

    def __init__(self, encoding: tiktoken.Encoding, limit: int):
        super().__init__()
        self.encoding, self.limit = encoding, limit

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(" " + piece), "<u4").tobytes()
        if len(self) < self.limit:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes whole texts to packed little-endian 32-bit ids.

    The name of the end token, wherever a text holds it, is that token: the id after the last rank.
    """

    def __init__(self, rank_file: str, remembered: int = 400_000):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = _Pieces(self.encoding, remembered)
        self.end_id = np.array([len(ranks)], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        return self.end_id.join(map(self._encode_ordinary, text.split(END_TOKEN)))

    def _encode_ordinary(self, text: str) -> bytes:
        """The ids of a text without the end token.

        The split pattern never joins what stands before a single blank with what follows it, so
        such pieces are encoded alone and looked up when they come again.
        """
        if not text or _SPACE_RUN.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.array(self.encoding.encode_ordinary(first), "<u4").tobytes() + b"".join(map(self.pieces.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(rank_file: str) -> TextEncoder:
    """The encoder of a rank file, read once in each Python process."""
    return TextEncoder(rank_file)
