"""Byte-level BPE token ids of whole texts.

The vocabulary comes from a tokenizer's JSON file, whose path is a parameter.
The pre-tokenizer always starts a new piece at a blank that stands before a
non-blank.  Texts in which all blanks do are encoded piece by piece, and each
worker remembers the ids of the pieces it has seen, up to a fixed number.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: The pre-tokenizer's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1 << 18
_BLANK_BEFORE_BLANK = re.compile(r" (?:\s|\Z)")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and number the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of the vocabulary, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {token["content"] for token in tokenizer.get("added_tokens", [])}
    symbols = _byte_of_symbol()
    return {
        bytes(symbols[c] for c in token): number
        for token, number in tokenizer["model"]["vocab"].items() if token not in special
    }


class PieceEncoder(dict):
    """Ids, as little-endian 32-bit numbers, of a piece with a blank before it."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._encode = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(" " + piece)
        if len(self) < REMEMBERED and len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def ids(self, text: str) -> bytes:
        if _BLANK_BEFORE_BLANK.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


_encoders: dict[int, PieceEncoder] = {}


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(load_ranks(path))


def encoder(vocabulary: Broadcast) -> PieceEncoder:
    """This worker's encoder for the vocabulary."""
    ranks = vocabulary.value
    key = hash((len(ranks), tuple(list(ranks.items())[:1000])))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(ranks)
    return _encoders[key]


def token_arrays(texts: pa.Array, vocabulary: Broadcast, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text, ``end_id`` appended; a null counts as an empty text."""
    encode, end = encoder(vocabulary), end_id.to_bytes(4, "little")
    for text in texts:
        yield np.frombuffer(encode.ids(text.as_py() or "") + end, np.uint32)
