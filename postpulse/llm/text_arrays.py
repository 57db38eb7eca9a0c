"""Whole texts as flat byte arrays, so that one numpy call works on many documents.

Each block holds consecutive rows of an Arrow batch.  Blocks are cut by size, so
memory stays bounded whatever the batch holds; a single text larger than the
limit forms a block of its own and is never shortened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Small enough for a block's hashes to stay in a core's cache.
BLOCK_BYTES = 1 << 18


@dataclass
class TextBlock:
    """UTF-8 bytes of rows ``first`` to ``last`` (exclusive); row i spans ``starts[i]:ends[i]``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        low, high = offsets[first], offsets[last]
        yield TextBlock(first, last, data[low:high], offsets[first:last] - low, offsets[first + 1 : last + 1] - low)
        first = last


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_BYTE_CODES = BYTE_CODES.copy()
LOWER_BYTE_CODES[65:91] = BYTE_CODES[97:123]
BASE = 0xD6E8FEB86659FD93


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class RollingHash:
    """Hashes of any byte ranges of a block, each in constant time."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        size = max(2 * BLOCK_BYTES, 1 << int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._down[starts])


@dataclass
class Words:
    """Words of a block in text order; those of row i are ``row_starts[i]:row_starts[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    row_starts: np.ndarray


def find_words(block: TextBlock, is_word_byte: np.ndarray) -> Words:
    """Maximal runs of word bytes; no word spans two rows."""
    inside = is_word_byte[block.data]
    full = block.starts < block.ends
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[block.starts[full]] = False
    after[block.ends[full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    row_starts = np.searchsorted(starts, np.append(block.starts, len(block.data)))
    return Words(starts, np.flatnonzero(inside & ~after) + 1, row_starts)


def bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is false for bytes within the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


NOT_SPACE = bytes_outside((0x20, 0x20), (0x09, 0x0D))
