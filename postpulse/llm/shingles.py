"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from postpulse.llm.text_arrays import LOWER_BYTE_CODES, NOT_SPACE, RollingHash, TextBlock, Words, find_words, mix64

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(block: TextBlock, size: int) -> tuple[np.ndarray, Words]:
    """Hash of the ``size`` words from each word on, and the words.

    The hashes near the end of a row reach into the next row; callers leave
    out the last ``size - 1`` of each row.
    """
    words = find_words(block, NOT_SPACE)
    hashes = RollingHash(block.data, LOWER_BYTE_CODES).ranges(words.starts, words.ends)
    hashes = np.append(hashes, np.zeros(size - 1, np.uint64))
    joined = np.zeros(len(words.starts), np.uint64)
    for k in range(size):
        joined = joined * _STEP + hashes[k : k + len(joined)]
    return mix64(joined), words


def shingle_sets(block: TextBlock, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row of the block.

    Words are runs of non-blank characters, with A-Z in lower case.  A text with
    fewer than ``size`` words has one shingle, its whole word sequence; a text
    without words has none.
    """
    joined, words = shingle_hashes(block, size)
    sets = []
    for low, high in zip(words.row_starts[:-1].tolist(), words.row_starts[1:].tolist(), strict=True):
        if high - low >= size:
            sets.append(np.unique(joined[low : high - size + 1]))
        elif high > low:
            words_only = b" ".join(block.data[words.starts[i] : words.ends[i]].tobytes().lower() for i in range(low, high))
            whole = np.frombuffer(words_only, np.uint8)
            sets.append(RollingHash(whole).ranges(np.array([0]), np.array([len(whole)])))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> bytes | None:
    """A 128-bit key that equal sets share; null for the empty set."""
    if not len(shingles):
        return None
    return b"".join(int(np.sum(mix64(shingles ^ np.uint64(salt)))).to_bytes(8, "big") for salt in (1, 2))
