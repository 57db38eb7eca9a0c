"""Alignment of two tokenizers' tokens over the same texts.

Tokens of both tokenizers that overlap, directly or through others, form a
group; a group ends where a token of each ends.  Groups are found by pointer
jumping: every token points to the token that overlaps it and reaches farthest
right, and pointing on from there, doubled in each turn, leads every token to
the last one of its group.  Within a group every token of the one tokenizer is
linked with every token of the other.

Both tokenizers cut at a blank that stands before a non-blank, so texts are
aligned word by word, all new words of a batch at once, and each worker
remembers a bounded number of words.  Texts with other blanks are aligned whole.

How many documents link a pair of token ids is counted over all documents.  The
counts of the most frequent pairs, a fixed number, are broadcast and settle most
links where they are; the rest are joined with the written table of counts.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.scratch import Scratch
from postpulse.llm.tokens import PATTERN, load_ranks

REMEMBERED = 1 << 17
LONGEST_REMEMBERED = 64
BATCH_CHARS = 1 << 20
#: Pairs whose counts every task holds; 16 bytes each.
FREQUENT_PAIRS = 1 << 19
#: Distinct pairs that a task gathers before it passes their counts on.
COUNTED_AT_ONCE = 1 << 22
_BLANK_BEFORE_BLANK = re.compile(r" (?:\s|\Z)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of either side, given where the tokens end.

    Both sides cover the same bytes without gaps.  Numbers ascend from 0.
    """
    a, b = len(ends_a), len(ends_b)
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    # The last token of the other side that starts before this one ends reaches farthest.
    farthest_b = np.searchsorted(starts_b, ends_a, "left") - 1
    farthest_a = np.searchsorted(starts_a, ends_b, "left") - 1
    own = np.arange(a, a + b)
    successor = np.concatenate([a + farthest_b, np.where(ends_a[farthest_a] > ends_b, farthest_a, own)])
    while True:
        further = successor[successor]
        if np.array_equal(further, successor):
            break
        successor = further
    last = np.zeros(b + 1, np.int64)
    last[1:][successor[own] == own] = 1
    number = np.cumsum(last)[:-1]
    return number[successor[:a] - a], number[successor[a:] - a]


@dataclass
class WordTable:
    """Aligned words in a row: each one's groups as text, its token and group numbers (none where
    a tokenizer does not keep the bytes), and its links, distinct pairs of ids with how often they occur."""

    groups: list[str]
    sizes: np.ndarray
    link_starts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    def first(self, number: int) -> WordTable:
        links = self.link_starts[number]
        return WordTable(self.groups[:number], self.sizes[:number], self.link_starts[: number + 1], self.pairs[:links], self.times[:links])

    def __add__(self, other: WordTable) -> WordTable:
        return WordTable(
            self.groups + other.groups, np.concatenate([self.sizes, other.sizes]),
            np.concatenate([self.link_starts, self.link_starts[-1] + other.link_starts[1:]]),
            np.concatenate([self.pairs, other.pairs]), np.concatenate([self.times, other.times]),
        )


class Aligner:
    """Aligns texts word by word; remembers the words that it meets first."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self._encode_a = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._lengths_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths_a[list(ranks.values())] = list(map(len, ranks))
        spelled = (self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size()))
        self._bytes_b = [
            bytes([int(byte[1], 16)]) if (byte := _BYTE_PIECE.fullmatch(piece)) else piece.replace("▁", " ").encode()
            for piece in spelled
        ]
        self._lengths_b = np.array(list(map(len, self._bytes_b)))
        self._marked = [f"{mark}{number}" for mark in ",|;" for number in range(max(len(self._lengths_a), len(self._lengths_b)))]
        none = np.empty(0, np.int64)
        self._places: dict[str, int] = {}
        self._words = WordTable([], none.reshape(0, 3), np.zeros(1, np.int64), none, none)

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], WordTable]:
        """For each text the places of its words in the table; none where the text has no tokens."""
        whole = {t for t in texts if _BLANK_BEFORE_BLANK.search(" " + t)}
        split = [[t] if t in whole else t.split(" ") for t in texts]
        new = sorted(set().union(*split).difference(self._places), key=lambda word: (word in whole, len(word) >= LONGEST_REMEMBERED))
        known = len(self._places)
        self._places.update(zip(new, range(known, known + len(new)), strict=True))
        joined = sum(word not in whole for word in new)
        words = self._words + self._align_words(new, joined)
        places = [np.fromiter(map(self._places.__getitem__, parts), np.int64, len(parts)) for parts in split]
        aligned = [at if text and words.sizes[at, 0].all() else at[:0] for text, at in zip(texts, places, strict=True)]
        # Frequent words come early, so the first ones that fit are remembered.
        kept = min(sum(len(word) < LONGEST_REMEMBERED for word in new[:joined]), max(REMEMBERED - known, 0))
        for word in new[kept:]:
            del self._places[word]
        self._words = words.first(known + kept)
        return aligned, words

    def _tokens_a(self, words: list[str], lengths: np.ndarray, joined: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has; the first ``joined`` words are encoded as one text."""
        tokens = np.array(self._encode_a("".join(" " + word for word in words[:joined])), np.int64)
        ends = np.searchsorted(np.cumsum(self._lengths_a[tokens]), np.cumsum(lengths[:joined]), "right")
        alone = [self._encode_a(" " + word) for word in words[joined:]]
        return np.concatenate([tokens, *(np.array(own, np.int64) for own in alone)]), np.append(np.diff(ends, prepend=0), list(map(len, alone))).astype(np.int64)

    def _align_words(self, words: list[str], joined: int) -> WordTable:
        sizes = np.zeros((len(words), 3), np.int64)
        if not words:
            return self._words.first(0)
        spelled = [(" " + word).encode() for word in words]
        lengths = np.fromiter(map(len, spelled), np.int64, len(words))
        a, count_a = self._tokens_a(words, lengths, joined)
        tokens_b = self._pieces.encode(words, num_threads=1)
        pieces = [b"".join(map(self._bytes_b.__getitem__, tokens)) for tokens in tokens_b]
        count_b = np.fromiter(map(len, tokens_b), np.int64, len(words))
        b = np.fromiter(chain.from_iterable(tokens_b), np.int64)
        # A byte-level vocabulary spells every text; pieces may have been normalised.
        kept = np.ones(len(words), bool) if pieces == spelled else np.array([own == text for own, text in zip(pieces, spelled, strict=True)])
        a, b = a[np.repeat(kept, count_a)], b[np.repeat(kept, count_b)]
        sizes[kept, 0], sizes[kept, 1] = count_a[kept], count_b[kept]
        group_a, group_b = group_ends(np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b]))
        ends = np.append(0, np.cumsum(sizes[:, 0]))
        group_starts = np.append(group_a, group_a[-1] + 1 if len(group_a) else 0)[ends]
        sizes[:, 2] = np.diff(group_starts)
        pairs, times, groups = self._links(a, b, group_a, group_b)
        return WordTable(self._spell(a, b, group_a, group_b, group_starts), sizes, np.searchsorted(groups, group_starts), pairs, times)

    def _links(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked id pairs of each group, how many occurrences they stand for, and the group."""
        width_a, width_b = len(self._lengths_a), len(self._lengths_b)
        keys_a, times_a = np.unique(group_a * width_a + a, return_counts=True)
        keys_b, times_b = np.unique(group_b * width_b + b, return_counts=True)
        own = keys_a // width_a
        first_b = np.searchsorted(keys_b // width_b, np.arange(own[-1] + 2 if len(own) else 1))
        repeat = np.diff(first_b)[own]
        at_a = np.repeat(np.arange(len(keys_a)), repeat)
        at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + first_b[own][at_a]
        return keys_a[at_a] % width_a * width_b + keys_b[at_b] % width_b, times_a[at_a] * times_b[at_b], own[at_a]

    def _spell(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, group_starts: np.ndarray) -> list[str]:
        """Groups of each word as ``a1,a2|b1;a3|b2``."""
        side = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.where(np.diff(side, prepend=-2) == 0, 0, np.where(side % 2 == 1, 1, 2))
        marked = list(map(self._marked.__getitem__, (mark * (len(self._marked) // 3) + np.concatenate([a, b])[order]).tolist()))
        first = np.searchsorted(side, 2 * group_starts).tolist()
        return ["".join(marked[low:high])[1:] for low, high in zip(first[:-1], first[1:], strict=True)]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start .. start + length`` of every range, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


_aligners: dict[str, Aligner] = {}


def _aligner(key: str, shared: Broadcast) -> Aligner:
    """This worker's aligner for the vocabularies that ``key`` names."""
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*shared.value)
    return _aligners[key]


def _text_parts(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts of bounded size, and where each starts."""
    part, size, first = [], 0, 0
    for row, text in enumerate(texts):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= BATCH_CHARS or row == len(texts) - 1:
            yield first, part
            part, size, first = [], 0, row + 1


def _list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), values)


def _align_documents(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """``id``, sizes, digest and the distinct linked pairs, with their number of links, of every document."""

    key = uuid.uuid4().hex

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(key, shared)
        for batch in batches:
            for first, texts in _text_parts(batch.column(1)):
                places, words = aligner.align(texts)
                at, row = np.concatenate(places), np.repeat(np.arange(len(texts)), list(map(len, places)))
                sizes = [np.bincount(row, words.sizes[at, k], len(texts)).astype(np.int64) for k in range(3)]
                lengths = np.diff(words.link_starts)[at]
                links = _spread(words.link_starts[at], lengths)
                # Every pair is below 2**32, so row and pair fit one number.
                keys = (np.repeat(row, lengths) << 32) + words.pairs[links]
                order = np.argsort(keys)
                keys, times = keys[order], words.times[links[order]]
                starts = np.flatnonzero(np.diff(keys, prepend=-1))
                keys, summed = keys[starts], np.add.reduceat(times, starts) if len(starts) else times
                distinct = np.bincount(keys >> 32, minlength=len(texts))
                digests = [hashlib.sha256(";".join(map(words.groups.__getitem__, p.tolist())).encode()).hexdigest() if len(p) else "" for p in places]
                yield pa.record_batch({
                    "id": batch.column(0)[first : first + len(texts)], "n_a": sizes[0], "n_b": sizes[1], "n_groups": sizes[2],
                    "groups_sha256": pa.array(digests), "pairs": _list_column(keys & 0xFFFFFFFF, distinct), "times": _list_column(summed, distinct),
                })

    return docs.mapInArrow(align, "id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>")


def _count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair`` and the number of documents that link it."""

    def tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, docs = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(pairs)
        pairs, docs = pairs[order], docs[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[starts], np.add.reduceat(docs, starts) if len(starts) else docs

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
        for batch in batches:
            pairs = batch.column(0).flatten().to_numpy()
            parts.append((pairs, np.ones(len(pairs), np.int64)))
            waiting += len(pairs)
            if waiting > COUNTED_AT_ONCE:
                parts, waiting = [tally(parts)], 0
                if len(parts[0][0]) > COUNTED_AT_ONCE // 2:
                    yield pa.record_batch(dict(zip(("pair", "docs"), parts.pop(), strict=True)))
                    parts = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        yield pa.record_batch(dict(zip(("pair", "docs"), tally(parts), strict=True)))

    return aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def _frequent(counted: DataFrame, most: int) -> DataFrame:
    """The pairs of the highest counts: as many whole magnitudes of counts as ``most`` rows can hold."""
    magnitude = F.floor(F.log2("docs") * 4)
    sizes = sorted(((r.m, r.n) for r in counted.groupBy(magnitude.alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    lowest, held = None, 0
    for m, n in sizes:
        held += n
        if held > most:
            break
        lowest = m
    return counted.where(F.lit(False) if lowest is None else magnitude >= lowest)


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Per document, how its tokens of a byte-level BPE (A) and of a piece model (B) lie against each other.

    Both encode the text with a blank before it; strings of special tokens are
    plain text.  ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups,
    ``n_links`` the linked pairs of token occurrences, ``count_sum`` adds up, over
    all links, how many documents link the same two ids, and ``n_best`` counts the
    links whose number is the highest that their A id has.  ``groups_sha256`` is
    the hash of the groups, written ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that a tokenizer does not reproduce byte by
    byte, have no tokens: zeros and an empty hash.  Repeated rows, and those with
    a null id, stay and count as documents of their own.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    with open(model_path, "rb") as file:
        model = file.read()
    shared = spark.sparkContext.broadcast((load_ranks(vocabulary_path), model))
    ids_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    if (max(shared.value[0].values()) + 1) * ids_b > 1 << 32:
        raise ValueError("the vocabularies have more than 2**32 pairs of ids")
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    aligned = scratch.save(_align_documents(given, shared).withColumn("row", F.monotonically_increasing_id()))
    counted = scratch.save(_count_pairs(aligned))
    # One row for each id of the first vocabulary.
    highest = counted.groupBy(F.floor(F.col("pair") / ids_b).alias("a")).agg(F.max("docs").alias("highest"))
    rated = counted.withColumn("a", F.floor(F.col("pair") / ids_b)).join(F.broadcast(highest), "a").select(
        "pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    known = _frequent(rated, frequent_pairs).toArrow().sort_by("pair").combine_chunks()
    frequent = spark.sparkContext.broadcast(tuple(known.column(c).to_numpy() for c in ("pair", "docs", "best")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = frequent.value
        docs, best = np.append(docs, 0), np.append(best, False)
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in (1, 2))
            lengths = batch.column(1).value_lengths().to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), lengths)
            at = np.searchsorted(known, pairs)
            at[np.append(known, -1)[at] != pairs] = len(known)
            rest = at == len(known)

            def per_row(values: np.ndarray) -> np.ndarray:
                sums = np.append(0, np.cumsum(values))
                ends = np.cumsum(lengths)
                return sums[ends] - sums[ends - lengths]

            left = np.bincount(rows[rest], minlength=batch.num_rows)
            yield pa.record_batch({
                "row": batch.column(0), "n_links": per_row(times), "n_best": per_row(times * best[at]), "count_sum": per_row(times * docs[at]),
                "pairs": _list_column(pairs[rest], left), "times": _list_column(times[rest], left),
            })

    settled = scratch.save(aligned.select("row", "pairs", "times").mapInArrow(
        settle, "row long, n_links long, n_best long, count_sum long, pairs array<long>, times array<long>"))
    rare = settled.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    added = rare.join(rated, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_sum"))
    sums = settled.drop("pairs", "times").join(added, "row", "left")
    return aligned.drop("pairs", "times").join(sums, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256",
    )
