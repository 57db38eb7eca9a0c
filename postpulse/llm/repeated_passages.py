"""Passages that repeat across documents, found with enhanced suffix arrays.

Any two equal passages of ``length`` bytes choose the same anchor in themselves:
the ``ANCHOR_BYTES``-byte string with the smallest hash.  Anchors that occur in one
document only cannot lie in a repeat, so just the surroundings of shared anchors
are compared, and equal surroundings count once.

Surroundings with the same anchor meet in one task.  Their suffixes are sorted;
the common prefixes of neighbours form a tree of intervals, which a stack scan
reads off.  An interval whose members are preceded by different bytes is a maximal
repeat, with all its occurrences; others are part of a longer repeat further left.

At the edge of a passage that many documents share, an anchor has other surroundings
in nearly every document.  The windows of such crowded anchors are dealt out by their
own hash, so equal ones still meet and no anchor has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.scratch import Scratch
from postpulse.llm.text_arrays import RollingHash, TextBlock, text_blocks

ANCHOR_BYTES = 20
CONTEXTS_PER_TASK = 10_000


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours, by doubling."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - width + size], values[width - size :]) if size < width else values


def anchors(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, row numbers in the block and places of the anchors of all ``length``-byte windows."""
    if len(block.data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.arange(len(block.data) - ANCHOR_BYTES + 1)
    hashes = RollingHash(block.data).ranges(starts, starts + ANCHOR_BYTES)
    reach = length - ANCHOR_BYTES + 1
    smallest = _sliding(np.minimum, hashes, reach)
    # Windows that span two texts choose nothing.
    inside = np.repeat(block.ends, block.ends - block.starts)[: len(smallest)] - length
    smallest[starts[: len(smallest)] > inside] = 0
    chosen = np.flatnonzero(hashes == _sliding(np.maximum, np.pad(smallest, reach - 1), reach))
    rows = np.searchsorted(block.ends, chosen, "right")
    return hashes[chosen], rows, chosen - block.starts[rows]


@dataclass
class Repeats:
    """Maximal repeats: repeat k has ``sizes[k]`` bytes and occurs at suffixes ``lows[k]`` to ``highs[k]`` (inclusive).

    Suffix i is the one of text ``owner[i]`` from byte ``start[i]`` on.
    """

    owner: np.ndarray
    start: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def spans(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and end of the occurrences in texts whose ``first`` is not the smallest of the repeat."""
        ranks = np.append(first[self.owner], np.iinfo(first.dtype).max)
        bounds = np.stack([self.lows, self.highs + 1], axis=1).ravel()
        lowest = np.minimum.reduceat(ranks, bounds)[::2] if len(bounds) else ranks[:0]
        highest = np.maximum.reduceat(np.append(ranks[:-1], ranks[:1]), bounds)[::2] if len(bounds) else ranks[:0]
        mixed = lowest < highest
        lows, counts = self.lows[mixed], (self.highs - self.lows + 1)[mixed]
        at = np.arange(counts.sum()) + np.repeat(lows - np.cumsum(counts) + counts, counts)
        later = ranks[at] > np.repeat(lowest[mixed], counts)
        at, sizes = at[later], np.repeat(self.sizes[mixed], counts)[later]
        return self.owner[at], self.start[at], self.start[at] + sizes


def merge_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the spans of each owner that overlap or touch; sorted by owner and start."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    # Places of later owners lie beyond all of earlier ones, so one running maximum serves all.
    shift = owner * (int(end.max()) + 1)
    reached = np.maximum.accumulate(end + shift)
    opens = np.append(True, (start + shift)[1:] > reached[:-1]) | np.append(True, owner[1:] != owner[:-1])
    closes = np.append(np.flatnonzero(opens)[1:] - 1, len(owner) - 1)
    return owner[opens], start[opens], reached[closes] - shift[closes]


def maximal_repeats(texts: list[bytes], length: int) -> Repeats:
    """Every maximal repeat of at least ``length`` bytes, with all its occurrences."""
    sizes = np.array([len(t) for t in texts])
    counts = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(owner):
        return Repeats(owner, start, *np.empty((3, 0), np.int64))
    widest = int(sizes.max())
    padded = np.zeros((len(texts), 2 * widest), np.uint8)
    for k, text in enumerate(texts):
        padded[k, : len(text)] = np.frombuffer(text, np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, widest, axis=1)[owner, start]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"V{widest}").ravel(), kind="stable")
    owner, start, suffixes = owner[order], start[order], suffixes[order]
    differs = suffixes[1:] != suffixes[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), widest)
    left = sizes[owner] - start
    common = np.append(np.minimum(common, np.minimum(left[1:], left[:-1])), 0)
    # The byte before a suffix; a text's first suffix differs from all others.
    before = np.where(start > 0, padded[owner, np.maximum(start - 1, 0)].astype(np.int64), -1 - np.arange(len(owner)))
    changes = np.append(0, np.cumsum(before[1:] != before[:-1]))
    stack: list[tuple[int, int]] = []
    found: list[tuple[int, int, int]] = []
    for at in np.flatnonzero((common >= length) | (np.append(0, common[:-1]) >= length)).tolist():
        low, size = at, int(common[at])
        while stack and stack[-1][0] > size:
            depth, low = stack.pop()
            if changes[at] > changes[low]:
                found.append((depth, low, at))
        if size >= length and (not stack or stack[-1][0] < size):
            stack.append((size, low))
    return Repeats(owner, start, *np.array(found, np.int64).reshape(-1, 3).T)


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``anchor`` and ``place`` of every anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, rows, places = anchors(block, length)
                yield pa.record_batch({
                    "id": batch.column(0).take(pa.array(rows + block.first)), "anchor": hashes.view(np.int64), "place": places,
                })

    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL("anchor long, place long")])
    return texts.select("id", "text").mapInArrow(find, schema)


def _shared_places(texts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Per ``id``, the places of its anchors that occur in several documents.

    Finding anchors is cheap next to storing them, so they are found once to
    tell the shared ones and once more to place those.
    """
    found = _anchors(texts, length)
    several = scratch.save(found.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor"))
    places = scratch.save(found.join(several, "anchor").groupBy("id").agg(F.collect_list(F.struct("anchor", "place")).alias("places")))
    scratch.drop(several)
    return places


def _contexts(texts: DataFrame, places: DataFrame, length: int, with_bytes: bool = False) -> DataFrame:
    """The surroundings of each anchor in ``places`` that a window with this anchor can reach: their place, size and hash.

    ``with_bytes`` adds the surroundings themselves, of those alone whose hash ``places`` has.
    """
    reach = length - ANCHOR_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, found = batch.column(3).offsets.to_numpy(), batch.column(3).values
            wanted, at = found.field("anchor").to_numpy(), found.field("place").to_numpy()
            for block in text_blocks(batch.column(2)):
                mine = slice(offsets[block.first], offsets[block.last])
                rows = np.repeat(np.arange(len(block)), np.diff(offsets[block.first : block.last + 1]))
                start, end = block.starts[rows], block.ends[rows]
                places = start + at[mine]
                # Where an id has several texts, each place holds for those with this anchor there.
                here = np.flatnonzero(places + ANCHOR_BYTES <= end)
                rolling = RollingHash(block.data)
                here = here[rolling.ranges(places[here], places[here] + ANCHOR_BYTES).view(np.int64) == wanted[mine][here]]
                lows, highs = np.maximum(places - reach, start), np.minimum(places + length, end)
                if with_bytes:
                    here = here[rolling.ranges(lows[here], highs[here]).view(np.int64) == found.field("context_hash").to_numpy()[mine][here]]
                lows, highs = lows[here], highs[here]
                same = pa.array(rows[here] + block.first)
                columns = {
                    "id": batch.column(0).take(same), "text_hash": batch.column(1).take(same), "place": at[mine][here], "low": lows - start[here],
                    "size": highs - lows, "anchor": wanted[mine][here], "context_hash": rolling.ranges(lows, highs).view(np.int64),
                }
                if with_bytes:
                    data = block.data.tobytes()
                    columns["context"] = pa.array([data[a:b] for a, b in zip(lows.tolist(), highs.tolist(), strict=True)], pa.binary())
                yield pa.record_batch(columns)

    added = "text_hash long, place long, low long, size long, anchor long, context_hash long" + ", context binary" * with_bytes
    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL(added)])
    return texts.join(places, "id").select("id", "text_hash", "text", "places").mapInArrow(cut, schema)


def _crowded_repeats(distinct: DataFrame, length: int) -> DataFrame:
    """The same spans as those of a scan, from windows that meet by their own hash."""
    starts = F.when(F.octet_length("context") >= length, F.sequence(F.lit(0), F.octet_length("context") - length))
    windows = distinct.select("anchor", "context_hash", "first", "context", F.explode(starts).alias("place")).select(
        "anchor", "context_hash", "first", "place", F.xxhash64(F.substring("context", F.col("place") + 1, F.lit(length))).alias("window")
    )
    met = windows.groupBy("anchor", "window").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    # All windows of a context hold its anchor, so they overlap and make one span.
    return (
        windows.join(met.drop("most"), ["anchor", "window"]).where("least < first").groupBy("anchor", "context_hash")
        .agg(F.min("place").cast("long").alias("start"), (F.max("place") + length).cast("long").alias("end"))
    )


def _repeats(texts: DataFrame, contexts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Spans of distinct contexts that repeat: in documents after ``after``, or in all where that is null."""
    key = ["anchor", "context_hash"]
    distinct = scratch.save(
        contexts.groupBy(*key).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min_by("place", "id").alias("place"), F.first("size").alias("size"))
    )
    # A context that several documents share is a repeat by itself, for all but the first of them.
    whole = distinct.where((F.col("first") < F.col("last")) & (F.col("size") >= length)).select(
        *key, F.lit(0).cast("long").alias("start"), F.col("size").alias("end"), F.col("first").alias("after")
    )
    mixed = scratch.save(distinct.groupBy("anchor").count().where("count > 1"))
    places = distinct.join(mixed, "anchor").groupBy(F.col("first").alias("id")).agg(F.collect_list(F.struct(*key, "place")).alias("places"))
    unlike = scratch.save(_contexts(texts, places, length, with_bytes=True).select(*key, F.col("id").alias("first"), "context"))
    tasks = -(-unlike.count() // CONTEXTS_PER_TASK) or 1

    def scan(group: pa.Table) -> pa.Table:
        owner, start, end = merge_spans(*maximal_repeats(group.column("context").to_pylist(), length).spans(group.column("first").to_numpy()))
        rows = pa.array(owner)
        return pa.table({"anchor": group.column("anchor").take(rows), "context_hash": group.column("context_hash").take(rows), "start": start, "end": end})

    crowded = mixed.where(F.col("count") > CONTEXTS_PER_TASK).select("anchor")
    any_crowded = not crowded.isEmpty()
    few = unlike.join(F.broadcast(crowded), "anchor", "left_anti") if any_crowded else unlike
    found = scratch.save(
        few.withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks))).groupBy("task")
        .applyInArrow(scan, "anchor long, context_hash long, start long, end long")
    )
    if any_crowded:
        # Written one after the other, so that the shuffle files of both never lie on disk together.
        found = found.union(scratch.save(_crowded_repeats(unlike.join(F.broadcast(crowded), "anchor", "left_semi"), length)))
    scratch.drop(unlike)
    return found.withColumn("after", F.lit(None).cast(whole.schema["after"].dataType)).union(whole)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Per row: id column, ``n_bytes``, ``removed`` (byte spans) and ``kept`` (the remaining bytes).

    Removed is each byte covered by a ``length``-byte string that also starts in a
    document with a smaller integer id; all are judged on the given texts.  Null texts
    count as empty.  Rows with a null id keep everything and take nothing from others.
    Rows that repeat an id are one document to others and are cut one by one.  Other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    given = given.withColumn("text_hash", F.xxhash64("text"))
    texts = given.where(F.col("id").isNotNull())
    places = _shared_places(texts, length, scratch)
    # With the anchor, the hash tells 128 bits of a context, so the occurrences can do without its bytes.
    contexts = scratch.save(_contexts(texts, places, length))
    scratch.drop(places)
    spans = scratch.save(
        contexts.select("id", "text_hash", "low", "anchor", "context_hash").join(_repeats(texts, contexts, length, scratch), ["anchor", "context_hash"])
        .where("after is null or after < id")
        .select("id", "text_hash", F.struct((F.col("low") + F.col("start")).alias("start"), (F.col("low") + F.col("end")).alias("end")).alias("span"))
        .groupBy("id", "text_hash").agg(F.collect_list("span").alias("spans"))
    )
    scratch.drop(contexts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pc.list_flatten(batch.column(2))
            rows, starts, ends = merge_spans(
                pc.list_parent_indices(batch.column(2)).to_numpy(), spans.field("start").to_numpy(), spans.field("end").to_numpy()
            )
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            kept, sizes = [], []
            for text, low, high in zip(batch.column(1), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                data = text.as_py().encode()
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip([0, *ends[low:high].tolist()], [*starts[low:high].tolist(), len(data)], strict=True)))
            runs = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"])
            yield pa.record_batch({
                id_col: batch.column(0), "n_bytes": pa.array(sizes, pa.int64()),
                "removed": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), "kept": pa.array(kept, pa.binary()),
            })

    added = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    schema = T.StructType([T.StructField(id_col, given.schema["id"].dataType), *T.StructType.fromDDL(added)])
    return given.join(spans, ["id", "text_hash"], "left").select("id", "text", "spans").mapInArrow(cut, schema)
