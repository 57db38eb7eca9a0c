"""Benchmark passages in documents, exact or edited, by random walks and sampled bytes.

A random walk reads a text byte by byte and, at each step, stays or moves on as a
shared random table says for the byte it stands on (the CGK embedding).  Walks over two
versions of a passage fall back into step after an edit, so edit distance becomes
the number of steps at which they read different bytes.  Walks start at every byte
of an item and at every ``STRIDE`` bytes of a text, wherever words begin, and are
compared by several random samples of their steps: windows of an item's size in which
any walk and sample agree are looked at.

Every edit changes at most ``GRAM_BYTES`` of an item's short grams, so a passage
within the allowed edits keeps most of them: counting the grams of a window rules out
nearly all chance meetings and no true one.  What is left is verified by exact edit
distance with both ends free, so bytes put in or left out count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.text_arrays import RollingHash, TextBlock, text_blocks

#: Random walks, samples taken of each, steps of a walk and steps in a sample.
WALKS, SAMPLES, STEPS, SAMPLED = 2, 2, 28, 14
#: Bytes between the starts of walks in a text.
STRIDE = 4
#: Exact copies of items of this size hold a whole walk; shorter ones are also looked up whole.
WHOLE_WALK = STEPS + STRIDE - 1
STARTS_AT_ONCE = 1 << 13
GRAM_BYTES = 4
GRAM_BITS = 15
ITEMS_PER_SCAN = 5000
GRAMS_AT_ONCE = 4_000_000
PLACES_AT_ONCE = 1_000_000
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def gram_cells(data: np.ndarray) -> np.ndarray:
    """A number below ``2 ** GRAM_BITS`` for the gram that begins at each byte, but for the last few."""
    grams, count = np.uint32(0), max(len(data) - GRAM_BYTES + 1, 0)
    for k in range(GRAM_BYTES):
        grams = data[k : k + count].astype(np.uint32) << np.uint32(8 * k) | grams
    return grams * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)


def _prefix_distances(a: bytes, b: bytes, free_start: bool = False) -> list[int]:
    """Edits from ``a`` to every prefix of ``b``, or to the closest end of it; one bit per byte of ``a`` (Myers' column update)."""
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    positions: dict[int, int] = {}
    for k, byte in enumerate(a):
        positions[byte] = positions.get(byte, 0) | 1 << k
    up, down, distances, first_rise = full, 0, [len(a)], int(not free_start)
    for byte in b:
        match = positions.get(byte, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distances.append(distances[-1] + bool(rise & top) - bool(fall & top))
        rise, fall = (rise << 1 | first_rise) & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return distances


def edit_distance(a: bytes, b: bytes) -> int:
    """Levenshtein distance."""
    return _prefix_distances(a, b)[-1] if a and b else len(a) + len(b)


def closest_place(item: bytes, text: bytes, most: int) -> tuple[int, int, int] | None:
    """Edit distance, start and end of the first part of ``text`` closest to ``item``, if within ``most`` edits."""
    ends = _prefix_distances(item, text, free_start=True)
    distance = min(ends)
    if distance > most:
        return None
    # Of equally close parts the longest, so that edits at either end belong to it.
    first = end = ends.index(distance)
    while end < min(first + distance, len(text)) and ends[end + 1] == distance:
        end += 1
    sizes = _prefix_distances(item[::-1], text[max(end - len(item) - distance, 0) : end][::-1])
    return distance, end - max(k for k, d in enumerate(sizes) if d == distance), end


class RandomWalks:
    """Tables that all walks share: whether a byte moves a walk on at a step, and what it adds to a sample's hash."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (WALKS, STEPS, 256))
        self.codes = rng.integers(0, 1 << 64, (WALKS, SAMPLES, STEPS, 256), np.uint64)
        self.sampled = np.zeros((WALKS, SAMPLES, STEPS), bool)
        for sample in self.sampled.reshape(-1, STEPS):
            sample[rng.choice(STEPS, SAMPLED, replace=False)] = True

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each sample of the walks from ``starts``, and the last byte that each walk read."""
        padded = np.append(data, np.zeros(STEPS, np.uint8))
        hashes, last = np.zeros((WALKS, SAMPLES, len(starts)), np.uint64), np.empty((WALKS, len(starts)), np.int64)
        for first in range(0, len(starts), STARTS_AT_ONCE):
            part = slice(first, first + STARTS_AT_ONCE)
            for walk in range(WALKS):
                place = starts[part].copy()
                for step in range(STEPS):
                    read = padded.take(place, mode="clip").astype(np.int64)
                    for sample in np.flatnonzero(self.sampled[walk, :, step]):
                        hashes[walk, sample, part] += self.codes[walk, sample, step].take(read, mode="clip")
                    if step < STEPS - 1:
                        place += self.moves[walk, step].take(read, mode="clip")
                last[walk, part] = place
        return hashes.reshape(WALKS * SAMPLES, -1), np.repeat(last, SAMPLES, axis=0)


class SeedTable:
    """Places in items by hash."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray, offsets: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items, self.offsets = hashes[order], items[order], offsets[order]
        self._shift = np.uint64(64 - max(len(hashes).bit_length() + 4, 16))
        self._known = np.zeros(1 << 64 - int(self._shift), bool)
        self._known[self.hashes >> self._shift] = True

    def meet(self, hashes: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text places, items and offsets with equal hashes, a bounded number at once."""
        maybe = np.flatnonzero(self._known[hashes >> self._shift])
        low, high = (np.searchsorted(self.hashes, hashes[maybe], side) for side in ("left", "right"))
        met = low < high
        low, times, places = low[met], (high - low)[met], places[maybe[met]]
        ends, first = np.cumsum(times), 0
        while first < len(low):
            before = ends[first] - times[first]
            last = max(int(np.searchsorted(ends, before + PLACES_AT_ONCE, "right")), first + 1)
            part = slice(first, last)
            seed = np.arange(ends[last - 1] - before) + np.repeat(low[part] - (ends[part] - times[part] - before), times[part])
            yield np.repeat(places[part], times[part]), self.items[seed], self.offsets[seed]
            first = last


@dataclass
class Items:
    """Benchmark items prepared for scans: texts, walks from each byte, short items by size, and one bit per gram an item has."""

    ids: list
    texts: list[bytes]
    walks: RandomWalks
    seeds: list[SeedTable]
    short: dict[int, SeedTable]
    grams: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Items:
        lower = [_LOWER[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        sizes, walks, grams = np.array([len(d) for d in lower]), RandomWalks(), np.zeros((len(texts), 1 << GRAM_BITS - 3), np.uint8)
        for k, data in enumerate(lower):
            cells = gram_cells(data)
            np.bitwise_or.at(grams[k], cells >> 3, (1 << (cells & 7)).astype(np.uint8))
        item, firsts, data = np.repeat(np.arange(len(lower)), sizes), np.cumsum(sizes) - sizes, np.concatenate(lower)
        hashes, last = walks.hashes(data, np.arange(len(data)))
        # A walk counts only if it stays inside its item.
        inside = last < (firsts + sizes)[item]
        offsets = np.arange(len(data)) - firsts[item]
        seeds = [SeedTable(h[kept], item[kept], offsets[kept]) for h, kept in zip(hashes, inside, strict=True)]
        short, rolling = {}, RollingHash(data)
        for size in np.unique(sizes[sizes < WHOLE_WALK]).tolist():
            chosen = np.flatnonzero(sizes == size)
            short[size] = SeedTable(rolling.ranges(firsts[chosen], firsts[chosen] + size), chosen, np.zeros(len(chosen), np.int64))
        return cls(ids, [d.tobytes() for d in lower], walks, seeds, short, grams)

    def meetings(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places in ``data``, items and offsets in them where walks agree or a short item stands."""
        starts = np.arange(0, len(data), STRIDE)
        for table, hashes in zip(self.seeds, self.walks.hashes(data, starts)[0], strict=True):
            yield from table.meet(hashes, starts)
        rolling = RollingHash(data) if self.short else None
        for size, table in self.short.items():
            starts = np.arange(max(len(data) - size + 1, 0))
            yield from table.meet(rolling.ranges(starts, starts + size), starts)


def find_passages(block: TextBlock, items: Items, max_share: float) -> list[tuple[int, int, int, int, int]]:
    """Row, item, start, end (bytes within the row) and edit distance of each passage found."""
    data, sizes = _LOWER[block.data], np.array([len(t) for t in items.texts])
    most, windows = (max_share * sizes).astype(np.int64), []
    for place, item, offset in items.meetings(data):
        row = np.searchsorted(block.starts, place, "right") - 1
        row, item, start = np.unique(np.stack([row, item, place - offset], axis=1), axis=0).T
        low = np.maximum(start - most[item], block.starts[row])
        high = np.minimum(start + sizes[item] + most[item], block.ends[row])
        near = _share_grams(data, low, high, item, items.grams, (sizes - GRAM_BYTES + 1 - GRAM_BYTES * most)[item])
        windows.append(np.stack([row, item, low, high], axis=1)[near])
    if not windows:
        return []
    row, item, low, high = np.unique(np.concatenate(windows), axis=0).T
    # Windows of the same item that overlap are searched as one.
    reach = np.maximum.accumulate(high + (row * len(sizes) + item) * (len(data) + 1))
    apart = np.ones(len(row), bool)
    apart[1:] = low[1:] + (row[1:] * len(sizes) + item[1:]) * (len(data) + 1) > reach[:-1]
    firsts, found = np.flatnonzero(apart), []
    stops = np.maximum.reduceat(high, firsts) if len(firsts) else firsts
    for r, k, begin, stop in zip(*(x.tolist() for x in (row[firsts], item[firsts], low[firsts], stops)), strict=True):
        place = closest_place(items.texts[k], data[begin:stop].tobytes(), int(most[k]))
        if place:
            shift = begin - int(block.starts[r])
            found.append((r, k, place[1] + shift, place[2] + shift, place[0]))
    return found


def _share_grams(data: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, grams: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether at least ``least`` grams of each range ``data[low:high]`` are grams of its item."""
    cells, counts = gram_cells(data), np.maximum(high - low - GRAM_BYTES + 1, 0)
    ends, near = np.cumsum(counts), least <= 0
    first = 0
    while first < len(low):
        before = ends[first] - counts[first]
        last = max(int(np.searchsorted(ends, before + GRAMS_AT_ONCE, "right")), first + 1)
        part = slice(first, last)
        owner = np.repeat(np.arange(last - first), counts[part])
        cell = cells[np.arange(len(owner)) + np.repeat(low[part] - (ends[part] - counts[part] - before), counts[part])]
        hits = grams[item[part][owner], cell >> 3] >> (cell & 7).astype(np.uint8) & 1
        near[part] |= np.bincount(owner, hits, last - first) >= least[part]
        first = last
    return near


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", max_share: float = 0.1) -> DataFrame:
    """One row per text and item it holds: both ids, ``start``, ``end`` and ``distance`` of the closest place.

    A passage counts when it is within ``max_share`` of the item's length in edits,
    both in UTF-8 bytes with A-Z in lower case; ``start`` and ``end`` are byte
    offsets.  Exact copies are always found, those of short items too; edited passages
    with a probability that grows with their length, above 0.9 from about 40 bytes.
    Null and empty items are left out.  Null and empty texts hold nothing.
    Rows that repeat an id count as one text.  Large benchmarks are scanned in
    blocks of about ``ITEMS_PER_SCAN`` items.
    """
    items = benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).where(
        F.octet_length("text") > 0
    )
    scans = -(-items.count() // ITEMS_PER_SCAN) or 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = T.StructType([T.StructField("id", texts.schema[0].dataType), T.StructField("item", items.schema[0].dataType)])
    schema = T.StructType([*fields, *T.StructType.fromDDL("start long, end long, distance long")])
    found = [_scan(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(scans)) == k), schema, max_share) for k in range(scans)]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = every.groupBy("id", "item").agg(F.min(F.struct("distance", "start", "end")).alias("m"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "m.start", "m.end", "m.distance")


def _scan(texts: DataFrame, items: DataFrame, schema: T.StructType, max_share: float) -> DataFrame:
    rows = items.collect()
    if not rows:
        return texts.sparkSession.createDataFrame([], schema)
    shared = texts.sparkSession.sparkContext.broadcast(Items.of([r.item for r in rows], [r.text for r in rows]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = np.array(find_passages(block, items, max_share), np.int64).reshape(-1, 5)
                if len(found):
                    ids = batch.column(0).take(pa.array(found[:, 0] + block.first))
                    item_ids = pa.array([items.ids[k] for k in found[:, 1].tolist()])
                    yield pa.record_batch({"id": ids, "item": item_ids, "start": found[:, 2], "end": found[:, 3], "distance": found[:, 4]})

    return texts.mapInArrow(search, schema)
