"""Jaccard similarity join of texts on word n-grams, with prefix filtering.

Each text is the set of its distinct word n-grams.  All sets are put in one
order, rare n-grams first.  Two sets whose Jaccard similarity reaches the
threshold must share an n-gram within their short prefixes of that order, so
only prefixes are joined.  Candidates must also pass the length filter (sizes
close enough) and the positional filter (enough n-grams left after the shared
one).  Counts of n-grams per hash range, kept for every text, then bound the
overlap of a pair, so full sets are built and moved only for pairs that may well
link.  Those are verified exactly.

The result is the similarity classes (connected components of the links).
Copies collapse first: equal sets are one node.  Where few texts share a prefix
n-gram, all their pairs are candidates; where many do, each is compared with a
few pivots among them, which merges most near copies.  Texts that such n-grams
still tie together across components then form crowds; each crowd is compared in pairs of fixed-size
blocks, which return only enough links to connect what belongs together.  So no
link between classes is lost, and no group's pairs are ever written out.

Tables that grow with the texts are joined by sorting.  Stored columns of ids
are many times smaller than in memory, so Spark would broadcast them by the size of their files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.components import connected_components
from postpulse.llm.scratch import Scratch
from postpulse.llm.shingles import set_key, shingle_hashes, shingle_sets
from postpulse.llm.text_arrays import text_blocks

#: Slots of the frequency table; its size is fixed, whatever the corpus holds.
SLOT_BITS = 19
SLICES = 32
#: Hash ranges in which the n-grams of a text are counted, as a power of two.
RANGE_BITS = 6
PIVOTS = 4
#: Texts that may share an n-gram and still be paired directly; each then gets this many partners from it at most.
PAIRED = 64
#: Texts in one side of a block comparison.
BLOCK = 1024


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often the n-grams of each hash slot occur in all texts (column ``text``).

    Slots are shared by many n-grams, so this ranks frequent ones last without
    a table that grows with the corpus.  Any fixed ranking keeps the join exact.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                totals += np.bincount(_slots(shingle_hashes(block, size)[0]), minlength=len(totals))
        yield from packed(enumerate(totals.reshape(SLICES, -1)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield from packed(totals.items())

    def packed(parts) -> Iterator[pa.RecordBatch]:
        for part, counts in parts:
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    counted = texts.select("text").mapInArrow(count, schema).repartition(SLICES, "part").mapInArrow(add, schema)
    table = np.zeros((SLICES, (1 << SLOT_BITS) // SLICES), np.int64)
    for row in counted.collect():
        table[row.part] = np.frombuffer(row.counts, np.int64)
    return np.minimum(table.reshape(-1), (1 << 20) - 1).astype(np.uint32)


def _range_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(64 - RANGE_BITS)).astype(np.int64), minlength=1 << RANGE_BITS).astype(np.uint32)


def may_reach(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these counts per hash range (one row a set) can reach the Jaccard threshold."""
    total = a.sum(axis=1, dtype=np.int64) + b.sum(axis=1, dtype=np.int64)
    return np.minimum(a, b).sum(axis=1, dtype=np.int64) * (100 + percent) >= percent * total


def _describe(texts: DataFrame, size: int, percent: int, frequencies) -> DataFrame:
    """``id``, set size, set key, prefix (rare n-grams first) and n-grams per hash range of every text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = frequencies.value.astype(np.uint64) << np.uint64(44)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sizes, keys, prefixes, ranges = [], [], [], []
                for shingles in shingle_sets(block, size):
                    n = len(shingles)
                    order = np.argsort(ranks[_slots(shingles)] | (shingles >> np.uint64(20)), kind="stable")
                    sizes.append(n)
                    keys.append(set_key(shingles))
                    prefixes.append(shingles[order[: n - -(-n * percent // 100) + 1]].tobytes() if n else None)
                    ranges.append(_range_counts(shingles).tobytes() if n else None)
                yield pa.record_batch({
                    "id": batch.column(0)[block.first : block.last],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "key": pa.array(keys, pa.binary()),
                    "prefix": pa.array(prefixes, pa.binary()),
                    "ranges": pa.array(ranges, pa.binary()),
                })

    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL("n_shingles long, key binary, prefix binary, ranges binary")])
    return texts.select("id", "text").mapInArrow(describe, schema)


def _prefix_entries(nodes: DataFrame) -> DataFrame:
    """``token``, ``node``, set size ``n`` and position ``pos`` of the prefix n-grams that several sets share,
    and how many ``members`` do."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [np.frombuffer(p.as_buffer(), np.int64) for p in batch.column(2)]
            lengths = [len(p) for p in prefixes]
            if lengths:
                place = np.repeat(batch.column(1).to_numpy() << 32, lengths) + np.concatenate([np.arange(k) for k in lengths])
                yield pa.record_batch({
                    "token": np.concatenate(prefixes), "node": np.repeat(batch.column(0).to_numpy(), lengths), "place": place,
                })

    # Most n-grams are in one set only.  Both uses below read one shuffle of the narrow rows.
    every = nodes.select("node", "n_shingles", "prefix").mapInArrow(explode, "token long, node long, place long").repartition("token")
    shared = every.groupBy("token").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return every.join(shared.hint("merge"), "token").select(
        "token", "members", "node", F.shiftright("place", 32).alias("n"), F.col("place").bitwiseAND(0xFFFFFFFF).alias("pos")
    )


def _may_link(n: Column, pos: Column, other_n: Column, other_pos: Column, percent: int) -> Column:
    """Length filter and positional filter for two sets that share the n-gram at these positions."""
    left = F.least(n - pos, other_n - other_pos)
    return (F.least(n, other_n) * 100 >= F.greatest(n, other_n) * percent) & (
        left * (100 + percent) >= (n + other_n) * percent
    )


def overlap_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the Jaccard threshold."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that their counts per hash range do not rule out."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, 1 << RANGE_BITS) for k in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array(may_reach(left, right, percent)))

    first = nodes.select(F.col("node").alias("a"), F.col("ranges").alias("left"))
    second = nodes.select(F.col("node").alias("b"), F.col("ranges").alias("right"))
    found = pairs.join(first.hint("merge"), "a").join(second.hint("merge"), "b").select("a", "b", "left", "right")
    return found.mapInArrow(check, "a long, b long")


class _Sets:
    """Full n-gram sets, built only for the texts that have candidates."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, size: int, scratch: Scratch):
        self._texts, self._nodes, self._size, self._scratch = texts, nodes, size, scratch
        self._built: DataFrame | None = None
        self._parts: list[DataFrame] = []

    def of(self, wanted: DataFrame) -> DataFrame:
        """``node`` and ``shingles`` of at least the wanted nodes."""
        size = self._size

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch.column(2)):
                    sets = shingle_sets(block, size)
                    # An id that is repeated with another text brings rows of other sets.
                    keep = [i for i, s in enumerate(sets) if set_key(s) == batch.column(1)[block.first + i].as_py()]
                    yield pa.record_batch({
                        "node": batch.column(0).take(pa.array([block.first + i for i in keep], pa.int64())),
                        "shingles": pa.array([sets[i].tobytes() for i in keep], pa.binary()),
                    })

        wanted = wanted.distinct()
        if self._built is not None:
            wanted = wanted.join(self._built.hint("merge"), "node", "left_anti")
        wanted = self._nodes.join(wanted.hint("merge"), "node", "left_semi").select("id", "node", "key")
        found = self._texts.join(wanted.hint("merge"), self._texts["id"].eqNullSafe(wanted["id"])).select("node", "key", "text")
        built = self._scratch.save(found.mapInArrow(build, "node long, shingles binary").dropDuplicates(["node"]))
        self._parts.append(built)
        self._built = built if self._built is None else self._built.union(built)
        return self._built

    def drop(self) -> None:
        for part in self._parts:
            self._scratch.drop(part)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(k)] for k in (2, 3))
            keep = [i for i, (a, b) in enumerate(zip(left, right, strict=True)) if overlap_reaches(a, b, percent)]
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    found = pairs.join(first.hint("merge"), "a").join(second.hint("merge"), "b").select("a", "b", "left", "right")
    return scratch.save(found.mapInArrow(check, "a long, b long"))


def _direct_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs that share an n-gram and pass the length and positional filters."""
    other = entries.select("token", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "pos")])
    allowed = _may_link(F.col("n"), F.col("pos"), F.col("other_n"), F.col("other_pos"), percent)
    return entries.join(other.hint("merge"), (entries.token == other.token) & (F.col("node") < F.col("other_node")) & allowed).select(
        F.col("node").alias("a"), F.col("other_node").alias("b")
    )


def _pivot_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of each member with a few pivots of its n-gram."""
    member = F.struct("node", "n", "pos")
    pivots = entries.groupBy("token").agg(
        *[F.min(F.struct(F.xxhash64("node", F.lit(k)).alias("h"), member.alias("m"))).alias(f"p{k}") for k in range(PIVOTS)]
    ).select("token", F.array(*[f"p{k}.m" for k in range(PIVOTS)]).alias("pivots"))
    return (
        entries.join(pivots.hint("merge"), "token").select("node", "n", "pos", F.explode(F.array_distinct("pivots")).alias("p"))
        .where(F.col("node") != F.col("p.node"))
        .where(_may_link(F.col("n"), F.col("pos"), F.col("p.n"), F.col("p.pos"), percent))
        .select(F.least("node", "p.node").alias("a"), F.greatest("node", "p.node").alias("b"))
    )


def _crowds(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``crowd`` of texts that n-grams still tie together across components."""
    open_tokens = (
        entries.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("b"))
        .where("low < high").select("token", "b")
    )
    ties = entries.join(open_tokens.hint("merge"), "token").select(F.col("node").alias("a"), "b")
    return connected_components(ties, scratch).withColumnRenamed("component", "crowd")


def block_links(rows: np.ndarray, columns: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between the sets numbered in ``rows`` and in ``columns``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    keep = times[token] > 1
    owner, token = owner[keep], shared[token[keep]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(rows), len(columns)), np.float32)
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        part = slice(*np.searchsorted(token, [low, low + 4096]))
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[part], token[part] - low] = 1
        common += present[rows] @ present[columns].T
    union = sizes[rows][:, None] + sizes[columns][None, :] - common
    near = np.zeros((len(sets), len(sets)), bool)
    near[np.ix_(rows, columns)] = 100 * common.astype(np.float64) >= percent * union.astype(np.float64)
    near |= near.T
    links, unseen = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        reached = [start] if unseen[start] else []
        unseen[start] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(near[at] & unseen)
            unseen[new] = False
            reached.extend(new.tolist())
            links.extend((at, other) for other in new.tolist())
    return links


def _crowd_links(crowds: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links within each crowd, compared in pairs of blocks of about ``BLOCK`` texts."""

    def compare(group: pa.Table) -> pa.Table:
        blocks, nodes = group.column("block").to_numpy(), group.column("node").to_numpy()
        arrays = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")]
        first, second = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        found = block_links(np.flatnonzero(blocks == first), np.flatnonzero(blocks == second), arrays, percent)
        at = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[at[:, 0]], "b": nodes[at[:, 1]]})

    # One row for each crowd of more than one block.
    blocks = crowds.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1")
    placed = (
        crowds.join(F.broadcast(blocks), "crowd", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("crowd", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return scratch.save(
        placed.join(sets.hint("merge"), "node").groupBy("crowd", "low", "high").applyInArrow(compare, "a long, b long")
    )


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                  percent: int = 80) -> DataFrame:
    """Similarity class of every text: its id column, ``n_shingles`` and ``component_id``.

    Two texts link when the Jaccard similarity of their sets of ``size``-word
    n-grams is at least ``percent`` / 100; ``component_id`` is the smallest id
    that links reach, the text's own included.

    One row is returned for each input row.  Texts that are null, empty or blank
    have no n-grams and link with nothing.  A row with a null id takes part, but
    its id is never a class's smallest unless all ids there are null.  Rows that
    repeat an id count as one text with several sets.  Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(texts, size))
    whole = scratch.save(_describe(texts, size, percent, frequencies))
    with_prefixes = scratch.save(
        whole.where("key is not null").groupBy("key")
        .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "prefix", "ranges")])
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Prefixes take most of the room, and only the entries need them.
    described = scratch.save(whole.select("id", "n_shingles", "key"))
    scratch.drop(whole)
    entries = scratch.save(_prefix_entries(with_prefixes))
    nodes = scratch.save(with_prefixes.select("node", "key", "id", "ranges"))
    scratch.drop(with_prefixes)
    sets = _Sets(texts, nodes, size, scratch)
    few, many = entries.where(F.col("members") <= PAIRED), entries.where(F.col("members") > PAIRED)
    pairs = scratch.save(_possible(_direct_pairs(few, percent).union(_pivot_pairs(many, percent)).distinct(), nodes, percent))
    links = _verify(pairs, sets.of(pairs.select(F.explode(F.array("a", "b")).alias("node"))), percent, scratch)
    components = connected_components(links, scratch)
    tied = many.join(components.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    crowds = scratch.save(_crowds(tied, scratch))
    scratch.drop(entries)
    more = _crowd_links(crowds, sets.of(crowds.select("node")), percent, scratch)
    sets.drop()
    components = scratch.save(connected_components(links.union(more), scratch))
    classes = (
        nodes.select("key", "node", "id").join(components.hint("merge"), "node", "left")
        .select("key", "id", F.coalesce("component", "node").alias("component"))
    )
    smallest = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = classes.join(smallest.hint("merge"), "component").select("key", "component_id")
    return described.join(classes.hint("merge"), "key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
