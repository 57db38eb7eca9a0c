"""Packing of token pieces into sequences of a fixed capacity by minimum bin slack.

A bin's fill depends only on the lengths in it, and there are at most
``capacity`` different lengths.  So bins are planned on the histogram of
lengths, whose size is bounded whatever the corpus holds: each bin starts with
the longest length left, and a bitset of reachable sums over the available
lengths finds the fullest way to use the rest.  That combination is taken as
often as its lengths last.  Spark then numbers the pieces of each length and
turns every number into a sequence and a place by arithmetic.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.scratch import Scratch
from postpulse.llm.text_arrays import BLOCK_BYTES, text_blocks
from postpulse.llm.tokens import share_vocabulary, token_arrays

PIECES_PER_BUCKET = 50_000


def fullest_combination(available: dict[int, int], room: int) -> Counter:
    """Lengths (with repeats) whose sum is the largest one that fits into ``room``."""
    limit, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(available, reverse=True):
        left, copies = min(available[length], room // length), 1
        while left:
            copies = min(copies, left)
            wider = (reach | reach << length * copies) & limit
            if wider != reach:
                steps.append((length, copies, reach))
                reach = wider
            left, copies = left - copies, copies * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """How often to use which combination of lengths, so that every piece is placed once."""
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest_combination({k: n for k, n in rest.items() if n}, capacity - longest)
        chosen[longest] += 1
        times = min(left[length] // copies for length, copies in chosen.items())
        plan.append((times, chosen))
        left = {k: n - times * chosen[k] for k, n in left.items() if n > times * chosen[k]}
    return plan


def _places(plan: list[tuple[int, Counter]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and combination: which piece numbers go to which sequences, and where."""
    rows, used, first = [], Counter(), 0
    for times, chosen in plan:
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * copies, first, copies, offset))
            used[length] += times * copies
            offset += length * copies
        first += times
    return rows


def pack_pieces(pieces: DataFrame, order_by: list[str], capacity: int) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset`` added.

    ``length`` must lie between 1 and ``capacity``; ``order_by`` names columns
    that tell pieces apart.  ``pieces`` must give the same rows whenever it is
    read, as a written table does.
    """
    spark = pieces.sparkSession
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # As an Arrow table, the plan reaches the executors without Python workers of its own.
    names = ["at_length", "low", "high", "first_sequence", "copies", "first_offset"]
    plan = np.array(_places(plan_bins(counts, capacity)), np.int64).reshape(-1, len(names))
    places = spark.createDataFrame(pa.table(list(plan.T), names=names))
    # A length can hold most of the pieces, so its pieces are numbered per bucket.
    buckets = -(-sum(counts.values()) // PIECES_PER_BUCKET) or 1
    placed = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order_by), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    number = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*order_by)) - 1
    numbered = placed.withColumn("number", number).join(bases, ["length", "bucket"]).withColumn(
        "number", F.col("base") + F.col("number")
    )
    # One row for each length of each combination: bounded by the capacity, not by the corpus.
    turn = F.col("number") - F.col("low")
    return (
        numbered.join(F.broadcast(places), (F.col("length") == F.col("at_length")) & F.col("number").between(F.col("low"), F.col("high") - 1))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(turn / F.col("copies")))
        .withColumn("offset", F.col("first_offset") + turn % F.col("copies") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut by size, so that the ids held at once stay few."""
    for batch in batches:
        for block in text_blocks(batch.column(1), 4 * BLOCK_BYTES):
            yield batch.slice(block.first, len(block))


def token_pieces(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Token pieces of every text: id column, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A text longer than ``capacity`` is cut so that only its first piece may be
    shorter.  ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    vocabulary = share_vocabulary(docs.sparkSession, vocabulary_path)
    columns = ["piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            rows, values, blobs = [], [], []
            for row, ids in enumerate(token_arrays(batch.column(1), vocabulary, end_id)):
                head = len(ids) % capacity or capacity
                bounds = [0, *range(min(head, len(ids)), len(ids) + 1, capacity)]
                for piece, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    part = ids[low:high].tobytes()
                    rows.append(row)
                    values.append((piece, low, high - low, zlib.crc32(part)))
                    if with_ids:
                        blobs.append(part)
            found = np.array(values, np.int64).reshape(-1, len(columns))
            arrays = {id_col: batch.column(0).take(pa.array(rows, pa.int64()))}
            arrays |= {name: pa.array(found[:, k], pa.int32() if name == "piece" else pa.int64()) for k, name in enumerate(columns)}
            yield pa.record_batch(arrays | ({"ids": pa.array(blobs, pa.binary())} if with_ids else {}))

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    added = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return texts.mapInArrow(cut, T.StructType([texts.schema[0], *T.StructType.fromDDL(added)]))


def pack_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
               capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """The token pieces of every text with ``sequence_id`` and ``offset``, in as few sequences as found.

    Null and empty texts give one piece that holds only ``end_id``.  Rows that
    repeat an id are packed one by one, a null id is kept, other columns are
    ignored, and an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    pieces = scratch.save(token_pieces(docs, vocabulary_path, id_col, text_col, capacity, end_id, with_ids))
    return pack_pieces(pieces, [id_col, "piece", "ids_crc32"], capacity)
