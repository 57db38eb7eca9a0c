"""Token sequences in a shuffled training order, as binary shards of fixed-size records.

The texts of each partition form one stream of ids, cut into records of
``length`` ids.  A keyed Feistel network permutes the record numbers: every
record gets its slot by arithmetic, without a global sort or a stored
permutation.  Networks permute powers of four, so a slot beyond the last record
is permuted again until it falls inside (cycle walking).  Slots are dealt by
range, and each range becomes shards in which record ``slot`` starts at
``(slot - first_slot) * stride``; a reader can resume at any slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.scratch import Scratch
from postpulse.llm.text_arrays import mix64
from postpulse.llm.tokens import share_vocabulary, token_arrays

ROUNDS = 6


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Distinct slots below ``total`` for distinct numbers below ``total``."""
    half = np.uint64(max(1, -(-max(total - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for turn in range(ROUNDS):
            secret = mix64(np.array([key * ROUNDS + turn + 1], np.uint64))
            left, right = right, left ^ (mix64(right ^ secret) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= total]
    return slots.astype(np.int64)


def _records(texts: DataFrame, vocabulary_path: str, length: int, end_id: int) -> DataFrame:
    vocabulary = share_vocabulary(texts.sparkSession, vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, number = np.empty(0, np.uint32), 0

        def records(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            rows = [ids[k : k + length].tobytes() for k in range(0, len(ids), length)]
            number += len(rows)
            return pa.record_batch({"number": np.arange(number - len(rows), number), "ids": pa.array(rows, pa.binary())})

        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                ids = np.concatenate([rest, *token_arrays(batch.column(0)[low : low + 512], vocabulary, end_id)])
                full = len(ids) - len(ids) % length
                yield records(ids[:full])
                rest = ids[full:]
        if len(rest):
            yield records(np.append(rest, np.full(length - len(rest), end_id, np.uint32)))

    return texts.mapInArrow(cut, "number long, ids binary").withColumn("part", F.spark_partition_id())


def training_shards(docs: DataFrame, vocabulary_path: str, text_col: str = "text", length: int = 2048, end_id: int = 0,
                    key: int = 1, shard_records: int = 256) -> DataFrame:
    """One row per shard: ``shard``, ``first_slot``, ``records``, ``stride``, ``crc32`` and ``data``.

    ``data`` holds the shard's records in slot order, each ``stride`` bytes of
    little-endian unsigned 32-bit ids.  ``end_id`` follows every text (null counts
    as empty) and fills the last record of each input partition.  Texts appear
    once per input row; other columns are ignored; an empty table gives no shard.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    records = Scratch(spark).save(_records(texts, vocabulary_path, length, end_id))
    # One number per input partition.
    sizes = {row.part: row.n for row in records.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()}
    total, bases = sum(sizes.values()), dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist(), strict=False))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, number = batch.column("part").to_numpy(), batch.column("number").to_numpy()
            slot = permuted(number + np.array([bases[p] for p in part.tolist()], np.int64), total, key)
            yield pa.record_batch({"shard": slot // shard_records, "slot": slot, "ids": batch.column("ids")})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, rows = None, None, []

        def joined() -> pa.RecordBatch:
            data = b"".join(rows)
            values = {"shard": shard, "first_slot": first, "records": len(rows), "stride": 4 * length, "crc32": zlib.crc32(data)}
            return pa.record_batch({k: pa.array([v], pa.int64()) for k, v in values.items()} | {"data": pa.array([data], pa.binary())})

        for batch in batches:
            for at, slot, ids in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if at != shard:
                    if rows:
                        yield joined()
                    shard, first, rows = at, slot, []
                rows.append(ids)
        if rows:
            yield joined()

    placed = records.mapInArrow(place, "shard long, slot long, ids binary")
    schema = "shard long, first_slot long, records long, stride long, crc32 long, data binary"
    return placed.repartitionByRange("shard").sortWithinPartitions("slot").mapInArrow(join, schema)


def read_sequences(shards: DataFrame, first_slot: int = 0) -> DataFrame:
    """``slot`` and ``ids`` of every record from ``first_slot`` on, to resume a training run there."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, records, stride, data in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                for k in range(max(0, first_slot - first), records):
                    ids = np.frombuffer(data, np.uint32, stride // 4, k * stride)
                    yield pa.record_batch({"slot": pa.array([first + k], pa.int64()), "ids": pa.array([ids.astype(np.int64)])})

    wanted = shards.where(F.col("first_slot") + F.col("records") > first_slot)
    return wanted.select("first_slot", "records", "stride", "data").mapInArrow(split, "slot long, ids array<long>")
