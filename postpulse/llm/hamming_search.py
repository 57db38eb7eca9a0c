"""Exact nearest neighbours of 64-bit binary codes by incremental multi-index hashing.

A code has four 16-bit segments, each with its own table.  A search first looks
up the query's own segments, then all values one bit away, then two, and so on.
After segment ``j`` was searched to radius ``r``, every code at distance ``4r + j``
or less has been seen, so a search ends as soon as its k-th verified distance is
covered.  Queries meet the codes in blocks, and only each block's ``k`` best leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CODES_PER_BLOCK, QUERIES_PER_BLOCK = 1 << 17, 128


@lru_cache(maxsize=17)
def _flips(radius: int) -> np.ndarray:
    values = np.arange(1 << 16)
    return values[np.bitwise_count(values) == radius]


def sign_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``code``: the signs of the first 64 components as bits; a missing component counts as negative."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.asarray(lists.value_lengths())
            rows = np.repeat(np.arange(len(lists)), sizes)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            positive = np.asarray(lists.flatten().fill_null(0)) > 0
            bits = np.zeros((len(lists), 64), np.uint8)
            bits[rows[places < 64], places[places < 64]] = positive[places < 64]
            yield pa.record_batch({"id": batch.column(0), "code": np.packbits(bits, axis=1).view(np.int64).ravel()})

    found = vectors.where(F.col(vector_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>"))
    return found.mapInArrow(encode, "id long, code long")


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, codes: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows (query id, distance, id) of each query's ``k`` nearest codes, itself left out; ties go to smaller ids."""
    segments = codes.view(np.uint16).reshape(-1, 4)
    tables = [np.argsort(segments[:, j], kind="stable") for j in range(4)]
    edges = [np.searchsorted(segments[tables[j], j], np.arange((1 << 16) + 1)) for j in range(4)]
    wanted = min(k, len(codes))
    best = [np.empty((0, 2), np.int64)] * len(queries)
    active = np.arange(len(queries))
    for radius in range(17):
        for j in range(4):
            if not len(active):
                break
            own = queries[active].view(np.uint16).reshape(-1, 4)[:, j].astype(np.int64)
            values = own[:, None] ^ _flips(radius)[None, :]
            low = edges[j][values].ravel()
            sizes = edges[j][values + 1].ravel() - low
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found = tables[j][np.repeat(low, sizes) + within]
            owner = np.repeat(np.repeat(np.arange(len(active)), values.shape[1]), sizes)
            apart = np.bitwise_count((codes[found] ^ queries[active][owner]).view(np.uint16).reshape(-1, 4)).astype(np.int64)
            # A code counts where it is met first: smallest segment distance, then first segment.
            fresh = (np.argmin(apart, axis=1) == j) & (ids[found] != query_ids[active][owner])
            owner, distance, found = owner[fresh], apart[fresh].sum(axis=1), ids[found[fresh]]
            order = np.lexsort((found, distance, owner))
            owner, pairs = owner[order], np.stack([distance[order], found[order]], axis=1)
            starts = np.searchsorted(owner, np.arange(len(active) + 1))
            still = []
            for at, q in enumerate(active.tolist()):
                if starts[at] < starts[at + 1]:
                    both = np.concatenate([best[q], pairs[starts[at] : min(starts[at] + k, starts[at + 1])]])
                    best[q] = both[np.lexsort((both[:, 1], both[:, 0]))][:k]
                if len(best[q]) < wanted or best[q][-1, 0] > 4 * radius + j:
                    still.append(q)
            active = np.array(still, np.int64)
    return np.concatenate([np.column_stack([np.full(len(b), i), b]) for i, b in zip(query_ids.tolist(), best, strict=True)])


def _blocks(codes: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` rows as byte strings, and their number."""
    number = -(-codes.count() // size) or 1

    def pack(group: pa.Table) -> pa.Table:
        packed = {f"{name}_{c}": pa.array([group.column(c).to_numpy().tobytes()], pa.binary()) for c in ("id", "code")}
        return pa.table({f"{name}_block": group.column("block")[:1]} | packed)

    dealt = codes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(number)))
    schema = f"{name}_block long, {name}_id binary, {name}_code binary"
    return dealt.groupBy("block").applyInArrow(pack, schema), number


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``distance`` of each query's ``k`` nearest codes by Hamming distance.

    Both inputs have ``id`` and ``code`` (long).  A code with the query's own id is
    no neighbour, ties go to the smaller id, and repeated rows count once.  Rows
    with a null id or code are left out.  Fewer than ``k`` codes give fewer rows.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, own, ids, values = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in range(4))
                found = nearest_in_block(own.view(np.uint64), query_ids, values.view(np.uint64), ids, k)
                yield pa.record_batch({name: found[:, c] for c, name in enumerate(("query_id", "distance", "id"))})

    codes, queries = (t.select("id", "code").dropna().distinct() for t in (codes, queries))
    asked, _ = _blocks(queries, QUERIES_PER_BLOCK, "q")
    stored, number = _blocks(codes, CODES_PER_BLOCK, "c")
    pairs = asked.withColumn("c_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))).join(stored, "c_block")
    found = (
        pairs.repartition("q_block", "c_block").select("q_id", "q_code", "c_id", "c_code")
        .mapInArrow(search, "query_id long, distance long, id long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
