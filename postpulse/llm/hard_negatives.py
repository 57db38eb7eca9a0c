"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Vectors are held as integers, so scores are exact and ties are real ties.  The
search is Fagin's threshold algorithm.  For every dimension a block of
candidates has a list of its rows in order of that component.  An anchor reads
each list from the end that its own component's sign favours, scores every row
it meets for the first time, and keeps the threshold: the score of a row that
stood at the reached place in every list, which no unread row can exceed.  Once
the threshold is strictly below what each wanted list of results still needs,
the rest of the block is left unread.

Candidates and anchors are dealt into blocks of fixed size, and every pair of
blocks is one group of a cogrouped job, so no task holds more than two blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.scratch import Scratch

CANDIDATES_PER_BLOCK = 1 << 14
ANCHORS_PER_BLOCK = 1 << 11
#: Rows read from each list in the first turn; each further turn reads four times as deep.
FIRST_DEPTH = 64
#: Larger components would give scores beyond 64-bit integers.
MAX_COMPONENT = 1 << 27
LEAST, MOST = -(1 << 63), (1 << 63) - 1


@dataclass(frozen=True)
class ScoreWindow:
    """Negatives score from ``low`` to ``high`` hundredths of the positive's score."""

    low: int = 50
    high: int = 95


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null for a null vector, or one with a null or non-finite component."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < MAX_COMPONENT / scale))
    return F.when(usable, whole)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


class CandidateBlock:
    """Rows of a block with one sorted list of them for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, largest_factor: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        bound = int(np.abs(vectors).max(initial=0)) * largest_factor * max(vectors.shape[1], 1)
        # Sums below 2**24 and 2**53 are exact in these floating-point types.
        self.kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        self.vectors = vectors[order].astype(self.kind)
        # One row for each dimension, so that reading a list is reading memory in order.
        columns = np.ascontiguousarray(self.vectors.T)
        self.lists = np.argsort(columns, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(columns, self.lists, axis=1)

    def search(self, anchor: np.ndarray, anchor_id: int, label: int, same_label: bool,
               windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best rows of each window ``(lowest, highest)`` of scores.

        Only rows of the anchor's label take part, or only the others; never the anchor itself.
        """
        anchor = anchor.astype(self.kind)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        n = len(self.ids)
        suits = (self.labels == label) == same_label
        suits[np.searchsorted(self.ids, anchor_id) : np.searchsorted(self.ids, anchor_id, "right")] = False
        unmet = np.ones(n, bool)
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        read, depth = 0, min(FIRST_DEPTH, n)
        while True:
            reached = np.zeros(n, bool)
            for dimension in up:
                reached[self.lists[dimension, n - depth : n - read]] = True
            for dimension in down:
                reached[self.lists[dimension, read:depth]] = True
            # Once the lists are read to the end, rows that only have factors of zero are left.
            reached = unmet if depth == n else reached & unmet
            unmet = unmet & ~reached
            fresh = np.flatnonzero(reached & suits)
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, (self.vectors[fresh] @ anchor).astype(np.int64)])
            threshold = int(self.sorted[up, n - depth] @ anchor[up] + self.sorted[down, depth - 1] @ anchor[down])
            found = [self._best(rows, scores, low, high, k) for low, high in windows.tolist()]
            needed = [low if len(best) < k else int(best[-1]) for (low, _), (_, best) in zip(windows.tolist(), found, strict=True)]
            if not unmet.any() or all(threshold < least for least in needed):
                return found
            read, depth = depth, min(4 * depth, n)

    def _best(self, rows: np.ndarray, scores: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        within = np.flatnonzero((scores >= low) & (scores <= high))
        if len(within) > k:
            kth = np.partition(scores[within], len(within) - k)[len(within) - k]
            within = within[scores[within] >= kth]
        ids, best = self.ids[rows[within]], scores[within]
        order = np.lexsort((ids, -best))[:k]
        return ids[order], best[order]


def _search(candidates: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``window``, ``id`` and ``score`` of the ``k`` best candidates for each window of each anchor."""
    candidate_blocks = -(-candidates.count() // CANDIDATES_PER_BLOCK) or 1
    anchor_blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        # Both sides may come from one table; new column objects keep them apart in the cogroup.
        own_columns = frame.select(*[F.col(c).alias(c) for c in frame.columns])
        return own_columns.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, every)

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "window": [], "id": [], "score": []}
        if len(stored) and len(asked):
            both = (t.column("vector").combine_chunks().value_lengths().to_numpy().max() for t in (stored, asked))
            width = max(both)
            vectors, factors = _matrix(stored.column("vector"), width), _matrix(asked.column("vector"), width)
            ids, labels = (stored.column(c).to_numpy() for c in ("id", "label"))
            block = CandidateBlock(ids, labels, vectors, int(np.abs(factors).max(initial=0)))
            for row, (anchor_id, label, windows) in enumerate(zip(*(asked.column(c).to_pylist() for c in ("id", "label", "windows")), strict=True)):
                bounds = np.array([(w["low"], w["high"]) for w in windows], np.int64)
                for window, (ids, scores) in zip(windows, block.search(factors[row], anchor_id, label, same_label, bounds, k), strict=True):
                    found["anchor_id"].append(np.full(len(ids), anchor_id))
                    found["window"].append(np.full(len(ids), window["number"]))
                    found["id"].append(ids)
                    found["score"].append(scores)
        return pa.table({name: pa.array(np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64)) for name, parts in found.items()})

    stored = dealt(candidates, "candidate_block", candidate_blocks, "anchor_block", anchor_blocks)
    asked = dealt(anchors, "anchor_block", anchor_blocks, "candidate_block", candidate_blocks)
    pairs = stored.groupBy("candidate_block", "anchor_block").cogroup(asked.groupBy("candidate_block", "anchor_block"))
    found = pairs.applyInArrow(search, "anchor_id long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "id", label_col: str = "label",
                        vector_col: str = "vector", positives: int = 5, negatives: int = 3,
                        window: ScoreWindow = ScoreWindow()) -> DataFrame:
    """The best-scoring negatives within reach of each positive of each anchor.

    ``vectors`` has integer vectors (see ``integer_vector``); ``is_anchor`` is a
    condition on its columns.  A row's score is its inner product with the
    anchor; higher scores come first, equal ones by smaller id.  An anchor's
    positives are its best ``positives`` other rows of the same label.  For each
    of them the result has up to ``negatives`` rows of other labels whose score
    lies in the window: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector take no part.  An id stands for one row:
    of several, the one with the smallest label and vector counts.  Shorter
    vectors count as filled up with zeros.  Anchors without positives, and
    positives without negatives in reach, give no rows; so does an empty table.
    """
    scratch = Scratch(vectors.sparkSession)
    named = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).dropna()
    one_each = named.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    rows = scratch.save(one_each.select("id", "row.*"))
    candidates = rows.select("id", "label", "vector")
    anchors = rows.where("is_anchor").select("id", "label", "vector")

    def bounds(number: Column, low: Column, high: Column) -> Column:
        return F.struct(number.cast("long").alias("number"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anything = F.array(bounds(F.lit(0), F.lit(LEAST), F.lit(MOST)))
    best = scratch.save(
        _search(candidates, anchors.withColumn("windows", anything), True, positives)
        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    )
    # Whole scores within the window: low * positive <= 100 * negative <= high * positive.
    exact = F.col("positive_score").cast("decimal(30,0)")
    lowest, highest = F.ceil(exact * window.low / 100), F.floor(exact * window.high / 100)
    reach = best.where(lowest <= highest).groupBy("anchor_id").agg(F.collect_list(bounds(F.col("positive_id"), lowest, highest)).alias("windows"))
    asked = anchors.join(reach, anchors["id"] == reach["anchor_id"]).drop("anchor_id")
    found = _search(candidates, asked, False, negatives)
    return found.withColumnRenamed("window", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
