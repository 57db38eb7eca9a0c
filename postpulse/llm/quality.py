"""Text quality by nearest-neighbour voting in a latent-semantic space.

Labelled documents are described by their words, by the shapes of their words
(``Ab,`` and ``WOW!!`` differ in shape) and by words that are
repeated in a row.  Terms are weighted by how rare they are among all documents, and reduced to a few latent dimensions by a truncated singular
value decomposition.  These vectors are small and are broadcast.  Every document
is placed in the same space, its cosine similarity to every labelled document is
computed exactly, block by block, and the nearest ones vote with their labels,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.text_arrays import BYTE_CODES, LOWER_BYTE_CODES, NOT_SPACE, RollingHash, TextBlock, find_words, mix64, text_blocks

SLOT_BITS = 18
#: Terms of fewer labelled documents say nothing about their likeness.
LEAST_DOCUMENTS = 5
#: The second, third and further repeats of a word in a row are terms of their own, up to this one.
LONGEST_RUN = 12
PRODUCT_ROWS = 1 << 18


def _shape_bytes() -> np.ndarray:
    """Letters count as upper or lower case, digits as one digit; other bytes stand for themselves."""
    shape = np.arange(256, dtype=np.uint8)
    shape[ord("0") : ord("9") + 1] = ord("0")
    shape[ord("A") : ord("Z") + 1] = ord("A")
    shape[ord("a") : ord("z") + 1] = shape[0x80:] = ord("a")
    return shape


SHAPE_BYTES = _shape_bytes()


@dataclass
class Terms:
    """Distinct term slots of rows with their counts, ordered by row."""

    rows: np.ndarray
    slots: np.ndarray
    counts: np.ndarray


def count_terms(block: TextBlock) -> Terms:
    """Words without regard to case, word shapes with repeated classes written once, and repeats in a row."""
    words = find_words(block, NOT_SPACE)
    plain = RollingHash(block.data, LOWER_BYTE_CODES).ranges(words.starts, words.ends)
    shape = SHAPE_BYTES[block.data]
    changes = np.ones(len(shape), bool)
    changes[1:] = shape[1:] != shape[:-1]
    changes[words.starts] = True
    place = np.append(0, np.cumsum(changes))
    shapes = RollingHash(shape[changes], BYTE_CODES).ranges(place[words.starts], place[words.ends])
    row = np.repeat(np.arange(len(block)), np.diff(words.row_starts))
    starts_run = np.ones(len(plain), bool)
    starts_run[1:] = (plain[1:] != plain[:-1]) | (row[1:] != row[:-1])
    run_place = np.arange(len(plain)) - np.maximum.accumulate(np.where(starts_run, np.arange(len(plain)), 0))
    again = np.flatnonzero(run_place)
    repeats = mix64(np.minimum(run_place[again], LONGEST_RUN).astype(np.uint64))
    slots = np.concatenate([plain, shapes * np.uint64(3), repeats]) >> np.uint64(64 - SLOT_BITS)
    keys = (np.concatenate([row, row, row[again]]) << SLOT_BITS) + slots.astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return Terms(keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1), counts)


def weighted_sums(groups: np.ndarray, number: int, weights: np.ndarray, places: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """For each group, the sum of its weights times the rows of ``dense`` at its places; ``groups`` ascends."""
    sums = np.zeros((number, dense.shape[1]), np.float32)
    for low in range(0, len(groups), PRODUCT_ROWS):
        part = slice(low, low + PRODUCT_ROWS)
        first = np.flatnonzero(np.diff(groups[part], prepend=-1))
        if len(first):
            sums[groups[part][first]] += np.add.reduceat(weights[part, None] * dense[places[part]], first, axis=0)
    return sums


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; rows without any direction stay zero."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 1e-12, lengths, 1)


@dataclass
class Neighbours:
    """Labelled documents in latent space, and what it takes to place others there."""

    place: np.ndarray  # of each slot among the terms, or -1
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def weigh(self, terms: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = self.place[terms.slots]
        known = places >= 0
        places = places[known]
        return terms.rows[known], ((1 + np.log(terms.counts[known])) * self.rarity[places]).astype(np.float32), places

    def scores(self, block: TextBlock, voters: int) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest ``voters``; the overall share where nothing is alike."""
        base = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.vectors):
            return np.full(len(block), base)
        rows, weights, places = self.weigh(count_terms(block))
        latent = unit_rows(weighted_sums(rows, len(block), weights, places, self.directions))
        alike = latent @ self.vectors.T
        voters = min(voters, len(self.vectors))
        nearest = np.argpartition(alike, -voters, axis=1)[:, -voters:]
        votes = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0).astype(np.float64) ** 4
        total = votes.sum(axis=1)
        share = (votes * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.where(total > 0, np.clip(share, 0, 1), base)


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """Over all documents: how many hold a term of each slot, and their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros((1 << SLOT_BITS) + 1, np.int64)
        for batch in batches:
            holders[-1] += batch.num_rows
            for block in text_blocks(batch.column(0)):
                holders[:-1] += np.bincount(count_terms(block).slots, minlength=1 << SLOT_BITS)
        found = np.flatnonzero(holders)
        yield pa.record_batch({"slot": found, "holders": holders[found]})

    partial = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "slot long, holders long")
    # One row a slot: the number of slots bounds what reaches the driver.
    summed = partial.groupBy("slot").agg(F.sum("holders").alias("holders")).toArrow()
    holders = np.zeros((1 << SLOT_BITS) + 1, np.int64)
    holders[summed.column("slot").to_numpy()] = summed.column("holders").to_numpy()
    return holders[:-1], int(holders[-1])


def fit_neighbours(texts: pa.ChunkedArray, labels: np.ndarray, holders: np.ndarray, documents: int,
                   dimensions: int = 48, turns: int = 2) -> Neighbours:
    """Latent vectors of labelled texts, by subspace iteration on their weighted term counts."""
    parts = [(block.first, count_terms(block)) for block in text_blocks(texts)]
    rows = np.concatenate([first + terms.rows for first, terms in parts] or [np.empty(0, np.int64)])
    slots, counts = (np.concatenate([getattr(terms, name) for _, terms in parts] or [np.empty(0, np.int64)]) for name in ("slots", "counts"))
    used = np.flatnonzero(np.bincount(slots, minlength=1 << SLOT_BITS) >= LEAST_DOCUMENTS)
    place = np.full(1 << SLOT_BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    rarity = np.log((1 + documents) / (1 + np.minimum(holders[used], documents)))
    model = Neighbours(place, rarity, np.empty((0, 0), np.float32), np.empty((0, 0), np.float32), labels.astype(np.float64))
    if not len(used):
        return model
    rows, weights, places = model.weigh(Terms(rows, slots, counts))
    lengths = np.sqrt(np.bincount(rows, weights.astype(np.float64) ** 2, minlength=len(labels)))
    weights = (weights / np.maximum(lengths[rows], 1e-12)).astype(np.float32)
    by_term = np.argsort(places, kind="stable")
    width = min(dimensions, len(used), len(labels))
    basis = np.random.default_rng(0).standard_normal((len(used), width)).astype(np.float32)
    for _ in range(turns):
        spread = np.linalg.qr(weighted_sums(rows, len(labels), weights, places, basis))[0]
        basis = np.linalg.qr(weighted_sums(places[by_term], len(used), weights[by_term], rows[by_term], spread))[0]
    model.directions = np.ascontiguousarray(basis, np.float32)
    model.vectors = unit_rows(weighted_sums(rows, len(labels), weights, places, model.directions))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = 4000) -> Neighbours:
    """Place up to ``sample`` labelled documents, chosen by a hash of the id; term rarity comes from all documents.

    Rows with a null id, or a label other than 0 and 1, are left out.  Without
    labelled documents every text scores 0.5.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().where("label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # The sample's size bounds what is broadcast and collected.
    found = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return fit_neighbours(found.column("text"), found.column("label").to_numpy(), *document_frequencies(docs, text_col))


def score_quality(docs: DataFrame, model: Neighbours, text_col: str = "text", score_col: str = "quality_score",
                  voters: int = 15) -> DataFrame:
    """All rows and columns with the score, from 0 to 1; higher means that label 1 is likelier.

    Null, empty and blank texts, and those without any known term, score the
    share of label 1 among the labelled documents.  An existing column of the
    score's name is replaced; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != score_col]
    place = kept.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                columns = {name: batch.column(k)[block.first : block.last] for k, name in enumerate(kept)}
                yield pa.record_batch(columns | {score_col: pa.array(shared.value.scores(block, voters))})

    given = docs.select(*[F.col(f"`{c}`") for c in kept])
    return given.mapInArrow(score, T.StructType([*[docs.schema[c] for c in kept], T.StructField(score_col, T.DoubleType())]))
