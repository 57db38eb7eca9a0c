"""Toxicity by multiple-instance learning: documents carry labels, sentences get scores.

A document is toxic when at least one of its sentences is.  With a sentence
score ``p``, a document's score is the noisy-or ``1 - prod(1 - p)``.  The sentence
model, logistic over hashed words and word beginnings (which inflected forms
share), is fitted so that the noisy-or matches the document labels; its scores
then point out the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.text_arrays import LOWER_BYTE_CODES, RollingHash, TextBlock, bytes_outside, find_words, text_blocks

WORD_BYTES = bytes_outside((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
SENTENCE_ENDS = ~bytes_outside((0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
SLOT_BITS = 20
#: Besides whole words, features are their first bytes, at these lengths.
BEGINNINGS = (4, 5, 6)
FIRST_BIAS = -5.0
#: Standard deviations by which a feature must favour one label to enter the model.
LEAST_EVIDENCE = 4.5


@dataclass
class Sentences:
    """Slots of a block's words, one row per kind of feature; ``sentence`` numbers each word's
    sentence, and ``rows``, ``starts`` and ``ends`` tell where each sentence stands."""

    slots: np.ndarray
    sentence: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_sentences(block: TextBlock) -> Sentences:
    words = find_words(block, WORD_BYTES)
    rolling = RollingHash(block.data, LOWER_BYTE_CODES)
    features = [rolling.ranges(words.starts, words.ends)]
    for length in BEGINNINGS:
        features.append(rolling.ranges(words.starts, np.minimum(words.starts + length, words.ends)) * np.uint64(2 * length + 1))
    slots = (np.stack(features) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
    row = np.repeat(np.arange(len(block)), np.diff(words.row_starts))
    place = np.cumsum(SENTENCE_ENDS[block.data])[words.starts] + row
    first = np.flatnonzero(np.diff(place, prepend=-1))
    sentence = np.cumsum(np.diff(place, prepend=-1) != 0) - 1
    last = np.append(first[1:], len(place)) - 1 if len(first) else first
    return Sentences(slots, sentence, row[first], words.starts[first], words.ends[last])


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def sentence_logits(self, found: Sentences) -> np.ndarray:
        return self.bias + np.bincount(found.sentence, self.weights[found.slots].sum(axis=0), minlength=len(found.rows))

    def row_scores(self, found: Sentences, logits: np.ndarray, rows: int) -> np.ndarray:
        doubt = np.bincount(found.rows, np.logaddexp(0, logits), minlength=rows)
        # A text without words counts as one sentence without words.
        doubt[np.bincount(found.rows, minlength=rows) == 0] = np.logaddexp(0, self.bias)
        return -np.expm1(-doubt)


def fit_model(texts: pa.Array, labels: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Fit word weights so that the noisy-or over sentences matches the document labels."""
    model = Model(np.zeros(1 << SLOT_BITS, np.float32), FIRST_BIAS)
    if not len(labels) or not 0 < labels.mean() < 1:
        return model
    seen = np.zeros((2, 1 << SLOT_BITS))
    for block in text_blocks(texts):
        found = split_sentences(block)
        met = np.unique(found.slots.astype(np.int64) * len(block) + found.rows[found.sentence])
        for label in (0, 1):
            chosen = labels[block.first + met % len(block)] == label
            seen[label] += np.bincount(met[chosen] // len(block), minlength=1 << SLOT_BITS)
    share, both = labels.mean(), seen.sum(axis=0)
    evidence = np.abs(seen[1] - share * both) / np.sqrt(np.maximum(both, 1) * share * (1 - share))
    used = np.flatnonzero((evidence >= LEAST_EVIDENCE) & (both >= 3))
    place = np.full(1 << SLOT_BITS, -1)
    place[used] = np.arange(len(used))
    word, sentence, rows = [], [], []
    for block in text_blocks(texts):
        found = split_sentences(block)
        places = place[found.slots]
        kind, at = np.nonzero(places >= 0)
        word.append(places[kind, at])
        sentence.append(found.sentence[at] + sum(map(len, rows)))
        rows.append(found.rows + block.first)
    word, sentence, rows = map(np.concatenate, (word, sentence, rows))
    values = np.append(np.zeros(len(used)), FIRST_BIAS)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        logits = values[-1] + np.bincount(sentence, values[word], minlength=len(rows))
        doubt = np.maximum(np.bincount(rows, np.logaddexp(0, logits), minlength=len(labels)), 1e-9)
        slope = np.where(labels == 1, -1 / np.expm1(np.minimum(doubt, 50)), 1.0) / len(labels)
        by_sentence = slope[rows] / (1 + np.exp(-logits))
        gradient = np.append(np.bincount(word, by_sentence[sentence], minlength=len(used)) + decay / len(used) * values[:-1], by_sentence.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model.weights[used] = values[:-1]
    model.bias = float(values[-1])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample: int = 8000) -> Model:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of the id.

    Rows with a null id or label are left out.  Without both labels, the model
    gives every sentence the same low score.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().where("label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # The sample's size bounds what is broadcast and collected.
    found = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").toArrow().sort_by("id")
    return fit_model(found.column("text"), found.column("label").to_numpy())


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity",
                   offending_col: str = "toxic_sentences") -> DataFrame:
    """All rows and columns, with the document score and the sentences that score 0.5 or more.

    Each such sentence is a struct of ``text`` and ``score``.  Null, empty and
    wordless texts get the score of one empty sentence.  Existing columns with
    the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (score_col, offending_col)]
    place = kept.index(text_col)
    found_type = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                found = split_sentences(block)
                logits = shared.value.sentence_logits(found)
                offending: list[list] = [[] for _ in range(len(block))]
                for k in np.flatnonzero(logits >= 0).tolist():
                    text = block.data[found.starts[k] : found.ends[k]].tobytes().decode()
                    offending[found.rows[k]].append({"text": text, "score": float(1 / (1 + np.exp(-logits[k])))})
                columns = {name: batch.column(k)[block.first : block.last] for k, name in enumerate(kept)}
                columns[score_col] = pa.array(shared.value.row_scores(found, logits, len(block)))
                columns[offending_col] = pa.array(offending, found_type)
                yield pa.record_batch(columns)

    given = docs.select(*[F.col(f"`{c}`") for c in kept])
    added = T.StructType.fromDDL(f"`{score_col}` double, `{offending_col}` array<struct<text: string, score: double>>")
    return given.mapInArrow(score, T.StructType([*[docs.schema[c] for c in kept], *added]))
