"""Training-data queries over a folder of input tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.decontamination import benchmark_passages
from postpulse.llm.hamming_search import nearest_codes, sign_codes
from postpulse.llm.license_rules import scan_licenses
from postpulse.llm.line_dedup import drop_repeated_lines
from postpulse.llm.ngram_join import similar_texts
from postpulse.llm.packing import pack_texts
from postpulse.llm.private_data import PATTERNS, find_private_data
from postpulse.llm.quality import score_quality, train_quality
from postpulse.llm.repeated_passages import drop_repeated_passages
from postpulse.llm.token_alignment import align_tokens
from postpulse.llm.toxicity import score_toxicity, train_toxicity
from postpulse.llm.training_order import training_shards


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their distinct four-word n-grams."""
    return similar_texts(_table(spark, data_dir, "documents"), size=4, percent=85)


def _vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of at most 2,048 tokens."""
    return pack_texts(_table(spark, data_dir, "documents"), _vocabulary_path())


def documents_in_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of 2,048 ids in shuffled order, in shards for sequential reads."""
    return training_shards(_table(spark, data_dir, "documents"), _vocabulary_path())


def _held_out() -> Column:
    """Whether a document belongs to the fifth whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the labels of a held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    scored = score_quality(docs, train_quality(docs, labels.where(~_held_out())))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers lie against each other in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(_table(spark, data_dir, "documents"), _vocabulary_path(), pieces)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the labels of a held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences",
    )


#: License phrases that are counted word by word, and their labels.
LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document, with the confidence of the surest one."""
    found = scan_licenses(_table(spark, data_dir, "documents"), LICENSE_PHRASES)
    labels = F.array_sort(F.array_union("phrase_labels", F.array_distinct("notices.label")))
    surest = F.greatest(F.coalesce(F.array_max("notices.confidence"), F.lit(0.0)), F.when(F.size("phrase_words") > 0, 0.6).otherwise(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrase_words").cast("long").alias("n_base"),
        F.array_min("phrase_words").alias("first_word"), F.array_max("phrase_words").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        surest.alias("score"), "notices",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding, searched among all."""
    codes = sign_codes(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest_codes(codes, codes.where("id % 20 = 0"), 10)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one, exactly or but for one edit."""
    return drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places by kind, disclosing terms, and the sanitised text."""
    found = find_private_data(_table(spark, data_dir, "documents"))
    base = F.transform("typed", lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"]))
    terms = F.transform("terms", lambda m: F.concat_ws(":", F.lit("term"), m["start"], m["end"]))
    kinds = F.transform("typed", lambda m: m["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in PATTERNS]
    counts = [(F.size("typed") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(PATTERNS, counts, strict=True)]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, terms), ",").alias("spans"), "sanitised",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with up to a tenth of it edited."""
    return benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once 50-byte passages of earlier documents are removed."""
    found = drop_repeated_passages(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
