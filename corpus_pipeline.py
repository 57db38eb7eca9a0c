"""From raw documents to packed training sequences, in five stages.

Toxic documents are rejected, repeated lines removed, near-duplicate documents
reduced to one, documents with benchmark passages removed, and the rest packed
into token sequences.  Each stage reads the written result of the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.decontamination import benchmark_passages
from postpulse.llm.line_dedup import drop_repeated_lines
from postpulse.llm.ngram_join import similar_texts
from postpulse.llm.packing import pack_texts
from postpulse.llm.scratch import Scratch
from postpulse.llm.toxicity import score_toxicity, train_toxicity

#: Lines shorter than this are kept whether repeated or not.
LEAST_LINE_CHARS = 20


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.5; the model learns from the labelled ones among them."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that came before; those left without any line of their own are dropped.

    A short line belongs to the document with the smallest id that has it.
    """
    cleaned = drop_repeated_lines(docs, min_chars=LEAST_LINE_CHARS)
    own_lines = F.exists(F.split("text", "\n"), lambda line: F.char_length(line) >= LEAST_LINE_CHARS)
    whole = (F.col("lines_removed") == 0) | F.coalesce(own_lines, F.lit(False))
    short_lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where(
        (F.char_length("line") < LEAST_LINE_CHARS) & F.col("line").rlike(r"\S")
    )
    owners = short_lines.groupBy("line").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    kept = cleaned.where(whole).union(cleaned.where(~whole).join(owners, "doc_id", "left_semi").select(cleaned.columns))
    return kept.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and all others."""
    others = similar_texts(docs, size=5, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, with their ids, sequence and place."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
