"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(table_path(data_dir, name))


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def char_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "char_folds")


def sentiment_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_annotations")


def sentiment_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_modifiers")


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_records")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages")
