"""The batch jobs: ingest, publish, report, and the full refresh that chains them.

* ``ingest``: raw posts (CSV export files or a typed DataFrame) to the
  enriched Parquet dataset, replacing it.
* ``publish``: the enriched dataset to a warehouse table partitioned by date,
  replacing the whole table.
* ``build_reports``: the published table to the four dashboard report
  tables, each replaced.
* ``full_refresh``: the three in order.  Each stage replaces its
  whole output, so a run stopped part way and started again with the same
  arguments ends with exactly the outputs of one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.hashtags import CharFolds, with_tag_sets
from postpulse.functions.sentiment import EmbeddedLexicon
from postpulse.operators.enrich import enrich_posts
from postpulse.operators.hashtag_reports import english, top_hashtags
from postpulse.operators.reports import daily_sentiment_counts
from postpulse.schema import ENRICHED_COLUMNS, REPORT_TABLES
from postpulse.sources.export_csv import read_export_csv
from postpulse.sources.warehouse import (
    ensure_database,
    overwrite_table,
    replace_table_partitioned,
    table_name,
    write_lake,
)

DEFAULT_FILES = 24


def ingest(spark: SparkSession, source: str | DataFrame, output_path: str, lexicon: EmbeddedLexicon,
           files: int = DEFAULT_FILES) -> DataFrame:
    """Clean, label and date raw posts; keep dated rows; replace the enriched dataset.

    ``source`` is a folder or glob of export CSV files, or raw posts already
    typed with the eighteen-column schema.  Returns the written dataset.
    """
    raw = read_export_csv(spark, source) if isinstance(source, str) else source
    enriched = enrich_posts(raw, lexicon)
    write_lake(enriched, output_path, files)
    return spark.read.parquet(output_path)


def publish(spark: SparkSession, dataset_path: str, staging: str, dataset: str, table: str,
            warehouse: str | None = None) -> DataFrame:
    """Load the enriched dataset into ``dataset.table``, partitioned by date, replacing it."""
    ensure_database(spark, dataset, warehouse)
    enriched = spark.read.parquet(dataset_path).select(*ENRICHED_COLUMNS)
    replace_table_partitioned(spark, enriched, table_name(dataset, table), staging)
    return spark.table(table_name(dataset, table))


@dataclass(frozen=True)
class ReportNames:
    sentiment_counts: str = REPORT_TABLES["sentiment_counts"]
    daily_sentiment_counts: str = REPORT_TABLES["daily_sentiment_counts"]
    daily_counts: str = REPORT_TABLES["daily_counts"]
    top_hashtags: str = REPORT_TABLES["top_hashtags"]


def build_reports(spark: SparkSession, dataset: str, source_table: str, folds: CharFolds,
                  names: ReportNames = ReportNames(), staging: str | None = None) -> dict[str, DataFrame]:
    """Compute the four reports from ``dataset.source_table`` and replace the report tables.

    Posts per date and per label are summed from the written table of posts per
    date and label, so the posts are scanned once for the three of them.
    """
    posts = spark.table(table_name(dataset, source_table))

    def replace(key: str, report: DataFrame) -> DataFrame:
        name = table_name(dataset, getattr(names, key))
        overwrite_table(spark, report, name, staging)
        return spark.table(name)

    def totals(column: str) -> DataFrame:
        return daily.groupBy(column).agg(F.sum("count").cast("bigint").alias("count"))

    daily = replace("daily_sentiment_counts", daily_sentiment_counts(posts))
    tagged = with_tag_sets(english(posts).select("date", "sentiment", "hashtags"), folds)
    return {
        "daily_sentiment_counts": daily,
        "sentiment_counts": replace("sentiment_counts", totals("sentiment")),
        "daily_counts": replace("daily_counts", totals("date")),
        "top_hashtags": replace("top_hashtags", top_hashtags(tagged).select("hashtags", "count")),
    }


def reports_union(reports: dict[str, DataFrame], names: ReportNames = ReportNames()) -> DataFrame:
    """The four reports as one frame with a ``report`` column naming each table."""
    shape = ["report", "date", "sentiment", "hashtags", "count"]
    parts = []
    for key, df in reports.items():
        cols = {c: (F.col(c) if c in df.columns else F.lit(None)) for c in shape[1:]}
        parts.append(
            df.select(
                F.lit(getattr(names, key)).alias("report"),
                cols["date"].cast("date").alias("date"),
                cols["sentiment"].cast("string").alias("sentiment"),
                cols["hashtags"].cast("string").alias("hashtags"),
                cols["count"].cast("bigint").alias("count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(spark: SparkSession, source: str, lake_path: str, staging: str, dataset: str,
                 table: str, lexicon: EmbeddedLexicon, folds: CharFolds,
                 warehouse: str | None = None, files: int = DEFAULT_FILES) -> DataFrame:
    """CSV export files to the four report tables: ingest, publish, then report."""
    ingest(spark, source, lake_path, lexicon, files)
    publish(spark, lake_path, staging, dataset, table, warehouse)
    return reports_union(build_reports(spark, dataset, table, folds, staging=staging))
