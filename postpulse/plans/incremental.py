"""Incremental refresh of the posts table and the daily sentiment report.

A new batch of raw posts touches a set of creation dates.  Only those date
partitions are rebuilt (from all raw rows of those dates) and rewritten with
dynamic partition overwrite; every other partition is left untouched.  The
stored daily report is refreshed the same way: rows of touched dates are
recomputed and replaced, the rest stay.  Re-running a step with the same
batch rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.dates import post_date
from postpulse.functions.sentiment import EmbeddedLexicon
from postpulse.operators.enrich import enrich_posts
from postpulse.operators.reports import daily_sentiment_counts
from postpulse.sources.warehouse import replace_date_partitions, replace_table_partitioned


def touched_dates(batch: DataFrame) -> DataFrame:
    """Distinct creation dates of a batch's dated rows (one small row per date)."""
    return (
        batch.where(F.col("tweetcreatedts").isNotNull())
        .select(post_date(F.col("tweetcreatedts")).alias("date"))
        .distinct()
    )


def rows_of_dates(all_raw: DataFrame, dates: DataFrame) -> DataFrame:
    """Raw rows created on the given dates (a semi join on the date)."""
    dated = all_raw.withColumn("_date", post_date(F.col("tweetcreatedts")))
    return dated.join(dates.withColumnRenamed("date", "_date"), "_date", "left_semi").drop("_date")


def publish_batch(spark: SparkSession, batch: DataFrame, lexicon: EmbeddedLexicon, table: str,
                  location: str) -> None:
    """First load: replace the whole posts table with the enriched rows of ``batch``."""
    replace_table_partitioned(spark, enrich_posts(batch, lexicon), table, location)


def refresh_touched_dates(spark: SparkSession, all_raw: DataFrame, batch: DataFrame,
                          lexicon: EmbeddedLexicon, table: str) -> None:
    """Rewrite exactly the date partitions that ``batch`` touches."""
    rows = rows_of_dates(all_raw, touched_dates(batch))
    replace_date_partitions(spark, enrich_posts(rows, lexicon), table)


def store_daily_report(spark: SparkSession, enriched: DataFrame, path: str) -> None:
    daily_sentiment_counts(enriched).write.mode("overwrite").partitionBy("date").parquet(path)


def update_daily_report(spark: SparkSession, all_raw: DataFrame, batch: DataFrame,
                        lexicon: EmbeddedLexicon, path: str) -> None:
    """Recompute the stored report for the dates ``batch`` touches; other dates stay."""
    rows = rows_of_dates(all_raw, touched_dates(batch))
    (
        daily_sentiment_counts(enrich_posts(rows, lexicon))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
