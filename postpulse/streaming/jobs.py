"""Structured Streaming jobs over raw posts arriving as files.

Raw posts land as Parquet files (with the raw eighteen-column schema) in a
source folder, roughly in extract order.  Each job keeps its progress in a
checkpoint folder, so a stopped job started again with the same arguments
resumes after the last committed batch: nothing is lost or counted twice.

* :func:`ingest_stream` appends enriched rows to the enriched dataset with
  the exactly-once file sink.
* :func:`daily_sentiment_stream` and :func:`hourly_hashtag_stream` keep
  running counts in Spark's state store and rewrite the small counts table
  after each batch (complete output), so a replayed batch rewrites the same
  table.  Late posts simply add to their date or hour: no watermark drops
  them, and the state is one row per (date, label) or (hour, tag).
* :func:`latest_extracts_stream` merges each batch into the current-posts
  table; the merge only replaces a row by a later extract, so replaying a
  batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.dates import utc_hour
from postpulse.functions.hashtags import CharFolds, extract_hashtags
from postpulse.functions.sentiment import EmbeddedLexicon
from postpulse.operators.enrich import enrich_posts
from postpulse.operators.hashtag_reports import english
from postpulse.plans.current import CurrentTable
from postpulse.schema import RAW_POSTS


def read_raw_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_POSTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has arrived and return; an error of the stream is raised."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                  lexicon: EmbeddedLexicon, files_per_batch: int | None = None) -> DataFrame:
    """Enrich every arriving raw post and append it to the enriched dataset at ``output``."""
    enriched = enrich_posts(read_raw_stream(spark, source, files_per_batch), lexicon)
    run_available(enriched.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.parquet(output)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def daily_sentiment_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           lexicon: EmbeddedLexicon, files_per_batch: int | None = None) -> DataFrame:
    """Keep posts per (date, label) up to date in the counts table at ``table``."""
    enriched = enrich_posts(read_raw_stream(spark, source, files_per_batch), lexicon)
    counts = enriched.groupBy("date", "sentiment").agg(F.count(F.lit(1)).alias("count"))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(table)), checkpoint)
    return spark.read.parquet(table)


def hourly_hashtag_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          folds: CharFolds, files_per_batch: int | None = None) -> DataFrame:
    """Keep English posts per (creation hour, tag) up to date in the table at ``table``."""
    raw = read_raw_stream(spark, source, files_per_batch).where(F.col("tweetcreatedts").isNotNull())
    tagged = english(raw).select(
        utc_hour(F.col("tweetcreatedts")).alias("hour"),
        F.explode(extract_hashtags(F.col("hashtags"), folds)).alias("hashtags"),
    )
    counts = tagged.groupBy("hour", "hashtags").agg(F.count(F.lit(1)).alias("count"))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(table)), checkpoint)
    return spark.read.parquet(table)


def latest_extracts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Merge every arriving batch of extracts into the current-posts table at ``table``."""
    current = CurrentTable(spark, table)
    merges = read_raw_stream(spark, source, files_per_batch).writeStream.foreachBatch(lambda batch, _: current.merge(batch))
    run_available(merges, checkpoint)
    return current.read()
