"""Late posts of a live stream, judged against everything that arrived before.

Between batches the job keeps two rows: the newest creation time up to the last
capture instant, and that of the last instant itself.  They are all that later
posts are judged by, also when a batch ends between posts of one instant.  State
and late rows are stored by batch number, so a batch that runs again after a stop
replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.late_rows import late_rows
from postpulse.streaming.jobs import read_raw_stream, run_available

SEEN = "tweetcreatedts timestamp, extractedts timestamp"


def _seen_after(rows: DataFrame) -> DataFrame:
    """The two rows that stand for ``rows`` when later posts are judged."""
    instants = rows.groupBy("extractedts").agg(F.max("tweetcreatedts").alias("tweetcreatedts"))
    last = instants.agg(F.max("extractedts").alias("last"))
    # One row: the newest instant.
    marked = instants.join(F.broadcast(last)).withColumn("is_last", F.col("extractedts") == F.col("last"))
    return marked.groupBy("is_last").agg(F.max("tweetcreatedts").alias("tweetcreatedts"), F.max("extractedts").alias("extractedts")).select("tweetcreatedts", "extractedts")


class LateRows:
    """The side table of late posts at ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def take(self, batch: DataFrame, number: int) -> None:
        """Judge batch ``number``, whose predecessor has been taken; taking it again changes nothing."""
        rows = batch.select("tweetid", "tweetcreatedts", "extractedts").dropna(subset=["tweetcreatedts", "extractedts"])
        seen = self._spark.read.schema(SEEN).parquet(f"{self._folder}/seen/batch={number - 1}") if number else self._spark.createDataFrame([], SEEN)
        late_rows(rows, seen=seen).write.mode("overwrite").parquet(f"{self._folder}/late/batch={number}")
        _seen_after(rows.select(seen.columns).union(seen)).write.mode("overwrite").parquet(f"{self._folder}/seen/batch={number}")

    def read(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/late").drop("batch")


def late_rows_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append the late posts among the files that arrived in ``source`` since the last run; the whole side table."""
    table = LateRows(spark, folder)
    run_available(read_raw_stream(spark, source, files_per_batch).writeStream.foreachBatch(table.take), checkpoint)
    return table.read()
