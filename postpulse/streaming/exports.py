"""The live pipeline: export files go in as they land, dataset and reports stay current.

Everything is stored by export file: its enriched posts, its counts by date and
label, and its tag counts.  A file that is taken again, because a batch was
stopped, replaces what it had added.  The reports are summed from the counts, so a
new file costs its own posts and a few rows for each earlier file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.hashtags import CharFolds, with_tag_sets
from postpulse.functions.sentiment import EmbeddedLexicon
from postpulse.operators.enrich import enrich_posts
from postpulse.operators.hashtag_reports import english, tag_rows
from postpulse.operators.ranking import top_k
from postpulse.plans.jobs import ReportNames
from postpulse.plans.rewrites import PartitionRewrite
from postpulse.schema import ENRICHED_COLUMNS
from postpulse.sources.export_csv import CSV_OPTIONS, STRING_FIELDS, type_fields
from postpulse.sources.warehouse import ensure_database, overwrite_table, table_name
from postpulse.streaming.jobs import run_available


class LivePosts:
    """The enriched dataset and the counts below ``folder``, and the report tables of ``dataset``."""

    def __init__(self, spark: SparkSession, folder: str, dataset: str, lexicon: EmbeddedLexicon, folds: CharFolds,
                 names: ReportNames = ReportNames()):
        self._spark, self._folder, self._dataset = spark, folder, dataset
        self._lexicon, self._folds, self._names = lexicon, folds, names
        ensure_database(spark, dataset, f"{folder}/warehouse")

    def _store(self, rows: DataFrame, name: str) -> None:
        writer = rows.write.mode("overwrite").partitionBy("file").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self._folder}/{name}")

    def _stored(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(f"{schema}, file string").parquet(f"{self._folder}/{name}")

    def take(self, batch: DataFrame, _number: int) -> None:
        """Add the files whose records ``batch`` holds, as text fields with ``file``, and renew the reports."""
        posts = enrich_posts(type_fields(batch, "file"), self._lexicon, "file")
        self._store(posts, "enriched")
        names = [r.file for r in batch.select("file").distinct().collect()]
        if names:
            added = self.posts().where(F.col("file").isin(names))
            self._store(added.groupBy("file", "date", "sentiment").agg(F.count(F.lit(1)).alias("count")), "daily")
            tagged = with_tag_sets(english(added).select("file", "hashtags"), self._folds)
            self._store(tag_rows(tagged.drop("hashtags"), "file").groupBy("file", "hashtags").agg(F.count(F.lit(1)).alias("count")), "tags")
        self.renew_reports()

    def posts(self) -> DataFrame:
        types = {"date": "date", **dict.fromkeys(("following", "followers", "totaltweets", "retweetcount"), "int")}
        return self._stored("enriched", ", ".join(f"`{c}` {types.get(c, 'string')}" for c in ENRICHED_COLUMNS))

    def _dates(self, files: list[str]) -> DataFrame:
        return self.posts().where(F.col("file").isin(files)).select("date").distinct()

    def correct(self, paths: list[str], table: str, journal: str) -> dict[str, DataFrame]:
        """Take in new versions of export files; the report tables, brought up to date.

        A file replaces all that its earlier version, known by the same file name, had
        added to the dataset, the reports and the posts table ``table``, of which only
        the dates of either version are rewritten.  Each delivery has a ``journal``
        folder of its own: started again with the same one, a stopped correction goes on.
        """
        files = [path.rsplit("/", 1)[-1] for path in paths]
        rewrite = PartitionRewrite(self._spark, table_name(self._dataset, table), "date", f"{journal}/posts")
        if not rewrite.prepared:
            # The dates of the earlier versions are noted before their posts go.
            if not rewrite.holds("earlier/_SUCCESS"):
                self._dates(files).write.mode("overwrite").parquet(f"{journal}/posts/earlier")
            nothing = self._spark.createDataFrame([], "date date")
            for name in ("enriched", "daily", "tags"):
                for file in files:
                    nothing.write.mode("overwrite").parquet(f"{self._folder}/{name}/file={file}")
            records = self._spark.read.options(**CSV_OPTIONS).schema(STRING_FIELDS).csv(paths)
            self.take(records.select("*", F.col("_metadata.file_name").alias("file")), 0)
            touched = self._spark.read.schema("date date").parquet(f"{journal}/posts/earlier").union(self._dates(files)).distinct()
            rewrite.prepare(self.posts().join(F.broadcast(touched), "date", "left_semi").select(*ENRICHED_COLUMNS), touched)
        rewrite.apply()
        return self.renew_reports()

    def renew_reports(self) -> dict[str, DataFrame]:
        """Replace the four report tables by the sums over all files."""
        daily, tags = self._stored("daily", "date date, sentiment string, count bigint"), self._stored("tags", "hashtags string, count bigint")

        def total(counts: DataFrame, *columns: str) -> DataFrame:
            return counts.groupBy(*columns).agg(F.sum("count").alias("count"))

        reports = {
            "sentiment_counts": total(daily, "sentiment"), "daily_sentiment_counts": total(daily, "date", "sentiment"),
            "daily_counts": total(daily, "date"),
            "top_hashtags": top_k(total(tags, "hashtags"), [F.desc("count"), F.asc("hashtags")], 10).select("hashtags", "count"),
        }
        tables = {}
        for key, report in reports.items():
            name = table_name(self._dataset, getattr(self._names, key))
            overwrite_table(self._spark, report, name)
            tables[key] = self._spark.table(name)
        return tables


def export_files_stream(spark: SparkSession, source: str, live: LivePosts, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Take in all export files that landed in the folder or glob ``source`` since the last run, told apart by name."""
    reader = spark.readStream.options(**CSV_OPTIONS).schema(STRING_FIELDS).option("fileNameOnly", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records = reader.csv(source).select("*", F.col("_metadata.file_name").alias("file"))
    run_available(records.writeStream.foreachBatch(live.take), checkpoint)
