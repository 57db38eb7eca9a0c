"""Changes to published posts: new labels after a lexicon revision, and erasure of accounts.

Both rewrite only the dates they change and then bring the reports up to date.
Each takes a ``journal`` folder of its own: started again with the same one, a
stopped job goes on where it stood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.hashtags import CharFolds
from postpulse.functions.sentiment import EmbeddedLexicon
from postpulse.operators.enrich import enrich_posts, with_labels
from postpulse.operators.stored_lexicon import StoredLexicon
from postpulse.plans.jobs import build_reports
from postpulse.plans.rewrites import PartitionRewrite
from postpulse.schema import ENRICHED_COLUMNS, RAW_COLUMNS
from postpulse.sources.warehouse import table_name

RAW_BUCKETS = 64


def relabel_posts(spark: SparkSession, dataset: str, table: str, lexicon: EmbeddedLexicon | StoredLexicon,
                  folds: CharFolds, journal: str, staging: str | None = None) -> dict[str, DataFrame]:
    """Label the posts of ``dataset.table`` by ``lexicon``; the report tables, brought up to date.

    The table's text is clean already, so raw posts are not needed.
    """
    name = table_name(dataset, table)
    rewrite = PartitionRewrite(spark, name, "date", f"{journal}/posts")
    if not rewrite.prepared:
        posts = spark.table(name).select(*ENRICHED_COLUMNS)

        def labelled(rows: DataFrame) -> DataFrame:
            return with_labels(rows.withColumnRenamed("sentiment", "former"), lexicon, "text")

        changed = labelled(posts).where(~F.col("sentiment").eqNullSafe(F.col("former"))).select("date").distinct()
        # One row a date.
        dates = [r.date for r in changed.collect()]
        rewrite.prepare(labelled(posts.where(F.col("date").isin(dates))).select(*ENRICHED_COLUMNS), spark.createDataFrame([(d,) for d in dates], "date date"))
    rewrite.apply()
    return build_reports(spark, dataset, table, folds, staging=staging)


def store_raw_posts(spark: SparkSession, raw: DataFrame, dataset: str, table: str, location: str) -> None:
    """Store raw posts as ``dataset.table`` in buckets of accounts, replacing it."""
    bucket = F.pmod(F.xxhash64("userid"), F.lit(RAW_BUCKETS)).cast("int")
    stored = raw.select(*RAW_COLUMNS, bucket.alias("bucket")).hint("rebalance", F.col("bucket"))
    stored.write.mode("overwrite").partitionBy("bucket").option("path", f"{location}/{dataset}/{table}").saveAsTable(table_name(dataset, table))


def _post_key() -> list[Column]:
    """What tells a raw post: its id, or without one its account."""
    return [F.col("tweetid").alias("post"), F.when(F.col("tweetid").isNull(), F.col("userid")).alias("account")]


def _split(raw: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw posts that an account in ``requests`` posted, with all other extracts of them; and those left."""
    accounts = requests.select("userid").dropna().distinct()
    asked = raw.select("userid", "tweetid").join(accounts, "userid", "left_semi").select(*_post_key()).distinct()
    # One key for both cases, so whole posts are shuffled once.
    post, account = _post_key()
    same = post.eqNullSafe(asked["post"]) & account.eqNullSafe(asked["account"])
    return raw.join(asked, same, "left_semi"), raw.join(asked, same, "left_anti")


def erase_accounts(spark: SparkSession, requests: DataFrame, dataset: str, raw_table: str, table: str,
                   lexicon: EmbeddedLexicon | StoredLexicon, folds: CharFolds, journal: str,
                   staging: str | None = None) -> dict[str, DataFrame]:
    """Remove every post of the accounts in ``requests`` from raw posts, posts table and reports.

    The posts table carries no ids.  What the erased raw posts became is worked
    out anew and taken away row for row, so a post that looks the same but
    belongs to another account stays.
    """
    names = table_name(dataset, raw_table), table_name(dataset, table)
    raw_rewrite = PartitionRewrite(spark, names[0], "bucket", f"{journal}/raw")
    rewrite = PartitionRewrite(spark, names[1], "date", f"{journal}/posts")
    if not (raw_rewrite.prepared and rewrite.prepared):
        erased, left = _split(spark.table(names[0]), requests)
        gone = enrich_posts(erased.select(*RAW_COLUMNS), lexicon)
        dates = gone.select("date").distinct()
        held = spark.table(names[1]).select(*ENRICHED_COLUMNS).join(F.broadcast(dates), "date", "left_semi").select(*ENRICHED_COLUMNS)
        rewrite.prepare(held.exceptAll(gone), dates)
        buckets = erased.select("bucket").distinct()
        kept = left.join(F.broadcast(buckets), "bucket", "left_semi")
        raw_rewrite.prepare(kept.select(*RAW_COLUMNS, "bucket"), buckets)
    # The raw posts go last: until then the journal can be worked out again from them.
    rewrite.apply()
    raw_rewrite.apply()
    return build_reports(spark, dataset, table, folds, staging=staging)
