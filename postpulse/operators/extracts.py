"""Current state from repeated extracts: latest post rows, latest profiles, data checks.

The export captures the same post several times (later extracts carry
higher counts) and the same account with every post.  Picking the latest
row per key is an aggregation with ``max_by`` over an ordering struct, which
Spark aggregates partially in each task before the shuffle; a key with very
many rows therefore never lands whole in one task, unlike a window sort.
Struct ordering puts nulls first, which is the wanted "null is earliest".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.hashtags import is_malformed
from postpulse.schema import RAW_COLUMNS

PROFILE_COLUMNS = ["username", "acctdesc", "location", "following", "followers", "totaltweets", "usercreatedts"]
EXTRACT_ORDER = ["extractedts", "retweetcount", "favorite_count"]


def _latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")
    )
    return picked.select("_row.*")


def latest_extracts(raw: DataFrame) -> DataFrame:
    """One row per non-null tweetid: its latest extract, all columns unchanged.

    The latest extract has the greatest ``extractedts`` (null earliest); ties
    go to the higher ``retweetcount``, then ``favorite_count`` (nulls lowest).
    """
    keyed = raw.where(F.col("tweetid").isNotNull())
    return _latest_by_key(keyed, "tweetid", EXTRACT_ORDER, RAW_COLUMNS).select(*RAW_COLUMNS)


def merge_latest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of extracts into a current-posts table keyed by tweetid.

    A row is replaced only by a later extract, so merging batches in any
    order, or the same batch twice, gives the same table.
    """
    combined = batch if target is None else target.select(*RAW_COLUMNS).unionByName(batch.select(*RAW_COLUMNS))
    return latest_extracts(combined)


def user_profiles_latest(raw: DataFrame) -> DataFrame:
    """One current profile per account, with the last capture time and post count."""
    keyed = raw.where(F.col("userid").isNotNull())
    return keyed.groupBy("userid").agg(
        F.max_by(F.struct(*PROFILE_COLUMNS), F.struct("extractedts", "tweetid")).alias("_p"),
        F.max("extractedts").alias("last_seen"),
        F.count(F.lit(1)).alias("posts"),
    ).select("userid", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_COLUMNS], "last_seen", "posts")


CHECKS = [
    "no_creation_time",
    "null_tweetid",
    "exact_repeat",
    "later_extract",
    "null_text",
    "bad_hashtags",
    "language_case",
]


def validate_raw_posts(raw: DataFrame) -> DataFrame:
    """Rows failing each data check, one row per check (all seven, zeros included)."""
    flags = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("tweetcreatedts").isNull(), 1)).alias("no_creation_time"),
        F.count(F.when(F.col("tweetid").isNull(), 1)).alias("null_tweetid"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"),
        F.count(F.when(F.col("hashtags").isNotNull() & is_malformed(F.col("hashtags")), 1)).alias("bad_hashtags"),
        F.count(F.when(F.col("language") != F.lower("language"), 1)).alias("language_case"),
    )
    # Distinct rows: one shuffle over all columns, aggregated per task first.
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.lit(1).alias("_one"))
    repeats = distinct_rows.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("tweetid").isNotNull(), 1)).alias("distinct_keyed"),
        F.countDistinct("tweetid").alias("distinct_ids"),
    )
    one = flags.withColumn("_k", F.lit(1)).join(repeats.withColumn("_k", F.lit(1)), "_k")
    values = {
        "no_creation_time": F.col("no_creation_time"),
        "null_tweetid": F.col("null_tweetid"),
        "exact_repeat": F.col("rows") - F.col("distinct_rows"),
        "later_extract": F.col("distinct_keyed") - F.col("distinct_ids"),
        "null_text": F.col("null_text"),
        "bad_hashtags": F.col("bad_hashtags"),
        "language_case": F.col("language_case"),
    }
    stacked = one.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), values[c].cast("bigint").alias("rows")) for c in CHECKS])).alias("c")
    )
    return stacked.select("c.check", "c.rows")
