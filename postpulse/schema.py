"""Schemas and column lists of the post tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw export, eighteen columns bound by position.
RAW_POSTS = StructType(
    [
        StructField("index", IntegerType()),
        StructField("userid", LongType()),
        StructField("username", StringType()),
        StructField("acctdesc", StringType()),
        StructField("location", StringType()),
        StructField("following", IntegerType()),
        StructField("followers", IntegerType()),
        StructField("totaltweets", IntegerType()),
        StructField("usercreatedts", TimestampType()),
        StructField("tweetid", LongType()),
        StructField("tweetcreatedts", TimestampType()),
        StructField("retweetcount", IntegerType()),
        StructField("text", StringType()),
        StructField("hashtags", StringType()),
        StructField("language", StringType()),
        StructField("coordinates", StringType()),
        StructField("favorite_count", IntegerType()),
        StructField("extractedts", TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_POSTS.fields]

# The enriched posts written by ingest, in order.
ENRICHED_POSTS = StructType(
    [
        StructField("location", StringType()),
        StructField("following", IntegerType()),
        StructField("followers", IntegerType()),
        StructField("totaltweets", IntegerType()),
        StructField("retweetcount", IntegerType()),
        StructField("text", StringType()),
        StructField("hashtags", StringType()),
        StructField("language", StringType()),
        StructField("sentiment", StringType()),
        StructField("date", DateType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_POSTS.fields]

TIME_COLUMNS = ("usercreatedts", "tweetcreatedts", "extractedts")
INTEGER_COLUMNS = ("index", "following", "followers", "totaltweets", "retweetcount", "favorite_count")
LONG_COLUMNS = ("userid", "tweetid")

# Default names of the dashboard report tables.
REPORT_TABLES = {
    "sentiment_counts": "overall_sentiment_ratio",
    "daily_sentiment_counts": "averall_sentiment_ratio_over_time",
    "daily_counts": "count_tweets_over_time",
    "top_hashtags": "top10Hashtags",
}
