"""Dashboard and activity reports over enriched and raw posts.

Every report is a hash aggregate: Spark aggregates each task's rows first
(partial aggregation) and shuffles only one row per group and task, so a hot
group (one busy account, one popular day) costs no more shuffle than a quiet
one.  Counts are row counts: repeated rows count every time and absent
groups get no row.  Shares divide by totals taken from the already
aggregated rows, never by a second pass over the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, post_date, utc_hour
from postpulse.functions.sentiment import LABELS
from postpulse.operators.ranking import top_k, top_k_per_group

FOLLOWER_BANDS = ((100, "0-99"), (1_000, "100-999"), (10_000, "1000-9999"), (100_000, "10000-99999"))
NEW_ACCOUNT_DAYS = 30
# White space for tidying free text: Unicode white space and the ASCII
# separator controls.
WHITE_SPACE = r"(?U)[\s\x1c-\x1f]+"


def _with_total_share(df: DataFrame, count_col: str, share_col: str = "share",
                      over: list[str] | None = None) -> DataFrame:
    """Add ``share = count / total`` where the total is over the aggregated rows."""
    w = Window.partitionBy(*(over or []))
    return df.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w).cast("double"))


def sentiment_counts(enriched: DataFrame) -> DataFrame:
    """Posts per sentiment label."""
    return enriched.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))


def daily_sentiment_counts(enriched: DataFrame) -> DataFrame:
    """Posts per creation date and sentiment label."""
    return enriched.groupBy("date", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def daily_counts(enriched: DataFrame) -> DataFrame:
    """Posts per creation date."""
    return enriched.groupBy("date").agg(F.count(F.lit(1)).alias("count"))


def daily_sentiment_share(enriched: DataFrame) -> DataFrame:
    """Each date's share of posts per label; the shares of a date sum to 1."""
    return _with_total_share(daily_sentiment_counts(enriched), "count", over=["date"])


def rolling_sentiment_7d(enriched: DataFrame, days: int = 7) -> DataFrame:
    """For every date present and every label, the posts over that date and the days before."""
    daily = enriched.groupBy("date").agg(*[F.count_if(F.col("sentiment") == s).alias(s) for s in LABELS])
    # One row per date, whatever the number of posts.
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    rolling = daily.select("date", *[F.sum(s).over(w).alias(s) for s in LABELS])
    return rolling.unpivot("date", list(LABELS), "sentiment", "count")


def language_counts(enriched: DataFrame) -> DataFrame:
    """Posts per language code, exactly as stored, with each code's share."""
    counts = enriched.groupBy("language").agg(F.count(F.lit(1)).alias("posts"))
    return _with_total_share(counts, "posts")


def sentiment_by_language(enriched: DataFrame) -> DataFrame:
    """Posts per language code and sentiment label."""
    return enriched.groupBy("language", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def follower_band(followers: Column) -> Column:
    band = F.when(followers.isNull(), F.lit("unknown"))
    for upper, name in FOLLOWER_BANDS:
        band = band.when(followers < upper, F.lit(name))
    return band.otherwise(F.lit("100000+"))


def follower_band_sentiment(enriched: DataFrame) -> DataFrame:
    """Posts per author follower band and sentiment label."""
    return (
        enriched.groupBy(follower_band(F.col("followers")).alias("band"), "sentiment")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def tidy_location(location: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case; empty becomes null."""
    collapsed = F.regexp_replace(location, WHITE_SPACE, " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    tidy = F.lower(trimmed)
    return F.when(tidy != "", tidy)


def top_locations(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tidied profile locations with the most posts."""
    counts = (
        enriched.select(tidy_location(F.col("location")).alias("location"))
        .where(F.col("location").isNotNull())
        .groupBy("location").agg(F.count(F.lit(1)).alias("posts"))
    )
    ranked = top_k(counts, [F.desc("posts"), F.asc("location")], k)
    return ranked.select("rank", "location", "posts")


def dated(raw: DataFrame) -> DataFrame:
    """Raw rows with a creation time, and their UTC creation ``date``."""
    return raw.where(F.col("tweetcreatedts").isNotNull()).withColumn("date", post_date(F.col("tweetcreatedts")))


def top_users(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most dated posts and their share of all dated posts."""
    kept = raw.where(F.col("tweetcreatedts").isNotNull())
    per_user = kept.groupBy("userid").agg(F.count(F.lit(1)).alias("posts"))
    # The total includes posts with no userid, so it is summed before they go.
    totals = per_user.agg(F.sum("posts").alias("_total")).withColumn("_k", F.lit(1))
    best = top_k(per_user.where(F.col("userid").isNotNull()), [F.desc("posts"), F.asc("userid")], k)
    joined = best.withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k")
    return joined.select(
        "rank", "userid", "posts", (F.col("posts") / F.col("_total").cast("double")).alias("share")
    )


def top_posters_daily(raw: DataFrame, k: int = 3) -> DataFrame:
    """Per creation date, the ``k`` accounts that posted most."""
    counts = (
        dated(raw).where(F.col("userid").isNotNull())
        .groupBy("date", "userid").agg(F.count(F.lit(1)).alias("posts"))
    )
    ranked = top_k_per_group(counts, ["date"], [F.desc("posts"), F.asc("userid")], k)
    return ranked.select("date", "rank", "userid", "posts")


def hourly_volume(raw: DataFrame) -> DataFrame:
    """Posts and distinct authors per UTC creation hour."""
    kept = raw.where(F.col("tweetcreatedts").isNotNull())
    return kept.groupBy(utc_hour(F.col("tweetcreatedts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("userid").alias("authors")
    )


def daily_distinct_users(raw: DataFrame) -> DataFrame:
    """Distinct posting accounts (exact) and posts per creation date."""
    return dated(raw).groupBy("date").agg(
        F.countDistinct("userid").alias("users"), F.count(F.lit(1)).alias("posts")
    )


def new_account_share(raw: DataFrame, days: int = NEW_ACCOUNT_DAYS) -> DataFrame:
    """Per creation date, the share of posts by accounts younger than ``days`` days."""
    age = F.unix_micros("tweetcreatedts") - F.unix_micros("usercreatedts")
    is_new = F.col("usercreatedts").isNotNull() & (age >= 0) & (age < F.lit(days * MICROS_PER_DAY))
    return (
        dated(raw).groupBy("date").agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(is_new, F.lit(1))).alias("new_posts"),
        )
        .withColumn("share", F.col("new_posts") / F.col("posts").cast("double"))
    )


def extract_lag_profile(raw: DataFrame) -> DataFrame:
    """Per creation date, how many posts were captured within an hour, a day, a week, or later."""
    lag = F.unix_micros("extractedts") - F.unix_micros("tweetcreatedts")
    bucket = (
        F.when(F.col("extractedts").isNull(), F.lit("unknown"))
        .when(lag <= MICROS_PER_HOUR, F.lit("within_hour"))
        .when(lag <= MICROS_PER_DAY, F.lit("within_day"))
        .when(lag <= 7 * MICROS_PER_DAY, F.lit("within_week"))
        .otherwise(F.lit("later"))
    )
    names = ["within_hour", "within_day", "within_week", "later", "unknown"]
    with_bucket = dated(raw).withColumn("_bucket", bucket)
    return with_bucket.groupBy("date").agg(
        *[F.count(F.when(F.col("_bucket") == n, F.lit(1))).alias(n) for n in names]
    )


def is_repost(text: Column) -> Column:
    """A repost starts with exactly ``RT @``."""
    return F.coalesce(text.startswith("RT @"), F.lit(False))


def repost_share_daily(raw: DataFrame) -> DataFrame:
    """Per creation date, posts, reposts and the repost share."""
    return (
        dated(raw).groupBy("date").agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(is_repost(F.col("text")), F.lit(1))).alias("reposts"),
        )
        .withColumn("share", F.col("reposts") / F.col("posts").cast("double"))
    )


def repeated_texts(cleaned: DataFrame, min_authors: int = 3) -> DataFrame:
    """Clean texts posted by at least ``min_authors`` distinct accounts.

    ``cleaned`` holds dated rows with a ``clean`` column.  A very common text
    is one group; partial aggregation folds its rows per task before the
    shuffle, and the distinct-author count is planned as a two-level
    aggregate on (text, author), so no task holds a group's rows.
    """
    return (
        cleaned.groupBy("clean").agg(
            F.countDistinct("userid").alias("authors"),
            F.count(F.lit(1)).alias("posts"),
            F.min("tweetcreatedts").alias("first_seen"),
        )
        .where(F.col("authors") >= min_authors)
    )


def daily_keywords(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` words that its posts hold most beyond what all dates together lead to expect.

    ``posts`` has ``date`` and ``words``, the post's distinct words.  Posts without
    words are counted too: a null word stands for each post in the same aggregate.
    """
    every = posts.select("date", F.explode(F.concat(F.array(F.lit(None).cast("string")), "words")).alias("word"))
    daily = every.groupBy("date", "word").agg(F.count(F.lit(1)).alias("posts"))
    rows = daily.where("word is null").select("date", F.col("posts").alias("date_rows"))
    total = rows.agg(F.sum("date_rows").alias("rows"))
    words = daily.where("word is not null")
    everywhere = words.groupBy("word").agg(F.sum("posts").alias("word_rows"))
    expected = F.col("word_rows") * (F.col("date_rows") / F.col("rows"))
    # One row a date, and one row in all.
    joined = words.join(everywhere, "word").join(F.broadcast(rows), "date").join(F.broadcast(total)).withColumn("expected", expected)
    scored = joined.where(F.col("posts") > F.col("expected")).withColumn("score", F.col("posts") * F.log(F.col("posts") / F.col("expected")))
    ranked = top_k_per_group(scored, ["date"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("date", "rank", "word", "posts", "expected", "score")
