"""Approximate reports with bounded memory and stated error.

* distinct accounts per day: HyperLogLog++ (``approx_count_distinct``);
* repost-count quantiles per day: Greenwald-Khanna summaries
  (``percentile_approx``), whose answers are values of the data;
* heavy-hitter hashtags: a frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.reports import dated


def approx_daily_distinct_users(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posting accounts per creation date (relative std. error ``rsd``)."""
    return dated(raw).groupBy("date").agg(
        F.approx_count_distinct("userid", rsd).cast("double").alias("users")
    )


def approx_retweet_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per creation date: posts, and approximate median and 90th percentile of repost counts."""
    kept = dated(raw).where(F.col("retweetcount").isNotNull())
    q = F.percentile_approx("retweetcount", [0.5, 0.9], accuracy)
    return kept.groupBy("date").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q")).select(
        "date", "posts", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def approx_top_hashtags(tagged: DataFrame, support: float = 0.01, reported: int = 2_000,
                        counters: int = 20_000) -> DataFrame:
    """Heavy-hitter tags of English posts: every tag on ``support`` of the posts, none on less than half of that.

    A frequent-items sketch of ``counters`` counters is off by at most about
    ``2.7 / counters`` of all tag uses, so its estimates stay within a fifth of
    ``support`` while posts have up to fifteen tags on average.
    """
    uses = tagged.select(F.posexplode_outer("tags").alias("place", "tag"))
    sketch = uses.agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("posts"),
        F.expr(f"approx_top_k(tag, {reported}, {counters})").alias("found"),
    )
    return (
        sketch.select("posts", F.inline("found").alias("hashtags", "count"))
        .where(F.col("hashtags").isNotNull() & (F.col("count") >= 0.75 * support * F.col("posts")))
        .select("hashtags", F.col("count").cast("double").alias("count"))
    )
