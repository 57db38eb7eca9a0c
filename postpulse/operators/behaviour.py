"""Posting habits of accounts: pace, hours and repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400 * 1_000_000
SECOND_MICROS = 1_000_000


def _gaps(posts: DataFrame) -> DataFrame:
    """``userid``, ``gap`` in microseconds and ``times``: how often the account let that time pass between two posts.

    Posts are folded by instant, ordered within one day of one account, and
    each day's first post is measured from the last post of the day before it.
    """
    instants = posts.groupBy("userid", "created").agg(F.count(F.lit(1)).alias("posts")).withColumn("day", F.floor(F.col("created") / DAY_MICROS))
    days = instants.groupBy("userid", "day").agg(F.max("created").alias("last"))
    before = days.select("userid", "day", F.lag("last").over(Window.partitionBy("userid").orderBy("day")).alias("before"))
    within = F.lag("created").over(Window.partitionBy("userid", "day").orderBy("created"))
    measured = instants.withColumn("within", within).join(before, ["userid", "day"]).select(
        "userid", (F.col("created") - F.coalesce("within", "before")).alias("gap"), "posts")
    apart = measured.where("gap is not null").select("userid", "gap", F.lit(1).cast("long").alias("times"))
    together = measured.where("posts > 1").select("userid", F.lit(0).cast("long").alias("gap"), (F.col("posts") - 1).alias("times"))
    return apart.union(together).groupBy("userid", "gap").agg(F.sum("times").alias("times"))


def median_gaps(posts: DataFrame) -> DataFrame:
    """``userid`` and ``median_gap`` in seconds, exactly; accounts with one post are left out.

    Gaps are counted by whole seconds first; only the seconds that hold the
    middle are looked at closely, and one second has at most a million different gaps.
    """
    gaps = _gaps(posts).withColumn("second", F.floor(F.col("gap") / SECOND_MICROS))
    seconds = gaps.groupBy("userid", "second").agg(F.sum("times").alias("held"))
    total = seconds.groupBy("userid").agg(F.sum("held").alias("total"))
    up_to = F.sum("held").over(Window.partitionBy("userid").orderBy("second"))
    middle = seconds.withColumn("before", up_to - F.col("held")).join(total, "userid")
    # With an even number, the middle two; with an odd one, the same rank twice.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = middle.where((high > F.col("before")) & (low <= F.col("before") + F.col("held")))
    rank = F.col("before") + F.sum("times").over(Window.partitionBy("userid", "second").orderBy("gap"))
    ranked = gaps.join(middle.select("userid", "second", "before", low.alias("low"), high.alias("high")), ["userid", "second"]).withColumn("rank", rank)

    def holds(wanted: str):
        return (F.col("rank") >= F.col(wanted)) & (F.col("rank") - F.col("times") < F.col(wanted))

    both = F.coalesce(F.sum(F.when(holds("low"), F.col("gap"))), F.lit(0)) + F.coalesce(F.sum(F.when(holds("high"), F.col("gap"))), F.lit(0))
    return ranked.groupBy("userid").agg((both / (2 * SECOND_MICROS)).alias("median_gap"))


def account_behaviour(posts: DataFrame) -> DataFrame:
    """Habits of each account from its posts with ``userid``, ``tweetcreatedts``, ``text`` and ``clean``.

    Posts with the same clean text are folded before accounts are gathered, so
    an account with a tenth of all posts costs no more than its different texts.
    """
    named = posts.where(F.col("userid").isNotNull() & F.col("tweetcreatedts").isNotNull())
    texts = named.groupBy("userid", F.md5("clean").alias("text_key")).agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("text").startswith("RT @"), 1)).alias("reposts"))
    totals = texts.groupBy("userid").agg(
        F.sum("posts").alias("posts"), F.sum("reposts").alias("reposts"), (F.sum("posts") - F.count(F.lit(1))).alias("repeats"))
    created = named.select("userid", F.unix_micros("tweetcreatedts").alias("created"))
    hours = created.select("userid", F.floor(F.col("created") / (3600 * SECOND_MICROS)).alias("hour")).distinct().groupBy("userid").agg(
        F.countDistinct(F.floor(F.col("hour") / 24)).alias("active_days"), F.countDistinct(F.pmod("hour", F.lit(24))).alias("active_hours"))
    joined = totals.join(hours, "userid").join(median_gaps(created), "userid", "left")
    return joined.select("userid", "posts", "active_days", "active_hours", "median_gap", "reposts", "repeats")
