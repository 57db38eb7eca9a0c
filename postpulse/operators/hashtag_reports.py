"""Hashtag reports over English enriched posts.

Input rows carry a ``tags`` array (the post's normalised tag set).  Tags are
exploded to one row per (post, tag) and counted with partial aggregation, so
a tag on half of all posts is still summed per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.ranking import top_k, top_k_per_group


def english(enriched: DataFrame, language: str = "en") -> DataFrame:
    """Rows whose language equals ``language`` exactly (case-sensitive; null fails)."""
    return enriched.where(F.col("language") == F.lit(language))


def tag_rows(tagged: DataFrame, *keep: str) -> DataFrame:
    """One row per (post, tag); posts without tags vanish."""
    return tagged.select(*keep, F.explode("tags").alias("hashtags"))


def hashtag_counts(tagged: DataFrame) -> DataFrame:
    """Posts carrying each tag."""
    return tag_rows(tagged).groupBy("hashtags").agg(F.count(F.lit(1)).alias("count"))


def top_hashtags(tagged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used tags, ties by tag; ``rank`` 1..k."""
    ranked = top_k(hashtag_counts(tagged), [F.desc("count"), F.asc("hashtags")], k)
    return ranked.select("rank", "hashtags", "count")


def daily_tag_counts(tagged: DataFrame) -> DataFrame:
    return tag_rows(tagged, "date").groupBy("date", "hashtags").agg(F.count(F.lit(1)).alias("count"))


def top_hashtags_by_day(tagged: DataFrame, k: int = 3) -> DataFrame:
    """Per date, the ``k`` most used tags."""
    ranked = top_k_per_group(daily_tag_counts(tagged), ["date"], [F.desc("count"), F.asc("hashtags")], k)
    return ranked.select("date", "rank", "hashtags", "count")


def hashtag_sentiment(tagged: DataFrame) -> DataFrame:
    """Posts per tag and sentiment label."""
    return tag_rows(tagged, "sentiment").groupBy("hashtags", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def tag_pairs(tags):
    """Every unordered pair of a sorted, distinct tag array, as structs ``(tag_a, tag_b)``."""
    n = F.size(tags)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice(tags, i + 1, F.greatest(n - i, F.lit(1))),
                lambda b: F.struct(F.element_at(tags, i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def hashtag_pairs(tagged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tag pairs that appear together in the most posts."""
    multi = tagged.where(F.size("tags") >= 2)
    pairs = multi.select(F.explode(tag_pairs(F.col("tags"))).alias("p")).select("p.tag_a", "p.tag_b")
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, [F.desc("count"), F.asc("tag_a"), F.asc("tag_b")], k)
    return ranked.select("rank", "tag_a", "tag_b", "count")


def trending_hashtags(tagged: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the ``k`` tags whose count rose most over the day before."""
    daily = daily_tag_counts(tagged)
    previous = daily.select(
        F.date_add("date", 1).alias("date"), "hashtags", F.col("count").alias("previous")
    )
    joined = (
        daily.join(previous, ["date", "hashtags"], "left")
        .fillna(0, ["previous"])
        .withColumn("growth", F.col("count") - F.col("previous"))
    )
    ranked = top_k_per_group(joined, ["date"], [F.desc("growth"), F.asc("hashtags")], k)
    return ranked.select("date", "rank", "hashtags", "count", "previous", "growth")


def hashtag_first_seen(tagged: DataFrame) -> DataFrame:
    """Each tag's first creation date, its use on that date, and its total use."""
    daily = daily_tag_counts(tagged)
    return daily.groupBy("hashtags").agg(
        F.min("date").alias("first_date"),
        F.min_by("count", "date").alias("first_day_count"),
        F.sum("count").alias("total"),
    )
