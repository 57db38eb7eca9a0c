"""Human sentiment labels: votes, consensus, annotator agreement and lexicon accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.sentiment import LABELS


def valid_votes(annotations: DataFrame) -> DataFrame:
    """One vote per (tweetid, annotator_id): the latest valid label.

    Labels are trimmed and upper-cased; anything but the three labels is
    ignored.  If different valid labels share the latest time, the pair
    casts no vote.  Exact repeats count once.
    """
    label = F.upper(F.regexp_replace("label", r"^\s+|\s+\z", ""))
    valid = annotations.select("tweetid", "annotator_id", "annotated_at", label.alias("label")).where(
        F.col("label").isin(*LABELS)
    )
    at_time = valid.groupBy("tweetid", "annotator_id", "annotated_at").agg(
        F.min("label").alias("label"), F.max("label").alias("_other")
    )
    latest = at_time.groupBy("tweetid", "annotator_id").agg(
        F.max_by(F.struct("label", "_other"), "annotated_at").alias("_v")
    )
    return latest.where(F.col("_v.label") == F.col("_v._other")).select(
        "tweetid", "annotator_id", F.col("_v.label").alias("label")
    )


def consensus_from_votes(votes: DataFrame) -> DataFrame:
    """Per tweetid: number of voters and the label with strictly the most votes (else null)."""
    counts = votes.groupBy("tweetid").agg(
        F.count(F.lit(1)).alias("votes"),
        *[F.count(F.when(F.col("label") == s, 1)).alias(s) for s in LABELS],
    )
    top = F.greatest(*[F.col(s) for s in LABELS])
    winners = F.filter(F.array(*[F.when(F.col(s) == top, F.lit(s)) for s in LABELS]), lambda x: x.isNotNull())
    return counts.select(
        "tweetid", "votes", F.when(F.size(winners) == 1, winners[0]).alias("consensus")
    )


def consensus_labels(annotations: DataFrame) -> DataFrame:
    return consensus_from_votes(valid_votes(annotations))


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    """Per annotator: votes, votes on multiply-labelled posts with a consensus, and agreement."""
    votes = valid_votes(annotations)
    consensus = consensus_from_votes(votes)
    scored_posts = consensus.where((F.col("votes") >= 2) & F.col("consensus").isNotNull())
    joined = votes.join(scored_posts.select("tweetid", "consensus"), "tweetid", "left")
    return (
        joined.groupBy("annotator_id").agg(
            F.count(F.lit(1)).alias("votes"),
            F.count(F.col("consensus")).alias("scored"),
            F.count(F.when(F.col("label") == F.col("consensus"), 1)).alias("agreed"),
        )
        .withColumn(
            "rate",
            F.when(F.col("scored") > 0, F.col("agreed") / F.col("scored").cast("double")),
        )
    )


def label_accuracy(consensus: DataFrame, predicted: DataFrame, predicted_col: str = "sentiment") -> DataFrame:
    """Confusion table of consensus labels against predicted labels, one post each."""
    agreed = consensus.where(F.col("consensus").isNotNull()).select("tweetid", "consensus")
    joined = agreed.join(predicted.select("tweetid", F.col(predicted_col).alias("predicted")), "tweetid")
    return joined.groupBy("consensus", "predicted").agg(F.count(F.lit(1)).alias("posts"))


def bernoulli_pick(key, fraction: float, seed: int):
    """A repeatable, partition-independent coin flip per key, true with ``fraction``."""
    unit = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)).cast("double") / float(1 << 52)
    return unit < F.lit(fraction)


def annotation_sample(labelled: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each post chosen independently with ``fraction``, repeatable by ``seed``."""
    return labelled.where(bernoulli_pick(F.col("tweetid"), fraction, seed)).select("tweetid", "sentiment")
