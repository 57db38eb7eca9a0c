"""Enrichment of raw posts: clean text, sentiment label and creation date.

All of it is a single projection over the raw rows (no shuffle): the text
is cleaned with built-in expressions, scored against an embedded lexicon and
labelled with the label rule.  Rows keep their order and partitioning, and
repeated rows get identical results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.dates import post_date
from postpulse.functions.sentiment import (
    MAX_EMBEDDED_LEXICON,
    EmbeddedLexicon,
    base_shares,
    embed_lexicon,
    sentiment_label,
)
from postpulse.functions.text import with_clean_text
from postpulse.operators.stored_lexicon import StoredLexicon, with_joined_shares
from postpulse.schema import ENRICHED_COLUMNS


#: Session setting with the number of partitions for text work; unset, the input's own splits are kept.
TEXT_PARTITIONS = "spark.postpulse.textPartitions"


def spread_for_text_work(df: DataFrame) -> DataFrame:
    """Deal the rows over as many partitions as ``TEXT_PARTITIONS`` says, if it is set.

    Cleaning and scoring cost far more CPU per row than reading.  A table
    stored as one or two row groups cannot be split by the scan, so a session
    that works on such tables sets this to its number of cores.
    """
    partitions = df.sparkSession.conf.get(TEXT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def require_embedded(lexicon: DataFrame) -> EmbeddedLexicon:
    embedded = embed_lexicon(lexicon)
    if embedded is None:
        raise ValueError(f"lexicon has more than {MAX_EMBEDDED_LEXICON} scoring tokens")
    return embedded


def load_lexicon(lexicon: DataFrame) -> EmbeddedLexicon | StoredLexicon:
    """The lexicon embedded in the plan if its size allows, or else as a table to join with.

    Both give the same scores.  Streams need the embedded form.
    """
    return embed_lexicon(lexicon) or StoredLexicon(lexicon)


def with_scores(posts: DataFrame, lexicon: EmbeddedLexicon | StoredLexicon, text_col: str = "text",
                clean_col: str = "clean") -> DataFrame:
    """Add ``clean`` text, base ``neg``/``neu``/``pos`` shares and ``sentiment``."""
    return with_labels(with_clean_text(spread_for_text_work(posts), text_col, clean_col), lexicon, clean_col)


def with_labels(cleaned: DataFrame, lexicon: EmbeddedLexicon | StoredLexicon, clean_col: str = "clean") -> DataFrame:
    """Add base ``neg``/``neu``/``pos`` shares and ``sentiment`` of text that is already clean."""
    if isinstance(lexicon, StoredLexicon):
        scored = with_joined_shares(cleaned, lexicon, clean_col, "_shares")
    else:
        scored = cleaned.withColumn("_shares", base_shares(F.col(clean_col), lexicon))
    shares = [F.col("_shares")[name] for name in ("neg", "neu", "pos")]
    return scored.select(
        "*", *[share.alias(name) for share, name in zip(shares, ("neg", "neu", "pos"), strict=True)],
        sentiment_label(*shares).alias("sentiment"),
    ).drop("_shares")


def enrich_posts(raw: DataFrame, lexicon: EmbeddedLexicon | StoredLexicon, *keep: str) -> DataFrame:
    """Raw posts to enriched posts, with further columns to ``keep``; only rows with a creation time are kept."""
    dated = raw.where(F.col("tweetcreatedts").isNotNull())
    scored = with_scores(dated, lexicon)
    return scored.select(
        *[
            F.col("clean").alias("text") if c == "text"
            else post_date(F.col("tweetcreatedts")).alias("date") if c == "date"
            else F.col(c)
            for c in ENRICHED_COLUMNS
        ],
        *keep,
    )
