"""Shared inputs of the queries over one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.hashtags import CharFolds, load_char_folds, with_tag_sets
from postpulse.functions.sentiment import EmbeddedLexicon
from postpulse.operators.enrich import enrich_posts, load_lexicon, with_scores
from postpulse.operators.extracts import latest_extracts
from postpulse.operators.hashtag_reports import english
from postpulse.operators.stored_lexicon import StoredLexicon
from postpulse.sources import tables


class PostsContext:
    """Lazily built inputs: raw posts, the lexicon, folds and enriched posts."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def raw(self) -> DataFrame:
        return tables.tweets(self.spark, self.data_dir)

    @cached_property
    def lexicon(self) -> EmbeddedLexicon | StoredLexicon:
        return load_lexicon(tables.lexicon(self.spark, self.data_dir))

    @cached_property
    def folds(self) -> CharFolds:
        return load_char_folds(tables.char_folds(self.spark, self.data_dir))

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_posts(self.raw, self.lexicon)

    def scored(self, df: DataFrame | None = None) -> DataFrame:
        """Rows with ``clean``, ``neg``, ``neu``, ``pos`` and ``sentiment`` added."""
        return with_scores(self.raw if df is None else df, self.lexicon)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_extracts(self.raw)

    def latest_of(self, posts: DataFrame) -> DataFrame:
        """The latest extract of each post whose ``tweetid`` is in ``posts``."""
        return latest_extracts(self.raw.join(posts.select("tweetid"), "tweetid", "left_semi").select(self.raw.columns))

    def tagged_english(self) -> DataFrame:
        """English enriched posts with their normalised tag set in ``tags``."""
        return with_tag_sets(english(self.enriched).select("date", "sentiment", "hashtags"), self.folds).drop("hashtags")
