"""The library's queries, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``tweets``, ``lexicon``, ``char_folds``, ``sentiment_annotations``,
``sentiment_modifiers``, ``export_records``, ``pages``).  Queries that the
product defines as writing a table write it under a fresh folder of the
session's checkpoint location and return what was written, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.functions.dates import post_date
from postpulse.functions.hashtags import with_tag_sets, with_tag_texts
from postpulse.functions.sentiment import tokens
from postpulse.operators import annotations as A
from postpulse.operators import extracts as X
from postpulse.operators import hashtag_reports as H
from postpulse.operators import reports as R
from postpulse.operators import sketches as S
from postpulse.operators.ranking import top_k_per_group
from postpulse.operators.enrich import require_embedded, spread_for_text_work
from postpulse.plans.context import PostsContext
from postpulse.session import checkpoint_dir, new_run_dir
from postpulse.sources import tables

KEYS = ["tweetid", "extractedts"]


def _save(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` of a fresh run folder and read it back."""
    path = os.path.join(new_run_dir(spark, name), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Text cleaning -------------------------------------------------------------

def _text_step(spark: SparkSession, data_dir: str, step) -> DataFrame:
    return tables.tweets(spark, data_dir).select(*KEYS, step(F.col("text")).alias("result"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with links removed as the ingest cleaning does."""
    return _text_step(spark, data_dir, T.strip_urls)


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with HTML character references decoded in one pass."""
    return _text_step(spark, data_dir, T.decode_entities)


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text without tags, comments, scripts and styles, entities decoded once more."""
    raw = tables.tweets(spark, data_dir).select(*KEYS, "text")
    return T.with_markup_stripped(raw, "text", "result").select(*KEYS, "result")


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text without emoji of the common emoji blocks."""
    return _text_step(spark, data_dir, T.strip_emoji)


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with runs of spaces collapsed."""
    return _text_step(spark, data_dir, T.collapse_spaces)


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with each run of other characters replaced by one space."""
    return _text_step(spark, data_dir, T.strip_symbols)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full ingest cleaning of every post."""
    raw = tables.tweets(spark, data_dir).select(*KEYS, "text")
    return T.with_clean_text(spread_for_text_work(raw)).select(*KEYS, "clean")


def post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC creation date of every post."""
    return tables.tweets(spark, data_dir).select(*KEYS, post_date(F.col("tweetcreatedts")).alias("date"))


def clean_page_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of raw web pages, with the post markup and entity rules."""
    pages = spread_for_text_work(tables.pages(spark, data_dir).select("page_id", "html"))
    return T.with_markup_stripped(pages, "html", "text", decode_first=True).select("page_id", "text")


# Sentiment -----------------------------------------------------------------

def score_sentiment_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base lexicon shares of every post's clean text."""
    ctx = PostsContext(spark, data_dir)
    return ctx.scored().select(*KEYS, "neg", "neu", "pos")


def label_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean text, base shares and label of every post, in every language."""
    ctx = PostsContext(spark, data_dir)
    return ctx.scored().select(*KEYS, "clean", "neg", "neu", "pos", "sentiment")


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched posts, written as the 24-file enriched dataset and read back."""
    from postpulse.plans.jobs import ingest

    ctx = PostsContext(spark, data_dir)
    out = os.path.join(new_run_dir(spark, "ingest_posts"), "enriched")
    return ingest(spark, ctx.raw, out, ctx.lexicon)


def _published(spark: SparkSession, ctx: PostsContext, run: str) -> tuple[str, str]:
    """Ingest and publish the posts below the folder ``run``; the dataset and table names."""
    from postpulse.plans.jobs import ingest, publish

    lake, dataset, table = os.path.join(run, "enriched"), os.path.basename(run).replace("-", "_"), "all_tweets_partitioned"
    ingest(spark, ctx.raw, lake, ctx.lexicon)
    publish(spark, lake, os.path.join(run, "staging"), dataset, table, os.path.join(run, "warehouse"))
    return dataset, table


def publish_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched dataset as a warehouse table partitioned by date."""
    dataset, table = _published(spark, PostsContext(spark, data_dir), new_run_dir(spark, "publish_posts_table"))
    return spark.table(f"{dataset}.{table}")


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard report tables of the published posts, as one frame."""
    from postpulse.plans import jobs

    ctx, run = PostsContext(spark, data_dir), new_run_dir(spark, "build_reports")
    dataset, table = _published(spark, ctx, run)
    return jobs.reports_union(jobs.build_reports(spark, dataset, table, ctx.folds, staging=os.path.join(run, "staging")))


def _report(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return _save(spark, df, table)


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per label; replaces the overall sentiment table."""
    ctx = PostsContext(spark, data_dir)
    return _report(spark, R.sentiment_counts(ctx.enriched), "overall_sentiment_ratio")


def daily_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per date and label; replaces the sentiment-over-time table."""
    ctx = PostsContext(spark, data_dir)
    return _report(spark, R.daily_sentiment_counts(ctx.enriched), "averall_sentiment_ratio_over_time")


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per date; replaces the posts-over-time table."""
    ctx = PostsContext(spark, data_dir)
    return _report(spark, R.daily_counts(ctx.enriched), "count_tweets_over_time")


def daily_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_sentiment_share(PostsContext(spark, data_dir).enriched)


def rolling_sentiment_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rolling_sentiment_7d(PostsContext(spark, data_dir).enriched)


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.language_counts(PostsContext(spark, data_dir).enriched)


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_by_language(PostsContext(spark, data_dir).enriched)


def follower_band_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.follower_band_sentiment(PostsContext(spark, data_dir).enriched)


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_locations(PostsContext(spark, data_dir).enriched)


def daily_sentiment_counts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per date and label, each post once at its latest extract."""
    ctx = PostsContext(spark, data_dir)
    latest = ctx.scored(R.dated(ctx.latest))
    return latest.groupBy("date", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: token occurrences in clean text and how many the lexicon scores."""
    ctx = PostsContext(spark, data_dir)
    scoring = tables.lexicon(spark, data_dir).where("valence != 0").select("token", F.lit(True).alias("scores"))
    # A post without tokens still counts for its language; its null token is no token.
    found = ctx.enriched.select("language", F.explode_outer(tokens(F.col("text"))).alias("token"))
    counted = found.groupBy("language", "token").agg(F.count("token").alias("n")).join(scoring, "token", "left")
    agg = counted.groupBy("language").agg(
        F.sum("n").alias("tokens"), F.sum(F.when(F.col("scores"), F.col("n")).otherwise(0)).alias("scored")
    )
    return agg.withColumn("share", F.when(F.col("tokens") > 0, F.col("scored") / F.col("tokens").cast("double")))


def top_words_by_sentiment(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per label, the ``k`` lexicon words found in the most posts."""
    ctx = PostsContext(spark, data_dir)
    scoring = tables.lexicon(spark, data_dir).where("valence != 0").select("token")
    exploded = ctx.enriched.select("sentiment", F.explode(F.array_distinct(tokens(F.col("text")))).alias("token"))
    counts = exploded.groupBy("sentiment", "token").agg(F.count(F.lit(1)).alias("posts")).join(scoring, "token", "left_semi")
    ranked = top_k_per_group(counts, ["sentiment"], [F.desc("posts"), F.asc("token")], k)
    return ranked.select("sentiment", "rank", "token", "posts")


# Activity ------------------------------------------------------------------

def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_volume(tables.tweets(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_users(tables.tweets(spark, data_dir))


def top_posters_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_posters_daily(tables.tweets(spark, data_dir))


def daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_distinct_users(tables.tweets(spark, data_dir))


def new_account_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.new_account_share(tables.tweets(spark, data_dir))


def extract_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.extract_lag_profile(tables.tweets(spark, data_dir))


def repost_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repost_share_daily(tables.tweets(spark, data_dir))


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean texts posted by three or more accounts."""
    raw = tables.tweets(spark, data_dir).where(F.col("tweetcreatedts").isNotNull())
    return R.repeated_texts(T.with_clean_text(spread_for_text_work(raw)))


def top_retweeted_daily(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per date, the ``k`` most reposted posts at their latest extract."""
    ctx = PostsContext(spark, data_dir)
    latest = R.dated(ctx.latest).where(F.col("retweetcount").isNotNull())
    ranked = top_k_per_group(latest, ["date"], [F.desc("retweetcount"), F.asc("tweetid")], k)
    return ranked.select("date", "rank", "tweetid", "userid", "retweetcount")


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_daily_distinct_users(tables.tweets(spark, data_dir))


def approx_retweet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_retweet_quantiles(tables.tweets(spark, data_dir))


def account_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace, hours and repetition of each account, each post counted once."""
    from postpulse.operators.behaviour import account_behaviour as behaviour

    latest = PostsContext(spark, data_dir).latest.select("userid", "tweetcreatedts", "text")
    return behaviour(T.with_clean_text(latest))


def daily_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each date's English posts apart."""
    raw = tables.tweets(spark, data_dir).where(F.col("tweetcreatedts").isNotNull() & (F.col("language") == "en"))
    cleaned = T.with_clean_text(spread_for_text_work(raw.select("text", post_date(F.col("tweetcreatedts")).alias("date"))))
    return R.daily_keywords(cleaned.select("date", F.array_distinct(tokens(F.col("clean"))).alias("words")))


# Hashtags ------------------------------------------------------------------

def parse_hashtags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tag texts of every post, read as data."""
    parsed = with_tag_texts(tables.tweets(spark, data_dir).select(*KEYS, "hashtags"))
    return parsed.select(*KEYS, F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw tag and its normalised form."""
    ctx = PostsContext(spark, data_dir)
    raw_tags = with_tag_texts(ctx.raw.select("hashtags")).select(F.explode("tags").alias("raw")).distinct()
    return raw_tags.select("raw", ctx.folds.normalize(F.col("raw")).alias("tag"))


def extract_hashtags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tag set of every post."""
    ctx = PostsContext(spark, data_dir)
    return with_tag_sets(ctx.raw.select(*KEYS, "hashtags"), ctx.folds).select(*KEYS, "tags")


def malformed_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with a damaged tag list, written to a quarantine table."""
    parsed = with_tag_texts(tables.tweets(spark, data_dir).select(*KEYS, "hashtags"))
    bad = parsed.where(F.col("tags").isNull()).drop("tags")
    return _save(spark, bad, "malformed_hashtags")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hashtag_counts(PostsContext(spark, data_dir).tagged_english())


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-ten tags of English posts; replaces the top-ten table."""
    return _report(spark, H.top_hashtags(PostsContext(spark, data_dir).tagged_english()), "top10Hashtags")


def top_hashtags_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.top_hashtags_by_day(PostsContext(spark, data_dir).tagged_english())


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hashtag_sentiment(PostsContext(spark, data_dir).tagged_english())


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hashtag_pairs(PostsContext(spark, data_dir).tagged_english())


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.trending_hashtags(PostsContext(spark, data_dir).tagged_english())


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hashtag_first_seen(PostsContext(spark, data_dir).tagged_english())


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_top_hashtags(PostsContext(spark, data_dir).tagged_english())


# Extracts and profiles -----------------------------------------------------

def upsert_latest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All extracts merged into an empty current-posts table keyed by tweetid."""
    from postpulse.plans.current import CurrentTable

    target = CurrentTable(spark, os.path.join(new_run_dir(spark, "upsert_latest_extracts"), "current_posts"))
    target.merge(tables.tweets(spark, data_dir))
    return target.read()


def user_profiles_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per account, written as the profile table."""
    return _save(spark, X.user_profiles_latest(tables.tweets(spark, data_dir)), "user_profiles")


def validate_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw posts failing each data check, written as the check report."""
    return _save(spark, X.validate_raw_posts(tables.tweets(spark, data_dir)), "raw_post_checks")


def quarantine_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records the permissive CSV reader would silently damage, with the first reason."""
    from postpulse.sources.export_csv import quarantine_export_records as quarantine

    records = tables.export_records(spark, data_dir)
    return _save(spark, quarantine(records), "quarantined_records")


# Human labels --------------------------------------------------------------

def consensus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.consensus_labels(tables.sentiment_annotations(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.annotator_agreement(tables.sentiment_annotations(spark, data_dir))


def lexicon_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table of human consensus against the lexicon labels of latest extracts."""
    ctx = PostsContext(spark, data_dir)
    consensus = A.consensus_labels(tables.sentiment_annotations(spark, data_dir))
    predicted = ctx.scored(ctx.latest_of(consensus)).select("tweetid", "sentiment")
    return A.label_accuracy(consensus, predicted)


def annotation_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A repeatable 1% sample of dated English posts, written to the annotation queue."""
    ctx = PostsContext(spark, data_dir)
    candidates = ctx.latest.where((F.col("language") == "en") & F.col("tweetcreatedts").isNotNull())
    labelled = ctx.scored(candidates)
    return _save(spark, A.annotation_sample(labelled, 0.01, seed), "annotation_queue")


def learn_token_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valences fitted from human consensus labels, for lexicon-style tokens.

    Each consensus post votes +1 (POSITIVE), -1 (NEGATIVE) or 0 (NEUTRAL) for
    every distinct token of its clean text.  A token's fitted valence is the
    mean vote, shrunk towards 0 with one pseudo-vote of 0, scaled to the
    lexicon's range; ``current`` is its lexicon valence if any.
    """
    ctx = PostsContext(spark, data_dir)
    consensus = A.consensus_labels(tables.sentiment_annotations(spark, data_dir)).where(
        F.col("consensus").isNotNull()
    )
    posts = ctx.scored(ctx.latest_of(consensus)).select("tweetid", "clean").join(consensus, "tweetid")
    vote = F.when(F.col("consensus") == "POSITIVE", 1.0).when(F.col("consensus") == "NEGATIVE", -1.0).otherwise(0.0)
    per_token = posts.select(vote.alias("vote"), F.explode(F.array_distinct(tokens(F.col("clean")))).alias("token"))
    fitted = per_token.groupBy("token").agg(F.count(F.lit(1)).alias("posts"), F.sum("vote").alias("_sum"))
    lexicon = tables.lexicon(spark, data_dir).select("token", F.col("valence").cast("double").alias("current"))
    out = fitted.join(lexicon, "token", "left")
    return out.select(
        "token",
        "posts",
        F.round(F.col("_sum") / (F.col("posts") + 1) * 4.0, 4).alias("valence"),
        "current",
    )



def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts captured more than a day behind the newest creation time seen, as a side table."""
    from postpulse.operators.late_rows import late_rows

    return _save(spark, late_rows(tables.tweets(spark, data_dir)), "late_rows")


def score_sentiment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context-adjusted shares and labels of every post (capitals, degree words,
    negation, contrast and punctuation on top of the lexicon)."""
    from postpulse.operators.context_scoring import load_modifiers, with_context_scores

    ctx = PostsContext(spark, data_dir)
    kinds = load_modifiers(tables.sentiment_modifiers(spark, data_dir))
    cleaned = T.with_clean_text(spread_for_text_work(ctx.raw.select(*KEYS, "text")))
    scored = with_context_scores(cleaned, "clean", require_embedded(tables.lexicon(spark, data_dir)), kinds)
    return scored.select(*KEYS, "neg", "neu", "pos", "sentiment")


def fit_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A classifier trained on consensus labels; saves the model and predicts every post."""
    from postpulse.operators.classifier import fit_and_predict

    ctx = PostsContext(spark, data_dir)
    run = new_run_dir(spark, "fit_sentiment_classifier")
    checkpoint_dir(spark)
    consensus = A.consensus_labels(tables.sentiment_annotations(spark, data_dir))
    scored = ctx.scored(ctx.latest).select("tweetid", "clean", "neg", "neu", "pos", "sentiment")
    predicted, _ = fit_and_predict(scored, consensus, os.path.join(run, "model"))
    path = os.path.join(run, "predictions")
    predicted.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
