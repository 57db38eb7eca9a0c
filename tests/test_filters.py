"""Filters on derived columns of enriched posts stay plannable and give the rows they name."""

import datetime as dt

import pytest

from postpulse.operators.enrich import enrich_posts, require_embedded
from postpulse.operators.reports import daily_counts
from postpulse.schema import RAW_POSTS


@pytest.fixture(scope="module")
def enriched(spark):
    lexicon = spark.createDataFrame([("good", 3.0), ("bad", -3.0)], "token string, valence double")
    at = dt.datetime(2025, 3, 1, 12)
    texts = ["good good &amp; good", "bad bad", "plain words only here", None]
    empty = dict.fromkeys(RAW_POSTS.names)
    rows = [tuple((empty | {"text": t, "tweetcreatedts": at, "tweetid": i}).values()) for i, t in enumerate(texts)]
    return enrich_posts(spark.createDataFrame(rows, RAW_POSTS), require_embedded(lexicon))


def test_filter_on_label(enriched):
    assert [r.text for r in enriched.where("sentiment = 'POSITIVE'").collect()] == ["good good good"]
    assert enriched.where("sentiment = 'NEGATIVE' and text like 'bad%'").count() == 1


def test_join_on_label(spark, enriched):
    wanted = spark.createDataFrame([("NEGATIVE",), ("POSITIVE",)], "sentiment string")
    assert enriched.join(wanted, "sentiment").count() == 2


def test_counts_per_day_do_not_score(enriched):
    assert "transform(" not in daily_counts(enriched)._jdf.queryExecution().executedPlan().toString()
