"""Published tables, report tables, merged tables and the heavy-hitter report."""

import datetime as dt

import pytest

from postpulse.operators.sketches import approx_top_hashtags
from postpulse.plans import jobs
from postpulse.plans.context import PostsContext
from postpulse.plans.current import CurrentTable
from postpulse.schema import ENRICHED_POSTS, RAW_POSTS

DAYS = [dt.date(2025, 3, day) for day in (1, 2, 3)]


def _posts(spark, rows):
    empty = dict.fromkeys(ENRICHED_POSTS.names)
    return spark.createDataFrame([tuple((empty | row).values()) for row in rows], ENRICHED_POSTS)


@pytest.fixture(scope="module")
def folds(spark, small_dir):
    return PostsContext(spark, small_dir).folds


def test_publishing_and_reports_replace_earlier_ones(spark, folds, tmp_path):
    first = [{"date": DAYS[0], "sentiment": "POSITIVE", "language": "en", "hashtags": "[{'text': 'Café'}]"}] * 3
    second = [
        {"date": DAYS[1], "sentiment": "NEGATIVE", "language": "en", "hashtags": "[{'text': 'Rain'}]"},
        {"date": DAYS[1], "sentiment": "NEUTRAL", "language": "de", "hashtags": "[{'text': 'Regen'}]"},
        {"date": DAYS[2], "sentiment": "NEUTRAL", "language": "en", "hashtags": "[]"},
    ]
    for turn, rows in enumerate([first, second]):
        lake = str(tmp_path / f"lake{turn}")
        _posts(spark, rows).write.parquet(lake)
        table = jobs.publish(spark, lake, str(tmp_path / "staging"), "made_up", "posts", str(tmp_path / "warehouse"))
        reports = jobs.build_reports(spark, "made_up", "posts", folds, staging=str(tmp_path / "staging"))
    assert sorted((r.date, r.sentiment, r.language) for r in table.collect()) == sorted(
        (r["date"], r["sentiment"], r["language"]) for r in second
    )
    found = {tuple(r) for r in jobs.reports_union(reports).collect()}
    assert found == {
        ("overall_sentiment_ratio", None, "NEGATIVE", None, 1), ("overall_sentiment_ratio", None, "NEUTRAL", None, 2),
        ("averall_sentiment_ratio_over_time", DAYS[1], "NEGATIVE", None, 1),
        ("averall_sentiment_ratio_over_time", DAYS[1], "NEUTRAL", None, 1),
        ("averall_sentiment_ratio_over_time", DAYS[2], "NEUTRAL", None, 1),
        ("count_tweets_over_time", DAYS[1], None, None, 2), ("count_tweets_over_time", DAYS[2], None, None, 1),
        ("top10Hashtags", None, None, "rain", 1),
    }


def test_merges_survive_a_stopped_write(spark, tmp_path):
    def batch(*rows):
        empty = dict.fromkeys(RAW_POSTS.names)
        values = [empty | {"tweetid": i, "extractedts": dt.datetime(2025, 3, day), "retweetcount": n} for i, day, n in rows]
        return spark.createDataFrame([tuple(v.values()) for v in values], RAW_POSTS)

    path = str(tmp_path / "current")
    table = CurrentTable(spark, path)
    assert table.read() is None
    table.merge(batch((1, 1, 5), (2, 1, 6)))
    # A later version without its marker, as a stopped write leaves it.
    batch((9, 9, 9)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version-000000000001-stopped")
    resumed = CurrentTable(spark, path)
    for rows in ([(1, 2, 7), (3, 1, 1)], [(1, 1, 5)], [(1, 2, 7), (3, 1, 1)]):
        resumed.merge(batch(*rows))
    assert sorted((r.tweetid, r.retweetcount) for r in resumed.read().collect()) == [(1, 7), (2, 6), (3, 1)]


def test_heavy_hitters_against_exact_counts(spark):
    posts = [(["storm", f"rare{i}"] if i % 50 else ["storm", "flood"],) for i in range(5_000)] + [([],), (None,)]
    found = {r.hashtags: r["count"] for r in approx_top_hashtags(spark.createDataFrame(posts, "tags array<string>")).collect()}
    assert found.keys() == {"storm", "flood"}
    assert abs(found["storm"] - 5_000) <= 10 and abs(found["flood"] - 100) <= 10
