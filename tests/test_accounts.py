"""Repost network and posting habits against plain walks over the posts."""

import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from postpulse.operators.extracts import latest_extracts
from postpulse.operators.reports import daily_keywords
from postpulse.plans import queries as q

SCHEMA = "tweetid long, userid long, username string, text string, tweetcreatedts timestamp"
START = datetime(2025, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def latest(spark, small_dir):
    return latest_extracts(spark.read.parquet(f"{small_dir}/tweets.parquet")).collect()


def walk_cascades(rows):
    posts = [r for r in rows if r.tweetcreatedts is not None]
    by_text, source = defaultdict(list), {}
    for r in posts:
        if r.username is not None and r.text is not None:
            by_text[r.username.lower(), r.text].append(r)
    for r in posts:
        found = re.fullmatch(r"RT @(\w+): (.*)", r.text or "", re.S)
        earlier = [s for s in by_text[found[1].lower(), found[2]] if s.tweetcreatedts < r.tweetcreatedts] if found else []
        if earlier:
            source[r.tweetid] = max(earlier, key=lambda s: (s.tweetcreatedts, -s.tweetid)).tweetid
    grown = defaultdict(list)
    for r in posts:
        if r.tweetid in source:
            up, steps = source[r.tweetid], 1
            while up in source:
                up, steps = source[up], steps + 1
            grown[up].append((steps, r.userid, r.tweetcreatedts))
    return {
        up: (len(own), max(s for s, _, _ in own), len({u for _, u, _ in own} - {None}), min(t for _, _, t in own), max(t for _, _, t in own))
        for up, own in grown.items()
    }


def test_behaviour_matches_plain_counts(spark, small_dir, latest):
    clean = {r.tweetid: r.clean for r in q.PostsContext(spark, small_dir).scored(latest_extracts(spark.read.parquet(f"{small_dir}/tweets.parquet"))).collect()}
    own = defaultdict(list)
    for r in latest:
        if r.userid is not None and r.tweetcreatedts is not None:
            own[r.userid].append(r)
    rows = {r.userid: r for r in q.account_behaviour(spark, small_dir).collect()}
    assert set(rows) == set(own)
    for user, posts in own.items():
        times = sorted(p.tweetcreatedts.astimezone(timezone.utc) for p in posts)
        gaps = [(b - a) / timedelta(microseconds=1) for a, b in zip(times, times[1:], strict=False)]
        assert rows[user].median_gap == (statistics.median(gaps) / 1e6 if gaps else None)
        assert tuple(rows[user])[1:4] == (len(posts), len({t.date() for t in times}), len({t.hour for t in times}))
        assert rows[user].reposts == sum((p.text or "").startswith("RT @") for p in posts)
        assert rows[user].repeats == len(posts) - len({clean[p.tweetid] for p in posts})


def test_keywords_match_plain_counts(spark):
    rng = random.Random(1)
    days = [(START + timedelta(days=d)).date() for d in range(4)]
    posts = [(rng.choice(days), rng.sample(["ab", "cd", "ef", "gh", "ij"], rng.randrange(5))) for _ in range(300)]
    held, word_rows, rows = Counter(), Counter(w for _, words in posts for w in words), Counter(d for d, _ in posts)
    held.update((d, w) for d, words in posts for w in words)
    scores = defaultdict(list)
    for (day, word), n in held.items():
        expected = word_rows[word] * rows[day] / len(posts)
        if n > expected:
            scores[day].append((-n * np.log(n / expected), word, n))
    found = daily_keywords(spark.createDataFrame(posts, "date date, words array<string>"), 2).collect()
    assert {(r.date, r["rank"], r.word, r.posts) for r in found} == {
        (day, k, word, n) for day, own in scores.items() for k, (_, word, n) in enumerate(sorted(own)[:2], 1)}
