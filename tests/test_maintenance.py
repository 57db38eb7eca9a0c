"""Partition rewrites, relabelling, erasure and live jobs on small made-up posts, also when stopped part way."""

import random
import re
import uuid
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from postpulse.functions.hashtags import load_char_folds
from postpulse.operators.enrich import enrich_posts, load_lexicon
from postpulse.operators.late_rows import late_rows
from postpulse.plans import maintenance
from postpulse.plans.jobs import build_reports, publish, reports_union
from postpulse.plans.rewrites import PartitionRewrite
from postpulse.schema import RAW_COLUMNS, RAW_POSTS, TIME_COLUMNS
from postpulse.streaming.exports import LivePosts
from postpulse.streaming.late import LateRows

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
TEXTS = ["good day", "bad day", "brave and bad", "nothing here", None]


def made_up_posts(spark, n=240):
    rng = random.Random(2)
    rows = []
    for k in range(n):
        values = dict.fromkeys(RAW_COLUMNS)
        captured = START + timedelta(hours=rng.randrange(90))
        values |= {"userid": rng.choice([1, 2, 3, 20, None]), "tweetid": rng.choice([k, k, rng.randrange(20), None]), "text": rng.choice(TEXTS),
                   "language": "en", "hashtags": "[{'text': 'Flood', 'indices': [0, 1]}]", "extractedts": captured,
                   "tweetcreatedts": rng.choice([captured - timedelta(hours=rng.choice([1, 2, 30, 60])), None])}
        rows.append(tuple(values.values()))
    # One date has posts of account 20 alone.
    alone = dict.fromkeys(RAW_COLUMNS) | {"userid": 20, "text": "good day", "language": "en", "tweetcreatedts": START + timedelta(days=40)}
    return spark.createDataFrame([*rows, tuple(alone.values())], RAW_POSTS)


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [("good", Decimal("2.0")), ("bad", Decimal("-2.5")), ("brave", Decimal("3.0"))]
    return spark.createDataFrame(rows, "token string, valence decimal(9,4)")


@pytest.fixture(scope="module")
def folds(spark):
    return load_char_folds(spark.createDataFrame([("é", "e")], "ch string, ascii string"))


def published(spark, raw, lexicon, folder):
    dataset = f"posts_{uuid.uuid4().hex[:8]}"
    enrich_posts(raw, load_lexicon(lexicon)).write.parquet(f"{folder}/lake")
    publish(spark, f"{folder}/lake", f"{folder}/staging", dataset, "posts", f"{folder}/warehouse")
    return dataset


def same(got, wanted):
    wanted = wanted.select(got.columns)
    return got.exceptAll(wanted).count() == 0 and wanted.exceptAll(got).count() == 0


def test_relabelling_goes_on_after_a_stop(spark, lexicon, folds, tmp_path, monkeypatch):
    raw = made_up_posts(spark)
    dataset, revised = published(spark, raw, lexicon, tmp_path), lexicon.where("token != 'brave'")
    args = spark, dataset, "posts", load_lexicon(revised), folds, f"{tmp_path}/journal", f"{tmp_path}/staging"

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr("postpulse.plans.rewrites.replace_partitions", stop)
        with pytest.raises(InterruptedError):
            maintenance.relabel_posts(*args)
    wanted = enrich_posts(raw, load_lexicon(revised))
    assert not same(spark.table(f"{dataset}.posts"), wanted)
    for _ in range(2):
        reports = maintenance.relabel_posts(*args)
        assert same(spark.table(f"{dataset}.posts"), wanted)
    assert {r["sentiment"]: r["count"] for r in reports["sentiment_counts"].collect()} == {r["sentiment"]: r["count"] for r in wanted.groupBy("sentiment").count().collect()}


def test_erasure_takes_only_the_posts_asked_for(spark, lexicon, folds, tmp_path):
    raw = made_up_posts(spark)
    dataset = published(spark, raw, lexicon, tmp_path)
    maintenance.store_raw_posts(spark, raw, dataset, "raw", f"{tmp_path}/staging")
    requests = spark.createDataFrame([(20,), (20,), (77,), (None,)], "userid long")
    posts = {r.tweetid for r in raw.where("userid = 20").collect()} - {None}
    left = spark.createDataFrame([r for r in raw.collect() if r.userid != 20 and r.tweetid not in posts], RAW_POSTS)
    for journal in ("first", "first", "again"):
        maintenance.erase_accounts(spark, requests, dataset, "raw", "posts", load_lexicon(lexicon), folds, f"{tmp_path}/{journal}", f"{tmp_path}/staging")
        assert same(spark.table(f"{dataset}.posts"), enrich_posts(left, load_lexicon(lexicon)))
        assert same(spark.table(f"{dataset}.raw").select(*RAW_COLUMNS), left)
    stored = spark.read.parquet(f"{tmp_path}/staging/{dataset}/raw")
    assert stored.where("userid = 20").count() == 0


def test_whole_posts_are_shuffled_once_to_find_the_erased(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for posts in maintenance._split(made_up_posts(spark), spark.createDataFrame([(20,)], "userid long")):
            plan = spark._jvm.PythonSQLUtils.explainString(posts._jdf.queryExecution(), "formatted")
            assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\btext#", plan)) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rewrite_of_nothing_changes_nothing(spark, lexicon, folds, tmp_path):
    raw = made_up_posts(spark, 30)
    dataset = published(spark, raw, lexicon, tmp_path)
    table = spark.table(f"{dataset}.posts")
    rewrite = PartitionRewrite(spark, f"{dataset}.posts", "date", f"{tmp_path}/journal")
    rewrite.prepare(table.limit(0), table.select("date").limit(0))
    assert rewrite.apply() == [] and spark.table(f"{dataset}.posts").count() == raw.where("tweetcreatedts is not null").count()


@pytest.mark.parametrize("size", [1, 7, 100])
def test_late_rows_do_not_depend_on_batches(spark, tmp_path, size):
    rows = made_up_posts(spark, 24 if size == 1 else 200).select("tweetid", "tweetcreatedts", "extractedts").orderBy("extractedts", "tweetid")
    posts = list(map(tuple, rows.collect()))
    table = LateRows(spark, str(tmp_path / "late"))
    schema = "tweetid long, tweetcreatedts timestamp, extractedts timestamp"
    for number, low in enumerate(range(0, len(posts), size)):
        batch = spark.createDataFrame(posts[low : low + size], schema)
        table.take(batch, number)
        if number % 3 == 0:
            table.take(batch, number)
    assert same(table.read(), late_rows(spark.createDataFrame(posts, schema)))


def test_a_file_taken_twice_counts_once(spark, lexicon, folds, tmp_path):
    raw = made_up_posts(spark, 60)
    strings = raw.selectExpr(*[f"date_format({c}, 'yyyy-MM-dd HH:mm:ss') {c}" if c in TIME_COLUMNS else f"cast({c} as string) {c}" for c in RAW_COLUMNS])
    files = [strings.where(f"pmod(hash(text), 2) = {k}").selectExpr("*", f"'{k}.csv' file") for k in (0, 1)]
    live = LivePosts(spark, str(tmp_path), f"live_{uuid.uuid4().hex[:8]}", load_lexicon(lexicon), folds)
    for number, batch in enumerate([files[1], files[1], files[0], files[0].limit(0)]):
        live.take(batch, number)
    dataset = published(spark, raw, lexicon, tmp_path)
    assert same(reports_union(live.renew_reports()), reports_union(build_reports(spark, dataset, "posts", folds, staging=f"{tmp_path}/staging")))
    assert same(live.posts().drop("file"), enrich_posts(raw, load_lexicon(lexicon)))
