"""Latest extracts, profiles, late rows and CSV typing against direct computations."""

import os
from datetime import timedelta

from pyspark.sql import functions as F

from postpulse.operators.extracts import latest_extracts, merge_latest
from postpulse.operators.late_rows import late_rows
from postpulse.sources.export_csv import FIELD_COUNT, quarantine_export_records, read_export_csv


def _key(r):
    return (r.extractedts is not None, r.extractedts, r.retweetcount is not None, r.retweetcount,
            r.favorite_count is not None, r.favorite_count)


def test_latest_extracts_match_python(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/tweets.parquet")
    rows = raw.collect()
    best = {}
    for r in rows:
        if r.tweetid is None:
            continue
        if r.tweetid not in best or _key(r) > _key(best[r.tweetid]):
            best[r.tweetid] = r
    got = {r.tweetid: r for r in latest_extracts(raw).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        assert _key(got[k]) == _key(r)


def test_merge_order_does_not_matter(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/tweets.parquet")
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    one = merge_latest(merge_latest(None, a), b)
    other = merge_latest(merge_latest(merge_latest(None, b), a), b)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, other.collect()), key=repr)


def test_late_rows_match_python(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/tweets.parquet")
    rows = [r for r in raw.select("tweetid", "tweetcreatedts", "extractedts").collect()
            if r.tweetcreatedts is not None and r.extractedts is not None]
    rows.sort(key=lambda r: r.extractedts)
    want = []
    seen_max = None
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j].extractedts == rows[i].extractedts:
            j += 1
        mark = None if seen_max is None else seen_max - timedelta(hours=24)
        for r in rows[i:j]:
            if mark is not None and r.tweetcreatedts < mark:
                want.append((r.tweetid, r.tweetcreatedts, r.extractedts, mark))
        batch_max = max(r.tweetcreatedts for r in rows[i:j])
        seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
        i = j
    got = [tuple(r) for r in late_rows(raw).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_csv_reader_cases(spark, tmp_path):
    header = ",".join(f"c{i}" for i in range(FIELD_COUNT))
    good = ['1', '2', 'u', '"multi\nline, ""quoted"""', 'loc', '5', '7.0', 'bad', '2021-01-01 00:00:00',
            '9', '2025-03-01 23:59:59.000000', '-3', '""', "[]", 'en', '', '1', 'oops']
    short = ['2', '3', 'v']
    long_row = good[:FIELD_COUNT] + ['x', 'y']
    path = tmp_path / "export.csv"
    path.write_text(header + "\n" + "\n".join(",".join(r) for r in (good, short, long_row)) + "\n")
    rows = read_export_csv(spark, str(tmp_path)).collect()
    assert len(rows) == 3
    r = rows[0]
    assert r.acctdesc == 'multi\nline, "quoted"'
    assert r.followers is None and r.totaltweets is None and r.following == 5
    assert r.retweetcount == -3 and r.text is None and r.coordinates is None and r.extractedts is None
    assert str(r.tweetcreatedts).startswith("2025-03-01 23:59:59")
    assert rows[1]["index"] == 2 and rows[1].location is None
    records = spark.createDataFrame(
        [("f", 0, header), ("f", 1, ",".join(good)), ("f", 2, ",".join(short)), ("f", 3, ",".join(long_row)),
         ("f", 4, ",".join(good[:10] + ["2025-02-30 00:00:00"] + good[11:]))],
        "file_name string, record_no long, record string",
    )
    reasons = {r.record_no: r.reason for r in quarantine_export_records(records).collect()}
    assert reasons == {1: "bad_time", 2: "field_count", 3: "field_count", 4: "bad_time"}


def test_export_records_read_whole(spark, small_dir, tmp_path):
    records = spark.read.parquet(os.path.join(small_dir, "export_records.parquet"))
    data = records.where("record_no >= 1").count()
    out = str(tmp_path / "files")
    (records.repartition("file_name").sortWithinPartitions("file_name", "record_no")
     .select("file_name", "record").write.partitionBy("file_name").text(out))
    assert read_export_csv(spark, out + "/*/*.txt").count() == data
    assert records.where(F.col("record_no") >= 1).count() == data
