"""Hashtag parsing, normalisation and the tag reports."""

import ast

from pyspark.sql import functions as F

from postpulse.functions.hashtags import (
    _needs_python,
    extract_hashtags,
    is_malformed,
    load_char_folds,
    parse_hashtags,
    parse_tag_texts,
    with_tag_texts,
)
from postpulse.plans import queries as q

CASES = [
    ("[{'text': 'Peace'}, {'text': 'PEACE'}]", ["Peace", "PEACE"], ["peace"], False),
    ("[{'text': 'Café'}, {'text': 'cafe'}]", ["Café", "cafe"], ["cafe"], False),
    ("[{'text': 'Мир'}]", ["Мир"], ["mir"], False),
    ('[{"text": "it\'s"}]', ["it's"], ["it's"], False),
    ("[]", [], [], False),
    (None, [], [], False),
    ("None", [], [], False),
    ("   ", [], [], False),
    ("[{'text': 'a'", [], [], True),
    ("[{'indices': [0, 1]}]", [], [], True),
    ("{'text': 'solo'}", ["solo"], ["solo"], False),
    # A program expression, made up for the test; it must never run.
    ("__import__('os').getcwd()", [], [], True),
    ("[{'text': 5}]", [], [], True),
    ("[{'text': 'x', 'indices': [1, 2]}, {'text': 'x'}]", ["x", "x"], ["x"], False),
]


def test_parse_cases(spark):
    folds = load_char_folds(spark.createDataFrame(
        [("é", "e"), ("М", "M"), ("и", "i"), ("р", "r"), ("æ", "ae"), ("ß", "ss"), ("ʼ", "")], "ch string, ascii string"
    ))
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, h string")
    got = {r.i: r for r in df.select(
        "i", parse_hashtags(F.col("h")).alias("raw"), extract_hashtags(F.col("h"), folds).alias("tags"),
        is_malformed(F.col("h")).alias("bad"),
    ).collect()}
    for i, (_, raw, tags, bad) in enumerate(CASES):
        assert got[i].raw == raw and got[i].tags == tags and got[i].bad == bad, CASES[i]


def test_usual_and_other_values_split_apart(spark, small_dir):
    """Every value gives the tags of the literal parser, and nearly all are read without it."""
    made_up = [
        "[{'text': 'a', 'indices': [0, 1]}, {'text': \"it's\", 'indices': [3, 8]}]", "[{'text': '', 'indices': [0, 1]}]",
        "[{'text': 'a', 'indices': [01, 1]}]", "[{'text': 'a\\'b'}]", "[{'text': '{x'}]", "[{'text': 'a'}] ", "[{'text': 'a'},{'text': 'b'}]",
        "[{'text': 'a'}]\n", "[{'text': 'a\nb'}]", "[" + ", ".join(["{'text': 'tag', 'indices': [1, 2]}"] * 3000) + "]",
    ]
    given = spark.read.parquet(f"{small_dir}/tweets.parquet").select("hashtags")
    values = given.union(spark.createDataFrame([(v,) for v in [*made_up, *(c[0] for c in CASES)]], "hashtags string"))
    rows = with_tag_texts(values).collect()
    assert len(rows) == values.count() and all(r.tags == parse_tag_texts(r.hashtags) for r in rows)
    tagged = given.where("length(hashtags) > 4")
    assert tagged.where(_needs_python(F.col("hashtags"))).count() < 0.03 * tagged.count()


def test_fold_multi_and_empty(spark):
    folds = load_char_folds(spark.createDataFrame([("æ", "ae"), ("ʼ", ""), ("É", "E")], "ch string, ascii string"))
    out = spark.range(1).select(folds.normalize(F.lit("ÆæʼÉx")).alias("t")).first().t
    assert out == "æaeex"


def py_parse(value):
    return parse_tag_texts(value)


def test_hashtag_counts_match_python(spark, small_dir):
    folds = {r.ch: r.ascii for r in spark.read.parquet(f"{small_dir}/char_folds.parquet").collect()}
    rows = spark.read.parquet(f"{small_dir}/tweets.parquet").where(
        "tweetcreatedts is not null and language = 'en'").select("hashtags").collect()
    counts = {}
    for r in rows:
        tags = set()
        for t in py_parse(r.hashtags) or []:
            tags.add("".join(folds.get(c, c) for c in t).lower())
        for t in tags:
            counts[t] = counts.get(t, 0) + 1
    got = {r.hashtags: r["count"] for r in q.hashtag_counts(spark, small_dir).collect()}
    assert got == counts
    top = [(r["rank"], r.hashtags, r["count"]) for r in q.top_hashtags(spark, small_dir).orderBy("rank").collect()]
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert top == [(i + 1, k, v) for i, (k, v) in enumerate(want)]


def test_literal_eval_never_runs_code():
    # Made-up hostile value for the test.
    assert parse_tag_texts("[__import__('os').system('true')]") is None
    assert ast.literal_eval("[{'text': 'a'}]") == [{"text": "a"}]
