"""Lexicon scoring and the label rule against direct Python computations."""

import math
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from postpulse.functions.sentiment import embed_lexicon, sentiment_label, with_sentiment_label
from postpulse.operators.context_scoring import load_modifiers, with_context_scores
from postpulse.operators.enrich import require_embedded, with_scores
from postpulse.operators.stored_lexicon import StoredLexicon
from postpulse.plans import queries as q
from tests.test_text import py_clean

LABEL_CASES = [
    (0.7, 0.3, 0, "NEGATIVE"), (0, 0.3, 0.7, "POSITIVE"), (0, 1, 0, "NEUTRAL"),
    (0, 0.951, 0.049, "NEUTRAL"), (0, 0.95, 0.05, "NEGATIVE"), (0, 0.9, 0.1, "NEGATIVE"),
    (0, 0.8, 0.2, "POSITIVE"), (0, 0.7, 0.3, "POSITIVE"), (0.25, 0.5, 0.25, "NEGATIVE"),
    (0.4, 0.1, 0.5, "POSITIVE"), (0.499, 0.001, 0.5, "POSITIVE"), (0.5, 0, 0.5, "NEUTRAL"),
    (0.6, 0, 0.4, "NEUTRAL"), (0, 0, 0, "NEUTRAL"),
]


def py_label(neg, neu, pos):
    for _ in range(1000):
        if neg > 0.6:
            return "NEGATIVE"
        if pos > 0.6:
            return "POSITIVE"
        if neu > 0.95:
            return "NEUTRAL"
        neg, pos = neg + neu / 2, pos + neu / 2
    return "NEUTRAL"


def py_shares(clean, lexicon):
    neg = neu = pos = Decimal(0)
    for tok in re.findall("[a-z0-9]{2,}", clean.lower()):
        v = lexicon.get(tok, Decimal(0))
        if v > 0:
            pos += v + 1
        elif v < 0:
            neg += 1 - v
        else:
            neu += 1
    n, u, p = float(neg), float(neu), float(pos)
    total = n + u + p
    if total == 0:
        return 0.0, 0.0, 0.0
    return tuple(math.floor(m / total * 1000 + 0.5) / 1000 for m in (n, u, p))


def test_label_cases_and_random_grid(spark):
    random.seed(3)
    rows = [(float(a), float(b), float(c)) for a, b, c, _ in LABEL_CASES]
    for _ in range(3000):
        a = random.randint(0, 1000)
        b = random.randint(0, 1000 - a)
        rows.append((a / 1000, b / 1000, (1000 - a - b) / 1000))
    df = spark.createDataFrame(rows, "neg double, neu double, pos double")
    single = df.select("*", sentiment_label(F.col("neg"), F.col("neu"), F.col("pos")).alias("s1"))
    staged = with_sentiment_label(single, "neg", "neu", "pos", "s2").collect()
    for r in staged:
        want = py_label(r.neg, r.neu, r.pos)
        assert r.s1 == want and r.s2 == want, r
    for (a, b, c, want), r in zip(LABEL_CASES, staged):
        assert r.s1 == want


def test_embedded_lexicon_ignores_phrases(spark):
    lex = spark.createDataFrame(
        [("good", Decimal("2.0")), ("not bad", Decimal("1.5")), (":)", Decimal("2.0"))],
        "token string, valence decimal(9,4)",
    )
    emb = embed_lexicon(lex)
    out = spark.range(1).select(emb.units(F.lit("good")).alias("g"), emb.units(F.lit("bad")).alias("b")).first()
    assert out.g == 20000 and out.b is None


def test_label_posts_matches_python(spark, small_dir):
    lexicon = {r.token: r.valence for r in spark.read.parquet(f"{small_dir}/lexicon.parquet").collect()}
    raw = spark.read.parquet(f"{small_dir}/tweets.parquet").select("text").collect()
    want = []
    for r in raw:
        clean = py_clean(r.text)
        n, u, p = py_shares(clean, lexicon)
        want.append((clean, n, u, p, py_label(n, u, p)))
    got = [(r.clean, r.neg, r.neu, r.pos, r.sentiment) for r in q.label_posts(spark, small_dir).collect()]
    assert sorted(got) == sorted(want)


def test_joined_lexicon_scores_like_the_embedded_one(spark, small_dir):
    lexicon = spark.read.parquet(f"{small_dir}/lexicon.parquet")
    posts = spark.read.parquet(f"{small_dir}/tweets.parquet").select("tweetid", "extractedts", "text")
    posts = posts.union(posts.limit(0)).union(spark.createDataFrame([(1, None, "!"), (2, None, ""), (3, None, None)], posts.schema))
    embedded = with_scores(posts, require_embedded(lexicon))
    for frequent in (0, 50, 20_000):
        joined = with_scores(posts, StoredLexicon(lexicon, frequent)).select(embedded.columns)
        assert joined.exceptAll(embedded).count() == 0 and joined.count() == embedded.count()


def test_context_scores_of_simple_texts(spark):
    lexicon = spark.createDataFrame([("good", Decimal("2.0")), ("bad", Decimal("-2.0"))], "token string, valence decimal(9,4)")
    kinds = spark.createDataFrame([("not", "negator"), ("very", "booster"), ("but", "contrast")], "token string, kind string")
    texts = ["", "!", "good", "not good", "very good", "bad but good", "plain words"]
    df = spark.createDataFrame([(t,) for t in texts], "clean string")
    rows = {r.clean: r for r in with_context_scores(df, "clean", require_embedded(lexicon), load_modifiers(kinds)).collect()}
    assert [rows[t].sentiment for t in ("", "!", "good", "bad but good")] == ["NEUTRAL", "NEUTRAL", "POSITIVE", "POSITIVE"]
    assert (rows["!"].neg, rows["!"].neu, rows["!"].pos) == (0, 0, 0)
    # Valence 2 gives 3 of 3; negated -1.48 gives 2.48 of 3.48; raised to 2.293 gives 3.293 of 4.293.
    assert (rows["good"].pos, rows["not good"].neg, rows["very good"].pos) == (1.0, 0.713, 0.767)
    # Halved before the contrast word and raised by half after it: 2 and 4, and one neutral word.
    assert (rows["bad but good"].neg, rows["bad but good"].pos) == (0.286, 0.571)
    assert rows["plain words"].neu == 1.0
