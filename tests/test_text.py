"""Text cleaning: fixed cases and a brute-force comparison over the posts table."""

import html
import re

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.functions.entities import decode_entities
from postpulse.plans import queries as q

CLEAN_CASES = [
    ("see https://t.co/Ab1 now", "see now"),
    ("https://a.com/x-y", " y"),
    ("ftp://a.com/f ok", "ftp ok"),
    ("HTTP://A.COM", "HTTP"),
    ("go http://a.com/.", "go ."),
    ("www.a.com", "www.a.com"),
    ("http://пример.рф/a ok", " ok"),
    ("http://a.com/?x=1&amp;y=2", " y 2"),
    ("http://" + "a" * 50000, ""),
    ("a &amp; b", "a b"),
    ("a &amp;amp; b", "a b"),
    ("&lt;b&gt;hi&lt;/b&gt;", "hi"),
    ("good😀bad", "goodbad"),
    ("good🤔bad", "good bad"),
    ("a🇺🇦b", "ab"),
    ("don't stop", "don t stop"),
    ("#Peace @you :)", " Peace you "),
    ("a\n\tb   c", "a b c"),
    ("café", "caf "),
    ("Привет мир", " "),
    ("Wow!!! Really?, yes.", "Wow!!! Really?, yes."),
    (None, "None"),
]

ENTITY_CASES = [
    "&amp;lt;", "&amp;amp;", "AT&T", "&copy2025", "&#39;", "&#x41;", "&#0000065;", "&#128512;",
    "&#xD800;", "&#150;", "&#0;", "&notit;", "&notit", "&nbsp", "&lt3", "fish&chips",
    "&#99999999999;", "&", "a & b", "&;", "&#;", "&#x;", "&amp", "&AMP;", "&Eacute", "&bogus;",
    "&#65", "&#x1F600;x", "&#1;", "&#xFFFE;", "&lt;3 &quot;x&quot; &#39;y&#39; &nbsp;&copy;&middot;",
    "R&D &amp; co", "&&amp;", "&\r", "",
]

# Python counterparts of the cleaning steps, used as the brute-force reference.
PY_URL = re.compile(r"(?:https?)?://[\w./?=&%]*\w")
PY_MARKUP = re.compile(
    r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!][^>]*>", re.I | re.S
)
PY_EMOJI = re.compile("[\U0001F1E0-\U0001F1FF\U0001F300-\U0001F64F\U0001F680-\U0001F6FF]")
PY_SYMBOLS = re.compile(r"[^a-zA-Z0-9?!.,]+")


def py_clean(text):
    s = "None" if text is None else text
    s = PY_URL.sub("", s)
    s = html.unescape(s)
    s = html.unescape(PY_MARKUP.sub("", s))
    return PY_SYMBOLS.sub(" ", PY_EMOJI.sub("", s))


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return {r.i: r.o for r in df.select("i", fn(F.col("t")).alias("o")).collect()}


def test_clean_cases(spark):
    got = _apply(spark, [c for c, _ in CLEAN_CASES], T.clean_text)
    for i, (_, want) in enumerate(CLEAN_CASES):
        assert got[i] == want, CLEAN_CASES[i]


def test_staged_clean_matches_expression(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CLEAN_CASES)], "i int, text string")
    got = {r.i: r.clean for r in T.with_clean_text(df).collect()}
    for i, (_, want) in enumerate(CLEAN_CASES):
        assert got[i] == want


def test_entities_follow_html5(spark):
    got = _apply(spark, ENTITY_CASES, decode_entities)
    for i, value in enumerate(ENTITY_CASES):
        assert got[i] == html.unescape(value), value


def test_null_propagates_in_single_steps(spark):
    for fn in (T.strip_urls, decode_entities, T.strip_markup, T.strip_emoji, T.collapse_spaces, T.strip_symbols):
        assert _apply(spark, [None], fn)[0] is None


def test_collapse_spaces_keeps_other_white_space(spark):
    got = _apply(spark, ["  a   b\t\t c  d "], T.collapse_spaces)
    assert got[0] == " a b\t\t c  d "


def test_markup_rules(spark):
    cases = {
        "<3 love": "<3 love",
        "a<script>x<y</script>b": "ab",
        "a<STYLE type=x>p{}</style >b": "ab",
        "a<!-- c -->b": "ab",
        "<b>bold</b> &amp;amp;": "bold &amp;",
        "x</>y": "xy",
    }
    got = _apply(spark, list(cases), T.strip_markup)
    for i, (_, want) in enumerate(cases.items()):
        assert got[i] == want


@pytest.mark.parametrize("query,pyfn", [
    (q.strip_urls, lambda t: None if t is None else PY_URL.sub("", t)),
    (q.decode_entities, lambda t: None if t is None else html.unescape(t)),
    (q.strip_markup, lambda t: None if t is None else html.unescape(PY_MARKUP.sub("", t))),
    (q.strip_emoji, lambda t: None if t is None else PY_EMOJI.sub("", t)),
    (q.strip_symbols, lambda t: None if t is None else PY_SYMBOLS.sub(" ", t)),
])
def test_text_queries_match_python(spark, small_dir, query, pyfn):
    texts = {(r.tweetid, r.extractedts, r.text) for r in
             spark.read.parquet(f"{small_dir}/tweets.parquet").select("tweetid", "extractedts", "text").collect()}
    want = sorted(((a, b, pyfn(t)) for a, b, t in texts), key=repr)
    got = sorted({(r[0], r[1], r[2]) for r in query(spark, small_dir).collect()}, key=repr)
    assert len(got) == len(want)
    assert got == want


def test_clean_text_query_laws(spark, small_dir):
    rows = q.clean_text(spark, small_dir).collect()
    raw = spark.read.parquet(f"{small_dir}/tweets.parquet").select("text").collect()
    assert len(rows) == len(raw)
    want = sorted(py_clean(r.text) for r in raw)
    assert sorted(r.clean for r in rows) == want
    for r in rows:
        assert re.fullmatch(r"[a-zA-Z0-9?!., ]*", r.clean) and "  " not in r.clean
