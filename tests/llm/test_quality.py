"""Quality voting on held-out made-up documents, and on rows without anything to go by."""

import random

import pytest

from postpulse.llm.quality import score_quality, train_quality


def made_up_text(rng, good):
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(60)]
    text = [rng.choice(words) for _ in range(rng.randint(20, 200))]
    if good:
        return " ".join(text).capitalize() + "."
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in text)
    if kind == 1:
        return " ".join(w + rng.choice(["$$$", "&&&", "%%%"]) for w in text)
    return " ".join(w for w in text[:12] for _ in range(15))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    rows = [(i, made_up_text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_documents(documents):
    labels = documents.where("doc_id < 600").select("doc_id", "quality")
    scored = score_quality(documents, train_quality(documents.drop("quality"), labels)).where("doc_id >= 600").collect()
    assert len(scored) == 300 and all(0 <= r.quality_score <= 1 for r in scored)
    assert sum((r.quality_score >= 0.3) == (r.quality == 1) for r in scored) >= 294


def test_rows_without_words_get_the_overall_share(make_docs, documents):
    labels = documents.select("doc_id", "quality")
    docs = make_docs([None, "", " \n", "日本", "unheard", "unheard"]).withColumnsRenamed({"found": "quality_score", "id": "slot"})
    rows = score_quality(docs, train_quality(documents, labels)).collect()
    assert len(rows) == 6 and {round(r.quality_score, 3) for r in rows if not (r.text or "").strip()} == {0.667}
    assert {r.slot for r in rows} == {"x"}


def test_without_labelled_documents(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    labels = docs.selectExpr("doc_id", "cast(null as int) quality")
    assert {r.quality_score for r in score_quality(docs, train_quality(docs, labels)).collect()} == {0.5}
    assert score_quality(make_docs([]), train_quality(docs, labels)).collect() == []
