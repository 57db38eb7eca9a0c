"""Stages from raw documents to training sequences."""

from corpus_pipeline import remove_repeated_lines


def test_short_lines_of_its_own_keep_a_document(spark):
    footer = "Printed with the kind permission of the author"
    texts = [f"The first text has a long line\n{footer}", f"red leaf\nold stone\n{footer}", f"red leaf\n \n{footer}", footer, None, "red leaf"]
    docs = spark.createDataFrame([(k, t, len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in remove_repeated_lines(spark, docs, "").collect()}
    assert found == {0: (texts[0], len(texts[0])), 1: ("red leaf\nold stone", 18), 4: (None, 0), 5: ("red leaf", 8)}
