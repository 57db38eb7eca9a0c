import os
import random

import pytest

# Workers import the package from the same place as the tests.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

#: Column names that operators use themselves, as extra columns of the input.
SCHEMA = "doc_id long, text string, id string, node string, key string, line string, found string"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None):
        rows = [(i, t, "x", None, "y", None, "z") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: copies, near copies, shared passages, empty, null, blank, short and long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randint(2, 9))) for _ in range(600)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    for k in range(90):
        edited = texts[k % 3].split(" ")
        edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [f"{t[:80]} {passage} {t[80:]}" for t in texts[5:10]]
    return [*texts, *texts[:4], None, "", " \n\t", "two words", "TWO words", "é", "ééé " * 40, "a" * 5000, " ".join(rng.choices(words, k=9000))]
