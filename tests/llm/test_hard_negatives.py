"""Hard negatives against scoring every pair."""

import random

import pytest
from pyspark.sql import functions as F

from postpulse.llm import hard_negatives
from postpulse.llm.hard_negatives import integer_vector, mine_hard_negatives

SCHEMA = "id long, label int, vector array<double>, score long, window string, row int"


def by_all_pairs(rows, is_anchor):
    found = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other, strict=False)), i, other_label) for i, other_label, other in rows if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(near, 1)]
    return sorted(found)


def made_up_vectors(values, n=400, size=6):
    rng = random.Random(7)
    return [(i, rng.randrange(3), [rng.choice(values) for _ in range(size)]) for i in range(n)]


@pytest.mark.parametrize("values", [range(-3, 4), range(-900, 900), [-(10**6), 10**6, 3]])
@pytest.mark.parametrize("block", [64, 1 << 14])
def test_same_as_scoring_all_pairs(spark, monkeypatch, values, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", block)
    rows = made_up_vectors(values)
    frame = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "id long, label int, vector array<long>, score long, window string, row int")
    found = mine_hard_negatives(frame, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == by_all_pairs(rows, lambda i: i % 10 == 0)


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.5]), (1, 1, [1.0, 0.5]), (2, 2, [0.8, 0.25]), (3, None, [1.0, 1.0]), (4, 2, None),
            (5, 2, [float("nan"), 1.0]), (6, 2, [float("inf"), 1.0]), (7, 2, [None, 1.0]), (None, 2, [1.0, 0.4]), (8, 2, []), (9, 2, [0.9])]
    frame = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).withColumn("vector", integer_vector("vector"))
    found = mine_hard_negatives(frame, F.col("id") == 0)
    assert [tuple(r)[:4] for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 1, 2, 9)]
    assert mine_hard_negatives(frame.limit(0), F.col("id") == 0).collect() == []


def test_components_are_rounded_down(spark):
    frame = spark.createDataFrame([(0, 0, [0.5, -0.001, 0.999], 1, "x", 2)], SCHEMA)
    assert frame.select(integer_vector(F.col("vector"))).first()[0] == [128, -1, 255]
