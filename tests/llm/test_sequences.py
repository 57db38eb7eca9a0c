"""Token packing, training order and binary search: round trips and brute force."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postpulse.llm.hamming_search import nearest_codes
from postpulse.llm.packing import _few_texts, pack_texts, plan_bins
from postpulse.llm.training_order import permuted, read_sequences, training_shards


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoded(vocabulary, odd_texts):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    texts = [*odd_texts, " a  b ", "a\n \nb", "x \n", "<|endoftext|> y"]
    return texts, [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_packed_pieces_give_back_the_texts(make_docs, vocabulary, encoded):
    texts, ids = encoded
    rows = pack_texts(make_docs(texts), vocabulary, capacity=512, with_ids=True).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, np.uint32).tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum((p for _, p in sorted(pieces[k])), []) == ids[k] for k in range(len(texts)))
    for places in map(sorted, sequences.values()):
        ends = [0, *(offset + length for offset, length in places)]
        assert ends[:-1] == [offset for offset, _ in places] and ends[-1] <= 512


def test_packing_plan_needs_no_python_workers(make_docs, vocabulary):
    packed = pack_texts(make_docs(["one text", "and another"]), vocabulary)
    assert "ExistingRDD" not in packed._jdf.queryExecution().toString()


def test_texts_are_encoded_few_at_once():
    texts = [str(k) * 1000 for k in range(10)] * 500 + [None, ""]
    batch = pa.record_batch({"id": list(range(len(texts))), "text": texts})
    parts = list(_few_texts([batch]))
    assert max(part.nbytes for part in parts) < batch.nbytes / 3
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()


def test_plan_places_every_piece_in_few_bins():
    rng = random.Random(3)
    counts = Counter(rng.randint(1, 100) for _ in range(2000))
    plan = plan_bins(counts, 100)
    placed = Counter()
    for times, chosen in plan:
        placed.update({length: times * copies for length, copies in chosen.items()})
        assert sum(length * copies for length, copies in chosen.items()) <= 100
    assert placed == counts
    # No packing can use fewer bins than the total length fills.
    assert sum(times for times, _ in plan) <= 1.02 * sum(k * n for k, n in counts.items()) / 100
    assert plan_bins({}, 100) == []


def test_shards_hold_every_text_and_resume_anywhere(make_docs, vocabulary, encoded):
    texts, ids = encoded
    shards = training_shards(make_docs(texts), vocabulary, length=64, shard_records=10).cache()
    rows = read_sequences(shards).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert sum(x != 0 for r in rows for x in r.ids) == sum(x != 0 for i in ids for x in i)
    assert read_sequences(shards, 25).orderBy("slot").collect() == rows[25:]


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_permutation_is_one_to_one(total):
    assert sorted(permuted(np.arange(total), total, 7).tolist()) == list(range(total))


def test_nearest_codes_match_a_full_scan(spark):
    rng = np.random.default_rng(4)
    codes = [int(c) for c in rng.integers(-(2**63), 2**63, 300)]
    codes = codes + [codes[0]] * 30 + [codes[1] ^ 5, codes[1] ^ 1]
    rows = [*enumerate(codes), (7, codes[7]), (None, 3), (999, None)]
    table = spark.createDataFrame(rows, "id long, code long")
    found = {}
    for r in nearest_codes(table, table.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.id))
    for query in range(0, len(codes), 20):
        every = sorted(((codes[query] ^ c) % 2**64).bit_count() * 1000 + k for k, c in enumerate(codes) if k != query)
        assert found[query] == [divmod(x, 1000) for x in every[:5]]
