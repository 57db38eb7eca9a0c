"""Operators on whole documents against brute-force versions."""

import random
import re

import numpy as np
import pytest

from postpulse.llm import components, ngram_join, repeated_passages
from postpulse.llm.line_dedup import drop_repeated_lines, probably_among
from postpulse.llm.ngram_join import block_links, similar_texts
from postpulse.llm.repeated_passages import drop_repeated_passages


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def _classes(texts, size, percent):
    sets, low = [_shingles(t, size) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return [(len(s), c) for s, c in zip(sets, low, strict=True)]


def test_similar_texts_match_all_pairs(make_docs, odd_texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(make_docs(odd_texts), size=4, percent=85).collect()}
    assert [found[k] for k in range(len(odd_texts))] == _classes(odd_texts, 4, 85)


def test_similar_texts_never_broadcast_large_tables(make_docs, odd_texts, monkeypatch, no_broadcast):
    monkeypatch.setattr(components, "FEW", 0)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(make_docs(odd_texts), size=4, percent=85).collect()}
    assert [found[k] for k in range(len(odd_texts))] == _classes(odd_texts, 4, 85)


def test_full_sets_are_built_only_for_texts_that_may_link(make_docs, monkeypatch):
    # Made-up texts that share their first words and nothing else.
    texts = [" ".join(["one two three four five six", *[f"w{k}x{j}" for j in range(30)]]) for k in range(20)]
    texts.append(texts[0] + " end")
    built = []

    def of(self, wanted, build=ngram_join._Sets.of):
        built.append(wanted.distinct().count())
        return build(self, wanted)

    monkeypatch.setattr(ngram_join._Sets, "of", of)
    monkeypatch.setattr(ngram_join, "shingle_frequencies", lambda texts, size: np.zeros(1 << ngram_join.SLOT_BITS, np.uint32))
    found = {r.doc_id: r.component_id for r in similar_texts(make_docs(texts), size=2, percent=50).collect()}
    assert found == {k: k % 20 for k in range(21)}
    assert built[0] == 2


def test_similar_texts_of_an_empty_table(make_docs):
    assert similar_texts(make_docs(["x"]).limit(0)).count() == 0


def test_block_links_connect_exactly_the_similar_sets():
    sets = [np.arange(k // 3 * 100, k // 3 * 100 + 20 + k % 3, dtype=np.uint64) for k in range(12)]
    every = np.arange(12)
    linked = {frozenset((a // 3, b // 3)) for a, b in block_links(every, every, sets, 80)}
    assert linked == {frozenset([k]) for k in range(4)}


@pytest.mark.parametrize("contexts_per_task", [10_000, 4])
def test_repeated_passages_match_brute_force(make_docs, odd_texts, monkeypatch, contexts_per_task):
    monkeypatch.setattr(repeated_passages, "CONTEXTS_PER_TASK", contexts_per_task)
    found = {r.doc_id: r for r in drop_repeated_passages(make_docs(odd_texts)).collect()}
    seen = set()
    for k, text in enumerate(odd_texts):
        data = (text or "").encode()
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, window in enumerate(windows):
            if window in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(windows)
        assert found[k].kept == bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert sum(r.end - r.start for r in found[k].removed) == sum(gone)


def test_no_task_holds_all_surroundings_of_a_shared_passage(make_docs, monkeypatch):
    whole = repeated_passages.maximal_repeats

    def at_most_forty(texts, length):
        assert len(texts) <= 40
        return whole(texts, length)

    monkeypatch.setattr(repeated_passages, "CONTEXTS_PER_TASK", 10)
    monkeypatch.setattr(repeated_passages, "maximal_repeats", at_most_forty)
    passage = "the river rose over the bridge near the old town and nobody could cross it that night"
    rng = random.Random(4)
    texts = [f"{rng.randbytes(30).hex()}{passage}{rng.randbytes(30).hex()}" for _ in range(100)]
    found = {r.doc_id: r.removed for r in drop_repeated_passages(make_docs(texts)).collect()}
    assert found.pop(0) == []
    assert all(len(spans) == 1 and spans[0].start <= 60 and spans[0].end >= 60 + len(passage) for spans in found.values())


def test_only_the_edges_of_a_shared_passage_are_compared_by_bytes(make_docs, monkeypatch):
    whole = repeated_passages.maximal_repeats

    def at_most_twenty(texts, length):
        assert len(texts) <= 20
        return whole(texts, length)

    monkeypatch.setattr(repeated_passages, "maximal_repeats", at_most_twenty)
    rng = random.Random(6)
    passage = rng.randbytes(3000).hex()
    texts = [f"{rng.randbytes(30).hex()}{passage}{rng.randbytes(30).hex()}" for _ in range(2)]
    found = {r.doc_id: r.removed for r in drop_repeated_passages(make_docs(texts)).collect()}
    assert found[0] == []
    assert [(60 - 5 <= run.start <= 60, 6060 <= run.end <= 6065) for run in found[1]] == [(True, True)]


def test_repeated_lines_go_but_for_the_first(make_docs):
    line, other = "a line that is long enough to count", "something else that is long enough too"
    texts = [f"{line}\nshort", f"{other}\n{line}", line.replace("long", "lon") + "\nshort", None, "", line.replace("long", "wide"), f"{other}!\n{other}"]
    found = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(make_docs(texts)).collect()}
    assert found == {
        0: (texts[0], 0), 1: (other, 1), 2: ("short", 1), 3: (None, 0), 4: ("", 0), 5: (texts[5], 0), 6: ("", 2),
    }


def test_lines_that_met_no_other_are_told_without_a_shuffle(spark):
    lines = spark.range(20_000).selectExpr("id", "xxhash64(id) as line_hash")
    found = probably_among(lines, lines.where("id % 10 = 0").select("line_hash"))
    ids = {r.id for r in found.collect()}
    assert ids >= set(range(0, 20_000, 10)) and len(ids) < 2_050
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
