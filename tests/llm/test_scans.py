"""Scans for personal data, licenses, toxicity and benchmark passages."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm.decontamination import Items, benchmark_passages, closest_place, edit_distance, find_passages
from postpulse.llm.license_rules import rules, scan_licenses
from postpulse.llm.private_data import find_private_data
from postpulse.llm.text_arrays import text_blocks
from postpulse.llm.toxicity import fit_model, score_toxicity


def test_private_data_spans(make_docs):
    # Made-up personal data.
    texts = [
        "é mail a@b.co_x@c.org now", "ip 1.2.3.4 and 1.2.3.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "call +1 (229) 555-4838 or +12", None, "", "9" * 3000, "x" * 60000,
        *[f"quorvax holder reach me@site{0}.example today" for _ in range(4)], *["today is fine"] * 30,
    ]
    found = {r.doc_id: r for r in find_private_data(make_docs(texts)).collect()}
    spans = [[(s.kind, s.start, s.end) for s in found[k].typed] for k in range(8)]
    assert spans == [[("email", 7, 13), ("email", 13, 21)], [("ip", 3, 10)], [("card", 5, 24)], [("phone", 5, 22)], [], [], [], []]
    assert found[8].sanitised == "   <email> today"
    assert found[12].sanitised == "today is fine"


def test_disclosing_terms_go_from_every_text(make_docs):
    # Made-up names and addresses; the name also stands far from the address and in a text without it.
    far = " ".join(["plain words follow here"] * 30)
    texts = [f"Quorvax writes me@site.example today. {far} Quorvax again." for _ in range(5)]
    texts += ["today quorvax came back", *["today plain words follow here, one writes again"] * 60]
    found = {r.doc_id: r.sanitised for r in find_private_data(make_docs(texts)).collect()}
    assert found[0] == f" writes <email> today. {far}  again."
    assert found[5] == "today  came back" and found[6] == texts[6]


def test_many_values_in_one_text(make_docs):
    # Made-up addresses and numbers, some of which overlap.
    text = " ".join(f"user{k}@example.org é 10.0.{k % 256}.7 +1 555 0{k:06d}" for k in range(3000))
    began = time.monotonic()
    row = find_private_data(make_docs([text])).first()
    assert time.monotonic() - began < 60
    assert len(row.typed) >= 9000 and all(text[m.start : m.end] == m.value for m in row.typed)
    assert row.sanitised.startswith("<email> é <ip> <phone> <email> é") and "example" not in row.sanitised


def test_license_phrases_and_notices(make_docs):
    texts = ["Uses the MIT License. mit\nlicense", "Licensed under CC BY-NC 4.0.", None, "", "permit licenses", "SPDX-License-Identifier: Apache License 2.0"]
    found = {r.doc_id: r for r in scan_licenses(make_docs(texts), {"mit license": "mit", "cc by": "cc-by"}).collect()}
    assert [found[k].phrase_words for k in range(6)] == [[2, 4], [2], [], [], [], []]
    assert [n.label for n in found[1].notices] == ["cc-by-nc"]
    assert [n.confidence for n in found[5].notices] == [1.0]


def test_license_notices_in_many_forms(make_docs):
    expected = {
        "SPDX-License-Identifier: MIT": {"mit"}, "SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "// SPDX-License-Identifier: GPL-3.0-only\nint x;": {"gpl-3.0"}, "SPDX-License-Identifier: (MIT OR Apache-2.0)": {"mit", "apache-2.0"},
        "SPDX-License-Identifier: MPL-2.0": {"mpl-2.0"}, "SPDX-License-Identifier: CC-BY-4.0": {"cc-by"},
        "under the GNU Library General Public License": {"lgpl-2.0"}, "Creative Commons Attribution 4.0": {"cc-by"},
        "released under the GNU\n * General Public License, version 3": {"gpl-3.0"}, "license = 'BSD-3-Clause'": {"bsd-3-clause"},
        "See https://creativecommons.org/licenses/by-nc-sa/4.0/": {"cc-by-nc-sa"}, "It is licensed under GPLv2+.": {"gpl-2.0"},
        "success on my account, the permit was admitted; a ruby ring": set(), "the python and the perl": set(), "GPL" * 9: set(),
    }
    found = {r.doc_id: {n.label for n in r.notices} for r in scan_licenses(make_docs(list(expected)), {}).collect()}
    assert found == dict(enumerate(expected.values()))


def shortest_match(parsed) -> str:
    """A text that a parsed pattern matches, with first alternatives and fewest repeats."""
    text = ""
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            text += chr(value)
        elif name == "BRANCH":
            text += shortest_match(value[1][0])
        elif name == "SUBPATTERN":
            text += shortest_match(value[3])
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            text += shortest_match(value[2]) * value[0]
        elif name == "IN":
            text += {"CATEGORY_SPACE": " ", "CATEGORY_DIGIT": "4", "CATEGORY_WORD": "a"}.get(str(value[0][1])) or chr(np.min(value[0][1]))
    return text


def test_every_license_rule_is_reached_by_its_keywords(make_docs):
    examples = [shortest_match(re._parser.parse(rule.pattern.pattern)) for rule in rules()]
    assert len(examples) > 400
    found = {r.doc_id: {n.label for n in r.notices} for r in scan_licenses(make_docs(examples), {}).collect()}
    for k, rule in enumerate(rules()):
        assert rule.pattern.search(examples[k]) and set(re.split(r"[^a-z0-9]+", examples[k])) & set(rule.keywords), examples[k]
        assert found[k], examples[k]


def test_toxicity_learns_sentences_from_document_labels(make_docs):
    rng = random.Random(1)
    words = ["".join(rng.choices("aeilnorst", k=5)) for _ in range(200)]

    def document(toxic):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.randint(1, 9))]
        if toxic:
            sentences[rng.randrange(len(sentences))] += " vilest word"
        return ". ".join(sentences)

    labels = np.array([k % 4 == 0 for k in range(600)], int)
    model = fit_model(pa.array([document(y) for y in labels]), labels)
    held_out = [document(k % 2) for k in range(100)] + [None, ""]
    found = {r.doc_id: r for r in score_toxicity(make_docs(held_out), model).collect()}
    assert all((found[k].toxicity >= 0.5) == bool(k % 2) for k in range(100))
    assert all("vilest" in s.text for r in found.values() for s in r.toxic_sentences)
    assert 0 <= found[100].toxicity == found[101].toxicity < 0.5


def test_benchmark_passages_survive_edits(spark, make_docs):
    rng = random.Random(2)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randint(2, 9))) for _ in range(900)]
    items = [" ".join(rng.choices(words, k=30)) for _ in range(20)]
    texts = []
    for k in range(60):
        passage = list(items[k % 20])
        for _ in range(k // 20 * 3):
            passage[rng.randrange(len(passage))] = rng.choice("xyz")
        texts.append(" ".join([*rng.choices(words, k=k), "".join(passage), *rng.choices(words, k=30)]))
    texts += [" ".join(rng.choices(words, k=80)) for _ in range(20)] + [None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(make_docs(texts), benchmark).collect()}
    wanted = {(k, k % 20) for k in range(60)}
    assert found <= wanted and len(found) >= 57 and {w for w in wanted if w[0] < 20} <= found


def test_benchmark_passages_survive_words_put_in_and_left_out(spark, make_docs):
    rng = random.Random(11)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randint(3, 8))) for _ in range(500)]
    items = [" ".join(rng.choices(words, k=rng.randint(16, 60))) for _ in range(40)]
    texts = []
    for k, item in enumerate(items):
        edited, left = item.split(" "), len(item) // 10
        while left >= 3:
            at = rng.randrange(1, len(edited) - 1)
            if k % 2:
                edited.insert(at, "z" * min(left - 1, 6))
                left -= len(edited[at]) + 1
            elif len(edited[at]) < left:
                left -= len(edited.pop(at)) + 1
            elif left < 9:
                break
        texts.append(" ".join([*rng.choices(words, k=30), *edited, *rng.choices(words, k=30)]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_passages(make_docs(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(40)}
    assert all(edit_distance(items[r.item_id].encode(), texts[r.doc_id].encode()[r.start : r.end]) == r.distance for r in found)


@pytest.mark.parametrize("spread", ["even", "random"])
@pytest.mark.parametrize("kind", ["replace", "insert", "delete"])
def test_passages_with_a_tenth_of_their_bytes_edited(spread, kind):
    rng = random.Random(7)
    words = ["".join(rng.choices("abdeilnorstuvmpg", k=rng.randint(2, 9))) for _ in range(3000)]
    items = [" ".join(rng.choices(words, k=count)) for count in (8, 12, 20, 40) for _ in range(50)]
    texts = []
    for item in items:
        letters, edits = list(item), len(item) // 10
        even = [int((k + 0.5) * len(item) / edits) for k in range(edits)]
        for at in even if spread == "even" else rng.sample(range(len(item)), edits):
            letters[at] = {"replace": "z", "insert": letters[at] + "z", "delete": ""}[kind]
        texts.append(" ".join([*rng.choices(words, k=rng.randint(0, 40)), "".join(letters), *rng.choices(words, k=30)]))
    prepared = Items.of(list(range(len(items))), items)
    found = {(b.first + row, item) for b in text_blocks(pa.array(texts)) for row, item, *_ in find_passages(b, prepared, 0.1)}
    for size in range(4):
        group = {(k, k) for k in range(50 * size, 50 * size + 50)}
        assert len(found & group) >= 45
    assert all(row == item for row, item in found)


def test_exact_copies_without_spaces_and_of_short_items(spark, make_docs):
    rng = random.Random(8)
    signs = [chr(0x4E00 + k) for k in range(900)]
    items = ["".join(rng.choices(signs, k=size)) for size in (1, 3, 8, 12, 40)] + ["Zq!", "aaaa" * 20, None, ""]
    texts = ["".join(rng.choices(signs[:1], k=k)) + (item or "") + "\u3002" for k, item in enumerate(items)] + ["a" * 50000, None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(make_docs(texts), benchmark).collect()}
    wanted = {(k, j) for k, text in enumerate(texts) for j, item in enumerate(items) if text and item and item.lower() in text.lower()}
    assert found == wanted


def test_closest_place_matches_all_substrings():
    rng = random.Random(2)
    for _ in range(200):
        item, text = (bytes(rng.choices(b"abc", k=rng.randint(low, 12))) for low in (3, 0))
        best = min(edit_distance(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
        distance, start, end = closest_place(item, text, 12)
        assert distance == best == edit_distance(item, text[start:end])
        assert closest_place(item, text, best - 1) is None


def test_edit_distance():
    pairs = [(b"kitten", b"sitting", 3), (b"", b"abc", 3), (b"same", b"same", 0), (b"abcdef" * 20, b"abcdef" * 19, 6)]
    assert [edit_distance(a, b) for a, b, _ in pairs] == [d for *_, d in pairs]
