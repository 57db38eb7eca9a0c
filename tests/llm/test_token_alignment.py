"""Token alignment against a plain walk over both tokenizers' cuts."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from postpulse.llm.token_alignment import align_tokens, group_ends
from postpulse.llm.tokens import load_ranks


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def groups_of(text, spelled, tokenizer, pieces):
    """Groups of ids of a text; None if a tokenizer changes its bytes."""
    ids = tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in ids[1]]
    parts = (
        [spelled[i] for i in ids[0]],
        [bytes.fromhex(p[3:5]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in names],
    )
    if not text or any(b"".join(part) != f" {text}".encode() for part in parts):
        return None
    ends = [np.cumsum(list(map(len, part))).tolist() for part in parts]
    found, at = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        to = [end.index(cut) + 1 for end in ends]
        found.append(tuple(tokens[low:high] for tokens, low, high in zip(ids, at, to, strict=True)))
        at = to
    return found


def test_alignment_matches_a_plain_walk(make_docs, odd_texts, paths):
    texts = [*odd_texts, "a  b", " two ", "x\n\n y", "tab\t end ", "<|endoftext|> <s> <0x41>", "▁ is a blank there", "日本 🙂 naïve", "?!?!", "\x00"]
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    spelled = {number: token for token, number in load_ranks(paths[0]).items()}
    groups = [groups_of(t or "", spelled, tokenizer, pieces) for t in texts]
    links = [[(x, y) for a, b in found or [] for x in a for y in b] for found in groups]
    holders, highest = Counter(pair for own in links for pair in set(own)), defaultdict(int)
    for (a, _), count in holders.items():
        highest[a] = max(highest[a], count)
    expected = {}
    for k, (found, own) in enumerate(zip(groups, links, strict=True)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found or [])
        expected[k] = (
            k, sum(len(a) for a, _ in found or []), sum(len(b) for _, b in found or []), len(found or []), len(own),
            sum(holders[p] == highest[p[0]] for p in own), sum(holders[p] for p in own),
            "" if found is None else hashlib.sha256(text.encode()).hexdigest(),
        )
    docs = make_docs(texts)
    for frequent_pairs in (0, 100, 1 << 19):
        rows = align_tokens(docs, *paths, frequent_pairs=frequent_pairs).collect()
        assert {r.doc_id: tuple(r) for r in rows} == expected


def test_long_chains_end_in_their_last_token():
    ends_a, ends_b = np.array([*range(2, 2001, 2), 2001, 2005]), np.array([*range(1, 2002, 2), 2003, 2005])
    a, b = group_ends(ends_a, ends_b)
    assert a.tolist() == [0] * 1001 + [1] and b.tolist() == [0] * 1001 + [1, 1]


def test_rows_without_tokens(make_docs, paths):
    assert align_tokens(make_docs([]), *paths).collect() == []
    rows = align_tokens(make_docs([None, "", "one", "one"], [None, 1, 2, 2]), *paths).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.n_links == r.count_sum / 2) for r in rows) == [(0, 0, True), (1, 0, True), (2, 1, True), (2, 1, True)]
