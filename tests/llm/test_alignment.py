"""Aligned tokens against encoding whole texts and comparing every pair of token ends."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from feedmatch.llm.alignment import aligned_documents, ends_together, token_groups, tokenizer_pair

# Made-up texts whose spaces, bytes or tokenizer marks are easy to get wrong.
ODD = [None, "", " ", "  ", "a ", "a  b", "\n a\t b\r\n  c", "x  y   z", "</s> <s> <|endoftext|>", "held ▁ back", "▁",
       "naïve café ñandú", "日本語 の 文 章", "🙂 🙂🙂", "it's we'll DON'T", "1234567 89.5%", "a" * 3000, "\x00 \x1f x", "<0x41>", "é ́"]


def made_up_texts():
    rng = random.Random(3)
    parts = ["the", "ing", " ", "  ", "\n", "été", "Ω", "42", "-", "'s", ".", "tion", "zq"]
    return ODD + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)] + ODD


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def plain_groups(text, pair):
    """The groups of one text by encoding it whole: (ids of a, ids of b) each."""
    whole = (" " + text).encode() if text else b""
    a, b = (pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)) if text else ([], [])
    joined = [b"".join(t[i] for i in ids) for t, ids in zip(pair.tokens, (a, b))]
    if joined != [whole, whole]:
        return []
    ends = [np.cumsum([len(t[i]) for i in ids], dtype=int).tolist() for t, ids in zip(pair.tokens, (a, b))]
    groups, from_a, from_b = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[from_a:i], b[from_b:j]))
        from_a, from_b = i, j
    return groups


def test_documents_as_by_comparing_all_ends(spark, folder):
    texts, pair = made_up_texts(), tokenizer_pair(folder)
    want = [plain_groups(t, pair) for t in texts]
    count = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(4)
    got = {r.doc_id: r for r in aligned_documents(docs, folder).collect()}
    ids = lambda x: ",".join(map(str, x))
    for i, groups in enumerate(want):
        linked = [(a[-1], b[-1]) for a, b in groups]
        shown = ";".join(f"{ids(a)}|{ids(b)}" for a, b in groups)
        assert tuple(got[i]) == (
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
            sum(count[x] == best[x[1]] for x in linked), sum(count[x] for x in linked),
            hashlib.sha256(shown.encode()).hexdigest() if groups else ""), repr(texts[i])
    assert sum(bool(g) for g in want) > 150

    for r in token_groups(docs, folder).collect():
        cut = lambda x, ends: [list(x[i:j]) for i, j in zip([0, *ends], ends)]
        assert list(zip(cut(r.a, r.a_ends), cut(r.b, r.b_ends))) == want[r.doc_id]


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_merging_in_pieces_finds_all_equal_values(piece):
    rng = np.random.default_rng(piece)
    for n, m in [(0, 0), (0, 5), (5, 0), (1, 1), (300, 20), (200, 200), (3, 400)]:
        a, b = (np.sort(rng.choice(450, k, replace=False)) for k in (n, m))
        i, j = ends_together(a, b, piece)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_no_documents(spark, folder):
    assert aligned_documents(spark.createDataFrame([], "doc_id long, text string"), folder).count() == 0
