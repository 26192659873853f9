"""Spelling variants against comparing all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from feedmatch.llm.spelling import near_words, word_forms


def one_error(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def made_up_texts():
    """Made-up words with misspellings, whose halves, ends and repeated letters are easy to get wrong."""
    rng = random.Random(5)
    words = ["aaaaaaa", "aaaaaaaa", "abababab", "Éabababab", "ÿ×÷àâãä", "x" * 400, "x" * 399 + "y", "seventh", "mississippi"]
    words += ["".join(rng.choices("abcÀ", k=rng.randint(6, 9))) for _ in range(60)]
    rows = [None, "", "short words only", "lettering " * 500 + "lettring " * 30 + "letring letring"]
    for w in words:
        wrong = lambda at: rng.choice([w[:at] + w[at + 1:], w[:at] + "z" + w[at:], w[:at] + "a" + w[at + 1:]])
        often = rng.choice([1, 3, 40])
        rows.append(" ".join([w.upper() if w.isascii() else w] * often + [wrong(rng.randrange(len(w))) for _ in range(6)] * 2) + "1")
    return rows * 2


def expected(texts):
    n = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{w}".encode())
            n[w[:h % len(w)] + w[h % len(w) + 1:] if h % 31 == 0 else w] += 1
    n = {w: c for w, c in n.items() if c >= 2 and len(w) >= 7}
    near = {w: [u for u in n if one_error(u, w)] for w in n}
    form = {}
    for w, us in near.items():
        if us and n[best := min(us, key=lambda u: (-n[u], u))] >= 10 * n[w]:
            form[w] = best
    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}, near, n


def test_forms_as_by_comparing_all_words(spark):
    texts = made_up_texts()
    want, _, _ = expected(texts)
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(4)
    got = [tuple(r) for r in word_forms(docs).collect()]
    assert len(got) == len(want) and set(got) == want
    assert sum(r[1] is not None for r in want) > 40 and any(r[1] != r[2] for r in want if r[1])


@pytest.mark.parametrize("index_words", [3, 40])
def test_words_of_crowded_beginnings_are_searched_in_all_their_indexes(spark, index_words):
    _, near, n = expected(made_up_texts())
    words = spark.createDataFrame(list(n.items()), "word string, n long")
    got = {r.word: (r.n_near, r.near) for r in near_words(words, index_words).collect()}
    assert got == {w: (len(us), min(us, key=lambda u: (-n[u], u), default=None)) for w, us in near.items()}


def test_no_words(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (2, "few")], "doc_id long, text string")
    assert word_forms(docs).count() == word_forms(docs.limit(0)).count() == 0
