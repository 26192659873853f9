"""Quality scores: statistics against plain counts, trees against walking them one by one, held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedmatch.llm.quality import DEPTH, grow_trees, learn_quality, scored_texts, text_statistics

# Made-up texts with odd rows between them.
TEXTS = ["Two words, two WORDS.\nAnd | 12 more!", "", None, "a", "x " * 5000, "É é　é", "a a", "a", "ends here%", "%"]


def test_statistics_do_not_depend_on_neighbours():
    together = text_statistics(pa.array(TEXTS * 3))
    alone = np.concatenate([text_statistics(pa.array([t], pa.string())) for t in TEXTS])
    assert np.array_equal(together, np.tile(alone, (3, 1))) and np.isfinite(alone).all()


def test_statistics_as_by_plain_counting():
    for text, row in zip(TEXTS, text_statistics(pa.array(TEXTS))):
        data = (text or "").encode()
        words = data.lower().split()
        share = lambda n, total: n / max(total, 1)
        assert row[:3] == pytest.approx([np.log1p(len(data)), np.log1p(len(words)), share(len(data), len(words))])
        assert row[3] == pytest.approx(share(sum(65 <= b <= 90 for b in data), len(data)))
        ends = sum(not (w[-1:].isalpha() or w[-1] > 127) for w in words)
        repeats = sum(a == b for a, b in zip(words, words[1:]))
        most = max(Counter(words).values(), default=0)
        assert row[-5:-1] == pytest.approx([share(x, len(words)) for x in (ends, repeats, len(set(words)), most)])


def test_flat_trees_score_as_walking_each():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3)).round(1)
    trees = grow_trees(x, (x[:, 0] * x[:, 1] > 0).astype(float), 20)
    for row, score in zip(x, trees.scores(x)):
        total = trees.base
        for feature, limit, leaf in zip(trees.feature, trees.limit, trees.leaf):
            node = 0
            for _ in range(DEPTH):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
    assert ((trees.scores(x) > 0.5) == (x[:, 0] * x[:, 1] > 0)).mean() > 0.95


def documents(spark, n):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefg", k=rng.randint(2, 8)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(1, 90))]
        rows.append((i, " ".join(words if i % 3 else [w + rng.choice("%&!") for w in words]), int(i % 3 > 0), "s"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score string").repartition(3)


def test_held_out_texts_are_told_apart(spark):
    docs = documents(spark, 900)
    trees = learn_quality(docs, docs.where("doc_id < 600"))
    got = scored_texts(docs.where("doc_id >= 600"), trees, ["doc_id", "quality"]).collect()
    assert len(got) == 300 and sum(r.predicted == r.quality for r in got) >= 294


def test_odd_rows_and_missing_labels(spark):
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "word")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    trees = learn_quality(odd, labels)
    assert [r.score for r in scored_texts(odd, trees).collect()] == [0.5] * 4
    one_label = learn_quality(odd, spark.createDataFrame([(2, 1)], labels.schema))
    assert all(0.5 < r.score < 1 for r in scored_texts(odd, one_label).collect())
    assert scored_texts(odd.limit(0), trees).count() == 0
