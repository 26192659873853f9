"""Near and exact duplicates, and benchmark passages, against plain statements of the rules."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from corpus_pipeline import drop_benchmark_leaks, drop_near_copies, mix_sources
from feedmatch.llm import ngram_join
from feedmatch.llm.components import components
from feedmatch.llm.decontaminate import leaked_passages
from feedmatch.llm.exact_dedup import exact_duplicates
from feedmatch.llm.ngram_join import similar_documents
from feedmatch.session import work_dir

SCHEMA = "doc_id long, text string, shingles string, group_id string, words string"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(n)]


def made_up_texts():
    """Near copies at several distances, a shared passage, and odd texts."""
    texts, passage = [None, "", "  \t", "one", "ONE", "one two three four", "É é", "x " * 3000], words(99, 40)
    for seed in range(12):
        base = words(seed, random.Random(seed).randint(30, 200))
        texts.append(" ".join(base + passage * (seed % 3 == 0)))
        for copy in range(seed % 5):
            changed, rng = list(base), random.Random(100 * seed + copy)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed).upper() if copy == 1 else "\n".join(changed))
    return texts


def frame(spark, texts):
    """A table with clashing names beside the columns that count."""
    return spark.createDataFrame([(i, t, "s", "g", "w") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", low(text))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_copies_as_by_comparing_all_pairs(spark):
    texts = made_up_texts()
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(texts) - 10


def test_texts_that_share_half_their_shingles_are_not_compared_whole(spark, monkeypatch):
    compared = {}

    def stored(df, folder, name):
        table = compared[name] = store(df, folder, name)
        return table

    store = ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", stored)
    bases = [words(seed, 200) for seed in range(300, 320)]
    others = [w[:144] + words(1000 + i, 56) for i, w in enumerate(bases)]
    # One long text repeats what the others do not share, so that no shingle is rarer than those they share.
    texts = [*bases, *others, bases[0][:-1] + ["changed"], [word for w in bases + others for word in w[140:]]]
    got = {r.doc_id: r.component_id for r in similar_documents(frame(spark, [" ".join(t) for t in texts])).collect()}
    assert got == {i: i for i in range(42)} | {40: 0}
    assert {r.doc_id for r in compared["wanted"].collect()} == {0, 40}


def test_exact_copies_keep_the_largest_id(spark):
    texts = [*made_up_texts(), "one", "", "É É"]
    got = {tuple(r) for r in exact_duplicates(frame(spark, texts)).collect()}
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(low(t), []).append(i)
    assert got == {(i, max(same[low(t)]), len(same[low(t)]), i == max(same[low(t)]), hashlib.sha256(low(t).encode()).hexdigest())
                   for i, t in enumerate(texts)}


@pytest.mark.parametrize("operator", [similar_documents, exact_duplicates])
def test_empty_tables_and_null_or_repeated_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "", "", ""), (3, "a b c d e f", "", "", ""), (3, "a b c d e f", "", "", "")]
    assert operator(spark.createDataFrame(rows, SCHEMA)).count() == 3


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    rows = components(spark.createDataFrame(links, "a long, b long"), work_dir(spark, "graph")).collect()
    roots = {r.node: r.root for r in rows}
    assert len(roots) == 61 + 60
    assert len({roots[i] for i in range(61)}) == len({roots[i] for i in range(100, 160)}) == 1 != len(set(roots.values()))


def test_benchmark_passages_are_found_whole_or_nearly(spark):
    items = [words(s, 40) for s in range(3)] + [["only", "three", "words"]]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (8, None), (9, "")], "item_id long, text string")
    changed = [*items[1][:-2], "other", "end"]
    texts = [" ".join(words(50, 80) + items[0] + words(51, 10)), "Start, " + ", ".join(changed).upper() + "!", " ".join(items[2][:20]),
             " ".join(words(52, 100)), "these are only THREE words", "three only words", None, ""]
    got = {(r.doc_id, r.item_id): r for r in leaked_passages(frame(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (4, 3)}
    assert got[0, 0].similarity == 1 and got[0, 0].start == 80 and got[1, 1].similarity < 1
    assert leaked_passages(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_a_document_shorter_than_the_passage_counts_by_its_own_length(spark):
    item = words(5, 40)
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.similarity for r in leaked_passages(frame(spark, [" ".join(item[:n]) for n in (33, 31, 30)]), benchmark).collect()}
    assert got == {0: pytest.approx(29 / 36), 1: pytest.approx(27 / 36)}


def test_no_changed_passage_is_missed(spark):
    items = [words(s, 12 + s % 40) for s in range(400)]
    texts = [" ".join(w[:-k] + ["other"] * k) for w in items for k in (1, 2, 3, 4)]
    want = set()
    for i, text in enumerate(texts):
        a, b = shingles(" ".join(items[i // 4])), shingles(text)
        if len(a) == len(items[i // 4]) - 4 == len(b) and 4 * len(a & b) >= 3 * len(a | b):
            want.add((i, i // 4))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaked_passages(frame(spark, texts), benchmark).collect()}
    assert len(want) > 800 and want <= got


def test_changed_passages_inside_documents_as_by_comparing_every_window(spark):
    """Halves swapped, words inserted and words replaced, between other words."""
    items = [words(s, 12 + s % 40) for s in range(300)]
    texts, want = [], set()
    for i, item in enumerate(items):
        rng, half = random.Random(i), len(item) // 2
        inserted, replaced = list(item), list(item)
        for _ in range(1 + i % 3):
            inserted.insert(rng.randrange(len(item)), "new")
            replaced[rng.randrange(len(item))] = "other"
        for changed in (item[half:] + item[:half], inserted, replaced):
            text, size = words(1000 + i, 30) + changed + words(2000 + i, 30), len(item)
            own = Counter(tuple(item[k:k + 5]) for k in range(size - 4))
            found = max(sum((own & Counter(tuple(text[s + k:s + k + 5]) for k in range(size - 4))).values()) for s in range(len(text) - size + 1))
            if 100 * found >= 75 * (2 * (size - 4) - found):
                want.add((len(texts), i))
            texts.append(" ".join(text))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaked_passages(frame(spark, texts), benchmark).collect()}
    print(f"found {len(want & got)} of {len(want)}")
    assert len(want) > 200 and got <= want and len(want & got) >= 0.98 * len(want)


@pytest.mark.parametrize("shared", [None, 5])
def test_texts_that_share_an_id_are_told_apart(spark, tmp_path, shared):
    texts = [" ".join(words(s, 60)) for s in range(20)]
    rows = [(shared, t) for t in texts] + [(100 + i, t + " more") for i, t in enumerate(texts)] + [(shared, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.component_id for r in similar_documents(docs).collect()} == {shared}
    assert sorted(tuple(r) for r in drop_near_copies(spark, docs, "").collect()) == sorted((shared, t) for t in texts)

    spark.createDataFrame([(0, texts[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {tuple(r) for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()}
    assert kept == set(rows) - {(shared, texts[3]), (103, texts[3] + " more")}


def test_mixing_leaves_columns_alone_whose_names_it_uses(spark):
    rows = [(i, "some words", "en", "big", f"kept {i}", i, i, i) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string, row int, n_tokens int, copies int")
    got = mix_sources(spark, docs, "")
    assert got.columns == docs.columns and {tuple(r) for r in got.collect()} < set(rows) and got.count() >= 39
