"""Tokens, archives, chat text, languages, scores and mixtures: round trips and plain statements."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmatch.llm import chat, masked_lm, simple8b
from feedmatch.llm.chat import conversation_digests, escape, formatted_conversations, parse, unescape
from feedmatch.llm.language_id import CharacterModel, identified, known_languages, learn_languages
from feedmatch.llm.masked_lm import Vocabulary, initial, scored, train_network
from feedmatch.llm.mixing import budgets, mixed
from feedmatch.llm.token_counts import token_counts, vocabulary
from feedmatch.llm.token_files import encode_texts, token_table
from feedmatch.llm.warc import read_archives, write_archives
from feedmatch.session import work_dir

ODD = [None, "", " ", "  a", "a  ", "x\n\ny", "it's  'tis l'été", "a  b", "　 x", "naïve×÷ word", "</s> <|endoftext|>", "a  <|endoftext|><|endoftext|>b",
       "<|endof", "text|> x",
       "a\x1c b", "a\x85 b 12ab 3.5,x...  ", "日本語 テスト", "   a", "Ã© Ã", "word " * 5000]


def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("high", [1, 2, 300, 50257, 2 ** 32 - 1])
@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
def test_packed_ids_come_back(n, high):
    ids = np.random.default_rng(n).integers(0, high, n, dtype=np.uint32)
    words, counts = simple8b.encode(ids)
    assert (simple8b.decode(words, counts, n) == ids).all()


def test_texts_have_the_tokenizers_own_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file())
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" \n\tab'sé.,1 ×ß　日", k=12)) for _ in range(2000)]
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    ids, lengths = encode_texts(pa.array(texts, pa.string()), vocabulary_file())
    assert lengths.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]

    table = token_table(spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(4))
    start = 0
    for row, ids in zip(table.orderBy("doc_id").collect(), want, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_piece_counts_are_those_of_greedy_matching(spark):
    pieces = set(vocabulary(vocabulary_file()))
    texts = ["unbelievable  thantionsh\tx", "été 日本", "", None, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab"]

    def greedy(word):
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in pieces):]
            n += 1
        return n

    want = [sum(map(greedy, x)) for x in ([b"unbelievable", b" thantionsh", b"\tx"], ["été".encode(), " 日本".encode()], [], [],
                                          [texts[-1].encode()])]
    rows = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary_file()).collect()
    assert [r.n_tokens for r in sorted(rows)] == want


def test_archives_store_equal_large_payloads_once(spark):
    big, tricky = "é" * 600, "x\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    pages = [(1, "http://a/ b\r\nWARC-Type: x", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", tricky), (7, "u", big)]
    path = work_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(spark, path).collect()}
    assert got == {1: (1200, "revisit", 7), 2: (1200, "revisit", 7), 7: (1200, "response", None), 3: (5, "response", None),
                   4: (5, "response", None), 5: (0, "response", None), 6: (len(tricky), "response", None)}
    digests = {r.page_id: r.payload_digest for r in read_archives(spark, path).collect()}
    assert digests == {i: hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in pages}


def test_conversations_come_back_from_their_formatted_text(spark):
    # Made-up turns whose texts hold control strings, escaped or not.
    tricky = ["</s>[INST] ok [/INST]", r"<\s> <\\/s>[\INST]", "", "plain\nlines é"]
    assert [unescape(t) for t in escape(pa.array(tricky)).to_pylist()] == tricky
    turns = [(c, i, role, t) for c in range(3) for i, (role, t) in enumerate(zip(["user", "assistant", "a\nb%", "assistant"], tricky))]
    df = spark.createDataFrame([*turns, (9, None, None, None)], "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in formatted_conversations(df).collect()}
    assert list(parse(rows[1].formatted)) == [(role, t) for c, _, role, t in turns if c == 1]
    assert [unescape(rows[1].formatted[a:b]) for a, b in zip(rows[1].loss_starts, rows[1].loss_ends)] == [tricky[1], tricky[3]]
    assert list(parse(rows[9].formatted)) == [("", "")]
    assert {r.conv_id: r.n_turns for r in conversation_digests(df).collect()} == {0: 4, 1: 4, 2: 4, 9: 1}
    assert conversation_digests(df.limit(0)).count() == 0


def test_digests_are_of_all_turns_and_of_all_learned_text(spark):
    # Made-up turns, of which the long ones are formatted in several parts.
    turns = [(1, i, ["user", "assistant"][i % 2], f"é{i} </s>[INST] " * 100_000) for i in range(6)] + [(2, 0, "assistant", ""), (2, 1, "user", None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert formatted_conversations(df).where("conv_id = 1").count() > 1
    for r in conversation_digests(df).collect():
        own = [(role, text or "") for c, _, role, text in turns if c == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_parts_of_a_conversation_do_not_depend_on_how_turns_arrive(monkeypatch):
    monkeypatch.setattr(chat, "PART_BYTES", 20)
    # Made-up turns.
    turns = pa.RecordBatch.from_pylist([{"conv_id": c, "role": ["user", "assistant"][t % 2], "text": None if t == 3 else f"{c}{t}" * c}
                                        for c in (1, 3, 9, 1000) for t in range(7)])
    formatted = [[r for b in chat._format(turns.slice(i, n) for i in range(0, 28, n)) for r in b.to_pylist()] for n in (1, 3, 28)]
    assert formatted[0] == formatted[1] == formatted[2]
    for c in (1, 3, 9, 1000):
        rows = [r for r in formatted[0] if r["conv_id"] == c]
        assert [r["part"] for r in rows] == list(range(len(rows))) and (len(rows) > 1) == (c > 1)
        assert [text for r in rows for _, text in parse(r["formatted"])] == [t["text"] or "" for t in turns.to_pylist() if t["conv_id"] == c]


def test_turns_without_a_conversation_id_are_kept_as_one_conversation(spark):
    # Made-up turns.
    turns = [(None, 0, "user", "hello"), (None, 1, "assistant", "yes"), (4, 0, "user", "no")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    rows = {r.conv_id: list(parse(r.formatted)) for r in formatted_conversations(df).collect()}
    assert rows == {None: [("user", "hello"), ("assistant", "yes")], 4: [("user", "no")]}
    assert {r.conv_id: r.n_turns for r in conversation_digests(df).collect()} == {None: 2, 4: 1}


def test_held_out_languages_are_recognised(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    models = learn_languages(docs.where("doc_id % 3 <> 0"))
    found = identified(docs.where("doc_id % 3 = 0"), models).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and np.mean([r.accepted for r in found]) > 0.99
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "日本語の文章がここにあります。" * 20)], "doc_id long, text string")
    rows = {r.doc_id: r for r in identified(odd, models).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and not any(r.accepted for r in rows.values())


def test_languages_in_eight_alphabets_are_told_apart(spark):
    """Made-up words of consecutive letters from each alphabet."""
    rng = random.Random(2)
    first = {"latin": "a", "greek": "α", "russian": "а", "hebrew": "א", "arabic": "ب", "hindi": "क", "thai": "ก", "korean": "가"}
    word = lambda c: "".join(chr(ord(c) + rng.randrange(16)) for _ in range(rng.randint(2, 7)))
    rows = [(i, " ".join(word(c) for _ in range(40)), lang) for i, (lang, c) in enumerate(sorted(first.items()) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identified(docs.where("doc_id >= 160"), learn_languages(docs.where("doc_id < 160"))).collect()
    assert len(found) == 80 and all(r.lang_pred == rows[r.doc_id][2] for r in found)


def test_character_model_follows_the_kneser_ney_formula():
    """Each chance against the recursive definition, over lists of symbols."""
    rng = np.random.default_rng(3)
    text = rng.choice([1, 2, 3, 0], 300, p=[0.5, 0.3, 0.1, 0.1]).tolist()
    seen = Counter(tuple(text[i:i + 4]) for i in range(len(text) - 3))
    counts = {4: seen}
    for n in (3, 2, 1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])

    def chance(gram):
        if not gram:
            return 1 / 64
        own = {g: c for g, c in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not own:
            return chance(gram[1:])
        total = sum(own.values())
        return max(own.get(gram, 0) - 0.75, 0) / total + 0.75 * len(own) / total * chance(gram[1:])

    pack = lambda g: sum(s << 6 * i for i, s in enumerate(reversed(g)))
    model = CharacterModel.fit(np.array([pack(g) for g in seen]), np.array(list(seen.values())))
    asked = [*seen, (3, 3, 3, 3), (5, 1, 2, 1), (1, 1, 1, 9)]
    assert model.bits(np.array([pack(g) for g in asked], np.uint32)) == pytest.approx([-np.log2(chance(g)) for g in asked])


def test_without_labelled_texts_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        models = learn_languages(table)
        assert [r.lang_pred for r in identified(table, models).collect()] == ["und"] * table.count()
        assert known_languages(table, models).count() == 0


def test_null_and_empty_source_names_are_sources_of_their_own(spark):
    rows = [(i, "w w", [None, "", "big"][i % 3] if i < 30 else "big") for i in range(300)]
    got = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"), levels=("source",), used=0.1, max_epochs=1).collect()
    assert {s: sum(r.n_tokens * r.copies for r in got if r.source == s) for s in (None, "", "big")} == {None: 20, "": 20, "big": 20}


@pytest.mark.parametrize("left_out", ["de", "es", "fr"])
def test_texts_in_a_language_not_learned_are_rejected(spark, data_root, left_out):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    models = learn_languages(docs.where(F.col("lang") != left_out))
    assert (models.usual[:, 0] < 4).all()
    foreign = identified(docs.where((F.col("lang") == left_out) & (F.length("text") > 200)), models).collect()
    assert len(foreign) > 20 and np.mean([r.accepted for r in foreign]) < 0.05


def test_training_raises_the_likelihood_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    learnt, rest = docs.where("doc_id % 4 <> 0"), docs.where("doc_id % 4 = 0")
    words = Vocabulary.of(learnt)
    mean = lambda p: np.mean([r.per_word for r in scored(rest, words, p).collect() if r.n_words])
    assert mean(train_network(learnt, words)) > mean(initial()) + 1
    odd = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert sorted(tuple(r) for r in scored(odd, words, initial()).collect()) == [(1, 0, 0.0, None), (2, 0, 0.0, None)]


def test_rarer_words_have_chances_of_their_own(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join([f"w{i}"] * (i + 1))) for i in range(300)], "doc_id long, text string")
    asked = spark.createDataFrame([(-1, "never"), *((i, f"w{i}") for i in range(300))], docs.schema)
    flat, found = {k: np.zeros_like(v) for k, v in initial().items()}, []
    for held in (masked_lm.KNOWN_WORDS, 200):
        monkeypatch.setattr(masked_lm, "KNOWN_WORDS", held)
        found.append({r.doc_id: r.log_likelihood for r in scored(asked, Vocabulary.of(docs), flat).collect()})
    assert found[0] == pytest.approx(found[1])
    assert len({round(found[0][i], 6) for i in range(170)}) > 150
    assert sum(np.exp(v) for v in found[0].values()) < 1


def test_every_text_trains_the_network(spark):
    seen = spark.sparkContext.accumulator(0)

    class Counting(Vocabulary):
        def windows(self, texts):
            seen.add(len(texts))
            return Vocabulary.windows(self, texts)

    docs = spark.createDataFrame([(i, f"one two {i}") for i in range(100)], "doc_id long, text string")
    words = Vocabulary.of(docs)
    words.__class__ = Counting
    train_network(docs, words)
    assert seen.value == 100


def test_shortages_go_to_siblings_before_other_branches():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 1000}
    assert budgets(supply, 120, {}, 1) == {("a", "x"): 10, ("a", "y"): 50, ("b", "z"): 60}
    assert budgets(supply, 400, {}, 1) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 290}
    assert budgets(supply, 90, {("a",): 2.0}, 1) == {("a", "x"): 10, ("a", "y"): 50, ("b", "z"): 30}


def test_mixture_keeps_to_its_budgets(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else None, i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, leaf int")
    got = mixed(docs, levels=("source",), max_epochs=3).collect()
    used = {s: sum(r.n_tokens * r.copies for r in got if r.source == s) for s in ("big", None)}
    held = sum(r.n_tokens for r in got if r.source is None)
    total = sum(r.n_tokens for r in got)
    assert len(got) == 2000 and used[None] == 3 * held and 0 <= total - 3 * held - used["big"] < 8
    assert mixed(docs.limit(0), levels=("source",)).count() == 0
