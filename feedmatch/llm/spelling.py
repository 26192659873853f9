"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character makes them equal. Either half of a
word is then the same in both. An index over the vocabulary finds all words that begin with the first half
of a word, and extends across the second half with one error. Another index, over the reversed
words, does the same from the other end.

An index holds words that begin alike, so the vocabulary is spread over many of them. The words of a
very frequent beginning are split over several, and each of these is searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.stored import stored
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: One of so many words loses a character, by a checksum of the document's id and the word.
DAMAGED = 31
#: A word is a variant of a near word that is so many times as frequent.
RATIO = 10
#: Characters that all words of an index begin with; the halves of the shortest words have as many.
KEY = LEAST_LENGTH // 2
#: Words that one index holds on average, and words searched at a time.
INDEX_WORDS, SEARCHES = 50_000, 4_000


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: the words of ``documents`` (``doc_id, text``) and how often they occur.

    Words are runs of letters up to U+00FF, with A-Z in lower case. A fixed share of them loses one
    character. Words of fewer than seven characters or two occurrences are left out.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}})"), F.lit(1))
    words = (documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
             .select("id", F.translate("run", UPPER, LOWER).alias("word")))
    draw = F.crc32(F.concat("id", F.lit(":"), "word").cast("binary"))
    at = (draw % F.length("word")).cast("int")
    damaged = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return (words.select(F.when(draw % DAMAGED == 0, damaged).otherwise(F.col("word")).alias("word"))
            .where(F.length("word") >= LEAST_LENGTH)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


class WordIndex:
    """Words in one text, each between two marks, that is searched from left to right.

    The suffixes of the reversed text are ranked. The places where a string occurs are then one range of
    ranks, which each further character narrows, by how often it precedes suffixes of lower ranks.
    """

    MARK = 1

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\n" + b"".join(w + b"\n" for w in words), np.uint8)
        self.letters, codes = np.unique(text, return_inverse=True)
        text = np.append(codes[::-1] + self.MARK, 0)
        n, rank, size = len(text), text.astype(np.int64), 1
        while True:
            key = rank * (n + 1)
            key[:n - size] += rank[size:] + 1
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.append(0, np.diff(key[order]) > 0))
            if rank[order[-1]] == n - 1:
                break
            size *= 2
        #: Per rank, the word whose end the suffix begins with.
        self.word = np.full(n, -1)
        self.word[rank[np.flatnonzero(text == self.MARK)[:-1][::-1]]] = np.arange(len(words))
        # One more stands for characters that no word here has.
        kinds = len(self.letters) + 2
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=kinds)))
        before = np.zeros((kinds, n // 64 * 64 + 64), bool)
        before[text[order - 1], np.arange(n)] = True
        self.bits = np.packbits(before, axis=1, bitorder="little").view(np.uint64)
        self.sums = np.cumsum(np.bitwise_count(self.bits), axis=1, dtype=np.int64) - np.bitwise_count(self.bits)

    def coded(self, word: bytes) -> np.ndarray:
        """Characters as the index numbers them."""
        letters = np.frombuffer(word, np.uint8)
        at = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        return np.where(self.letters[at] == letters, at, len(self.letters)) + self.MARK

    def extended(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of ranks after one more character each."""
        def narrowed(at):
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            return self.first[letter] + self.sums[letter, block] + np.bitwise_count(self.bits[letter, block] & below)
        return narrowed(low), narrowed(high)

    def near(self, words: list[bytes], halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``words`` and an indexed word one error away, after so many equal characters."""
        size = np.array([len(w) for w in words])
        # Every pattern ends with the mark.
        pattern = np.full((len(words), size.max() + 2), self.MARK)
        pattern[np.arange(pattern.shape[1]) < size[:, None]] = self.coded(b"".join(words))
        ids = np.arange(len(words))
        low, high = (np.full(len(words), self.first[self.MARK + k]) for k in range(2))
        letters = np.arange(self.MARK + 1, len(self.letters) + 1)
        wrong = []
        for at in range(int(size.max()) + 1):
            free = np.flatnonzero(at >= halves[ids])
            # One error here: a character is missing, another one stands in its place, or one is added.
            some = free[at < size[ids[free]]]
            wrong.append((ids[some], np.full(len(some), at + 1), low[some], high[some]))
            from_, to = self.extended(np.repeat(low[free], len(letters)), np.repeat(high[free], len(letters)), np.tile(letters, len(free)))
            hit = np.flatnonzero(from_ < to)
            who, letter, from_, to = ids[free][hit // len(letters)], letters[hit % len(letters)], from_[hit], to[hit]
            wrong.append((who, np.full(len(who), at), from_, to))
            other = (at < size[who]) & (letter != pattern[who, at])
            wrong.append((who[other], np.full(other.sum(), at + 1), from_[other], to[other]))
            # No error yet.
            low, high = self.extended(low, high, pattern[ids, at])
            left = (low < high) & (at < size[ids])
            ids, low, high = ids[left], low[left], high[left]
        ids, at, low, high = map(np.concatenate, zip(*wrong))
        found = [np.zeros((2, 0), np.int64)]
        while len(ids):
            low, high = self.extended(low, high, pattern[ids, at])
            left = low < high
            done = left & (at == size[ids])
            found.append(np.array([ids[done], self.word[low[done]]]))
            left &= ~done
            ids, at, low, high = ids[left], at[left] + 1, low[left], high[left]
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def _near_words(table: pa.Table) -> pa.Table:
    """For each word of one index: how many near words it has there, and the most frequent of them.

    Reversed words leave out near words that share the first half, which the other index finds.
    """
    words, n, held = table["word"].to_pylist(), table["n"].to_numpy(), table["held"].to_numpy()
    reversed_ = table["reversed"][0].as_py()
    raw = [w.encode("latin-1") for w in words]
    kept = np.flatnonzero(held)
    read = [w[::-1] for w in words] if reversed_ else words
    index = WordIndex([raw[i] for i in kept])
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=read.__getitem__)] = np.arange(len(words))
    counts, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    size = np.array([len(w) for w in raw])
    halves = size - size // 2 if reversed_ else size // 2
    by_size = np.argsort(size, kind="stable")
    for at in range(0, len(words), SEARCHES):
        some = by_size[at:at + SEARCHES]
        a, b = index.near([raw[i] for i in some], halves[some])
        a, b = some[a], kept[b]
        if reversed_:
            new = np.array([not read[j].startswith(read[i][:len(read[i]) // 2]) for i, j in zip(a.tolist(), b.tolist())], bool)
            a, b = a[new], b[new]
        counts += np.bincount(a, minlength=len(words))
        order = np.lexsort((place[b], -n[b], a))
        a, b = a[order], b[order]
        first = np.append(True, a[1:] != a[:-1])[:len(a)]
        best[a[first]] = b[first]
    return pa.table({"word": pa.array(read), "n": n, "n_near": counts,
                     "near": pa.array([read[i] if i >= 0 else None for i in best.tolist()], pa.string()),
                     "near_n": pa.array(n[best], mask=best < 0)})


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """Per row of ``words`` (distinct ``word``, ``n``): ``n_near`` near words, and the most frequent of them.

    ``near`` is that word, the first in code-point order among equals, and ``near_n`` its count.
    """
    ways = F.explode(F.array(F.struct(F.lit(False).alias("reversed"), F.col("word")),
                             F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("word"))))
    words = words.select("n", ways.alias("way")).select("way.*", "n").withColumn("key", F.substring("word", 1, KEY))
    # No more keys than the vocabulary fills indexes.
    crowded = (words.groupBy("reversed", "key").agg(F.ceil(F.count("*") / index_words).alias("parts")).where("parts > 1"))
    own = F.pmod(F.xxhash64("word"), "parts")
    indexes = 1 + words.count() // index_words
    return (words.join(F.broadcast(crowded), ["reversed", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("reversed", F.pmod(F.xxhash64("key"), F.lit(indexes)).alias("place"), "part", "word", "n", (own == F.col("part")).alias("held"))
            .groupBy("reversed", "place", "part").applyInArrow(_near_words, "word string, n long, n_near long, near string, near_n long")
            .groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))).alias("best"))
            .select("word", "n", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def word_forms(documents: DataFrame) -> DataFrame:
    """The usual form of each word in ``documents`` (``doc_id, text``): ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word if it is at least ten times as frequent, else null. ``root`` is
    where forms of forms lead, or the word itself. ``n``, ``n_near`` and ``form_n`` count the word, its near words,
    and its form. Null and empty texts have no words; repeated rows count again; a null ``doc_id`` counts as
    an empty one; other columns are ignored.
    """
    folder = work_dir(documents.sparkSession, "word-forms")
    near = near_words(stored(word_counts(documents), folder, "words"))
    usual = F.col("near_n") >= RATIO * F.col("n")
    forms = stored(near.select("word", F.when(usual, F.col("near")).alias("form"), "n", "n_near", F.when(usual, F.col("near_n")).alias("form_n")),
                   folder, "forms")
    # Each form is ten times as frequent as the one before, so few steps lead to the last.
    roots, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while not (longer := stored(roots.join(roots.toDF("root", "next"), "root").select("word", "next"), folder, f"next-{turn}")).isEmpty():
        roots = stored(roots.join(longer, "word", "left").select("word", F.coalesce("next", "root").alias("root")), folder, f"roots-{turn}")
        turn += 1
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Usual forms of the words of all stored documents."""
    return word_forms(read_table(spark, folder, "documents"))
