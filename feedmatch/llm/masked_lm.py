"""Scoring texts by how well each word is predicted from the words on both sides.

A small network reads the two words before and the two after a place and predicts the word there
in steps: which of the most frequent words it is, or else the group of the rarer word, by its
hash. Within its group a word is as likely as it is frequent; the counts of all words are kept in
a table that grows with the corpus. The sum of the conditional log-probabilities is the text's
score. The network is trained in numpy where the texts lie, and the tasks' parameters are averaged
after each pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.shingles import text_chunks, word_hashes
from feedmatch.llm.stored import stored
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

#: Symbols below this stand for one frequent word each, the next so many for groups of rarer words.
PART = 128
#: Around a word, the edge of a text; as a prediction, any rarer word.
EDGE = RARER = 0
#: Words whose counts every task holds; those of others are joined.
KNOWN_WORDS = 1 << 17
HIDDEN = 16
REACH = (-2, -1, 1, 2)
#: Each text takes part in one of the training passes.
PASSES = 2
BATCH = 512
SCORED = 4096
RATE = 0.05
SALTS = 64

Parameters = dict[str, np.ndarray]


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: hashes of all words in ``documents`` and how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [word_hashes(data, offsets)[0] for _, data, offsets in text_chunks(batch["text"])]
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` is in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


class Vocabulary:
    """How often each word occurs: all in the table ``counts``, the more frequent in memory too.

    ``words`` and ``n`` are the latter, the most frequent first, and ``totals`` the sums of
    each group's counts over all words.
    """

    def __init__(self, counts: DataFrame, words: np.ndarray, n: np.ndarray, totals: np.ndarray):
        self.counts, top = counts, PART - 1
        order = np.argsort(words[:top])
        self.frequent, self.symbols = words[:top][order], (order + 1).astype(np.int16)
        # One more for all words that the corpus does not have.
        self.totals = np.log(totals - np.bincount(words[:top] % PART, n[:top], PART) + 1)
        order = np.argsort(words[top:])
        self.known, self.logs = words[top:][order], np.log(n[top:][order])

    def __getstate__(self):
        return self.__dict__ | {"counts": None}

    @classmethod
    def of(cls, documents: DataFrame) -> Vocabulary:
        counts = stored(word_counts(documents), work_dir(documents.sparkSession, "vocabulary"), "counts")
        least, held = 1 << 62, 0
        for r in sorted(counts.groupBy("n").agg(F.count("*").alias("words")).collect(), reverse=True):
            held += r.words
            if held > KNOWN_WORDS:
                break
            least = r.n
        top = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
        totals = np.zeros(PART)
        for r in counts.groupBy(F.pmod("word", F.lit(PART)).alias("part")).agg(F.sum("n").alias("n")).collect():
            totals[r.part] = r.n
        return cls(counts, top["word"].to_numpy(), top["n"].to_numpy(), totals)

    def windows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per run of texts: hashes and symbols of all words, symbols around each, and where each text begins."""
        for _, data, offsets in text_chunks(texts):
            hashes, begin = word_hashes(data, offsets)
            hashes = hashes.view(np.int64)
            symbols = (PART + (hashes & (PART - 1))).astype(np.int16)
            place, found = _find(self.frequent, hashes)
            symbols[found] = self.symbols[place[found]]
            pad = max(REACH)
            spaced = np.full(len(symbols) + pad * (len(begin) + 1), EDGE, np.int16)
            place = np.arange(len(symbols)) + pad * np.repeat(np.arange(1, len(begin)), np.diff(begin))
            spaced[place] = symbols
            yield hashes, symbols, np.stack([spaced[place + i] for i in REACH], 1), begin

    def within_groups(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of rarer words in their groups, and which still lack the logarithm of their count."""
        place, found = _find(self.known, hashes)
        chance = -self.totals[hashes & (PART - 1)]
        chance[found] += self.logs[place[found]]
        return chance, ~found


def initial(seed: int = 0) -> Parameters:
    """Parameters before training: a table per place around the word, and two output layers."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return {"around": normal(len(REACH), 2 * PART, HIDDEN), "hidden": np.zeros(HIDDEN, np.float32),
            "out": normal(2, HIDDEN, PART), "bias": np.zeros((2, PART), np.float32)}


def _steps(words: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """What each output layer predicts: for which of ``words``, and the right answers."""
    rarer = np.flatnonzero(words >= PART)
    return [(slice(None), np.where(words < PART, words, RARER)), (rarer, words[rarer] - PART)]


def read_around(p: Parameters, around: np.ndarray) -> np.ndarray:
    """The hidden layer between the words ``around``."""
    total = p["hidden"] + p["around"][0][around[:, 0]]
    for i in range(1, len(REACH)):
        total += p["around"][i][around[:, i]]
    return np.tanh(total, out=total)


def predict(p: Parameters, layer: int, hidden: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of every answer of an output layer, and the logarithm of that of the ``right`` ones."""
    scores = hidden @ p["out"][layer] + p["bias"][layer]
    scores -= scores.max(1, keepdims=True)
    picked = scores[np.arange(len(right)), right]
    np.exp(scores, out=scores)
    total = scores.sum(1)
    scores /= total[:, None]
    return scores, picked - np.log(total)


def train(p: Parameters, squares: Parameters, around: np.ndarray, words: np.ndarray) -> None:
    """One step of AdaGrad on a batch, in place."""
    hidden = read_around(p, around)
    inner, steps = np.zeros_like(hidden), {k: np.zeros_like(x) for k, x in p.items()}
    for layer, (rows, right) in enumerate(_steps(words)):
        some = hidden[rows]
        error, _ = predict(p, layer, some, right)
        error[np.arange(len(right)), right] -= 1
        error /= len(words)
        inner[rows] += error @ p["out"][layer].T
        steps["out"][layer], steps["bias"][layer] = some.T @ error, error.sum(0)
    inner *= 1 - hidden ** 2
    steps["hidden"] = inner.sum(0)
    for i in range(len(REACH)):
        order = np.argsort(around[:, i], kind="stable")
        symbols, first = np.unique(around[order, i], return_index=True)
        steps["around"][i][symbols] = np.add.reduceat(inner[order], first)
    for k, step in steps.items():
        squares[k] += step ** 2
        p[k] -= RATE * step / (np.sqrt(squares[k]) + 1e-6)


def _pack(p: Parameters) -> np.ndarray:
    return np.concatenate([x.ravel() for x in p.values()]).astype(np.float64)


def _unpack(flat: np.ndarray) -> Parameters:
    like = initial()
    cuts = np.cumsum([x.size for x in like.values()])[:-1]
    return {k: x.reshape(like[k].shape).astype(np.float32) for k, x in zip(like, np.split(flat, cuts))}


def _weighted(table: pa.Table) -> pa.Table:
    total, n = 0.0, 0
    for weight, values in zip(table["words"].to_pylist(), table["values"]):
        total, n = total + np.frombuffer(values.as_buffer(), np.float64) * weight, n + weight
    return pa.table({"salt": table["salt"][:1], "words": [n], "values": [(total / n).tobytes()]})


def train_network(documents: DataFrame, vocabulary: Vocabulary, passes: int = PASSES) -> Parameters:
    """Trains on all ``documents``, a share of them in each pass."""
    parameters, schema = initial(), "salt int, words long, values binary"
    for turn in range(passes):
        def run(batches: Iterator[pa.RecordBatch], start=parameters) -> Iterator[pa.RecordBatch]:
            p, seen, salt = {k: x.copy() for k, x in start.items()}, 0, 0
            squares = {k: np.zeros_like(x) for k, x in p.items()}
            for batch in batches:
                for _, words, around, _ in vocabulary.windows(batch["text"]):
                    order = np.random.default_rng(len(words)).permutation(len(words))
                    for at in range(0, len(order), BATCH):
                        train(p, squares, around[order[at:at + BATCH]], words[order[at:at + BATCH]])
                    seen, salt = seen + len(words), (salt + len(words)) % SALTS
            if seen:
                yield pa.RecordBatch.from_pydict({"salt": pa.array([salt], pa.int32()), "words": [seen],
                                                  "values": [_pack(p).tobytes()]})

        share = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(passes)) == turn
        means = (documents.where(share).select("text").mapInArrow(run, schema)
                 .groupBy("salt").applyInArrow(_weighted, schema).collect())
        if means:
            weights = [r.words for r in means]
            parameters = _unpack(np.average([np.frombuffer(r["values"]) for r in means], 0, weights))
    return parameters


def scored(documents: DataFrame, vocabulary: Vocabulary, parameters: Parameters) -> DataFrame:
    """Per row of ``documents`` (``doc_id, text``): ``doc_id, n_words, log_likelihood, per_word``.

    ``log_likelihood`` sums, over all words of the whole text, the natural logarithm of the
    chance of each between its neighbours. Words that the vocabulary lacks share the chance of
    one more word in each group. Texts without words, and null, have a sum of 0 and a null
    ``per_word``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, words, around, begin in vocabulary.windows(batch["text"]):
                chance, lacks = np.zeros(len(words) + 1), np.zeros(len(words), bool)
                for i in range(0, len(words), SCORED):
                    hidden = read_around(parameters, around[i:i + SCORED])
                    for layer, (rows, right) in enumerate(_steps(words[i:i + SCORED])):
                        chance[i:i + len(hidden)][rows] += predict(parameters, layer, hidden[rows], right)[1]
                rarer = np.flatnonzero(words >= PART)
                within, lacks[rarer] = vocabulary.within_groups(hashes[rarer])
                chance[rarer] += within
                n = np.diff(begin)
                sums = np.where(n > 0, np.add.reduceat(chance, begin[:-1]), 0.0)
                left = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lacks))[begin], pa.int32()), pa.array(hashes[lacks]))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(at, len(n)), batch["doc_id"].slice(at, len(n)), pa.array(n), pa.array(sums), left],
                    ["row", "doc_id", "n_words", "known", "open"])
                at += len(n)

    found = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
                   .mapInArrow(run, "row long, doc_id long, n_words long, known double, open array<long>"),
                   work_dir(documents.sparkSession, "word-scores"), "found")
    # The logarithm of a count of one is zero, as for words that are not in the table.
    rest = (found.select("row", F.explode("open").alias("word")).join(vocabulary.counts.where("n > 1"), "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("rest")))
    total = F.col("known") + F.coalesce("rest", F.lit(0.0))
    return (found.drop("open").join(rest, "row", "left")
            .select("doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all stored documents by a network trained on them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = Vocabulary.of(documents)
    return scored(documents, vocabulary, train_network(documents, vocabulary))
