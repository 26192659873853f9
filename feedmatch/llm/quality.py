"""Scoring the quality of texts by gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and kept as flat arrays, so that a batch of
texts walks down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.shingles import shingle_hashes, text_chunks, word_hashes
from feedmatch.sources.tables import read_table

#: At most so many labelled texts fit the trees, chosen by a hash of their ids.
SAMPLE_TEXTS = 20_000
BINS = 64
TREES = 80
DEPTH = 4
STEP = 0.15
#: Least sum of second derivatives in a leaf, and the weight that holds leaves near zero.
LEAF_WEIGHT, SHRINK = 2.0, 1.0
THRESHOLD = 0.3


def _byte_classes() -> np.ndarray:
    """One row of flags per counted kind of byte."""
    kinds = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b" \t", b".", b",", b"!?", b"|", b"#$%&*+=<>^~", b"@:/_\\",
             b"()[]{}\"';-", bytes(range(128, 256)), bytes([*range(9), *range(14, 32), 127])]
    flags = np.zeros((len(kinds), 256), bool)
    for flag, kind in zip(flags, kinds):
        flag[list(kind)] = True
    return flags


_CLASSES = _byte_classes()
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def _repeats(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its number of distinct hashes, and how often the most frequent one occurs."""
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    order = np.lexsort((hashes, text))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    most = np.zeros(len(begin) - 1, np.int64)
    np.maximum.at(most, text[start], np.diff(np.append(start, len(hashes))))
    return np.bincount(text[start], minlength=len(begin) - 1), most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text, from the whole of it; a null text counts as empty.

    They are lengths, and shares of kinds of characters, words, and repeated words and shingles.
    """
    rows = []
    for _, data, offsets in text_chunks(texts):
        size = np.diff(offsets)
        counted = lambda flags, at=offsets: np.diff(np.append(0, np.cumsum(flags))[at])
        hashes, begin = word_hashes(data, offsets)
        words = np.diff(begin)
        shingles, first = shingle_hashes(hashes, begin)
        letters = _LETTER[data]
        space = _CLASSES[2:4, data].any(0)
        word_end = ~space
        word_end[:-1] &= space[1:]
        word_end[offsets[1:][size > 0] - 1] |= ~space[offsets[1:][size > 0] - 1]
        again = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
        again[begin[:-1][words > 0]] = False
        within = np.append(0, np.cumsum(again))
        distinct, most = _repeats(hashes, begin)
        distinct_shingles, _ = _repeats(shingles, first)
        per = lambda x, total: x / np.maximum(total, 1)
        rows.append(np.column_stack([
            np.log1p(size), np.log1p(words), per(size, words), *(per(counted(c[data]), size) for c in _CLASSES),
            per(counted(letters), size), per(counted(word_end & ~letters), words), per(within[begin[1:]] - within[begin[:-1]], words),
            per(distinct, words), per(most, words), per(distinct_shingles, np.diff(first))]))
    return np.concatenate(rows) if rows else np.zeros((0, len(_CLASSES) + 9))


@dataclass(frozen=True)
class Trees:
    """Boosted trees of one depth: per tree its splits in heap order, then its leaves."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Per row of ``x`` the probability of label 1."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _split(gain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best gain of each node, with its feature and bin."""
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(1)
    return flat[np.arange(len(gain)), best], best // gain.shape[2], best % gain.shape[2]


def grow_trees(x: np.ndarray, label: np.ndarray, trees: int = TREES) -> Trees:
    """Fits trees to ``label`` (0 or 1) by Newton boosting of the log loss on binned columns of ``x``.

    With one label only, or no rows, no tree is grown and every score is the smoothed share of label 1.
    """
    share = (label.sum() + 0.5) / (len(label) + 1)
    base, nodes = float(np.log(share / (1 - share))), 2 ** DEPTH - 1
    if len(np.unique(label)) < 2:
        trees = 0
    feature, limit = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf)
    leaf = np.zeros((trees, nodes + 1))
    if not trees:
        return Trees(base, feature, limit, leaf)
    columns = x.shape[1]
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
    cell = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)]) + BINS * np.arange(columns)
    score, rows = np.full(len(x), base), np.arange(len(x))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = label - chance, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            first, wide = 2 ** level - 1, 2 ** level
            key = (cell + (node - first)[:, None] * columns * BINS).ravel()
            sums = lambda w: np.bincount(key, np.repeat(w, columns), wide * columns * BINS).reshape(wide, columns, BINS)
            g, h = sums(slope).cumsum(2), sums(bend).cumsum(2)
            rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = g ** 2 / (h + SHRINK) + rest_g ** 2 / (rest_h + SHRINK) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + SHRINK)
            gain[(h < LEAF_WEIGHT) | (rest_h < LEAF_WEIGHT)] = 0
            best, column, at = _split(gain[:, :, :-1])
            feature[tree, first:first + wide] = column
            limit[tree, first:first + wide] = np.where(best > 1e-9, edges[column, at], np.inf)
            node = 2 * node + 1 + (x[rows, feature[tree, node]] > limit[tree, node])
        node -= nodes
        leaf[tree] = STEP * np.bincount(node, slope, nodes + 1) / (np.bincount(node, bend, nodes + 1) + SHRINK)
        score += leaf[tree, node]
    return Trees(base, feature, limit, leaf)


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> Trees:
    """Trees fitted to at most ``sample`` rows of ``labels`` (``doc_id, quality``) and their texts.

    Rows without an id or label are left out. Only their statistics and labels reach the driver.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("_label"))
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch["_label"].to_numpy(), text_statistics(batch["text"])])
            yield pa.RecordBatch.from_pydict({"row": pa.array(list(rows), pa.list_(pa.float64()))})

    # The bound on the sample also bounds what is sent to every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("_label", "text")
    rows = texts.mapInArrow(measure, "row array<double>").toArrow()["row"].to_pylist()
    # Sums of floats depend on their order.
    table = np.array(sorted(rows)) if rows else np.zeros((0, 2))
    return grow_trees(table[:, 1:], table[:, 0])


def scored_texts(documents: DataFrame, trees: Trees, keep: list[str | Column] | None = None) -> DataFrame:
    """``keep`` columns of ``documents`` (``doc_id`` by default), ``score`` and ``predicted`` per row.

    ``score`` is the chance that the whole text deserves label 1; null and empty texts get
    one too. ``predicted`` is 1 from a score of 0.3 on.
    """
    kept = documents.select(*(keep or ["doc_id"]), F.col("text").alias("_text"))
    names = kept.columns[:-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = trees.scores(text_statistics(batch["_text"]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], [*names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    return kept.mapInArrow(score, f"{schema}, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all stored documents, learned from four fifths of the labels by a checksum of their ids."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return scored_texts(documents, learn_quality(documents, labels.where(~held_out)), ["doc_id", held_out.alias("held_out")])
