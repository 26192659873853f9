"""Counting word pieces by greedy longest match, in one pass over each word.

A trie holds the vocabulary. Where a word leaves the trie, a failure link leads on to the state
that longest match would reach after cutting off its next pieces, and the number of pieces
cut off is known beforehand. So pieces are counted without being built, and no byte is read
twice. All different words of a batch take their steps together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.shingles import text_chunks
from feedmatch.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
CHUNK_BYTES = 1 << 23
_SPACES = (9, 10, 11, 12, 13, 32)


def vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file, as bytes; special tokens are left out."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in kept}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in kept)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"] for x in content.get("added_tokens", ())}
    return [bytes(byte[c] for c in piece) for piece in content["model"]["vocab"] if piece not in special]


class PieceCounter:
    """The automaton of a vocabulary that holds every single byte."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        piece = [False]
        for text in pieces:
            node = 0
            for c in text:
                node = children[node].setdefault(c, len(children))
                if node == len(children):
                    children.append({})
                    piece.append(False)
            piece[node] = True
        if len(children[0]) < 256:
            raise ValueError("the vocabulary lacks single bytes")
        self.popped = np.zeros(len(children), np.int64)
        self.link = np.zeros(len(children), np.int32)
        queue = [0]
        for node in queue:
            for c, child in children[node].items():
                queue.append(child)
                if piece[child]:
                    self.popped[child] = 1
                    continue
                popped, at = self.popped[node], self.link[node]
                while c not in children[at]:
                    popped, at = popped + self.popped[at], self.link[at]
                self.popped[child], self.link[child] = popped, children[at][c]
        inner = [i for i, x in enumerate(children) if x]
        self.row = np.zeros(len(children), np.int32)
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.next = np.full((len(inner) + 1, 256), -1, np.int32)
        for i in inner:
            self.next[self.row[i], list(children[i])] = list(children[i].values())

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of pieces of each word; words lie end to end in ``data``."""
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, length = offsets[:-1][order], length[order]
        state, count = np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
        active = len(order)
        for i in range(int(length[0]) if active else 0):
            active = int(np.searchsorted(-length, -i, "left"))
            byte, at = data[begin[:active] + i], state[:active]
            to = self.next[self.row[at], byte]
            lost = np.flatnonzero(to < 0)
            while len(lost):
                count[lost] += self.popped[at[lost]]
                at[lost] = self.link[at[lost]]
                to[lost] = self.next[self.row[at[lost]], byte[lost]]
                lost = lost[to[lost] < 0]
            state[:active] = to
        while state.any():
            count += np.where(state > 0, self.popped[state], 0)
            state = self.link[state]
        out = np.empty_like(count)
        out[order] = count
        return out


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(vocabulary(path))


def token_counts(documents: DataFrame, path: str) -> DataFrame:
    """Per row of ``documents`` (``doc_id, text``): ``doc_id, n_words, n_tokens``.

    Words are runs of bytes other than ASCII white space, with the one space or other white
    space before them; each is cut into the longest pieces of the vocabulary file ``path``,
    from the left. Null and empty texts have none. Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        inside = np.ones(256, bool)
        inside[list(_SPACES)] = False
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"], CHUNK_BYTES):
                n = len(offsets) - 1
                is_in = inside[data]
                cut = np.zeros(len(data) + 1, bool)
                cut[1:-1] = is_in[1:] != is_in[:-1]
                cut[offsets] = True
                cuts = np.flatnonzero(cut)
                word = is_in[cuts[:-1]] if len(data) else np.zeros(0, bool)
                begin, end = cuts[:-1][word], cuts[1:][word]
                begin = begin - ((begin > 0) & ~np.isin(begin, offsets))
                text = np.searchsorted(offsets, end - 1, "right") - 1
                known = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), 2 * len(begin),
                    [None, pa.py_buffer(np.append(np.stack([begin, end], 1).ravel(), len(data))), pa.py_buffer(data)]
                ).take(pa.array(np.arange(0, 2 * len(begin), 2))).dictionary_encode()
                _, at, words = known.dictionary.buffers()
                at = np.frombuffer(at, np.int64)[:len(known.dictionary) + 1]
                counts = counter.count(np.frombuffer(words, np.uint8) if words else data, at)
                tokens = np.bincount(text, counts[known.indices.to_numpy()], n) if len(begin) else np.zeros(n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, n), pa.array(np.bincount(text, minlength=n).astype(np.int64)),
                     pa.array(tokens.astype(np.int64))], ["doc_id", "n_words", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word pieces of all stored documents, by the vocabulary in the folder ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
