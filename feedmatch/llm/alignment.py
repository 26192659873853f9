"""Aligning the tokens that two tokenizers cut the same text into.

Both lists of token ends are merged along a merge path: binary searches on diagonals cut the merge
into pieces of equal work, which then advance together, whatever texts they lie in. Where a
token of each tokenizer ends at the same byte, the two are linked and a group of tokens closes.

Of two tokens that end together, the bytes of one end with those of the other. So the pairs of ids
that can ever be linked follow from the two vocabularies, and the counts of all pairs are an
array of fixed size, however large the corpus is.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.stored import stored
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of text that are tokenised and aligned at a time.
CHUNK = 1 << 20
#: Words whose ids a worker remembers, and words that are tokenised together.
CACHED_WORDS, NEW_WORDS = 300_000, 50_000
#: Steps of the merge in each piece.
PIECE = 64

# Words follow spaces, except spaces after white space. No token of either tokenizer spans the end of a word.
_WORD = re.compile(r" ((?:[^ ]*(?<=\s) )*[^ ]*)")
_NEXT_WORD = re.compile(r"(?<=\S) ")
_SPACES = re.compile(r"\s ")


def ends_together(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where two strictly ascending arrays hold the same values: indices into each."""
    total = len(a) + len(b)
    a, b = (np.append(x, np.iinfo(np.int64).max) for x in (a, b))
    diagonal = np.arange(0, total, piece)
    # Of the first values of the merge up to a diagonal, i come from a and j from b; a goes first on ties.
    i, high = np.maximum(diagonal - len(b) + 1, 0), np.minimum(diagonal, len(a) - 1)
    while (open_ := i < high).any():
        middle = (i + high) // 2
        more = a[middle] <= b[np.maximum(diagonal - middle - 1, 0)]
        i, high = np.where(open_ & more, middle + 1, i), np.where(open_ & ~more, middle, high)
    j = diagonal - i
    found = np.full((2, piece, len(diagonal)), -1)
    for step in range(piece):
        left = i + j < total
        take_a = left & (a[i] <= b[j])
        take_b = left & ~take_a
        # The equal value of a may lie at the end of the piece before.
        same = take_b & (i > 0) & (a[i - 1] == b[j])
        found[0, step, same], found[1, step, same] = i[same] - 1, j[same]
        i, j = i + take_a, j + take_b
    found = found.transpose(0, 2, 1).reshape(2, -1)
    return tuple(found[:, found[0] >= 0])


def _ragged(begin: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Indices of all elements of ``rows``, where row r is elements begin[r] to begin[r + 1]."""
    size = begin[rows + 1] - begin[rows]
    return np.repeat(begin[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())


class _Rows(dict):
    """Numbers new words in the order in which they are asked for."""

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        return row


class _Words:
    """Token ids of words seen so far, under both tokenizers."""

    def __init__(self, pair: "TokenizerPair"):
        self.pair = pair
        self.clear()

    def clear(self) -> None:
        self.known = _Rows()
        self.ids = [np.zeros(0, np.int32) for _ in range(2)]
        self.begin = [np.zeros(1, np.int64) for _ in range(2)]
        #: Whether the tokens of a word give it back.
        self.whole = np.zeros(0, bool)

    def rows(self, text: str) -> np.ndarray:
        """The rows of all words of a text that begins with a space."""
        rows, at = [np.zeros(0, np.int64)], 0
        while at < len(text):
            cut = _NEXT_WORD.search(text, at + CHUNK) if len(text) - at > CHUNK else None
            part = text[at:cut.start()] if cut else text[at:]
            words = _WORD.findall(part) if _SPACES.search(part) else part.split(" ")[1:]
            rows.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
            at += len(part)
            if len(self.known) - len(self.whole) > NEW_WORDS:
                self.tokenise()
        return np.concatenate(rows)

    def tokenise(self) -> None:
        """Finds the tokens of all words that were asked for."""
        new = list(islice(self.known, len(self.whole), None))
        if not new:
            return
        text = [f" {w}".encode() for w in new]
        size, joined = np.array([len(t) for t in text]), np.frombuffer(b"".join(text), np.uint8)
        whole = np.ones(len(new), bool)
        for k, lists in enumerate(self.pair.tokenised(new)):
            flat = np.fromiter(chain.from_iterable(lists), np.int32)
            begin = np.append(0, np.cumsum([len(t) for t in lists]))
            self.ids[k] = np.append(self.ids[k], flat)
            self.begin[k] = np.append(self.begin[k], self.begin[k][-1] + begin[1:])
            given = b"".join(map(self.pair.tokens[k].__getitem__, flat.tolist()))
            whole &= np.diff(np.append(0, np.cumsum(self.pair.sizes[k][flat]))[begin]) == size
            if given != joined.tobytes():
                whole &= [b"".join(map(self.pair.tokens[k].__getitem__, ids)) == t for ids, t in zip(lists, text)]
        self.whole = np.append(self.whole, whole)


class TokenizerPair:
    """A byte-level tokenizer file and a piece model, what their tokens' bytes are, and which can end together."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        # Byte-level tokens write bytes that are no visible character as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        level = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        piece = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.tokens = ([bytes(byte.get(c, 63) for c in t) for t in level],
                       [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(piece)])
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in self.tokens]
        self.space = self.b.piece_to_id("▁")
        self.words = _Words(self)

        with_bytes: list[dict[bytes, list[int]]] = [{}, {}]
        for known, tokens in zip(with_bytes, self.tokens):
            for i, t in enumerate(tokens):
                known.setdefault(t, []).append(i)
        ends = lambda tokens, known, first: [(i, j) for i, t in enumerate(tokens) for at in range(first, len(t)) for j in known.get(t[at:], ())]
        keys = [self.key(i, j) for i, j in ends(self.tokens[0], with_bytes[1], 0)]
        #: Every pair of ids that can end together, as sorted numbers.
        self.pairs = np.unique(keys + [self.key(i, j) for j, i in ends(self.tokens[1], with_bytes[0], 1)])

    def key(self, a, b):
        """One number for an id of each tokenizer."""
        return a * len(self.tokens[1]) + b

    def tokenised(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of words after a space. The piece model adds that space itself, unless there is no word."""
        a = [e.ids for e in self.a.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]
        return a, [ids or [self.space] for ids in self.b.encode(words, num_threads=1)]


@lru_cache(maxsize=1)
def tokenizer_pair(folder: str) -> TokenizerPair:
    """The two tokenizers stored in ``folder``, loaded once per process."""
    return TokenizerPair(os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))


class Aligned(NamedTuple):
    """Tokens of several texts under both tokenizers, end to end.

    Of each tokenizer: ``ids``, where each text's begin (``texts``), and the last token of each group
    (``last``). ``groups`` says where the groups of each text begin.
    """

    ids: tuple[np.ndarray, np.ndarray]
    texts: tuple[np.ndarray, np.ndarray]
    last: tuple[np.ndarray, np.ndarray]
    groups: np.ndarray


def align(texts: list[str | None], pair: TokenizerPair) -> Aligned:
    """Tokens and groups of whole texts. Null and empty texts have none, nor have those that tokens would change."""
    words = pair.words
    if len(words.known) > CACHED_WORDS:
        words.clear()
    rows = [words.rows(f" {text}" if text else "") for text in texts]
    words.tokenise()
    rows = [r if words.whole[r].all() else r[:0] for r in rows]
    begin = np.append(0, np.cumsum([len(r) for r in rows]))
    rows = np.concatenate([np.zeros(0, np.int64), *rows])
    ids, first, ends = [], [], []
    for k in range(2):
        size = words.begin[k][rows + 1] - words.begin[k][rows]
        ids.append(words.ids[k][_ragged(words.begin[k], rows)])
        first.append(np.append(0, np.cumsum(size))[begin])
        ends.append(np.cumsum(pair.sizes[k][ids[k]]))
    last = ends_together(*ends)
    return Aligned(tuple(ids), tuple(first), last, np.searchsorted(last[0], first[0]))


def _chunks(batch: pa.RecordBatch, pair: TokenizerPair) -> Iterator[tuple[int, int, Aligned]]:
    """The texts of a batch, aligned some at a time: the first, the one after the last, and their tokens."""
    texts = batch["text"]
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + CHUNK, "right")))
        yield at, to, align(texts[at:to].to_pylist(), pair)
        at = to


def _lists(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(values, pa.int32()))


def token_groups(documents: DataFrame, tokenizers: str) -> DataFrame:
    """Tokens of each row of ``documents`` (``doc_id, text``) under both tokenizers, and how they group.

    Returns ``doc_id``, the ids ``a`` and ``b``, and ``a_ends, b_ends``: for each smallest group of tokens that
    covers the same bytes of the text after a space, how many tokens lie up to its end. Null and
    empty texts have no tokens, nor have texts that either tokenizer would not give back byte by
    byte. Repeated rows each give a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(tokenizers)
        for batch in batches:
            for at, to, found in _chunks(batch, pair):
                ends = [last + 1 - np.repeat(first[:-1], np.diff(found.groups)) for last, first in zip(found.last, found.texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][at:to], *map(_lists, found.ids, found.texts), *(_lists(e, found.groups) for e in ends)],
                    ["doc_id", "a", "b", "a_ends", "b_ends"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, a array<int>, b array<int>, a_ends array<int>, b_ends array<int>")


@lru_cache(maxsize=1)
def _digits() -> np.ndarray:
    """The decimal digits of small numbers, after zero bytes, with room for a separator."""
    n = np.arange(100_000)
    places = 10 ** np.arange(4, -1, -1)
    shown = (n[:, None] // places % 10 + 48) * ((n[:, None] >= places) | (places == 1))
    return np.column_stack([shown, np.zeros(len(n))]).astype(np.uint8)


def _written(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each document's begins."""
    (a, b), (last_a, last_b) = found.ids, found.last
    out = np.zeros((len(a) + len(b), 6), np.uint8)
    sep = np.full(len(out), ord(","), np.uint8)
    # The tokens of a group in b follow those in a.
    at_a = np.arange(len(a)) + np.repeat(np.append(-1, last_b)[:-1] + 1, np.diff(last_a, prepend=-1))
    at_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    out[at_a], out[at_b] = _digits()[a], _digits()[b]
    sep[at_a[last_a]], sep[at_b[last_b]] = ord("|"), ord(";")
    out[:, 5] = sep
    shown = out != 0
    return out[shown], np.append(0, np.cumsum(shown.sum(1)))[found.texts[0] + found.texts[1]]


def _pair_counts(links: DataFrame, pairs: int) -> np.ndarray:
    """How many links hold each pair of ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(pairs, np.int64)
        for batch in batches:
            for one in batch["links"]:
                np.add.at(total, np.frombuffer(one.as_buffer(), np.int32), 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": held, "links": total[held]})

    rows = links.select("links").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")).toArrow()
    total = np.zeros(pairs, np.int64)
    total[rows["pair"].to_numpy()] = rows["links"].to_numpy()
    return total


def aligned_documents(documents: DataFrame, tokenizers: str) -> DataFrame:
    """How the tokens of each document align, and how usual its links are in all of ``documents``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links``, ``n_best`` (links whose pair of ids is the most frequent one of
    its second id, ties included), ``count_sum`` (how often the pairs of all links are linked anywhere)
    and ``groups_sha256`` of the groups in decimal ids, ``a1,a2|b1;a3|b2,b3``. Rows without tokens (see
    :func:`token_groups`) have zeros and an empty digest.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(tokenizers)
        for batch in batches:
            for at, to, found in _chunks(batch, pair):
                text, begin = _written(found)
                held = [ids[last].astype(np.int64) for ids, last in zip(found.ids, found.last)]
                links = np.searchsorted(pair.pairs, pair.key(*held)).astype(np.int32)
                cuts = lambda x, c: [x[i:j] for i, j in zip(c, c[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][at:to], "n_a": np.diff(found.texts[0]), "n_b": np.diff(found.texts[1]),
                    "n_groups": np.diff(found.groups),
                    "groups_sha256": [hashlib.sha256(t[:-1]).hexdigest() if len(t) else "" for t in cuts(text, begin)],
                    "links": pa.array([x.tobytes() for x in cuts(links, found.groups)], pa.binary())})

    linked = stored(documents.select("doc_id", "text").mapInArrow(
        link, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"),
        work_dir(documents.sparkSession, "alignment"), "linked")
    pair = tokenizer_pair(tokenizers)
    counts = _pair_counts(linked, len(pair.pairs))
    best = np.zeros(len(pair.tokens[1]), np.int64)
    second = pair.pairs % len(best)
    np.maximum.at(best, second, counts)
    is_best = counts == best[second]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), np.int32) for x in batch["links"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "n_a", "n_b", "n_groups")), pa.array([len(x) for x in links], pa.int64()),
                 pa.array([int(is_best[x].sum()) for x in links], pa.int64()), pa.array([int(counts[x].sum()) for x in links], pa.int64()),
                 batch["groups_sha256"]], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(judge, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                    "groups_sha256 string")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all stored documents under the tokenizers in the folder ``TOKENIZER_DIR``."""
    return aligned_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
