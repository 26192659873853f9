"""Hashed word shingles of whole texts, computed column-wise on Arrow string buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
CHUNK_BYTES = 1 << 17

_ROOT = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """One random-looking 64-bit value per byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ROOT)
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2^64, and their inverses."""
    inverse = np.uint64(pow(int(_ROOT), -1, 1 << 64))
    out = []
    for base in (_ROOT, inverse):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of several texts that lie end to end in ``data``.

    Words are runs of bytes other than ASCII white space, compared without regard to the
    case of A-Z. Returns the hashes and, per text, where its words begin (one more entry
    closes the last).
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[0] = True
    first[offsets] = True
    after_space = np.empty(len(data), bool)
    after_space[0] = True
    np.logical_not(inside[:-1], out=after_space[1:])
    starts = np.flatnonzero(inside & (after_space | first[:-1]))
    before_space = np.empty(len(data), bool)
    before_space[-1] = True
    np.logical_not(inside[1:], out=before_space[:-1])
    ends = np.flatnonzero(inside & (before_space | first[1:])) + 1
    power, inverse = _powers(max(CHUNK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, begin: np.ndarray,
                   size: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within each text, and where each text's begin.

    A text with fewer words gives one hash, of its whole sequence; one without words gives none.
    """
    lengths = np.diff(begin)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    at = np.zeros(len(begin), np.int64)
    np.cumsum(counts, out=at[1:])
    first = np.repeat(begin[:-1] - at[:-1], counts) + np.arange(at[-1])
    total = np.repeat(np.minimum(lengths, size).astype(np.uint64), counts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = np.repeat(lengths < size, counts)
    for i in range(size):
        word = padded[first + i]
        if short.any():
            word[short & (i >= np.repeat(lengths, counts))] = 0
        total = total * _ROOT + word
    return mix(total), at


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices a string column into runs of whole texts of about ``size`` bytes.

    Yields the index of the run's first text, its bytes and its text offsets. A longer
    text is a run of its own; a null counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def shingle_sets(texts: pa.Array, rank=None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct shingle hashes of each text, in ascending order.

    Yields runs of texts: the index of the first, all hashes, and where each text's begin.
    ``rank`` may turn the hashes into other distinct 64-bit values, whose order then holds.
    """
    for first, data, offsets in text_chunks(texts):
        hashes, begin = shingle_hashes(*word_hashes(data, offsets))
        if rank is not None:
            hashes = rank(hashes)
        for i in range(len(begin) - 1):
            hashes[begin[i]:begin[i + 1]].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[begin[:-1][np.diff(begin) > 0]] = True
        kept = np.zeros(len(hashes) + 1, np.int64)
        np.cumsum(new, out=kept[1:])
        yield first, hashes[new], kept[begin]
