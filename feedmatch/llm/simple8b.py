"""Simple-8b coding of integer ids: 64-bit words that each hold as many ids as fit.

The low four bits of a word select how many ids it holds and how wide each is. Ids too wide
for any of these take a word of their own, the escape. Ids are coded in blocks, so that all
blocks of an array are coded, and decoded, side by side.
"""

from __future__ import annotations

import numpy as np

#: Ids in a word by selector, from most to fewest; each gets 60 bits / ids.
HELD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 1])
BITS = 60 // HELD
BLOCK = 1024
_ESCAPE = len(HELD) - 1


def _widths(ids: np.ndarray) -> np.ndarray:
    """Bits that each id needs, one at least."""
    return np.maximum(np.frexp(ids.astype(np.float64))[1], 1).astype(np.uint8)


def _selectors(widths: np.ndarray) -> np.ndarray:
    """For each place, the selector of the fullest word that can start there."""
    padded = np.concatenate([widths, np.zeros(HELD[0], np.uint8)])
    n, widest, done = len(widths), {1: padded}, 1
    out = np.full(n, _ESCAPE, np.uint8)
    for selector in range(_ESCAPE - 1, -1, -1):
        held = int(HELD[selector])
        while done < held:  # the widest id among the next ones, from runs already known
            more = min(2 * done, held)
            run = widest[done].copy()
            np.maximum(run[:-(more - done)], run[more - done:], out=run[:-(more - done)])
            widest, done = {more: run}, more
        out[widest[held][:n] <= BITS[selector]] = selector
    return out


def encode(ids: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Codes ``ids`` (below 2^53) as words, and gives the number of words of each block."""
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    selectors = _selectors(_widths(ids))
    begin = np.arange(0, len(ids), block)
    at, end, places = begin, np.minimum(begin + block, len(ids)), []
    while len(at):
        places.append(at)
        at = at + HELD[selectors[at]]
        at, end = at[at < end], end[at < end]
    places = np.sort(np.concatenate(places))
    chosen = selectors[places]
    words = chosen.astype(np.uint64)
    stop = np.minimum((places // block + 1) * block, len(ids))
    live, k = np.arange(len(places)), 0
    while len(live):
        shift = (4 + k * BITS[chosen[live]]).astype(np.uint64)
        words[live] |= ids[places[live] + k].astype(np.uint64) << shift
        k += 1
        live = live[(HELD[chosen[live]] > k) & (places[live] + k < stop[live])]
    return words, np.diff(np.searchsorted(places, np.append(begin, len(ids))))


def decode(words: np.ndarray, counts: np.ndarray, n: int, block: int = BLOCK) -> np.ndarray:
    """The ``n`` ids behind ``words``, of which each block has ``counts``."""
    ids = np.zeros(n, np.uint32)
    if not n:
        return ids
    selectors = (words & np.uint64(15)).astype(np.int64)
    held = HELD[selectors]
    first = np.cumsum(counts) - counts
    before = np.cumsum(held) - held
    places = before - np.repeat(before[first], counts) + np.repeat(np.arange(len(counts)) * block, counts)
    stop = np.minimum(np.repeat((np.arange(len(counts)) + 1) * block, counts), n)
    live, k = np.arange(len(words)), 0
    while len(live):
        bits = BITS[selectors[live]]
        ids[places[live] + k] = (words[live] >> (4 + k * bits).astype(np.uint64)) & ((1 << bits) - 1).astype(np.uint64)
        k += 1
        live = live[(held[live] > k) & (places[live] + k < stop[live])]
    return ids
