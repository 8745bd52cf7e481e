"""Simple-8b: as many numbers as fit into each 64-bit word.

The top four bits of a word, its selector, say how many numbers share the other
60 bits.  A number of over 30 bits escapes to a word of its own.  Numbers are
packed in blocks of 1024; each block starts a new word and its offset is kept,
so blocks are decoded side by side, or one without the others.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# How many numbers a word holds, by selector; each gets 60 // count bits.  The last one is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
# Zeros follow each block while it is packed or unpacked, so that its last word can be full.
_ROOM = BLOCK + 60


def _selectors(numbers: np.ndarray) -> np.ndarray:
    """For every place the selector that takes the most numbers from there on."""
    bits = np.frexp(numbers.astype(np.float64))[1].astype(np.uint8)
    widest, reach = bits, 1
    best = np.full(len(numbers), len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        further = int(COUNTS[selector]) - reach
        if further:  # never more than was reached before
            widest[:-further] = np.maximum(widest[:-further], widest[further:])
            reach += further
        best[widest <= 60 // COUNTS[selector]] = selector
    return best


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack numbers below 2**52.  Returns the words and the offset of each block's first word."""
    blocks = -(-len(numbers) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    rows = np.zeros((blocks, _ROOM), np.uint64)
    full, left = divmod(len(numbers), BLOCK)
    rows[:full, :BLOCK] = numbers[: full * BLOCK].reshape(full, BLOCK)
    rows[full:, :left] = numbers[full * BLOCK :]
    flat = rows.ravel()
    best = _selectors(flat)
    # All blocks take one step from word to word at a time.
    taken = COUNTS[best].astype(np.uint8)
    is_start = np.zeros(len(flat), bool)
    at = np.arange(blocks) * _ROOM
    end = at + BLOCK
    end[full:] = at[full:] + left
    while len(at):
        is_start[at] = True
        at = at + taken[at]
        inside = at < end
        at, end = at[inside], end[inside]
    starts = np.flatnonzero(is_start)
    selectors = best[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, count in enumerate(COUNTS.tolist()):
        mine = np.flatnonzero(selectors == selector)
        for i in range(count if len(mine) else 0):
            words[mine] |= flat[starts[mine] + i] << np.uint64(60 // count * i)
    return words, np.searchsorted(starts, np.arange(blocks) * _ROOM).astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` numbers that :func:`pack` packed."""
    if not length:
        return np.zeros(0, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    words_in = np.diff(np.append(offsets.astype(np.int64), len(words)))
    starts = before - np.repeat(before[offsets], words_in) + np.repeat(np.arange(len(offsets)) * _ROOM, words_in)
    flat = np.zeros(len(offsets) * _ROOM, np.uint64)
    for selector, count in enumerate(COUNTS.tolist()):
        mine = np.flatnonzero(selectors == selector)
        width = 60 // count
        for i in range(count if len(mine) else 0):
            flat[starts[mine] + i] = words[mine] >> np.uint64(width * i) & np.uint64((1 << width) - 1)
    return flat.reshape(-1, _ROOM)[:, :BLOCK].ravel()[:length]
