"""Hashes of words and of runs of words, for whole Arrow batches of text at once.

Texts are handled as UTF-8 bytes: the separators and the letters A-Z are ASCII,
so no byte of a longer character is ever taken for one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once; the arrays below take about 50 bytes for each byte of it.
CHUNK_BYTES = 1_000_000

WHITE_SPACE = b" \t\n\v\f\r"

_rng = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_classes(separators: bytes = WHITE_SPACE, apart: bytes = b"") -> np.ndarray:
    """0 for separators, 2 for characters that form runs of their own, 1 for all others."""
    classes = np.ones(256, np.uint8)
    classes[list(separators)] = 0
    classes[list(apart)] = 2
    return classes


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a batch into runs of texts of about ``chunk_bytes`` (one text at least).

    Yields the first row's number, the texts' bytes, and where each text starts
    and the last one ends.  Null must have been replaced before.
    """
    texts = batch.column(column)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(texts.buffers()[1] or bytes(8), kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + chunk_bytes, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def find_words(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and how many bytes it has.

    A word is a longest run of bytes of one class other than 0 within one text.
    """
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    words = kind[edges[:-1]] > 0
    return edges[:-1][words], np.diff(edges)[words]


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE, np.uint64))
    return mix(np.add.reduceat(_BYTE_CODES[data[place + np.repeat(starts, lengths)]] * powers[place], first))


def word_hashes(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word with A-Z in lower case, and count the words of each text."""
    starts, lengths = find_words(data, bounds, classes)
    return hash_words(_LOWER[data], starts, lengths), np.diff(np.searchsorted(starts, bounds))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive words; order matters."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * _BASE + words[i : i + count]
        total ^= total >> np.uint64(32)
    return mix(total)


def shingle_sets(words: np.ndarray, counts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``length`` words.

    A text with fewer words has one run, the whole of it; one without words has none.
    """
    runs = run_hashes(words, length)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= length:
            sets.append(np.unique(runs[at : at + n - length + 1]))
        else:
            sets.append(run_hashes(words[at : at + n], n) if n else words[:0])
        at += n
    return sets
