"""Training sequences of one length, filled with documents so that hardly any padding is left.

A document of at least one sequence's length first fills whole sequences.  What is
left of it waits with the rests of other documents.  A bitset holds every total that a
choice of the waiting lengths can reach, so the choice that comes closest to a full
sequence is read off it, and stepping back through the bitsets tells how many rests
of each length it takes (minimum bin slack).  If even that choice leaves room, a rest
is cut to fill it.

Each task packs the documents that it reads, so nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tracklab.llm.hashing import text_chunks
from tracklab.llm.tables import documents_of
from tracklab.llm.token_files import Encoder

PIECE = {
    "doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()
}
# Rests that wait before sequences are filled with them; more make exact fits likelier.
WAITING = 4096
# Tokens that a task holds before it hands pieces on.
TOKENS_HELD = 500_000

# A piece of a document: the document's id and number of tokens, where the piece starts, and its tokens.
Piece = tuple[int | None, int, int, np.ndarray]


class Rests:
    """Pieces that wait for a sequence, by length."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []  # ascending
        self.count = self.total = 0

    def add(self, piece: Piece) -> None:
        length = len(piece[3])
        if length not in self.by_length:
            self.by_length[length] = []
            insort(self.lengths, length)
        self.by_length[length].append(piece)
        self.count += 1
        self.total += length

    def take(self, length: int) -> Piece:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            del self.by_length[length]
            self.lengths.remove(length)
        self.count -= 1
        self.total -= length
        return piece

    def closest(self, room: int) -> list[tuple[int, int]]:
        """How many pieces of each length to take so that their total comes closest to ``room`` without exceeding it."""
        reached, within, steps = 1, (1 << room + 1) - 1, []
        for length in reversed(self.lengths[: bisect_right(self.lengths, room)]):
            steps.append((length, reached))
            left, copies = min(len(self.by_length[length]), room // length), 1
            while left:  # 1, 2, 4, ... copies and the rest make every number of copies
                copies = min(copies, left)
                reached |= reached << copies * length
                left -= copies
                copies *= 2
            reached &= within
            if reached >> room & 1:
                break
        total, chosen = reached.bit_length() - 1, []
        for length, before in reversed(steps):
            copies = 0
            while not before >> total & 1:
                total -= length
                copies += 1
            if copies:
                chosen.append((length, copies))
        return chosen

    def fill(self, room: int) -> list[Piece]:
        """Take pieces that fill ``room`` exactly; at least as many tokens must wait."""
        pieces = []
        if self.lengths[-1] <= room:  # long pieces are hard to place later
            pieces.append(self.take(self.lengths[-1]))
            room -= len(pieces[0][3])
        for length, copies in self.closest(room):
            pieces += [self.take(length) for _ in range(copies)]
            room -= length * copies
        if room:
            doc_id, doc_tokens, start, ids = self.take(self.lengths[-1])
            if room < len(ids):
                self.add((doc_id, doc_tokens, start + room, ids[room:]))
            pieces.append((doc_id, doc_tokens, start, ids[:room]))
        return pieces


def sequences(documents: Iterator[tuple[int | None, np.ndarray]], size: int) -> Iterator[list[Piece]]:
    """Pack the tokens of documents into sequences of ``size``.

    At the end the tokens left, fewer than ``size``, go into sequences whose lengths
    are powers of two: the binary digits of their number.
    """
    rests = Rests()
    for doc_id, ids in documents:
        whole = len(ids) - len(ids) % size
        for start in range(0, whole, size):
            yield [(doc_id, len(ids), start, ids[start : start + size])]
        if whole < len(ids):
            # A copy, so that a long document doesn't stay in memory for its rest.
            rests.add((doc_id, len(ids), whole, ids[whole:].copy()))
        if rests.count >= WAITING:
            while rests.total >= size and rests.count > WAITING // 8:
                yield rests.fill(size)
    while rests.total:
        yield rests.fill(size if rests.total >= size else 1 << rests.total.bit_length() - 1)


_encoders: dict[str, Encoder] = {}


def _pack(path: str, end_id: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        if path not in _encoders:  # kept while the worker process lives
            _encoders[path] = Encoder(path)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, data, bounds in text_chunks(batch):
                for doc_id, own in zip(ids[row:], _encoders[path].encode(data, bounds)):
                    yield doc_id, np.append(own, end_id).astype("<u4")

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), PIECE.values())], list(PIECE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, rows = TaskContext.get().partitionId() << 40, 0, []
        for pieces in sequences(documents(batches), size):
            offset = 0
            for doc_id, doc_tokens, start, ids in pieces:
                rows.append((doc_id, start, ids.tobytes(), doc_tokens, number, offset))
                offset += len(ids)
            number, held = number + 1, held + offset
            if held >= TOKENS_HELD:
                yield batch(rows)
                held, rows = 0, []
        if rows:
            yield batch(rows)

    return run


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut and pack whole documents into sequences of ``size`` tokens.

    One row for each piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``ids`` (32-bit little-endian integers), ``doc_tokens`` (the document's
    tokens, with the ``end_id`` that follows its text), ``sequence_id`` and
    ``offset`` (tokens before it in its sequence).

    Every sequence is full, except that each task ends with some whose lengths
    are different powers of two, so that none needs padding.  A null text counts
    as an empty one, which has only the end id.  Repeated rows, rows that share an
    id and rows without one are packed like others.  An empty table gives no
    rows.  ``tokenizer_path`` is a file that every executor can read.
    """
    kinds = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return documents_of(docs, id_col, text_col).mapInArrow(_pack(tokenizer_path, end_id, size), kinds)
