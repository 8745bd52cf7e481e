"""Count greedy word pieces in linear time, without building the pieces.

A word is cut by taking the longest vocabulary entry that it starts with, again
and again.  The vocabulary is a trie.  Where a word leaves it, a failure link
leads to the place that the greedy cut would have reached by then, and a number
stored with the link says how many pieces that cut has finished.  So every byte
of a word is looked at once.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tracklab.llm.tables import documents_of

# Distinct words that a task remembers the counts of.
REMEMBERED = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes follow in
    order from U+0100 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> list[bytes]:
    """The entries of a byte-level tokenizer file, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"] for x in content.get("added_tokens", [])}
    letters = byte_letters()
    return [bytes(letters[c] for c in entry) for entry in content["model"]["vocab"] if entry not in special]


class PieceCounter:
    """The automaton.  The vocabulary must hold every single byte, so that any word can be cut."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        steps: list[dict[int, int]] = [{}]
        ends = {0: False}
        for entry in vocabulary:
            node = 0
            for byte in entry:
                if byte not in steps[node]:
                    steps[node][byte] = len(steps)
                    steps.append({})
                node = steps[node][byte]
            ends[node] = True
        if len(steps[0]) < 256 or not all(ends.get(x) for x in steps[0].values()):
            raise ValueError("the vocabulary lacks single bytes")
        # For each node: where to go on after a mismatch, and the pieces finished on the way.
        fail, popped = [-1] * len(steps), [0] * len(steps)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in steps[parent].items():
                queue.append(node)
                if ends.get(node):
                    fail[node], popped[node] = 0, 1
                else:
                    at, count = fail[parent], popped[parent]
                    while byte not in steps[at]:
                        at, count = fail[at], count + popped[at]
                    fail[node], popped[node] = steps[at][byte], count
        self.steps, self.fail, self.popped = steps, fail, popped

    def count(self, word: bytes) -> int:
        steps, fail, popped = self.steps, self.fail, self.popped
        node = pieces = 0
        for byte in word:
            while (after := steps[node].get(byte)) is None:
                pieces += popped[node]
                node = fail[node]
            node = after
        while node:
            pieces += popped[node]
            node = fail[node]
        return pieces


_counters: dict[str, PieceCounter] = {}


def _count(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _counters:  # kept while the worker process lives
            _counters[path] = PieceCounter(read_vocabulary(path))
        count = _counters[path].count

        class Known(dict):
            def __missing__(self, word: bytes) -> int:
                self[word] = pieces = count(b" " + word)
                return pieces

        known = Known()
        for batch in batches:
            n_words, n_pieces = [], []
            for text in batch.column("text").to_pylist():
                words = text.encode().split()
                n_words.append(len(words))
                n_pieces.append(sum(map(known.__getitem__, words)))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())], ["doc_id", "n_words", "n_pieces"])

    return run


def count_pieces(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the words and the greedy longest-match pieces of each document.

    Words are separated by ASCII white space, and each is cut with one space in
    front, as byte-level vocabularies store words.  ``vocabulary_path`` is a
    tokenizer file that every executor can read.  Returns one row for each input
    row: ``doc_id``, ``n_words`` and ``n_pieces``.  Null and empty texts have
    none of either.
    """
    return documents_of(docs, id_col, text_col).mapInArrow(_count(vocabulary_path), "doc_id long, n_words long, n_pieces long")
