"""How two tokenizers cut the same text: aligned groups of tokens, and which tokens go together.

Tokens of the two tokenizers overlap where they share bytes.  Every token points to
the overlapping token of the other kind that reaches farthest to the right; where both
end at the same byte, a group ends and the last token points to itself.  Replacing each
pointer by its target's pointer doubles the distance each time, so after a few steps
every token of a batch of texts points to the last one of its group.

Groups repeat far more often than texts do.  A block of documents therefore keeps each
distinct group once, with the pairs of tokens linked in it, and every document is a list
of group numbers.  Counts of pairs are summed over the corpus by Spark, and each
block gets back the counts of its own pairs only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracklab.llm.hashing import CHUNK_BYTES, mix, text_chunks
from tracklab.llm.tables import documents_of
from tracklab.llm.token_files import Encoder, byte_letters, long_text_parts
from tracklab.sources.intermediate import saved

# Groups of tokens that one block of documents holds before it is handed on.
BLOCK_GROUPS = 250_000
# Groups that a worker remembers from block to block, at some 300 bytes each.
REMEMBERED = 200_000

DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
BLOCK = {
    "block": pa.int64(), "documents": pa.list_(pa.struct([(c, pa.string() if c == "groups_sha256" else pa.int64()) for c in DOCUMENT])),
    "groups": pa.binary(), "link_groups": pa.binary(), "link_pairs": pa.binary(), "pairs": pa.list_(pa.int64()), "links": pa.list_(pa.int64()),
}
BLOCK_DDL = (
    "block long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>,"
    " groups binary, link_groups binary, link_pairs binary, pairs array<long>, links array<long>"
)


class Vocabulary:
    """The bytes of each token, for many tokens at once."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, joined."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)]


def byte_level_tokens(encoder: Encoder) -> list[bytes]:
    """The bytes of each entry of a byte-level vocabulary."""
    value = {letter: b for b, letter in byte_letters().items()}
    entries = sorted((i, x) for x, i in encoder.tokenizer.get_vocab().items())
    return [bytes(value[c] for c in x) for _, x in entries]


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece; U+2581 stands for a space, and byte pieces for their byte."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(x[3:5], 16)]) if pieces.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token, first those of A and then those of B, the last B token of its group.

    ``ends_a`` and ``ends_b`` are the ascending end positions of the tokens; the last two are equal.
    """
    to_b, to_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = len(ends_a) + np.arange(len(ends_b))
    pointer = np.concatenate([len(ends_a) + to_b, np.where(ends_a[to_a] == ends_b, own, to_a)]) if len(ends_a) else own
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer - len(ends_a)
        pointer = farther


class Aligner:
    """Encodes texts, each with a space before it, with both tokenizers and aligns the tokens."""

    def __init__(self, byte_level_path: str, pieces_path: str) -> None:
        self.a = Encoder(byte_level_path, special_as_text=True)
        self.b = SentencePieceProcessor(model_file=pieces_path)
        tokens_a, tokens_b = byte_level_tokens(self.a), piece_tokens(self.b)
        self.spelling_a, self.spelling_b = Vocabulary(tokens_a), Vocabulary(tokens_b)
        # If no piece goes on after a word's end, long texts can be cut there.
        self.cuts_at_words = not any(re.search(rb"[^ ] ", x) for x in tokens_b)
        # What is written for a token within a group, and for the last one of its kind in it.
        a, b = [str(i) for i in range(len(tokens_a))], [str(i) for i in range(len(tokens_b))]
        self.first_b = 2 * len(a)
        self.written = list(chain.from_iterable(zip((x + "," for x in a), (x + "|" for x in a))))
        self.written += chain.from_iterable(zip((x + "," for x in b), b))
        # Groups met before by their hash: how each is written, and its linked pairs of tokens.
        self.known: dict[int, tuple[str, np.ndarray]] = {}

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        # The library puts a space before each text by itself.
        parts = [data[x:y] for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        cut = [list(long_text_parts(x)) if len(x) > 2 * CHUNK_BYTES and self.cuts_at_words else [x] for x in parts]
        found = self.b.encode([x.tobytes()[1:].decode() for own in cut for x in own], num_threads=1)
        counts = [sum(len(next(ids)) for _ in own) for ids in [iter(found)] for own in cut]
        flat = np.fromiter(chain.from_iterable(found), np.int64, sum(counts))
        return np.split(flat, np.cumsum(counts)[:-1])

    def tokens(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of both kinds for each text; none for empty texts and for those that either kind spells differently."""
        both = []
        for i, (a, b) in enumerate(zip(self.a.encode(data, bounds), self._pieces(data, bounds))):
            text = data[bounds[i] : bounds[i + 1]]
            fits = len(text) > 1 and np.array_equal(self.spelling_a.spell(a), text) and np.array_equal(self.spelling_b.spell(b), text)
            both.append((a.astype(np.int64), b) if fits else (a[:0].astype(np.int64), b[:0]))
        return both


class Block:
    """The aligned groups of some documents."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner = aligner
        self.ids: list[int | None] = []
        self.counts: list[np.ndarray] = []  # tokens of A, tokens of B and groups of each document
        self.hashes: list[np.ndarray] = []  # of all groups, in order
        self.held = 0
        if len(aligner.known) > REMEMBERED:
            aligner.known.clear()

    def add(self, ids: list[int | None], tokens: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Align the tokens of some texts, all at once."""
        a, b = (np.concatenate([x[k] for x in tokens]) for k in (0, 1))
        ends_a, ends_b = np.cumsum(self.aligner.spelling_a.sizes[a]), np.cumsum(self.aligner.spelling_b.sizes[b])
        last = group_ends(ends_a, ends_b)
        is_last = last[len(a) :] == np.arange(len(b))
        group = (np.cumsum(is_last) - is_last)[last]
        # In the order of groups, with the tokens of A before those of B.
        order = np.argsort(2 * group + (np.arange(len(group)) >= len(a)), kind="stable")
        group, side = group[order], order >= len(a)
        ends = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True) if len(group) else side
        codes = np.concatenate([2 * a, self.aligner.first_b + 2 * b])[order] + ends
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else group
        place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
        hashes = np.add.reduceat(mix((codes + 1).astype(np.uint64) ^ place.astype(np.uint64) << np.uint64(32)), starts) if len(starts) else starts.astype(np.uint64)

        distinct, example = np.unique(hashes, return_index=True)
        stops = np.append(starts[1:], len(codes))
        for h, i in zip(distinct.tolist(), example.tolist()):
            if h not in self.aligner.known:
                self.aligner.known[h] = self._group(codes[starts[i] : stops[i]])
        counts = np.array([(len(x), len(y)) for x, y in tokens])
        before_b = np.append(0, np.cumsum(is_last))
        edges = before_b[np.append(0, np.cumsum(counts[:, 1]))]
        self.ids += ids
        self.counts.append(np.column_stack([counts, np.diff(edges)]))
        self.hashes.append(hashes)
        self.held += len(hashes)

    def _group(self, codes: np.ndarray) -> tuple[str, np.ndarray]:
        """How a group is written, and its linked pairs of tokens."""
        first_b = self.aligner.first_b
        a, b = codes[codes < first_b] // 2, (codes[codes >= first_b] - first_b) // 2
        written = "".join([self.aligner.written[i] for i in codes.tolist()])
        if len(a) == 1 or len(b) == 1:  # then all are linked
            return written, (a[:, None] << 32 | b).ravel()
        ends_a, ends_b = np.cumsum(self.aligner.spelling_a.sizes[a]), np.cumsum(self.aligner.spelling_b.sizes[b])
        # A link begins wherever a token of either kind does.
        begins = np.union1d(np.append(0, ends_a[:-1]), ends_b[:-1])
        return written, a[np.searchsorted(ends_a, begins, "right")] << 32 | b[np.searchsorted(ends_b, begins, "right")]

    def row(self, number: int) -> pa.RecordBatch:
        """The block as one row."""
        names, groups = np.unique(np.concatenate(self.hashes), return_inverse=True)
        known = [self.aligner.known[x] for x in names.tolist()]
        sizes = np.array([len(x) for _, x in known], np.int64)
        pairs, link_pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *(x for _, x in known)]), return_inverse=True)
        link_groups = np.repeat(np.arange(len(known)), sizes)
        times = np.bincount(groups, minlength=len(known))
        links = np.bincount(link_pairs, times[link_groups], len(pairs)).astype(np.int64)
        documents, at = [], 0
        for doc_id, (n_a, n_b, n_groups) in zip(self.ids, np.concatenate(self.counts).tolist()):
            own = groups[at : at + n_groups]
            at += n_groups
            digest = hashlib.sha256(";".join([known[i][0] for i in own.tolist()]).encode()).hexdigest() if n_groups else ""
            documents.append(dict(zip(DOCUMENT, (doc_id, n_a, n_b, n_groups, int(sizes[own].sum()), digest))))
        row = [number, documents, *(x.astype(np.uint32).tobytes() for x in (groups, link_groups, link_pairs)), pairs, links]
        return pa.record_batch([pa.array([x], kind) for x, kind in zip(row, BLOCK.values())], list(BLOCK))


_aligners: dict[tuple[str, str], Aligner] = {}


def _align(*paths: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if paths not in _aligners:  # kept while the worker process lives
            _aligners[paths] = Aligner(*paths)
        number, block = TaskContext.get().partitionId() << 32, Block(_aligners[paths])
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, data, bounds in text_chunks(batch):
                block.add(ids[row : row + len(bounds) - 1], _aligners[paths].tokens(data, bounds))
                if block.held >= BLOCK_GROUPS:
                    yield block.row(number)
                    number, block = number + 1, Block(_aligners[paths])
        if block.ids:
            yield block.row(number)

    return run


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the links of each document in the counts that its block got back."""
    for batch in batches:
        for i in range(batch.num_rows):
            groups, link_groups, link_pairs = (np.frombuffer(batch.column(c)[i].as_py(), np.uint32) for c in ("groups", "link_groups", "link_pairs"))
            answers = batch.column("answers")[i].values
            if answers is None:
                pairs = total = best = np.zeros(0, np.int64)
            else:
                pairs, total, best = (answers.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("pair", "total", "best"))
            order = np.argsort(pairs)
            documents = batch.column("documents")[i].values
            ends = np.cumsum(documents.field("n_groups").to_numpy())
            columns = {c: documents.field(c) for c in DOCUMENT}
            for name, values in (("n_best", best), ("count_sum", total)):
                of_group = np.zeros(int(link_groups.max()) + 1 if len(link_groups) else 0, np.int64)
                np.add.at(of_group, link_groups, values[order][link_pairs])
                until = np.append(0, np.cumsum(of_group[groups]))[ends]
                columns[name] = pa.array(np.diff(until, prepend=0))
            yield pa.record_batch(columns)


def align_tokens(
    docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) in whole texts.

    Both encode the text with a space before it.  Special tokens are never added,
    and their strings in a text are plain text.  Two tokens are linked where they
    overlap.  One row for each document:

    ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``, the parts between
    places where tokens of both kinds end; ``n_links``; ``count_sum``, summed over
    its links, how often the corpus links the same two ids; ``n_best``, the links
    whose count is the highest that their B id has with any A id; and
    ``groups_sha256`` of the groups, written like ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the tokens of either kind don't spell
    exactly, have no tokens: all numbers are 0 and the digest is ''.  Repeated
    rows, rows that share an id and rows without one are each answered and
    counted.  An empty table gives no rows.  Every executor must be able to read
    both files.
    """
    texts = documents_of(docs, id_col, text_col).select("doc_id", F.concat(F.lit(" "), "text").alias("text"))
    blocks = saved(texts.mapInArrow(_align(byte_level_path, pieces_path), BLOCK_DDL), "aligned", large_rows=True)
    pairs = blocks.select("block", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")
    # A token of B meets each token of A in one row at most, so no group outgrows A's vocabulary.
    totals = pairs.groupBy("pair").agg(F.sum("links").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.expr("pair & 4294967295")))
    totals = saved(totals.select("pair", "total", (F.col("total") == highest).alias("best")), "pair-counts")
    answers = pairs.select("block", "pair").join(totals, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "total", "best")).alias("answers"))
    return (
        blocks.select("block", "documents", "groups", "link_groups", "link_pairs").join(answers, "block", "left")
        .mapInArrow(_scores, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )
