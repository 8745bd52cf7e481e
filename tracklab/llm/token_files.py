"""Token ids of a corpus in packed binary files.

The documents are sorted by id across the files.  A file is a Parquet file of
pages; a page holds the ids of some hundred documents as Simple-8b words (see
``packing``), the offset of every block of words, and where each document
ends.  So a reader finds any document, or any range of ids, without decoding the rest.

Columns of a page: ``part`` and ``page`` (their order is the order of the ids),
``start`` (ids before the page within its part), ``n_ids``, ``words`` (64-bit
little-endian), ``offsets`` (32-bit little-endian), ``doc_ids`` and
``doc_ends`` (ids of the page up to the end of each document).
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from tracklab.llm.hashing import CHUNK_BYTES, hash_words, text_chunks
from tracklab.llm.packing import pack, unpack
from tracklab.llm.tables import documents_of

PAGE = (
    "part int, page int, start long, n_ids long, words binary, offsets binary, doc_ids array<long>, doc_ends array<long>"
)
# A page ends after the document that brings it to this many ids.
PAGE_IDS = 250_000
# Offsets of more parts than this are joined by shuffling instead of broadcasting.
BROADCAST_PARTS = 500_000
# Pieces that a worker remembers the ids of, at some 30 bytes each.
REMEMBERED = 1_000_000

PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ʯ]+")
NOT_BY_PIECE = re.compile(r" (?:\s|\Z)")
# ASCII white space, and the first bytes of all other white space in UTF-8.
MAYBE_SPACE = np.zeros(256, bool)
MAYBE_SPACE[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
ALPHANUMERIC, PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
ALPHANUMERIC[list((string.ascii_letters + string.digits).encode())] = True
# An apostrophe can begin a contraction, which is one token with its letters.
PUNCTUATION[list(string.punctuation.replace("'", "").encode())] = True


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the entries of a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def long_text_parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a text of many megabytes before words, where no token crosses."""
    start = 0
    while len(data) - start > 2 * CHUNK_BYTES:
        near = data[start + CHUNK_BYTES : start + 2 * CHUNK_BYTES]
        cuts = np.flatnonzero((near[:-1] == 32) & ALPHANUMERIC[near[1:]])
        if not len(cuts):
            break
        stop = start + CHUNK_BYTES + int(cuts[0])
        yield data[start:stop]
        start = stop
    yield data[start:]


class Encoder:
    """Encodes texts as the tokenizers library does, and remembers what it has encoded.

    Byte-level tokenizers cut a text before every space that is followed by a
    word, between a letter and a punctuation mark, and before a line break, and
    no token crosses a cut.  So each piece is encoded once and looked up
    afterwards by a 64-bit hash.  Texts where white space follows a space, or that hold a special token, are cut elsewhere;
    they are encoded whole, and so is every text for tokenizers of other kinds.
    With ``special_as_text`` the string of a special token is text like any other.
    """

    def __init__(self, path: str, special_as_text: bool = False) -> None:
        # Spark runs a task on every core; threads of the library would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        before = self.tokenizer.pre_tokenizer
        self.by_piece = (
            self.tokenizer.normalizer is None
            and type(before).__name__ == "ByteLevel"
            and before.use_regex
            and not before.add_prefix_space
        )
        self.letters = byte_letters()
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of words; the ids of word i are ids[starts[i] : starts[i] + counts[i]].
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode words that are not known yet; hashes are sorted."""
        # The model itself takes a plain word, with the letters that stand for its bytes.
        model = self.tokenizer.model.tokenize
        new = [[x.id for x in model(w.encode().decode("latin-1").translate(self.letters))] if PLAIN_WORD.fullmatch(w) else None for w in words]
        others = [i for i, x in enumerate(new) if x is None]
        for i, ids in zip(others, self._encode([words[i] for i in others])):
            new[i] = ids
        counts = np.array([len(x) for x in new], np.uint32)
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.uint32, int(counts.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts, self.counts = np.insert(self.starts, at, starts.astype(np.uint32)), np.insert(self.counts, at, counts)

    def _whole(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The numbers of the texts that can't be encoded piece by piece."""
        if not self.by_piece:
            return np.arange(len(bounds) - 1)
        # What follows a space: the end, white space, or a byte that may begin wider white space.
        after = np.append(data[1:], np.uint8(32))
        after[bounds[1:][bounds[1:] > 0] - 1] = 32
        doubtful = (data == 32) & MAYBE_SPACE[after]
        found = set(np.searchsorted(bounds, np.flatnonzero(doubtful), "right") - 1)
        raw = data.tobytes()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                found.add(int(np.searchsorted(bounds, at, "right")) - 1)
                at = raw.find(token, at + 1)
        texts = {i: raw[bounds[i] : bounds[i + 1]] for i in found}
        return np.array(
            [i for i, x in sorted(texts.items()) if NOT_BY_PIECE.search(x.decode()) or any(t in x for t in self.special)], np.int64
        )

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The ids of each text; the texts are given as in ``text_chunks``."""
        if len(bounds) == 2 and len(data) > 2 * CHUNK_BYTES and self.by_piece:
            return [np.concatenate([self._encode_texts(x, np.array([0, len(x)]))[0] for x in long_text_parts(data)])]
        return self._encode_texts(data, bounds)

    def _encode_texts(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        whole = self._whole(data, bounds)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        raw = data.tobytes()
        cut = np.append(data == 32, True)
        cut[1:-1] |= ALPHANUMERIC[data[:-1]] & PUNCTUATION[data[1:]] | (data[1:] == 10) & ~MAYBE_SPACE[data[:-1]]
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        starts, lengths = edges[:-1], np.diff(edges)
        counts = np.diff(np.searchsorted(starts, bounds))
        if len(whole):
            own = ~np.isin(np.repeat(np.arange(len(counts)), counts), whole)
            starts, lengths = starts[own], lengths[own]
            counts[whole] = 0
        hashes = hash_words(data, starts, lengths)
        distinct, example, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        new = example[~known]
        self._learn(distinct[~known], [raw[a : a + n].decode() for a, n in zip(starts[new].tolist(), lengths[new].tolist())])
        word = np.searchsorted(self.hashes, distinct)[place]
        n_ids = self.counts[word].astype(np.int64)
        ends = np.cumsum(n_ids)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[word] - ends + n_ids, n_ids)]
        cuts = np.append(0, ends)[np.cumsum(counts)]
        encoded = np.split(ids, cuts[:-1])
        for i, x in zip(whole.tolist(), self._encode([raw[bounds[i] : bounds[i + 1]].decode() for i in whole])):
            encoded[i] = np.array(x, np.uint32)
        return encoded


_encoders: dict[str, Encoder] = {}


def _write(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def page(part: int, number: int, start: int, ids: list[int | None], encoded: list[np.ndarray]) -> pa.RecordBatch:
        # Each document's end id follows it.
        ends = np.cumsum([len(x) + 1 for x in encoded])
        numbers = np.insert(np.concatenate(encoded), ends - np.arange(1, len(ends) + 1), end_id)
        words, offsets = pack(numbers)
        row = [part, number, start, len(numbers), words.tobytes(), offsets.tobytes(), ids, ends.tolist()]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.record_batch([pa.array([x], kind) for x, kind in zip(row, kinds)], [x.split()[0] for x in PAGE.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:  # kept while the worker process lives
            _encoders[path] = Encoder(path)
        part, number, start, held = TaskContext.get().partitionId(), 0, 0, 0
        ids: list[int | None] = []
        encoded: list[np.ndarray] = []
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, data, bounds in text_chunks(batch):
                for doc_id, own in zip(doc_ids[row:], _encoders[path].encode(data, bounds)):
                    ids.append(doc_id)
                    encoded.append(own)
                    held += len(own) + 1
                    if held >= PAGE_IDS:
                        yield page(part, number, start, ids, encoded)
                        number, start, held, ids, encoded = number + 1, start + held, 0, [], []
        if ids:
            yield page(part, number, start, ids, encoded)

    return run


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts, end each document with ``end_id`` and write the files to a new folder.

    Ids ascend over the files, null first; rows that share an id are ordered by
    a hash of their text.  A null text counts as an empty one, which has only
    the end id.  ``tokenizer_path`` is a file that every executor can read.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.xxhash64("text")]
    (
        documents_of(docs, id_col, text_col)
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(_write(tokenizer_path, end_id), PAGE)
        .write.option("compression", "zstd")
        .parquet(folder)
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of a folder of token files, with ``start`` counted from the first id of all."""
    pages = spark.read.schema(PAGE).parquet(folder)
    # One row for each part; write_token_files makes as many as the session has shuffle partitions.
    sizes = pages.groupBy("part").agg(F.sum("n_ids").alias("held"))
    before = F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    if sizes.count() <= BROADCAST_PARTS:
        offsets = F.broadcast(offsets)
    return pages.join(offsets, "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words, offsets = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["offsets"], np.uint32)
            data = memoryview(unpack(words, offsets, row["n_ids"]).astype("<u4").tobytes())
            ends = row["doc_ends"]
            starts = [0, *ends[:-1]]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["start"] + x for x in starts], pa.int64()),
                    "n_tokens": pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                    "ids": pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                }
            )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files to one row for each document.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (its
    end id included) and ``ids`` (32-bit little-endian integers).
    """
    return read_pages(spark, folder).select(*[x.split()[0] for x in PAGE.split(", ")]).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids binary"
    )
