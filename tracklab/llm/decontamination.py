"""Find passages of benchmark questions and answers in training documents.

Benchmark texts are cut into windows of ten words, which together make one
Aho-Corasick automaton over words.  It reads every document once and reports
each window wherever it occurs; the word numbers are then mapped back to
character positions in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.llm.tables import documents_of

# Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_AS_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

# Benchmark text in one automaton: its windows then take some 100 MB in each task.
# More text than that makes more automata, which read each document one after another.
AUTOMATON_CHARACTERS = 1_000_000

SCANNED = "doc_id long, text string, n_words long, hits array<int>, items array<string>, spans array<struct<start:int,end:int>>"


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text."""
    return text.encode().translate(_AS_WORDS).split()


def benchmark_windows(items: list[tuple[str | None, str | None]], length: int) -> dict[tuple[bytes, ...], set[str]]:
    """Every run of ``length`` words of each item (a shorter item is one window), with the ids that hold it."""
    windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        words = words_of(text or "")
        for i in range(max(1, len(words) - length + 1) if words else 0):
            windows[tuple(words[i : i + length])] |= {item_id} - {None}
    return dict(windows)


def _scan(windows: dict[tuple[bytes, ...], set[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {w: i for i, w in enumerate(sorted({w for window in windows for w in window}), 1)}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items in windows.items():
            automaton.add_word(tuple(numbers[w] for w in window), (len(window), items))
        automaton.make_automaton()
        for batch in batches:
            counts, hits, found, spans = [], [], [], []
            for text, hit, items in zip(*(batch.column(c).to_pylist() for c in ("text", "hits", "items"))):
                words = words_of(text)
                hit, items = set(hit), set(items)
                if windows:
                    for end, (length, named) in automaton.iter(tuple(map(numbers.get, words, repeat(0)))):
                        hit.update(range(end - length + 1, end + 1))
                        items |= named
                counts.append(len(words))
                hits.append(sorted(hit))
                found.append(sorted(items))
                spans.append(_positions(text, hit) if hit else [])
            columns = [batch.column("doc_id"), batch.column("text"), counts, hits, found, spans]
            yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(columns, _KINDS)], _NAMES)

    return run


_NAMES = ["doc_id", "text", "n_words", "hits", "items", "spans"]
_KINDS = [
    pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()),
    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
]


def _positions(text: str, hit: set[int]) -> list[dict[str, int]]:
    """Where each run of hit words starts and ends in the original text."""
    spans: list[dict[str, int]] = []
    for i, word in enumerate(WORD.finditer(text)):
        if i in hit:
            if i - 1 in hit:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
    return spans


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
) -> DataFrame:
    """Say which words of each document are inside a window of a benchmark item.

    Returns one row for each input row: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``items`` (ids, as sorted
    strings, of the items whose windows occur) and ``spans`` (start and end, in
    characters, of each run of hit words).

    Null and empty texts have no words; null and empty items have no windows.
    The windows of an item without an id count, but name no item.  Repeated
    items and repeated rows change nothing for others.
    """
    items = benchmark.select(
        benchmark[item_col].cast("string").alias("item"), F.coalesce(benchmark[item_text_col], F.lit("")).alias("text")
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // AUTOMATON_CHARACTERS))
    scanned = documents_of(docs, id_col, text_col).select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<int>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
    )
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        scanned = scanned.mapInArrow(_scan(benchmark_windows([tuple(r) for r in part.collect()], window)), SCANNED)
    return scanned.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items", "spans")
