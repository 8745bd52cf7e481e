"""Remove lines that other documents have too, with an index that can take documents back.

The index knows every line by a hash of its key (see :func:`line_key`) and keeps

* ``holders``: which documents hold which line, the exact record;
* ``counts``: how many documents hold each line, and the smallest id of them;
* ``filters``: for each shard of the hashes a cuckoo filter of all its lines.

New documents first ask the filters.  Most of their lines are new to the index,
and only the others are looked up in the exact tables.  When documents are
deleted, counts go down, and a line that no document holds any more leaves its
filter, as if it had never been there.  Every change writes a new version of
the tables beside the old one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tracklab.llm.cuckoo import CuckooFilter
from tracklab.llm.hashing import WHITE_SPACE
from tracklab.llm.tables import documents_of
from tracklab.sources.intermediate import saved

# Lines with shorter keys are never removed.
SHORTEST_KEY = 10

HOLDERS = "line binary, doc_id long, held boolean"
COUNTS = "line binary, n_docs long, first_doc long"
FILTERS = "shard int, content binary"


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip(WHITE_SPACE).lower()


def line_hash(key: bytes, shortest: int) -> bytes | None:
    """A 128-bit name for a key; None if it has fewer than ``shortest`` code points."""
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode()) < shortest:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _lines(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, owners = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                held = {line_hash(line_key(x), shortest) for x in text.encode().split(b"\n")} - {None}
                lines += held
                owners += [i] * len(held)
            yield pa.record_batch([pa.array(lines, pa.binary()), batch.column("doc_id").take(pa.array(owners, pa.int64()))], ["line", "doc_id"])

    return run


def _short(lines: pd.Series) -> np.ndarray:
    """64 bits of each line's name, for the filters."""
    return np.frombuffer(b"".join(x[:8] for x in lines), np.uint64)


def _ask(new: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """Which lines of a shard may be known."""
    known = CuckooFilter(table=filters["content"].iloc[0]).contains(_short(new["line"])) if len(filters) and len(new) else False
    return new[["line"]].assign(known=known)


def _build(lines: pd.DataFrame) -> pd.DataFrame:
    """A filter of all lines of a shard."""
    hashes, room = np.unique(_short(lines["line"])), len(lines)
    made = CuckooFilter(room)
    while not made.add(hashes):
        room *= 2
        made = CuckooFilter(room)
    return pd.DataFrame({"shard": lines["shard"].iloc[:1], "content": [made.to_bytes()]})


def _change(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """Add and remove lines of a shard; no content means that its filter must be built anew."""
    if not len(lines):
        return filters.iloc[:0]
    changed = CuckooFilter(table=filters["content"].iloc[0]) if len(filters) else CuckooFilter(2 * len(lines))
    changed.remove(_short(lines["line"][~lines["held"]]))
    fits = changed.add(np.unique(_short(lines["line"][lines["held"]])))
    return pd.DataFrame({"shard": lines["shard"].iloc[:1], "content": [changed.to_bytes() if fits else None]})


class LineIndex:
    """The index in a folder on shared storage; a new folder is an empty index.

    ``shards`` must stay what it was when the index was made.  A shard's filter
    takes about 2.5 bytes for each line, and is what one task holds.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int | None = None, shortest: int = SHORTEST_KEY) -> None:
        self.spark, self.folder, self.shortest = spark, folder, shortest
        self.shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _changes(self, table: str, schema: str) -> DataFrame:
        """The rows that finished changes wrote, with the number of the change."""
        try:
            finished = self.spark.read.schema("change long, run string").parquet(f"{self.folder}/finished")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, run string, change long")
        # One row for each change to the index.
        rows = self.spark.read.schema(f"{schema}, run string").parquet(f"{self.folder}/{table}")
        return rows.join(F.broadcast(finished), "run")

    def holders(self) -> DataFrame:
        """(line, doc_id) of all documents in the index."""
        last = self._changes("holders", HOLDERS).groupBy("line", "doc_id").agg(F.max_by("held", "change").alias("held"))
        return last.filter("held").select("line", "doc_id")

    def counts(self) -> DataFrame:
        """(line, n_docs, first_doc) of all lines in the index."""
        last = self._changes("counts", COUNTS).groupBy("line").agg(F.max_by(F.struct("n_docs", "first_doc"), "change").alias("x"))
        return last.select("line", "x.*").filter("n_docs > 0")

    def filters(self) -> DataFrame:
        """(shard, content) of the cuckoo filters."""
        return self._changes("filters", FILTERS).groupBy("shard").agg(F.max_by("content", "change").alias("content"))

    def _with_shard(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int"))

    def _write(self, holders: DataFrame, before: DataFrame) -> None:
        """Record (line, doc_id, held) changes; ``before`` has all holders so far of the lines concerned."""
        run = uuid.uuid4().hex
        write = lambda df, table: df.write.parquet(f"{self.folder}/{table}/run={run}")
        write(holders, "holders")
        now = before.withColumn("held", F.lit(True)).withColumn("old", F.lit(True)).union(holders.withColumn("old", F.lit(False)))
        pairs = now.groupBy("line", "doc_id").agg(F.min("held").alias("held"), F.max("old").alias("old"))
        counts = saved(
            pairs.groupBy("line").agg(
                F.count_if("held").alias("n_docs"),
                F.min(F.when(F.col("held"), F.col("doc_id"))).alias("first_doc"),
                F.count_if("old").alias("n_old"),
            ),
            "line-counts",
        )
        write(counts.select("line", "n_docs", "first_doc"), "counts")
        # Lines that came or went.
        moved = self._with_shard(counts.filter("(n_docs > 0) != (n_old > 0)").select("line", (F.col("n_docs") > 0).alias("held")))
        filters = saved(moved.groupBy("shard").cogroup(self.filters().groupBy("shard")).applyInPandas(_change, FILTERS), "filters")
        full = filters.filter("content is null").select("shard")
        write(filters.filter("content is not null"), "filters")
        number = self._changes("filters", FILTERS).agg(F.max("change")).first()[0] or 0
        self.spark.createDataFrame([(number + 1, run)], "change long, run string").coalesce(1).write.mode("append").parquet(f"{self.folder}/finished")
        if not full.isEmpty():
            self._rebuild(full, number + 2)

    def _rebuild(self, shards: DataFrame, number: int) -> None:
        run = uuid.uuid4().hex
        lines = self._with_shard(self.counts().select("line")).join(shards, "shard", "left_semi")
        lines.groupBy("shard").applyInPandas(_build, FILTERS).write.parquet(f"{self.folder}/filters/run={run}")
        self.spark.createDataFrame([(number, run)], "change long, run string").coalesce(1).write.mode("append").parquet(f"{self.folder}/finished")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Insert documents.  Lines that the index already has for a document change nothing."""
        new = saved(self._lines_of(documents_of(docs, id_col, text_col)).distinct(), "lines")
        asked = self._with_shard(new.select("line").distinct()).groupBy("shard").cogroup(self.filters().groupBy("shard"))
        known = asked.applyInPandas(_ask, "line binary, known boolean").filter("known")
        before = saved(self.holders().join(known.select("line"), "line", "left_semi"), "known-holders")
        again = before.select(F.col("line").alias("l"), F.col("doc_id").alias("d"))
        fresh = new.join(again, (F.col("line") == F.col("l")) & F.col("doc_id").eqNullSafe(F.col("d")), "left_anti")
        self._write(saved(fresh.withColumn("held", F.lit(True)), "new-holders"), before)

    def remove(self, ids: DataFrame, id_col: str = "doc_id") -> None:
        """Delete documents by id, as if they had never been added."""
        gone = self.holders().join(ids.select(ids[id_col].cast("long").alias("doc_id")), "doc_id", "left_semi")
        gone = saved(gone.select("line", "doc_id", F.lit(False).alias("held")), "gone-holders")
        self._write(gone, saved(self.holders().join(gone.select("line").distinct(), "line", "left_semi"), "known-holders"))

    def _lines_of(self, docs: DataFrame) -> DataFrame:
        return docs.mapInArrow(_lines(self.shortest), "line binary, doc_id long")

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Remove from each document the lines that it shares with one of a smaller id in the index.

        Returns one row for each input row: ``doc_id``, ``n_lines``, ``n_dropped``
        and ``text``, the other lines joined by line breaks.  A null or empty text
        is one empty line.  A line with a short key always stays, and so do all
        lines of a key in the document with the smallest id that holds it.  Rows
        that share an id are one document; rows without an id are one document too,
        and come after all others.
        """
        docs = documents_of(docs, id_col, text_col)
        shared = saved(self.counts().filter("n_docs > 1").select("line", "first_doc"), "shared-lines")
        drop = (
            self._lines_of(docs)
            .join(shared, "line")
            .filter(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
            .groupBy(F.col("doc_id").alias("of"))
            .agg(F.collect_set("line").alias("drop"))
        )
        drop = saved(drop, "lines-to-drop")
        joined = docs.join(drop, docs["doc_id"].eqNullSafe(drop["of"]), "left").select("doc_id", "text", "drop")
        return joined.mapInArrow(_without(self.shortest), "doc_id long, n_lines long, n_dropped long, text string")


def _without(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, texts = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist()):
                if drop:
                    lines, gone = text.encode().split(b"\n"), set(drop)
                    stay = [x for x in lines if line_hash(line_key(x), shortest) not in gone]
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(stay))
                    texts.append(b"\n".join(stay).decode())
                else:
                    n_lines.append(text.count("\n") + 1)
                    n_dropped.append(0)
                    texts.append(text)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"],
            )

    return run
