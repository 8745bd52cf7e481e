"""Exact duplicates by merging runs of digests in a tree.

Every part of the input first becomes a run: one entry for each distinct text,
with its digest, how many rows have it and which id stays.  Runs then meet in
rounds, eight at a time, and equal entries merge, until one run is left.  Only
digests and ids travel, never texts, and Spark merges the entries of each task
before it sends them, so a text that fills a third of the table is one entry
for each task from the first round on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.llm.tables import documents_of
from tracklab.sources.intermediate import saved

# Runs before the first round, and how many become one in each.
RUNS = 64
MERGED = 8

# An entry's text is known by its SHA-256 digest, its length and a second, unrelated hash.
ENTRY = ["text_sha256", "bytes", "check"]


def merged_runs(digests: DataFrame, keep: str) -> DataFrame:
    """Merge the rows (ENTRY, doc_id) of all runs into one entry for each text."""
    best = {"largest": F.max, "smallest": F.min}[keep]
    runs = digests.select(*ENTRY, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), (F.spark_partition_id() % RUNS).alias("run"))
    left = RUNS
    while left > 1:
        left = -(-left // MERGED)
        runs = (
            runs.groupBy(*ENTRY, (F.col("run") % left).alias("run"))
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """Find documents with identical texts and say which one of each group stays.

    ``keep`` is ``largest`` or ``smallest``, by id.  Returns one row for each
    input row: ``doc_id``, ``keep_id``, ``group_size`` (rows with this text),
    ``kept`` and ``text_sha256`` (of the UTF-8 text, lower-case hex).

    A null text counts as an empty one.  Of rows that repeat both id and text
    all are marked as kept.  A row without an id stays only where no row of its
    group has one; ``keep_id`` is then null.
    """
    text = F.col("text")
    digests = saved(
        documents_of(docs, id_col, text_col).select(
            "doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("check")
        ),
        "digests",
    )
    # Single texts need no answer; the saved groups let Spark measure them and split a hot one.
    groups = saved(merged_runs(digests, keep).filter("group_size > 1"), "duplicate-groups")
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, ENTRY, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
