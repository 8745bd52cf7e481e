"""A track catalogue kept as versioned Parquet snapshots, merged batch by batch.

The catalogue holds one row per ``track_id``: the row with the lowest
``row_id`` seen so far.  Merging a batch unions it with the current
snapshot and keeps, per track id, the lowest row id (``min_by``, aggregated
partially before the shuffle).  Because "keep the lowest" is associative,
commutative and idempotent, the result is the same for any batch order and
any split into batches, and replaying a batch changes nothing.

A merge first finds the batch rows that improve the catalogue (new track
ids or lower row ids) with a join on two narrow columns; a batch that
improves nothing, such as a replay, writes nothing.  Otherwise the merge
writes a new snapshot folder ``v<number>``; Spark's ``_SUCCESS``
marker is written last, so a merge that stops half-way leaves no complete
snapshot and the previous one stays current.  Rerunning the merge
overwrites the unfinished folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.operators.cleaning import dedup_tracks
from tracklab.schema import TRACK_COLUMNS, TRACK_SCHEMA
from tracklab.session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def snapshot_versions(spark: SparkSession, catalogue_path: str) -> list[int]:
    """Numbers of the complete snapshots, ascending."""
    fs, root, jvm = _fs(spark, catalogue_path)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[1:]))
    return sorted(versions)


def _snapshot_path(catalogue_path: str, version: int) -> str:
    return f"{catalogue_path.rstrip('/')}/v{version:08d}"


def read_catalogue(spark: SparkSession, catalogue_path: str) -> DataFrame:
    """The current snapshot; an empty table when the catalogue has none yet."""
    versions = snapshot_versions(spark, catalogue_path)
    if not versions:
        return spark.createDataFrame([], TRACK_SCHEMA)
    return spark.read.schema(TRACK_SCHEMA).parquet(_snapshot_path(catalogue_path, versions[-1]))


def create_catalogue(spark: SparkSession, catalogue_path: str) -> None:
    """Write an empty first snapshot when the catalogue does not exist."""
    if not snapshot_versions(spark, catalogue_path):
        spark.createDataFrame([], TRACK_SCHEMA).write.mode("overwrite").parquet(
            _snapshot_path(catalogue_path, 0)
        )


def merged(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Catalogue rows after merging ``batch``: the lowest row id per track id.

    Rows with a NULL or empty track id are never merged; exact copies
    collapse to one row.
    """
    incoming = batch.select(*TRACK_COLUMNS).filter(F.col("track_id").isNotNull() & (F.col("track_id") != ""))
    return dedup_tracks(current.select(*TRACK_COLUMNS).unionByName(incoming))


def improving_rows(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows that would change the catalogue: new track ids or lower row ids.

    Only ``track_id`` and ``row_id`` of the catalogue take part in the join,
    so finding that a batch changes nothing reads two narrow columns.
    """
    incoming = dedup_tracks(
        batch.select(*TRACK_COLUMNS).filter(F.col("track_id").isNotNull() & (F.col("track_id") != ""))
    )
    known = current.select("track_id", F.col("row_id").alias("_current_row_id"))
    return (
        incoming.join(known, "track_id", "left")
        .filter(F.col("_current_row_id").isNull() | (F.col("row_id") < F.col("_current_row_id")))
        .select(*TRACK_COLUMNS)
    )


def merge_batch(spark: SparkSession, catalogue_path: str, batch: DataFrame, max_files: int | None = None) -> int:
    """Merge one batch into the catalogue; returns the current snapshot number.

    A batch that improves nothing (a replay, or rows already beaten) writes
    no snapshot at all.
    """
    checkpoint_dir(spark)
    create_catalogue(spark, catalogue_path)
    versions = snapshot_versions(spark, catalogue_path)
    current = read_catalogue(spark, catalogue_path)
    changes = improving_rows(current, batch).checkpoint(eager=True)
    if changes.isEmpty():
        return versions[-1]
    target = versions[-1] + 1
    result = merged(current, changes)
    if max_files:
        result = result.coalesce(max_files)
    result.write.mode("overwrite").parquet(_snapshot_path(catalogue_path, target))
    return target
