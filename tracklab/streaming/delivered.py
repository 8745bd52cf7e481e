"""Streams over delivered lines: quality gate, genre counts, artist degrees.

Delivered lines arrive as Parquet files in a landing folder and are read
with the file source, oldest file first, so late files are processed when
they land and never dropped (no watermark discards them).  Lines equal in
(file_name, line_no) count once across the whole stream: a streaming
``dropDuplicates`` keeps the seen keys as checkpointed state.

Sinks use ``foreachBatch`` and write each micro-batch to a folder named by
its batch id in overwrite mode.  A batch replayed after a failure rewrites
its own folder, so with the checkpointed offsets and state every line is
emitted exactly once.  For large state, run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.operators.cleaning import credited_artists
from tracklab.operators.lines import parse_track_lines
from tracklab.operators.quality import gate_reason
from tracklab.schema import LINES_SCHEMA, TRACK_COLUMNS

PASSED_COLUMNS = TRACK_COLUMNS + ["file_name", "line_no"]

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is set.

    The dedup state of delivered lines grows with every line ever seen;
    RocksDB keeps it off the JVM heap.  A query keeps the provider it
    started with, so call this before the first run of a checkpoint.
    """
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def delivered_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered lines from Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def unique_data_lines(stream: DataFrame) -> DataFrame:
    """Data lines (not headers), each (file_name, line_no) once across the stream."""
    return stream.filter(F.col("line_no") > 1).dropDuplicates(["file_name", "line_no"])


def gated_lines(stream: DataFrame) -> DataFrame:
    """Parsed lines with ``outcome``: NULL when passed, else the reject reason."""
    parsed = parse_track_lines(unique_data_lines(stream))
    outcome = F.when(F.col("_bad").isNotNull(), F.lit("malformed")).otherwise(gate_reason())
    return parsed.withColumn("outcome", outcome)


def good_rows(stream: DataFrame) -> DataFrame:
    """Well-formed parsed rows, each delivered line once."""
    return parse_track_lines(unique_data_lines(stream)).filter(F.col("_bad").isNull())


def _batch_writer(out_dir: str, split):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, part in split(batch).items():
                part.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def _run(query_builder, checkpoint: str, every: str | None = None):
    """Start the query from ``checkpoint``.

    By default it processes every file landed so far and stops (a scheduled
    run).  With ``every`` (for example ``"1 minute"``) it keeps running and
    picks up new files at that interval; the caller stops the returned query.
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_quality_gate(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Process every landed file not yet seen: passed rows and rejects to ``out_dir``.

    Passed rows go to ``out_dir/passed``; malformed lines and gate rejects
    go to ``out_dir/rejects`` with ``line_id`` and ``reason``.
    """
    gated = gated_lines(delivered_lines(spark, landing_dir, max_files_per_trigger))

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "passed": batch.filter(F.col("outcome").isNull()).select(*PASSED_COLUMNS),
            "rejects": batch.filter(F.col("outcome").isNotNull()).select(
                "line_id", "file_name", "line_no", F.col("outcome").alias("reason")
            ),
        }

    return _run(gated.writeStream.foreachBatch(_batch_writer(out_dir, split)), checkpoint, every)


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All batch folders of one sink, without the batch column."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch=*").select(*columns)


def quality_gate_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every passed row written so far."""
    return read_batches(spark, f"{out_dir}/passed", PASSED_COLUMNS)


def quality_gate_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every malformed or rejected line written so far, with its reason."""
    return read_batches(spark, f"{out_dir}/rejects", ["line_id", "file_name", "line_no", "reason"])


def _run_running_counts(counts: DataFrame, out_dir: str, checkpoint: str, every: str | None):
    def split(batch: DataFrame) -> dict[str, DataFrame]:
        return {"updates": batch}

    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out_dir, split))
    return _run(writer, checkpoint, every)


def latest_counts(spark: SparkSession, out_dir: str, key: str, value: str) -> DataFrame:
    """Final running counts: per key, the value from the latest batch that updated it."""
    updates = spark.read.option("basePath", f"{out_dir}/updates").parquet(f"{out_dir}/updates/batch=*")
    return updates.groupBy(key).agg(F.max_by(value, "batch").alias(value))


def run_genre_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Running row count per normalised genre (trimmed of spaces, lower-cased)."""
    rows = good_rows(delivered_lines(spark, landing_dir, max_files_per_trigger))
    genre = F.lower(F.btrim(F.col("track_genre"), F.lit(" ")))
    counts = (
        rows.select(genre.alias("genre"))
        .filter(F.col("genre").isNotNull() & (F.col("genre") != ""))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _run_running_counts(counts, out_dir, checkpoint, every)


def run_artist_degrees(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Running number of distinct tracks per credited artist.

    Distinct (artist, track_id) pairs are kept as deduplication state, so a
    pair seen again in a later file is not counted twice.
    """
    rows = good_rows(delivered_lines(spark, landing_dir, max_files_per_trigger))
    usable = rows.filter(F.col("track_id").isNotNull() & (F.col("track_id") != "") & F.col("artists").isNotNull())
    pairs = credited_artists(usable, keep=["track_id"]).select("artist", "track_id").dropDuplicates(
        ["artist", "track_id"]
    )
    degrees = pairs.groupBy("artist").agg(F.count(F.lit(1)).alias("degree"))
    return _run_running_counts(degrees, out_dir, checkpoint, every)
