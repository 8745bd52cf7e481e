"""Comparing the catalogue with what was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.operators.changes import table_changes
from tracklab.operators.cleaning import dedup_tracks
from tracklab.plans.ingest import parsed_good_rows
from tracklab.plans.outputs import Outputs
from tracklab.schema import TRACK_COLUMNS
from tracklab.sources.intermediate import saved
from tracklab.sources.tables import read_track_lines, read_track_rows

COMPARED = [c for c in TRACK_COLUMNS if c not in ("row_id", "track_id")]


def latest_delivered(rows: DataFrame) -> DataFrame:
    """Of each track's delivered rows, the last one of the last file."""
    latest = Window.partitionBy("track_id").orderBy(F.desc("file_name"), F.desc("line_no"))
    return rows.filter("track_id is not null").withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn")


def catalogue_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what the delivered files would change in the catalogue; return each track's changes.

    Writes the changes, the number of tracks for each status, and for each column the
    number of tracks in which it differs.
    """
    out = Outputs(spark, "catalogue_changes")
    current = dedup_tracks(read_track_rows(spark, data_dir).filter("track_id <> ''"))
    delivered = latest_delivered(saved(parsed_good_rows(read_track_lines(spark, data_dir)), "delivered-rows"))
    changes = out.parquet("changes", table_changes(current, delivered, "track_id", COMPARED))
    columns = changes.select(F.explode("changed_columns").alias("column"))
    out.run_chains(
        lambda: out.parquet("tracks_by_status", changes.groupBy("status").agg(F.count("*").alias("n_tracks")), max_files=1),
        lambda: out.parquet("tracks_by_column", columns.groupBy("column").agg(F.count("*").alias("n_tracks")), max_files=1),
    )
    return changes
