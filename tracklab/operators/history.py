"""The popularity history of every track, corrected when files arrive late.

Two tables grow side by side, one folder for each update.  ``readings`` holds what each
file says of a track.  ``versions`` holds the whole history of every track that the
update touched; a track's newest update counts.  So an update writes only tracks that
it changes, and a late file, which may split or join earlier versions, needs nothing
special.  An update counts once Spark has marked its ``versions`` folder as complete,
so one that stopped half-way is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.operators.catalogue import snapshot_versions
from tracklab.sources.intermediate import saved

READINGS = "track_id string, file_name string, line_no int, popularity int"
VERSIONS = (
    "track_id string, version int, popularity int, first_file string, last_file string, n_files long, is_current boolean"
)


def _updates(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    """Rows of all complete updates, with the update's number."""
    folders = [f"{path}/{table}/v{n:08d}" for n in snapshot_versions(spark, f"{path}/versions")]
    if not folders:
        return spark.createDataFrame([], f"{schema}, update int")
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/v(\d{8})/[^/]*$", 1).cast("int")
    return spark.read.schema(schema).parquet(*folders).withColumn("update", number)


def last_readings(readings: DataFrame) -> DataFrame:
    """One reading for each track and file: the one from the highest line."""
    last = F.max_by("popularity", "line_no").alias("popularity")
    return readings.groupBy("track_id", "file_name").agg(F.max("line_no").alias("line_no"), last)


def popularity_versions(readings: DataFrame) -> DataFrame:
    """Runs of equal popularity in the order of file names; NULL equals NULL."""
    by_file = Window.partitionBy("track_id").orderBy("file_name")
    changed = F.lag("file_name").over(by_file).isNull() | ~F.lag("popularity").over(by_file).eqNullSafe(F.col("popularity"))
    runs = readings.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_file).cast("int"))
    versions = runs.groupBy("track_id", "version").agg(
        F.max("popularity").alias("popularity"), F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
        F.count("*").alias("n_files"),
    )
    return versions.withColumn("is_current", F.col("version") == F.max("version").over(Window.partitionBy("track_id")))


def update_history(spark: SparkSession, path: str, rows: DataFrame) -> int:
    """Add track rows with ``file_name`` and ``line_no`` to the history at ``path``.

    Files may come in any order, in parts and repeatedly.  Rows without a track id
    are left out.  Returns the number of tracks whose readings changed; if
    there are none, nothing is written.
    """
    fresh = last_readings(rows.filter("track_id is not null").select("track_id", "file_name", "line_no", "popularity"))
    known = last_readings(_updates(spark, path, "readings", READINGS))
    seen = known.select("track_id", "file_name", F.col("line_no").alias("seen"))
    changes = saved(
        fresh.join(seen, ["track_id", "file_name"], "left").filter("seen is null or line_no > seen").drop("seen"), "new-readings"
    )
    touched = saved(changes.select("track_id").distinct(), "touched-tracks")
    count = touched.count()
    if count:
        number = max(snapshot_versions(spark, f"{path}/versions"), default=0) + 1
        readings = last_readings(known.join(touched, "track_id", "left_semi").unionByName(changes))
        changes.write.mode("overwrite").parquet(f"{path}/readings/v{number:08d}")
        popularity_versions(readings).write.mode("overwrite").parquet(f"{path}/versions/v{number:08d}")
    return count


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of every track, as the last update of the track left them."""
    versions = _updates(spark, path, "versions", VERSIONS)
    newest = F.max("update").over(Window.partitionBy("track_id"))
    return versions.withColumn("newest", newest).filter("update = newest").drop("update", "newest")
