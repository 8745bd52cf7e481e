"""Tracks that are releases of one recording under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.sources.intermediate import saved

# Two releases of a recording differ in length by at most this many milliseconds.
MOST_APART = 2000


def recordings(tracks: DataFrame) -> DataFrame:
    """``track_id``, ``recording_id`` and ``n_tracks`` for each track.

    Tracks match if they credit the same artists (in any order), have the same title
    but for case, and are about equally long; chains of matches make a recording.  It
    is named by its track with the lowest ``row_id``.  A track without artists, title
    or length is a recording of its own.

    Tracks of one title whose lengths fall into the same step all match, so only steps
    are put in order to find the gaps between recordings.  A title has a bounded number
    of steps, however many tracks it has.
    """
    names = F.transform(F.split("artists", ";"), lambda x: F.btrim(x, F.lit(" \t")))
    length = F.col("duration_ms").cast("long")
    keyed = tracks.select(
        "track_id",
        "row_id",
        F.array_sort(F.array_distinct(F.filter(names, lambda x: x != ""))).alias("credited"),
        F.lower("track_name").alias("title"),
        length.alias("length"),
        F.floor(length / (MOST_APART + 1)).alias("step"),
    )
    known = F.coalesce((F.size("credited") > 0) & F.col("title").rlike(r"\S") & (F.col("length") > 0), F.lit(False))

    song, key = ["credited", "title"], ["credited", "title", "step"]
    steps = keyed.filter(known).groupBy(*key).agg(
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.min(F.struct("row_id", "track_id")).alias("first"),
        F.count("*").alias("n"),
    )
    by_length = Window.partitionBy(*song).orderBy("step")
    gap = F.col("shortest") - F.lag("longest").over(by_length) > MOST_APART
    numbered = steps.withColumn("gap", F.when(gap, 1).otherwise(0)).withColumn("number", F.sum("gap").over(by_length))
    recording = Window.partitionBy(*song, "number")
    named = numbered.select(
        *key, F.min("first").over(recording)["track_id"].alias("recording_id"), F.sum("n").over(recording).alias("n_tracks")
    )
    # Most tracks stand alone; Spark can split a song with very many tracks in a join with a saved table.
    shared = saved(named.filter("n_tracks > 1"), "shared-recordings")
    found = keyed.filter(known).join(shared, key, "left").select("track_id", "recording_id", "n_tracks")
    alone = keyed.filter(~known).select("track_id", F.lit(None).cast("string").alias("recording_id"), F.lit(None).cast("long").alias("n_tracks"))
    return found.union(alone).select(
        "track_id", F.coalesce("recording_id", "track_id").alias("recording_id"), F.coalesce("n_tracks", F.lit(1)).alias("n_tracks")
    )
