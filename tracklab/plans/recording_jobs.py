"""The catalogue with one entry for each recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklab.operators.cleaning import clean_tracks, dedup_tracks
from tracklab.operators.recordings import recordings
from tracklab.plans.outputs import Outputs
from tracklab.plans.reports import DEDUP_TRACKS_SQL
from tracklab.sources.intermediate import saved
from tracklab.sources.tables import read_track_rows


def recordings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases of one recording under different track ids; return each track's recording.

    Writes which recording each track belongs to, and a catalogue with the first track
    of each recording.
    """
    out = Outputs(spark, "recordings")
    tracks = saved(dedup_tracks(clean_tracks(read_track_rows(spark, data_dir))), "tracks")
    members = out.parquet("members", recordings(tracks))
    out.parquet("catalogue", tracks.join(members.filter("track_id = recording_id").select("track_id"), "track_id", "left_semi"))
    return members


# Tracks of one song in order of length; a gap of over two seconds starts a new recording.
RECORDINGS_JOB_SQL = rf"""WITH t AS ({DEDUP_TRACKS_SQL}),
k AS (SELECT track_id, row_id, duration_ms AS d, lower(track_name) AS title,
    list_sort(list_distinct(list_filter(list_transform(string_split(artists, ';'), lambda x: trim(x, ' ' || chr(9))), lambda x: x <> ''))) AS a FROM t),
m AS (SELECT *, coalesce(len(a) > 0 AND regexp_matches(title, '[^ \t\r\n\x0B\f]') AND d > 0, false) AS known FROM k),
g AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY a, title ORDER BY d, row_id) > 2000 THEN 1 ELSE 0 END AS gap FROM m WHERE known),
n AS (SELECT *, sum(gap) OVER (PARTITION BY a, title ORDER BY d, row_id) AS number FROM g)
SELECT track_id, first_value(track_id) OVER (PARTITION BY a, title, number ORDER BY row_id) AS recording_id,
  count(*) OVER (PARTITION BY a, title, number) AS n_tracks FROM n
UNION ALL SELECT track_id, track_id, 1 FROM m WHERE NOT known"""
