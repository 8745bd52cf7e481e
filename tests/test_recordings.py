"""Releases of one recording; the small table is made up for the test."""

from __future__ import annotations

import pytest

from compare import data_root, duck, rows_equal
from tracklab.operators.recordings import recordings
from tracklab.plans.recording_jobs import RECORDINGS_JOB_SQL, recordings_job
from tracklab.session import output_root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recordings_match_sql(spark, name):
    folder = f"{data_root()}/{name}"
    got = recordings_job(spark, folder).collect()
    rows_equal([tuple(r) for r in got], duck(folder).execute(RECORDINGS_JOB_SQL).fetchall())
    catalogue = spark.read.parquet(f"{output_root(spark)}/recordings/catalogue")
    assert {r["track_id"] for r in catalogue.collect()} == {r["recording_id"] for r in got}
    assert "tempo" in catalogue.columns and catalogue.count() == len({r["recording_id"] for r in got})


def test_which_tracks_match(spark):
    rows = [
        ("a", 9, "X;Y", "Song", 100_000),
        ("b", 2, "Y; X;;X", "SONG", 102_000),
        ("c", 3, "X;Y", "song", 104_000),  # linked with a through b
        ("d", 4, "X;Y", "song", 106_001),
        ("e", 5, "X", "song", 100_000),
        ("f", 6, " ;\t", "song", 100_000),
        ("g", 7, ";", "song", 100_000),
        ("h", 8, "X", "\t", 100_000),
        ("i", 1, "X", "\t", 100_000),
        ("j", 10, "X", "song", None),
        ("k", 11, "X", "song", 0),
        ("l", 12, "X", "song", 0),
        ("m", 13, "X", None, 5),
    ]
    table = spark.createDataFrame(rows, "track_id string, row_id long, artists string, track_name string, duration_ms int")
    got = {r["track_id"]: (r["recording_id"], r["n_tracks"]) for r in recordings(table).collect()}
    assert got == {x[0]: (x[0], 1) for x in rows} | {x: ("b", 3) for x in "abc"}
    assert recordings(table.limit(0)).count() == 0


def test_many_lengths_of_one_title(spark):
    """Lengths that follow each other closely are one recording, however long the chain."""
    table = spark.range(5000).selectExpr(
        "cast(id as string) as track_id", "id as row_id", "'X' as artists", "'song' as track_name", "cast(1 + id * 1999 + if(id >= 3000, 5, 0) as int) as duration_ms"
    )
    got = {(r["recording_id"], r["n_tracks"]) for r in recordings(table).collect()}
    assert got == {("0", 3000), ("3000", 2000)}
