"""Streams over landed files: exactly-once results across a stop and restart.

The delivered lines are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from tracklab.schema import TRACK_COLUMNS
from tracklab.streaming import delivered

HEADER = "," + ",".join(TRACK_COLUMNS[1:])


def record(row_id, track_id, artists, genre, pop=50, dur=1000):
    return f"{row_id},{track_id},{artists},alb,name,{pop},{dur},False,0.5,0.5,1,-5,1,0.05,0.1,0,0.1,0.5,120,4,{genre}"


FILES = [
    ("f1.csv", "2026-01-05 00:00:00", [HEADER, record(0, "t0", "A;B", "Pop"), record(1, "t1", "A", " pop ")]),
    ("f2.csv", "2026-01-06 00:00:00", [HEADER, record(2, "t2", "C", "rock", pop=0), "broken,line"]),
    # A redelivery of f1 lands later with new line ids.
    ("f1.csv", "2026-01-07 00:00:00", [HEADER, record(0, "t0", "A;B", "Pop"), record(1, "t1", "A", " pop ")]),
    ("f3.csv", "2026-01-08 00:00:00", [HEADER, record(3, "t0", "A", "jazz"), record(4, "t3", "\tB ; ;", "")]),
]


def land(spark, landing, upto, start=0):
    line_id = 1000 * start
    for i, (name, ts, lines) in enumerate(FILES[start:upto], start=start):
        rows = []
        for n, text in enumerate(lines, start=1):
            rows.append((line_id, name, n, ts, text))
            line_id += 1
        df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, landed_at string, line string")
        df = df.selectExpr("line_id", "file_name", "line_no", "CAST(landed_at AS timestamp) AS landed_at", "line")
        df.coalesce(1).write.parquet(f"{landing}/_d{i}")
        part = [p for p in os.listdir(f"{landing}/_d{i}") if p.endswith(".parquet")][0]
        os.link(f"{landing}/_d{i}/{part}", f"{landing}/delivery-{i}.parquet")


def fresh():
    base = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(base + "/landing")
    return base + "/landing", base + "/out", base + "/ckpt"


def test_quality_gate_resumes_without_loss_or_duplicates(spark):
    landing, out, ckpt = fresh()
    land(spark, landing, 2)
    delivered.run_quality_gate(spark, landing, out, ckpt, 1)
    land(spark, landing, 4, start=2)
    delivered.run_quality_gate(spark, landing, out, ckpt, 1)
    delivered.run_quality_gate(spark, landing, out, ckpt, 1)
    passed = sorted((r.file_name, r.line_no, r.row_id) for r in delivered.quality_gate_result(spark, out).collect())
    assert passed == [("f1.csv", 2, 0), ("f1.csv", 3, 1), ("f3.csv", 2, 3), ("f3.csv", 3, 4)]
    rejects = sorted((r.file_name, r.reason) for r in delivered.quality_gate_rejects(spark, out).collect())
    assert rejects == [("f2.csv", "malformed"), ("f2.csv", "popularity")]


def test_running_counts_after_restart(spark):
    landing, out, ckpt = fresh()
    land(spark, landing, 3)
    delivered.run_genre_counts(spark, landing, out, ckpt, 1)
    land(spark, landing, 4, start=3)
    delivered.run_genre_counts(spark, landing, out, ckpt, 1)
    got = {r.genre: r["count"] for r in delivered.latest_counts(spark, out, "genre", "count").collect()}
    assert got == {"pop": 2, "rock": 1, "jazz": 1}

    landing, out, ckpt = fresh()
    land(spark, landing, 2)
    delivered.run_artist_degrees(spark, landing, out, ckpt, 1)
    land(spark, landing, 4, start=2)
    delivered.run_artist_degrees(spark, landing, out, ckpt, 1)
    got = {r.artist: r.degree for r in delivered.latest_counts(spark, out, "artist", "degree").collect()}
    assert got == {"A": 2, "B": 2, "C": 1}


def test_continuous_run_picks_up_new_files(spark):
    landing, out, ckpt = fresh()
    land(spark, landing, 1)
    query = delivered.run_genre_counts(spark, landing, out, ckpt, 1, every="1 second")
    try:
        query.processAllAvailable()
        land(spark, landing, 4, start=1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.genre: r["count"] for r in delivered.latest_counts(spark, out, "genre", "count").collect()}
    assert got == {"pop": 2, "rock": 1, "jazz": 1}
