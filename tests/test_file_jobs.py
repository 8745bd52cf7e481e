"""Jobs over delivered files with columns in any order; all files here are made up for the tests."""

from __future__ import annotations

import glob

import pytest

from compare import data_root, duck, rows_equal
from tracklab.operators import lines as L
from tracklab.plans.file_jobs import FILE_GATE_JOB_SQL, csv_files_report, file_gate_job
from tracklab.schema import FEATURES, TRACK_COLUMNS
from tracklab.session import output_root
from tracklab.sources.csv_files import scan_csv_files
from tracklab.sources.intermediate import saved

VALUES = {c: "0.5" for c in FEATURES} | {
    "row_id": "7", "artists": "Ann;Bo", "album_name": '"Hits, vol. ""1"""', "track_name": "Song", "popularity": "30",
    "duration_ms": "6e4", "explicit": "True", "key": "1", "mode": "0", "time_signature": "4", "track_genre": "pop",
}


def record(columns, **values):
    return ",".join((VALUES | values).get(c, "?") for c in columns)


def header(columns):
    return ",".join("" if c == "row_id" else c for c in columns)


@pytest.fixture
def files(tmp_path):
    """Files in the usual order, reordered with an unknown and a repeated column, and without a needed column."""
    reordered = ["artists", "danceability", *reversed(TRACK_COLUMNS), "mood"]
    without = [c for c in TRACK_COLUMNS if c != "tempo"]
    contents = {
        "b.csv": [header(TRACK_COLUMNS) + "\r", record(TRACK_COLUMNS, track_id="t1", popularity="90") + "\r", record(TRACK_COLUMNS, track_id="t2"), "a,b", ""],
        "a.csv": [header(reordered), record(reordered, track_id="t1", tempo="100"), record(reordered, track_id="t1"), record(reordered, track_id="t3", energy="high")],
        "c.csv": [header(without), record(without, track_id="t9")],
    }
    for name, rows in contents.items():
        (tmp_path / f"file_name={name}").mkdir()
        (tmp_path / f"file_name={name}" / "part.csv").write_text("\n".join(rows) + "\n", newline="")
    return str(tmp_path)


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    (tmp_path / "file_name=x").mkdir()
    (tmp_path / "file_name=x" / "part.csv").write_text("".join(f"line {i}\n" for i in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = scan_csv_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["line_no"] for r in rows) == list(range(1, 5001))
    assert all(r["line"] == f"line {r['line_no']}" and r["file_name"] == "x" for r in rows)


def test_report_finds_columns_by_header(spark, files):
    for _ in range(2):  # a rerun replaces everything
        kpis = csv_files_report(spark, files).collect()
    # t1 comes from a.csv, the first file, though b.csv has it too.
    assert [(r["popularity_bucket"], r["num_tracks"], r["avg_tempo"]) for r in kpis] == [("20-39", 2, (100 + 0.5) / 2)]
    root = f"{output_root(spark)}/csv_files_report"
    cleaned = spark.read.parquet(f"{root}/clean_tracks").collect()
    assert sorted((r["file_name"], r["line_no"], r["track_id"], r["album_name"], r["duration_ms"]) for r in cleaned) == [
        ("a.csv", 2, "t1", 'Hits, vol. "1"', 60000), ("a.csv", 3, "t1", 'Hits, vol. "1"', 60000),
        ("b.csv", 2, "t1", 'Hits, vol. "1"', 60000), ("b.csv", 3, "t2", 'Hits, vol. "1"', 60000),
    ]
    quarantine = spark.read.parquet(f"{root}/quarantine").collect()
    assert sorted(tuple(r) for r in quarantine) == [("a.csv", 4, "bad_energy"), ("b.csv", 4, "field_count"), ("b.csv", 5, "field_count")]
    assert [r["file_name"] for r in spark.read.parquet(f"{root}/refused_files").collect()] == ["c.csv"]
    by_band = spark.read.parquet(f"{root}/popularity_kpis_by_band").collect()
    assert [(r["popularity_bucket"], r["num_tracks"]) for r in by_band] == [("20-39", 2)]
    assert {r["artist"]: r["num_tracks"] for r in spark.read.parquet(f"{root}/artist_stats").collect()} == {"Ann": 4, "Bo": 4}
    assert len(glob.glob(f"{root}/popularity_kpis/*.parquet")) <= 4
    owners = {}
    for path in glob.glob(f"{root}/clean_tracks/*.parquet"):
        for r in spark.read.parquet(path).select("track_id").distinct().collect():
            owners.setdefault(r["track_id"], []).append(path)
    assert all(len(x) == 1 for x in owners.values())


def test_parsing_by_header_equals_parsing_by_position(spark):
    lines = spark.read.parquet(f"{data_root()}/odd/track_lines.parquet").select("line_id", "file_name", "line_no", "line")
    data = lines.filter("line_no > 1")
    got = saved(L.parse_by_header(data, L.file_headers(lines)), "parsed")
    want = saved(L.parse_track_lines(data), "parsed")
    for one, other in ((got, want), (want, got)):
        assert one.select("line_id", "_bad").exceptAll(other.select("line_id", "_bad")).count() == 0
        assert one.filter("_bad is null").exceptAll(other.filter("_bad is null")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_file_gate_equals_sql(spark, name):
    folder = f"{data_root()}/{name}"
    got = file_gate_job(spark, folder)
    rows_equal(got.collect(), duck(folder).execute(FILE_GATE_JOB_SQL).fetchall())
    root = f"{output_root(spark)}/file_gate"
    removed, passed = got.selectExpr("sum(removed)", "sum(passed)").first()
    assert spark.read.parquet(f"{root}/reject_log").count() == removed
    assert spark.read.parquet(f"{root}/passed_lines").count() == passed


def test_file_gate_by_header(spark, tmp_path):
    rows = [
        ("a", 1, "popularity,artists,\"track_id\",track_name,duration_ms,popularity"),
        ("a", 2, "0,Ann,t1,Song,6e4,5"), ("a", 3, "5,Ann,t1,Song,6e4,0"), ("a", 4, "5,,t1,Song,1,5"), ("a", 5, "5,Ann,t1,Song,-1,5"), ("a", 6, "5,Ann"),
        ("b", 1, "track_id,artists"), ("b", 2, "t1,Ann"), ("c", 2, "t1,Ann"),
    ]
    table = spark.createDataFrame([(i, f, n, t) for i, (f, n, t) in enumerate(rows)], "line_id long, file_name string, line_no int, line string")
    for landed in ("2026-01-02", "2026-01-01"):  # the second delivery repeats the first
        table.selectExpr("line_id", "file_name", "line_no", f"timestamp'{landed}' as landed_at", "line").write.mode("append").parquet(f"{tmp_path}/track_lines.parquet")
    got = sorted(tuple(r) for r in file_gate_job(spark, str(tmp_path)).collect())
    assert got == [("a", True, 1, 4, 1, 1, 1, 1), ("b", False, *[None] * 6), ("c", False, *[None] * 6)]
    log = spark.read.parquet(f"{output_root(spark)}/file_gate/reject_log").collect()
    assert sorted(tuple(r) for r in log) == [
        ("a", 3, "popularity", None), ("a", 4, "empty_key", None), ("a", 5, "duration", "-1"), ("a", 6, "field_count", "2"),
    ]


def test_carriage_return_after_the_header(spark):
    line = header(TRACK_COLUMNS) + "\r"
    lines = spark.createDataFrame([(1, "a", 1, line)], "line_id long, file_name string, line_no int, line string")
    assert [tuple(r) for r in L.header_validation(lines).collect()] == [("a", 21, 0, True)]
