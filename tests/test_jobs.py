"""Jobs write every output once: counts equal the reports, reruns replace."""

from __future__ import annotations

import glob
import os

import pytest

from compare import data_root
from tracklab.plans import graph_reports as G
from tracklab.plans import jobs
from tracklab.plans import reports as R
from tracklab.session import output_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def counts(df):
    return {r.output: r.rows for r in df.collect()}


def test_feature_report_job(spark, folder):
    first = counts(jobs.feature_report_job(spark, folder))
    assert set(first) == {
        "popularity_kpis", "popularity_kpis_by_band", "artist_stats", "feature_correlations",
        "feature_regressions", "scatter_points", "trend_lines",
    }
    assert first["popularity_kpis"] == first["popularity_kpis_by_band"] == R.popularity_kpis(spark, folder).count()
    assert first["artist_stats"] == R.artist_stats(spark, folder).count()
    assert first["scatter_points"] == R.scatter_points(spark, folder).count()
    assert first["trend_lines"] == R.trend_lines(spark, folder).count()
    root = f"{output_root(spark)}/feature_report"
    assert len(glob.glob(f"{root}/artist_stats/*.parquet")) <= 4
    assert len(glob.glob(f"{root}/popularity_kpis/*.parquet")) <= 4
    assert counts(jobs.feature_report_job(spark, folder)) == first


def test_artist_graph_job(spark, folder):
    first = counts(jobs.artist_graph_job(spark, folder))
    assert first["edges"] == G.edges(spark, folder).count()
    assert first["thresholded_edges"] == G.thresholded_edges(spark, folder).count()
    assert first["cluster_sizes"] == G.cluster_sizes(spark, folder).count()
    assert first["ego_edges"] == G.ego_edges(spark, folder).count()
    assert first["cluster_outcomes"] == G.cluster_outcomes(spark, folder).count()
    assert first["genre_rank_comparison"] == G.genre_rank_comparison(spark, folder).count()
    assert counts(jobs.artist_graph_job(spark, folder)) == first


def test_line_jobs_rerun_replace(spark, folder):
    for job in (jobs.profile_and_gate_job, jobs.frequency_job, jobs.notebook_overview_job):
        first = counts(job(spark, folder))
        assert first and all(v >= 0 for v in first.values())
        assert counts(job(spark, folder)) == first
    overview = counts(jobs.notebook_overview_job(spark, folder))
    assert overview["describe_tracks"] == 14
    assert overview["top_danceability"] == 50 and overview["top_genres"] == 50


def test_command_line_finds_jobs_and_reports():
    from tracklab.__main__ import find

    assert find("artist_graph_job") is jobs.artist_graph_job
    assert find("popularity_kpis") is R.popularity_kpis
    try:
        find("no_such_report")
    except SystemExit as err:
        assert "no_such_report" in str(err)
    else:
        raise AssertionError("unknown name accepted")


def test_command_line_runs_a_report(tmp_path):
    import subprocess
    import sys

    small = os.path.join(data_root(), "sf0.001")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    result = subprocess.run(
        [sys.executable, "-m", "tracklab", "popularity_kpis", small, "--output-dir", str(tmp_path), "--show", "10"],
        capture_output=True,
        text=True,
        timeout=600,
        env=env,
        check=False,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "popularity_bucket" in result.stdout and "80-100" in result.stdout


def test_fields_are_found_by_the_names_in_each_header(spark):
    """Two invented files with the same row, one with its columns in reverse order."""
    from tracklab.operators.lines import named_track_rows
    from tracklab.schema import TRACK_COLUMNS

    names = ["", *TRACK_COLUMNS[1:]]
    values = ["7", "id1", "artist", "album", "name", "50", "1000", "True", *[str(i) for i in range(8, 20)], "genre"]
    data = [(1, "a", 1, names), (2, "a", 2, values), (3, "b", 1, names[::-1]), (4, "b", 2, values[::-1])]
    lines = spark.createDataFrame([(i, f, n, ",".join(x)) for i, f, n, x in data], "line_id long, file_name string, line_no int, line string")
    first, second = named_track_rows(lines, lines).select(*TRACK_COLUMNS).collect()
    assert first == second and (first.row_id, first.track_id, first.popularity, first.track_genre) == (7, "id1", 50, "genre")
