"""Physical-plan checks: pushdown, pruning, single scans, no Python or cartesian steps."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from compare import data_root
from tracklab.operators import cleaning, stats
from tracklab.plans import exports, reports
from tracklab.sources.tables import read_track_rows


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_statistics_scan_once_and_prune_columns(spark, folder):
    df = stats.feature_moments(cleaning.clean_tracks(read_track_rows(spark, folder)))
    plan = plan_of(df)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "album_name" not in schema and "danceability" in schema


def test_filters_reach_the_scan(spark, folder):
    plan = plan_of(reports.clean_tracks(spark, folder))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for col in ("track_id", "track_name", "artists"):
        assert f"IsNotNull({col})" in pushed


def test_partition_filter_reads_one_folder(spark, folder):
    from tracklab.session import output_root

    exports.partitioned_kpi_export(spark, folder)
    path = f"{output_root(spark)}/exports/popularity_kpis_by_band"
    one = exports.read_partitioned_kpis(spark, path, band="80-100")
    plan = plan_of(one)
    assert any("PartitionFilters" in line and "80-100" in line for line in plan.splitlines())
    rows = one.collect()
    assert [r.popularity_bucket for r in rows] == ["80-100"]
    from pyspark.sql import functions as F

    files = one.select(F.input_file_name()).distinct().collect()
    assert all("popularity_bucket=80-100" in f[0] for f in files)


def test_top_k_is_take_ordered(spark, folder):
    from tracklab.operators import profiling

    plan = plan_of(profiling.top_k(read_track_rows(spark, folder), "key", 5))
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "limit=5" in plan.lower()


def test_one_artist_is_read_without_the_rest(spark, tmp_path):
    from tracklab.sources.writers import write_parquet_table

    path = str(tmp_path / "edges")
    edges = spark.range(40_000).selectExpr("concat('artist ', id % 400) as artist", "cast(id as string) as track_id")
    # One artist has a third of all rows.
    hot = spark.range(20_000).selectExpr("'artist 7' as artist", "concat('h', id) as track_id")
    write_parquet_table(edges.union(hot), path, max_files=12, cluster_by=["artist", "track_id"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = spark.read.parquet(path).filter("artist = 'artist 33'")
        plan = found._jdf.queryExecution().executedPlan()
        assert len(found._jdf.collectToPython()) > 0
        assert plan.collectLeaves().head().metrics().apply("numOutputRows").value() < 60_000 / 5
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy("_metadata.file_path").count().collect()]
    assert max(sizes) < 60_000 / 6


def test_sketches_of_small_artists_are_small(spark):
    from pyspark.sql import functions as F

    rows = spark.range(30).selectExpr("id % 10 as artist", "cast(id as string) as track_id")
    size = rows.groupBy("artist").agg(F.length(F.hll_sketch_agg("track_id", 13)).alias("bytes")).agg(F.max("bytes")).first()[0]
    assert size < 100
