"""Invariants that hold on any input, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from compare import data_root
from tracklab.operators import cleaning, graph, profiling
from tracklab.plans import reports
from tracklab.sources.tables import read_track_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_frequencies_sum_to_rows(spark, folder):
    rows = read_track_rows(spark, folder)
    n = rows.count()
    for c in ("danceability", "energy", "album_name", "duration_ms"):
        assert profiling.frequency(rows, c).agg(F.sum("count")).first()[0] == n


def test_band_counts_sum(spark, folder):
    summary = reports.artist_summary(spark, folder)
    bad = summary.filter(F.col("bucket_HI") + F.col("bucket_MID") + F.col("bucket_LO") != F.col("track_count"))
    assert bad.count() == 0


def test_r2_is_squared_correlation(spark, folder):
    corr = {r.feature: r.pearson_corr for r in reports.feature_correlations(spark, folder).collect()}
    for r in reports.feature_regressions(spark, folder).collect():
        if r.r2 is not None and corr[r.feature] is not None:
            assert r.r2 == pytest.approx(corr[r.feature] ** 2, rel=1e-9)


def test_degrees_sum_to_edges(spark, folder):
    e = graph.edges(read_track_rows(spark, folder))
    assert graph.artist_degrees(e).agg(F.sum("degree")).first()[0] == e.count()


def test_genre_bands_sum_to_genre_tracks(spark, folder):
    bands = reports.genre_band_counts(spark, folder).groupBy("genre").agg(F.sum("num_tracks").alias("n"))
    deduped = cleaning.dedup_tracks(cleaning.clean_tracks(read_track_rows(spark, folder)))
    per_genre = (
        deduped.withColumn("genre", F.lower(F.btrim("track_genre", F.lit(" "))))
        .filter("genre IS NOT NULL AND genre <> ''")
        .groupBy("genre")
        .count()
    )
    assert bands.join(per_genre, "genre").filter("n <> count").count() == 0


def test_approx_degrees_within_bound(spark, folder):
    exact = graph.artist_degrees(graph.edges(read_track_rows(spark, folder)))
    approx = graph.approx_artist_degrees(read_track_rows(spark, folder))
    joined = exact.join(approx, "artist", "full_outer")
    assert joined.filter("degree IS NULL OR degree_estimate IS NULL").count() == 0
    off = joined.filter(F.abs(F.col("degree") - F.col("degree_estimate")) > F.greatest(F.lit(1.0), 0.05 * F.col("degree")))
    assert off.count() == 0


def test_approx_medians_within_rank_bound(spark, folder):
    from tracklab.plans import graph_reports as G

    exact = {r.artist: r for r in G.cluster_outcomes(spark, folder).collect()}
    approx = {r.artist: r for r in G.approx_cluster_medians(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    kept = graph.thresholded_edges(graph.edges(read_track_rows(spark, folder)))
    lookup = G._lookup(spark, folder)
    values = {}
    for r in graph.matched_outcomes(kept, lookup).collect():
        values.setdefault(r.artist, []).append(r.energy)
    for artist, a in approx.items():
        e = exact[artist]
        assert a["count"] == e["count"] and a.mean_energy == pytest.approx(e.mean_energy)
        vs = sorted(values[artist])
        n = len(vs)
        middle = (n + 1) // 2
        slack = max(1, int(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(vs) if v == a.median_energy]
        assert ranks and min(abs(r - middle) for r in ranks) <= slack


def test_approx_quantiles_within_rank_bound(spark, folder):
    cleaned = cleaning.clean_tracks(read_track_rows(spark, folder))
    got = {r.column_name: r for r in reports.approx_feature_quantiles(spark, folder).collect()}
    for col, r in got.items():
        vals = sorted(
            x[0] for x in cleaned.select(F.col(col).cast("double")).collect() if x[0] is not None and x[0] == x[0]
        )
        assert r.n == len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, int(0.01 * len(vals)))
