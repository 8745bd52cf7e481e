"""Boundary cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tracklab.functions.numbers import parse_integer, parse_number
from tracklab.functions.text import normalize_line
from tracklab.operators import cleaning, graph, lines, profiling, stats
from tracklab.schema import TRACK_COLUMNS, TRACK_SCHEMA


def track(**kw):
    base = dict(
        row_id=1, track_id="t1", artists="A", album_name="al", track_name="name", popularity=50,
        duration_ms=1000, explicit=False, danceability=0.5, energy=0.5, key=1, loudness=-5.0, mode=1,
        speechiness=0.05, acousticness=0.1, instrumentalness=0.0, liveness=0.1, valence=0.5, tempo=120.0,
        time_signature=4, track_genre="pop",
    )
    base.update(kw)
    return tuple(base[c] for c in TRACK_COLUMNS)


def tracks(spark, *rows):
    return spark.createDataFrame(list(rows), TRACK_SCHEMA)


def line_df(spark, items):
    return spark.createDataFrame(
        [(i, f, n, l) for i, (f, n, l) in enumerate(items)], "line_id long, file_name string, line_no int, line string"
    )


def test_quoted_comma_filter(spark):
    df = line_df(spark, [("f", 2, 'a,"b,c",d'), ("f", 3, '"a","b"'), ("f", 4, 'a,"b",c')])
    kept = [r.line for r in lines.unquoted_lines(df).collect()]
    assert kept == ['a,"b",c']


def test_normalize_line(spark):
    df = spark.createDataFrame([("  a , b (c) ,[d] ",), ("a,( b)",), ("\ta\t,\r\nb\x0b",)], "line string")
    got = [r[0] for r in df.select(normalize_line("line")).collect()]
    assert got == ["a,b c,d", "a, b", "a,b"]


def test_field_count_check(spark):
    df = line_df(spark, [("f", 1, "h1,h2,h3"), ("f", 2, "a,b"), ("f", 3, "a,b,"), ("f", 4, "a,b,c,d"), ("g", 2, "a,b,c")])
    kept = sorted((r.file_name, r.line_no) for r in lines.consistent_lines(df).collect())
    assert kept == [("f", 1), ("f", 3)]


def test_clean_tracks_rules(spark):
    df = tracks(
        spark,
        track(row_id=1, artists="   "),
        track(row_id=2, track_name="   "),
        track(row_id=3, artists="\tA\t "),
        track(row_id=4, track_id=None),
        track(row_id=5, duration_ms=None),
    )
    out = {r.row_id: r for r in cleaning.clean_tracks(df).collect()}
    assert sorted(out) == [2, 3, 5]
    assert out[2].track_name == ""
    assert out[3].artists == "\tA\t"
    assert out[5].duration_min is None
    assert out[2].duration_min == pytest.approx(1000 / 60000)


def test_number_parsing(spark):
    df = spark.createDataFrame([("2.03e-05",), ("x",), ("12abc",), ("4e1",), ("Infinity",), ("1d",), ("-1",), (".5",)], "t string")
    got = [tuple(r) for r in df.select(parse_number("t"), parse_integer("t", "int")).collect()]
    assert got == [(2.03e-05, None), (None, None), (None, None), (40.0, 40), (None, None), (None, None), (-1.0, -1), (0.5, None)]


def test_explode_keeps_empty_items(spark):
    df = cleaning.clean_tracks(tracks(spark, track(artists="A; B;;A")))
    got = [(r.item_no, r.artist) for r in cleaning.explode_artists(df).orderBy("item_no").collect()]
    assert got == [(1, "A"), (2, "B"), (3, ""), (4, "A")]


def test_album_words(spark):
    df = tracks(
        spark,
        track(row_id=1, album_name="The Night of Night 2", track_genre="g"),
        track(row_id=2, album_name="The Night of Night 2", track_genre="g"),
        track(row_id=3, album_name="Tiësto", track_genre="h"),
    )
    got = sorted(tuple(r) for r in profiling.album_words_by_genre(df).collect())
    assert got == [("g", "night", 2), ("h", "sto", 1), ("h", "ti", 1)]


def test_top_k_cuts_ties_by_value_descending(spark):
    df = spark.createDataFrame([("x",), ("y",)], "v string")
    assert [tuple(r) for r in profiling.top_k(df, "v", 1).collect()] == [(1, "y", 1)]


def test_threshold_is_inclusive(spark):
    rows = [track(row_id=i, track_id=f"a{i}", artists="Fifty") for i in range(50)]
    rows += [track(row_id=100 + i, track_id=f"b{i}", artists="FortyNine") for i in range(49)]
    kept = graph.thresholded_edges(graph.edges(tracks(spark, *rows)))
    assert {r.artist for r in kept.collect()} == {"Fifty"}


def test_cluster_rows_counted_once(spark):
    rows = [track(row_id=i, track_id=f"t{i}", artists="A;B") for i in range(3)]
    df = tracks(spark, *rows)
    kept = graph.thresholded_edges(graph.edges(df), k=1)
    assert graph.cluster_track_rows(df, kept).count() == 3


def test_outcome_lookup_takes_largest_readable(spark):
    raw = spark.createDataFrame(
        [('"t1"', "0.2"), (" t1 ", ' "0.4" '), ("t2", "n/a"), ("", "0.3"), ("t3", "2.1e-04"), ("t4", None)],
        "track_ref string, energy_text string",
    )
    got = sorted(tuple(r) for r in graph.outcome_lookup(raw).collect())
    assert got == [("t1", 0.4), ("t3", 0.00021)]


def test_rank_comparison_full_outer(spark):
    a = spark.createDataFrame([(1, "x", 3), (2, "y", 2), (3, "z", 1)], "rank int, genre string, count long")
    b = spark.createDataFrame([(1, "p", 5), (2, "q", 4)], "rank int, genre string, count long")
    got = [tuple(r) for r in graph.genre_rank_comparison(a, b).collect()]
    assert got[-1] == (3, "z", 1, None, None) and len(got) == 3


def test_median_interpolates(spark):
    kept = spark.createDataFrame([("A", f"t{i}") for i in range(4)], "artist string, track_id string")
    lookup = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate([1.0, 3.0, 4.0, 9.0])], "track_id string, energy double")
    r = graph.cluster_outcomes(kept, lookup).first()
    assert (r["count"], r.mean_energy, r.median_energy) == (4, 4.25, 3.5)


def test_correlation_and_regression_complete_pairs(spark):
    df = tracks(
        spark,
        track(row_id=1, danceability=1.0, popularity=1),
        track(row_id=2, danceability=2.0, popularity=3),
        track(row_id=3, danceability=None, popularity=9),
        track(row_id=4, danceability=4.0, popularity=4),
        track(row_id=5, danceability=float("nan"), popularity=7),
    ).drop("energy")
    corr = {r.feature: r.pearson_corr for r in stats.feature_correlations(df).collect()}
    reg = {r.feature: r for r in stats.feature_regressions(df).collect()}
    assert "energy" not in corr
    assert reg["danceability"].slope == pytest.approx(0.928571, abs=1e-6)
    assert reg["danceability"].intercept == pytest.approx(0.5)
    assert reg["danceability"].r2 == pytest.approx(0.862245, abs=1e-6)
    assert corr["danceability"] ** 2 == pytest.approx(reg["danceability"].r2)
    # Constant features give NULL statistics.
    assert corr["valence"] is None and reg["valence"].slope is None


def test_describe_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "x double")
    r = profiling.describe_columns(df, ["x", "missing"]).collect()
    assert len(r) == 1
    assert (r[0]["count"], r[0].mean, r[0]["min"], r[0]["max"]) == (2, 2.0, 1.0, 3.0)
    assert r[0].stddev == pytest.approx(math.sqrt(2.0))


def test_header_validation(spark):
    header = ", track_id , artists ," + ",".join(TRACK_COLUMNS[3:])
    df = line_df(spark, [("ok", 1, header), ("bad", 1, ',"track_id",artist,' + ",".join(TRACK_COLUMNS[3:]))])
    got = {r.file_name: (r.n_fields, r.n_missing, r.ok) for r in lines.header_validation(df).collect()}
    assert got == {"ok": (21, 0, True), "bad": (21, 1, False)}


def test_sorted_positions_are_global(spark):
    df = spark.createDataFrame([(i % 7, float(i % 3), None) for i in range(100)], "popularity int, speechiness double, instrumentalness double")
    ranked = profiling.ranked_descending(df.repartition(5), ["popularity", "speechiness", "instrumentalness"])
    rows = sorted(ranked.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 101))
    keys = [(r.popularity, r.speechiness) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_exact_median_matches_python_on_skewed_groups(spark):
    import random
    import statistics

    from tracklab.operators.quantiles import exact_group_median

    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 400))) for _ in range(3000)]
    rows += [(f"g{i}", float(rng.randint(0, 5))) for i in range(40) for _ in range(rng.randint(1, 6))]
    rows += [("odd", 1.0), ("odd", 3.0), ("odd", 4.0), ("odd", 9.0), ("nulls", None), ("nulls", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: (r.n, r.median) for r in exact_group_median(df, "g", "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: (len(vs), statistics.median(vs)) for g, vs in groups.items()}
    assert got["odd"] == (4, 3.5)


def test_sorted_positions_split_a_dominant_value(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.createDataFrame([(7, 0.5, 0.1)] * 3000 + [(i, 0.1, 0.2) for i in range(300)], "popularity int, speechiness double, instrumentalness double")
        ranked = profiling.ranked_descending(df.repartition(6), ["popularity", "speechiness", "instrumentalness"])
        per_part = ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert max(r["count"] for r in per_part) < 3000
        assert sorted(r.position for r in ranked.collect()) == list(range(1, 3301))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
