"""Popularity predictions and similar tracks against plain versions; all small tables are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from compare import data_root
from tracklab.operators import neighbours as N
from tracklab.operators.cleaning import clean_tracks, dedup_tracks
from tracklab.operators.models import complete_tracks, fit_least_squares, linear_prediction
from tracklab.plans.model_jobs import popularity_model_job, similar_tracks
from tracklab.schema import FEATURES
from tracklab.session import output_root


def complete(spark, folder):
    table = spark.read.parquet(f"{folder}/track_rows.parquet")
    return complete_tracks(dedup_tracks(clean_tracks(table))).select("track_id", "popularity", *FEATURES).toPandas()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_predictions_equal_plain_solver(spark, name):
    folder = f"{data_root()}/{name}"
    tracks = complete(spark, folder)
    draw = [int(hashlib.md5(f"42:{t}".encode()).hexdigest()[:8], 16) for t in tracks["track_id"]]
    missing = tracks["popularity"].isna()
    split = np.where(missing, "unlabelled", np.where(np.array(draw) < 0.2 * 2**32, "test", "train"))
    design = np.column_stack([np.ones(len(tracks)), tracks[FEATURES].to_numpy()])
    train = split == "train"
    solution = np.linalg.lstsq(design[train], tracks["popularity"][train].to_numpy(float), rcond=None)[0]
    want = dict(zip(tracks["track_id"], zip(split, design @ solution)))
    got = popularity_model_job(spark, folder).collect()
    assert len(got) == len(want)
    assert all(r["split"] == want[r["track_id"]][0] and math.isclose(r["prediction"], want[r["track_id"]][1], rel_tol=1e-6, abs_tol=1e-6) for r in got)
    errors = {r["split"]: r for r in spark.read.parquet(f"{output_root(spark)}/popularity_model/errors").collect()}
    off = (design @ solution - tracks["popularity"])[train]
    assert math.isclose(errors["train"]["rmse"], math.sqrt((off**2).mean()), rel_tol=1e-6)
    assert math.isclose(errors["train"]["r2"], 1 - (off**2).mean() / tracks["popularity"][train].var(ddof=0), rel_tol=1e-6, abs_tol=1e-9)
    assert spark.read.parquet(f"{output_root(spark)}/popularity_model/coefficients").count() == 10


def test_dependent_and_constant_features(spark):
    rows = spark.createDataFrame([(float(i), 2.0 * i + 1, 7.0, 1e6 + i * i, 3.0 * i + i * i) for i in range(20)], "a double, b double, c double, d double, y double")
    features = ["a", "b", "c", "d"]
    model = fit_least_squares(rows, features, "y")
    off = rows.select("y", linear_prediction(model, features).alias("p")).collect()
    assert all(math.isclose(r["y"], r["p"], abs_tol=1e-4) for r in off)
    assert fit_least_squares(rows.limit(0), features, "y") is None
    assert rows.select(linear_prediction(None, features).alias("p")).first()["p"] is None


def exact_tenth(points, queries, k=10):
    """The true distance to the ``k``-th nearest other point."""
    far = np.sqrt(((points[queries][:, None] - points) ** 2).sum(axis=2))
    return np.sort(far, axis=1)[:, min(k, len(points) - 1)]


def test_similar_tracks_are_the_nearest(spark):
    folder = f"{data_root()}/sf0.01"
    tracks = complete(spark, folder)
    points = tracks[FEATURES].to_numpy() / tracks[FEATURES].to_numpy().std(axis=0, ddof=1)
    place = {t: i for i, t in enumerate(tracks["track_id"])}
    queries = np.arange(0, len(points), 7)
    limit = dict(zip(queries.tolist(), exact_tenth(points, queries)))
    got = similar_tracks(spark, folder).collect()
    assert len(got) == 10 * len(points) == len({(r["track_id"], r["similar_id"]) for r in got})
    assert all(r["track_id"] != r["similar_id"] for r in got)
    for r in got[::501]:
        assert math.isclose(r["distance"], np.linalg.norm(points[place[r["track_id"]]] - points[place[r["similar_id"]]]), rel_tol=1e-9, abs_tol=1e-9)
    hits = [r["distance"] <= limit[place[r["track_id"]]] * (1 + 1e-9) for r in got if place[r["track_id"]] in limit]
    assert np.mean(hits) >= 0.9


def test_many_groups_and_equal_rows(spark, monkeypatch):
    """A third of all rows are equal, and the tree has many groups; none outgrows its share."""
    monkeypatch.setattr(N, "GROUP_ROWS", 500)
    rng = np.random.default_rng(8)
    points = rng.normal(size=(6000, 4))
    points[:2000] = 0.5
    rows = spark.createDataFrame([(f"t{i}", *map(float, p)) for i, p in enumerate(points)], "track string, a double, b double, c double, d double")
    got = N.nearest_neighbours(rows, "track", ["a", "b", "c", "d"], 5).collect()
    assert len(got) == 5 * 6000
    assert all(r["distance"] == 0 for r in got if int(r["track"][1:]) < 2000)
    scaled = points / points.std(axis=0, ddof=1)
    queries = np.arange(2000, 6000, 40)
    limit = dict(zip(queries.tolist(), exact_tenth(scaled, queries, 5)))
    hits = [r["distance"] <= limit[int(r["track"][1:])] * (1 + 1e-9) for r in got if int(r["track"][1:]) in limit]
    assert np.mean(hits) >= 0.9
    salted = points + rng.random((6000, 1)) * 1e-9
    sizes = np.bincount(N.part_of(salted, N.fit_cuts(salted, 4)))
    assert sizes.max() < 2 * 6000 / 16


def test_large_group_is_searched_well():
    points = np.random.default_rng(3).normal(size=(20_000, 9))
    near, distances = N.nearest_in_group(points, 10)
    assert all(len(set(row)) == 10 and i not in row for i, row in enumerate(near.tolist()))
    queries = np.arange(0, len(points), 100)
    assert np.mean(distances[queries] <= exact_tenth(points, queries)[:, None] * (1 + 1e-9)) >= 0.95


def test_later_trees_pass_on_new_pairs_only():
    """Rows a and b were in one group of the first tree, c was in another."""
    group = pa.table({"id": ["a", "b", "c"], "x0": [0.0, 1.0, 3.0], "places": [5, 5, 6], "tree": [1, 1, 1], "part": [0, 0, 0]})
    got = {r["id"]: sorted(zip(r["ids"], r["distances"])) for r in N._search(["x0"], 2)(group).to_pylist()}
    assert got == {"a": [("c", 3.0)], "b": [("c", 2.0)], "c": [("a", 3.0), ("b", 2.0)]}


def test_few_rows(spark):
    rows = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 4.0, 5.0)], "track string, x double, y double")
    got = sorted((r["track"], r["rank"], r["neighbour"]) for r in N.nearest_neighbours(rows, "track", ["x", "y"], 10).collect())
    assert got == [("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a"), ("b", 2, "c"), ("c", 1, "b"), ("c", 2, "a")]
    assert N.nearest_neighbours(rows.limit(1), "track", ["x", "y"], 10).count() == 0
    assert N.nearest_neighbours(rows.limit(0), "track", ["x", "y"], 10).count() == 0
