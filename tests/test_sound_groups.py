"""Groups of tracks that sound alike, against plain fits; the small tables are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from compare import data_root
from tracklab.operators.cleaning import clean_tracks, dedup_tracks
from tracklab.operators.models import complete_tracks
from tracklab.operators.sound_groups import sound_groups
from tracklab.plans.model_jobs import sound_groups_job
from tracklab.schema import FEATURES
from tracklab.session import output_root


def plain_cost(points, k=8, starts=40):
    """The least sum of squared distances that plain fits from random rows reach."""
    rng, least = np.random.default_rng(5), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
        for _ in range(60):
            far = ((points[:, None] - centres) ** 2).sum(axis=2)
            near = far.argmin(axis=1)
            centres = np.array([points[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
        least = min(least, ((points - centres[near]) ** 2).sum())
    return least


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_groups_are_as_tight_as_plain_ones(spark, name):
    folder = f"{data_root()}/{name}"
    table = spark.read.parquet(f"{folder}/track_rows.parquet")
    tracks = complete_tracks(dedup_tracks(clean_tracks(table))).select("track_id", *FEATURES).toPandas().set_index("track_id")
    points = (tracks / tracks.std()).to_numpy()
    got = sound_groups_job(spark, folder).toPandas().set_index("track_id").loc[tracks.index]
    assert len(got) == len(tracks) and got["group"].between(1, 8).all()
    centres = {g: points[got["group"] == g].mean(axis=0) for g in set(got["group"])}
    far = np.array([np.linalg.norm(points - c, axis=1) for c in centres.values()])
    own = np.array([np.linalg.norm(p - centres[g]) for p, g in zip(points, got["group"])])
    assert np.allclose(own, got["distance"], atol=1e-6)
    assert np.mean(own <= far.min(axis=0) + 1e-9) >= 0.99
    assert (own**2).sum() <= 1.05 * plain_cost(points)
    profiles = spark.read.parquet(f"{output_root(spark)}/sound_groups/profiles").toPandas().set_index("group")
    assert profiles["n_tracks"].to_dict() == got["group"].value_counts().to_dict()
    assert math.isclose(profiles["tempo"][got["group"].iloc[0]], tracks["tempo"][got["group"] == got["group"].iloc[0]].mean(), rel_tol=1e-9)


def test_few_rows_and_constant_features(spark):
    table = spark.createDataFrame([("a", 1.0, 7.0), ("b", 1.0, 7.0), ("c", 5.0, 7.0), ("d", None, 7.0)], "id string, x double, y double")
    got = {r["id"]: (r["group"], r["distance"]) for r in sound_groups(table, "id", ["x", "y"]).collect()}
    assert got["a"] == got["b"] and got["a"][0] != got["c"][0] and got.keys() == {"a", "b", "c"}
    assert all(abs(d) < 1e-6 for _, d in got.values())
    assert sound_groups(table.limit(0), "id", ["x", "y"]).count() == 0
    assert sound_groups(table, "id", ["y"]).select("group", "distance").distinct().collect() == [(1, 0.0)]
