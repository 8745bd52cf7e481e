"""Changes between the catalogue and delivered rows, against a plain comparison; small tables are made up for the tests."""

from __future__ import annotations

import math

import pytest
from tracklab.operators.changes import table_changes
from tracklab.plans.catalogue_jobs import catalogue_changes_job
from tracklab.session import output_root


def plain(value):
    if isinstance(value, str):
        return value.strip(" ") or None
    return None if isinstance(value, float) and math.isnan(value) else value


def test_what_counts_as_a_difference(spark):
    kind = "id string, a string, b double, c int"
    old = spark.createDataFrame([("same", " x ", float("nan"), None), ("all", "x", 1.0, 1), ("gone", "x", 1.0, 1), ("null", None, None, None)], kind)
    new = spark.createDataFrame([("same", "x", None, None), ("all", "X", 2.0, None), ("added", "x", 1.0, 1), ("null", "  ", None, None)], kind)
    got = {r["id"]: (r["status"], r["changed_columns"]) for r in table_changes(old, new, "id", ["a", "b", "c"]).collect()}
    assert got == {"same": ("same", []), "null": ("same", []), "all": ("changed", ["a", "b", "c"]), "gone": ("missing", []), "added": ("new", [])}
    assert table_changes(old.limit(0), new.limit(0), "id", ["a"]).count() == 0
