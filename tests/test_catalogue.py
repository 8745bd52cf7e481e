"""The catalogue merge is order-free and idempotent (rows made up for the tests)."""

from __future__ import annotations

import itertools
import tempfile

from tracklab.operators import catalogue
from tracklab.schema import TRACK_COLUMNS, TRACK_SCHEMA


def row(row_id, track_id, pop):
    values = {c: None for c in TRACK_COLUMNS}
    values.update(row_id=row_id, track_id=track_id, popularity=pop, artists="A")
    return tuple(values[c] for c in TRACK_COLUMNS)


BATCHES = [
    [row(5, "a", 1), row(9, "b", 2), row(3, "c", 3), row(3, "c", 3)],
    [row(2, "a", 4), row(11, "B", 5), row(1, None, 6), row(4, "", 7)],
    [row(7, "b", 8), row(12, "c ", 9)],
]
EXPECTED = {("a", 2), ("b", 7), ("B", 11), ("c", 3), ("c ", 12)}


def test_merge_any_order_and_replay(spark):
    for order in itertools.permutations(range(3)):
        path = tempfile.mkdtemp(prefix="cat-") + "/catalogue"
        for i in order:
            catalogue.merge_batch(spark, path, spark.createDataFrame(BATCHES[i], TRACK_SCHEMA))
        got = {(r.track_id, r.row_id) for r in catalogue.read_catalogue(spark, path).collect()}
        assert got == EXPECTED
        catalogue.merge_batch(spark, path, spark.createDataFrame(BATCHES[order[0]], TRACK_SCHEMA))
        again = [(r.track_id, r.row_id) for r in catalogue.read_catalogue(spark, path).collect()]
        assert set(again) == EXPECTED and len(again) == len(EXPECTED)


def test_unfinished_snapshot_is_ignored(spark):
    path = tempfile.mkdtemp(prefix="cat-") + "/catalogue"
    catalogue.merge_batch(spark, path, spark.createDataFrame(BATCHES[0], TRACK_SCHEMA))
    # A merge that died before Spark wrote its success marker.
    spark.createDataFrame(BATCHES[1], TRACK_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path + "/v00000099")
    got = {(r.track_id, r.row_id) for r in catalogue.read_catalogue(spark, path).collect()}
    assert got == {("a", 5), ("b", 9), ("c", 3)}


def test_replay_writes_no_new_snapshot(spark):
    path = tempfile.mkdtemp(prefix="cat-") + "/catalogue"
    first = catalogue.merge_batch(spark, path, spark.createDataFrame(BATCHES[0], TRACK_SCHEMA))
    again = catalogue.merge_batch(spark, path, spark.createDataFrame(BATCHES[0], TRACK_SCHEMA))
    assert again == first
    assert catalogue.snapshot_versions(spark, path) == [0, first]
    beaten = [row(50, "a", 1)]
    assert catalogue.merge_batch(spark, path, spark.createDataFrame(beaten, TRACK_SCHEMA)) == first
