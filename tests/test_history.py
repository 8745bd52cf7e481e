"""The popularity history is the same in any order of arrival (rows made up for the tests)."""

from __future__ import annotations

import itertools
import random
from itertools import groupby

from tracklab.operators.catalogue import snapshot_versions
from tracklab.operators.history import read_history, update_history

SCHEMA = "track_id string, file_name string, line_no int, popularity int"
FILES = {
    "f1": [("a", "f1", 2, 10), ("a", "f1", 7, 20), ("b", "f1", 3, None), (None, "f1", 4, 1)],
    "f2": [("a", "f2", 2, 30), ("b", "f2", 3, None)],
    "f3": [("a", "f3", 2, 20), ("c", "f3", 3, 5), ("B", "f3", 4, 5)],
}


def plain_history(rows):
    readings = {}
    for track, file, line, popularity in rows:
        if track is not None and line > readings.get((track, file), (0,))[0]:
            readings[track, file] = (line, popularity)
    found = []
    for track in {t for t, _ in readings}:
        own = sorted((f, p) for (t, f), (_, p) in readings.items() if t == track)
        runs = [[f for f, _ in run] for _, run in groupby(own, key=lambda x: x[1])]
        for i, run in enumerate(runs, 1):
            found.append((track, i, dict(own)[run[0]], run[0], run[-1], len(run), i == len(runs)))
    return sorted(found, key=str)


def found(spark, path):
    return sorted((tuple(r) for r in read_history(spark, path).collect()), key=str)


def test_any_order_and_replay(spark, tmp_path):
    want = plain_history(r for rows in FILES.values() for r in rows)
    for order in itertools.permutations(FILES):
        path = str(tmp_path / "-".join(order))
        for name in order:
            update_history(spark, path, spark.createDataFrame(FILES[name], SCHEMA))
        assert found(spark, path) == want
    updates = snapshot_versions(spark, path + "/versions")
    assert update_history(spark, path, spark.createDataFrame(FILES["f1"], SCHEMA)) == 0
    assert snapshot_versions(spark, path + "/versions") == updates and found(spark, path) == want


def test_only_touched_tracks_are_written(spark, tmp_path):
    path = str(tmp_path)
    update_history(spark, path, spark.createDataFrame(FILES["f1"] + FILES["f3"], SCHEMA))
    assert update_history(spark, path, spark.createDataFrame([("c", "f2", 9, 6)], SCHEMA)) == 1
    newest = spark.read.parquet(f"{path}/versions/v00000002").collect()
    assert {r["track_id"] for r in newest} == {"c"} and len(newest) == 2


def test_random_parts_of_files(spark, tmp_path):
    rng = random.Random(9)
    rows = [(f"t{rng.randrange(9)}", f"f{rng.randrange(30):02d}", i, rng.choice([None, 0, 1])) for i in range(300)]
    shuffled = rng.sample(rows, len(rows))
    for at in range(0, 300, 100):
        update_history(spark, str(tmp_path), spark.createDataFrame(shuffled[at : at + 100], SCHEMA))
    assert found(spark, str(tmp_path)) == plain_history(rows)


def test_unfinished_update_and_empty_history(spark, tmp_path):
    path = str(tmp_path)
    assert read_history(spark, path).count() == 0
    rows = spark.createDataFrame(FILES["f1"], SCHEMA)
    # An update that stopped before its versions were complete.
    rows.filter("track_id = 'a'").write.parquet(f"{path}/readings/v00000001")
    update_history(spark, path, rows)
    assert found(spark, path) == plain_history(FILES["f1"])
