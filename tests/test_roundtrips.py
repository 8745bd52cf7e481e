"""Readers and writers: values survive a round trip exactly (rows made up for the tests)."""

from __future__ import annotations

import glob
import math
import tempfile

from pyspark.sql import types as T

from tracklab.sources.writers import (
    read_csv_table,
    read_tsv_table,
    write_csv_table,
    write_parquet_table,
    write_tsv_table,
)

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("s", T.StringType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("b", T.BooleanType()),
    ]
)

ODD_ROWS = [
    (1, "plain", 0.1, True),
    (2, "", float("nan"), False),
    (3, None, None, None),
    (4, '  say "hi", ok  ', 2.03e-05, True),
    (5, "tab\tand\nnewline", -0.0, False),
    (6, "naïve Ÿ 하늘", 1e-9, True),
    (7, "\\", 1.7976931348623157e308, None),
]


def _same(a, b):
    def key(r):
        return r[0]

    a, b = sorted(a, key=key), sorted(b, key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and math.isnan(u):
                assert isinstance(v, float) and math.isnan(v)
            else:
                assert u == v and type(u) is type(v), (x, y)


def test_csv_roundtrip_keeps_every_value(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv_table(df, path, header=True)
    back = read_csv_table(spark, path, SCHEMA, header=True)
    _same([tuple(r) for r in back.collect()], ODD_ROWS)
    # Rerun overwrites rather than appends.
    write_csv_table(df, path, header=True)
    assert read_csv_table(spark, path, SCHEMA, header=True).count() == len(ODD_ROWS)


def test_tsv_append_only_on_request(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    path = tempfile.mkdtemp(prefix="tsv-") + "/t"
    write_tsv_table(df, path)
    write_tsv_table(df, path, mode="append")
    assert read_tsv_table(spark, path, SCHEMA).count() == 2 * len(ODD_ROWS)
    write_tsv_table(df, path)
    back = read_tsv_table(spark, path, SCHEMA)
    _same([tuple(r) for r in back.collect()], ODD_ROWS)


def test_parquet_file_cap(spark):
    df = spark.range(1000).repartition(16)
    path = tempfile.mkdtemp(prefix="pq-") + "/t"
    write_parquet_table(df, path, max_files=4)
    assert len(glob.glob(path + "/*.parquet")) <= 4
    assert spark.read.parquet(path).count() == 1000


def test_track_csv_scan(spark):
    from tracklab.schema import TRACK_COLUMNS
    from tracklab.sources.tables import read_track_csv, select_named

    header = "," + ",".join(TRACK_COLUMNS[1:])
    # Made-up export lines: a quoted field with a comma and doubled quotes,
    # scientific notation and non-ASCII text.
    body = [
        '0,t0,"A;B","say ""hi"", ok",Café,37,236542,False,0.493,2.03e-05,8,-1.567,1,0.0984,0.78,0.0,0.09,0.11,169.9,4,pop',
        "1,t1,C,al,Name,0,1000,True,0.1,0.2,1,-5,0,0.1,0.1,0.1,0.1,0.1,120,4,rock",
    ]
    folder = tempfile.mkdtemp(prefix="csvscan-")
    with open(folder + "/export.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join([header] + body) + "\n")
    rows = {r.row_id: r for r in read_track_csv(spark, folder).collect()}
    assert rows[0].album_name == 'say "hi", ok' and rows[0].energy == 2.03e-05 and rows[0].track_name == "Café"
    assert rows[1].explicit is True and rows[1].popularity == 0
    inferred = read_track_csv(spark, folder, infer_schema=True)
    assert select_named(inferred, ["track_id", "energy"]).count() == 2
    try:
        select_named(inferred, ["track_id", "no_such_column"])
    except ValueError as err:
        assert "no_such_column" in str(err)
    else:
        raise AssertionError("missing column not reported")
