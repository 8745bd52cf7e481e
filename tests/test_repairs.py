"""Hand-made cases: delivered lines, long chains of artists, a hot artist, delimited text, reruns."""

from __future__ import annotations

import glob
import os
import random
import tempfile

from pyspark.sql import functions as F

from tracklab.operators import components, graph
from tracklab.operators.lines import parse_track_lines
from tracklab.operators.profiling import fixed_sample
from tracklab.sources.writers import read_csv_table, read_tsv_table, write_csv_table, write_tsv_table

# An invented record; the tests change single fields of it.
FIELDS = ["7", "id7", "Ann;Bo", "Album", "Song", "50", "1000", "True", "0.5", "0.5", "1", "-3.0", "1", "0.1", "0.1", "0.1", "0.1", "0.1", "120.0", "4", "pop"]


def parsed(spark, **changes):
    """Parse one line in which fields, by position after an underscore, are replaced."""
    fields = [changes.get(f"_{i}", x) for i, x in enumerate(FIELDS)]
    return parse(spark, ",".join(fields))


def parse(spark, line):
    return parse_track_lines(spark.createDataFrame([(1, "f", 2, line)], "line_id long, file_name string, line_no int, line string")).first()


def test_fields_are_trimmed_of_spaces_only(spark):
    assert parsed(spark, _3='" A "').album_name == "A"
    assert parsed(spark, _3=' "A, B" ').album_name == "A, B"
    assert parsed(spark, _3='"  "').album_name is None
    assert parsed(spark, _3="\tA ").album_name == "\tA"
    assert parsed(spark, _3='"say ""x"", ""y"" now"').album_name == 'say "x", "y" now'
    row = parsed(spark, _20="pop\r")
    assert row.track_genre == "pop" and row._bad is None


def test_lines_with_other_field_counts_are_bad(spark):
    for line in ("", " ", ",".join(FIELDS[:20]), ",".join([*FIELDS, ""])):
        assert parse(spark, line)._bad == "field_count", repr(line)
    assert parse(spark, ",".join(FIELDS))._bad is None


def test_long_chain_is_one_component(spark, monkeypatch):
    names = [f"artist{i:05d}" for i in range(4000)]
    random.Random(5).shuffle(names)
    edges = [(a, f"t{i + d}") for i, a in enumerate(names) for d in (0, 1)]
    steps = []
    content = components._content
    monkeypatch.setattr(components, "_content", lambda links: steps.append(1) or content(links))
    labels = graph.connected_components(spark.createDataFrame(edges, "artist string, track_id string"))
    assert labels.agg(F.count("*"), F.min("label"), F.max("label")).first() == (4000, min(names), min(names))
    assert len(steps) <= 30


def test_hot_artist_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hot = spark.range(40000).select(F.lit("Hot").alias("artist"), F.sha2(F.col("id").cast("string"), 256).alias("track_id"))
        cold = spark.range(4000).select(F.concat(F.lit("a"), F.col("id") % 400).alias("artist"), F.col("id").cast("string").alias("track_id"))
        kept = graph.thresholded_edges(hot.union(cold).distinct(), 5)
        assert len(kept.collect()) == 44000
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_null_and_texts_like_it_survive_delimited_files(spark):
    rows = [(1, "\\N"), (2, None), (3, ""), (4, '""'), (5, " a,\t'b' "), (6, "NULL"), (7, "line\nbreak")]
    df = spark.createDataFrame(rows, "n int, text string")
    for write, read in ((write_csv_table, read_csv_table), (write_tsv_table, read_tsv_table)):
        folder = tempfile.mkdtemp() + "/out"
        write(df, folder)
        assert sorted(tuple(r) for r in read(spark, folder, df.schema).collect()) == rows


def test_fixed_sample_takes_the_smallest_draws(spark):
    df = spark.range(5000).withColumnRenamed("id", "row_id").repartition(7)
    got = {r.row_id for r in fixed_sample(df, 100, 42).collect()}
    assert got == {r.row_id for r in fixed_sample(df.coalesce(1), 100, 42).collect()} and len(got) == 100
    assert fixed_sample(df, 6000, 42).count() == 5000
