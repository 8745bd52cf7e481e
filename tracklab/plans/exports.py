"""Export round trips: write a report in a layout, read it back unchanged.

Each writes to a fixed folder under the session's output root and replaces
what an earlier run left there, so reruns never duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklab.operators import cleaning, quality, segments
from tracklab.plans import reports
from tracklab.session import output_root
from tracklab.sources.tables import read_track_rows
from tracklab.sources.writers import (
    read_csv_table,
    read_tsv_table,
    write_csv_table,
    write_parquet_table,
    write_partitioned_parquet,
    write_tsv_table,
)
from tracklab.schema import TRACK_SCHEMA

CLEAN_SCHEMA = T.StructType(TRACK_SCHEMA.fields + [T.StructField("duration_min", T.DoubleType())])


def schema_of(df: DataFrame) -> T.StructType:
    """The schema of ``df`` with every field nullable, for reading written files back."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tracks written as CSV with a header, read back with the explicit schema."""
    path = f"{output_root(spark)}/exports/clean_tracks_csv"
    cleaned = cleaning.clean_tracks(read_track_rows(spark, data_dir))
    write_csv_table(cleaned, path, header=True)
    return read_csv_table(spark, path, CLEAN_SCHEMA, header=True)


def tsv_append_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate-passed rows as headerless TSV: appended once, then rewritten by default."""
    path = f"{output_root(spark)}/exports/quality_passed_tsv"
    passed = quality.quality_passed(read_track_rows(spark, data_dir))
    # Start from an empty folder, then append (only on request) and rerun
    # in the default mode, which replaces the appended output.
    write_tsv_table(passed.limit(0), path, mode="overwrite")
    write_tsv_table(passed, path, mode="append")
    write_tsv_table(passed, path)
    return read_tsv_table(spark, path, TRACK_SCHEMA, header=False)


def parquet_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist statistics as Parquet in at most four files, read back."""
    path = f"{output_root(spark)}/exports/artist_stats_parquet"
    stats = segments.artist_stats(cleaning.clean_tracks(read_track_rows(spark, data_dir)))
    write_parquet_table(stats, path, max_files=4)
    return spark.read.schema(schema_of(stats)).parquet(path)


KPI_SCHEMA = T.StructType(
    [T.StructField("popularity_bucket", T.StringType()), T.StructField("num_tracks", T.LongType())]
    + [
        T.StructField(f"avg_{f}", T.DoubleType())
        for f in [
            "danceability",
            "energy",
            "valence",
            "tempo",
            "loudness",
            "acousticness",
            "instrumentalness",
            "liveness",
            "speechiness",
        ]
    ]
)


def read_partitioned_kpis(spark: SparkSession, path: str, band: str | None = None) -> DataFrame:
    """Read band folders back; the band stays a string, and a band filter prunes folders."""
    df = spark.read.schema(KPI_SCHEMA).option("basePath", path).parquet(path)
    if band is not None:
        df = df.filter(F.col("popularity_bucket") == band)
    return df.select(*[f.name for f in KPI_SCHEMA.fields])


def partitioned_kpi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity-band KPIs written one folder per band, read back whole."""
    path = f"{output_root(spark)}/exports/popularity_kpis_by_band"
    kpis = reports.popularity_kpis(spark, data_dir)
    write_partitioned_parquet(kpis, path, "popularity_bucket")
    return read_partitioned_kpis(spark, path)



# Each round trip reads back exactly the rows of the report it wrote.
CSV_EXPORT_ROUNDTRIP_SQL = reports.CLEAN_TRACKS_SQL
TSV_APPEND_EXPORT_SQL = reports.QUALITY_PASSED_SQL
PARQUET_EXPORT_ROUNDTRIP_SQL = reports.ARTIST_STATS_SQL
PARTITIONED_KPI_EXPORT_SQL = reports.POPULARITY_KPIS_SQL
