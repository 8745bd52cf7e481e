"""Readers for the three catalogue tables, stored as Parquet.

Readers take a folder (any Hadoop URI: ``file://``, ``hdfs://``, object
stores) and apply the fixed schema, so no inference pass is needed and the
scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklab.schema import ENERGY_SCHEMA, LINES_SCHEMA, TRACK_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows: one row per (track, genre) listing."""
    return spark.read.schema(TRACK_SCHEMA).parquet(table_path(data_dir, "track_rows"))


def read_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered text lines with their file name, line number and landing time."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "track_lines"))


def read_energy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw two-column energy outcome file, both fields unparsed."""
    return spark.read.schema(ENERGY_SCHEMA).parquet(table_path(data_dir, "energy_lookup"))


def read_track_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """A catalogue export stored as CSV with a header line.

    Quoted fields may hold commas, line breaks and doubled quotes.  With the
    fixed schema (the default) there is no inference pass over the data and
    the header's names are ignored in favour of the schema's; with
    ``infer_schema`` the header names the columns and types are inferred.
    """
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
    )
    if infer_schema:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(TRACK_SCHEMA).csv(path)


def select_named(df: DataFrame, names: list[str]) -> DataFrame:
    """Project ``names``, failing with the list of absent ones if any is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {', '.join(missing)}")
    return df.select(*names)
