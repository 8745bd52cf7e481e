"""Typed cleaning, deduplication and credit-list explosion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.functions.text import split_items, trim_chars

REQUIRED_KEYS = ["track_id", "track_name", "artists"]


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Require key fields, trim credits and title, drop empty credits.

    Rows with a NULL ``track_id``, ``track_name`` or ``artists`` are dropped.
    ``artists`` and ``track_name`` lose spaces (not tabs) at both ends; a row
    whose ``artists`` is then empty is dropped, while a blank title stays.
    ``duration_min`` is added.  Repeated rows are kept.
    """
    # Explicit IS NOT NULL predicates reach the Parquet scan as pushed
    # filters; ``dropna`` would plan a filter the scan cannot use.
    present = F.lit(True)
    for key in REQUIRED_KEYS:
        present = present & F.col(key).isNotNull()
    cleaned = (
        tracks.filter(present)
        .withColumn("artists", trim_chars("artists", " "))
        .withColumn("track_name", trim_chars("track_name", " "))
        .filter(F.length("artists") > 0)
    )
    if "duration_ms" in tracks.columns:
        cleaned = cleaned.withColumn("duration_min", F.col("duration_ms").cast("double") / F.lit(60000.0))
    return cleaned


def dedup_tracks(tracks: DataFrame, key: str = "track_id", order: str = "row_id") -> DataFrame:
    """Keep, per ``key``, the row with the lowest ``order`` value.

    ``row_number() == 1`` over a per-key window plans as a partial group
    limit before the shuffle: every input partition sends at most one row
    per key, so a key repeated across a large share of the rows never lands
    whole in one task.  Rows sharing the lowest ``order`` are copies, so the
    pick is fixed.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return tracks.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def explode_artists(cleaned: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per credited item of each row's ``;``-separated ``artists``.

    Items are trimmed of spaces; empty items are kept as ``''`` and repeats in
    a row are kept each time.  ``item_no`` is the 1-based position.
    """
    keep = keep if keep is not None else ["row_id", "track_id"]
    return cleaned.select(
        *keep, F.posexplode(split_items("artists", ";")).alias("_pos", "_item")
    ).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        trim_chars("_item", " ").alias("artist"),
    )


def credited_artists(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Credited names of each row: split at ``;``, trimmed of spaces and tabs, empties dropped.

    Repeats within a row stay; callers deduplicate where they need to.
    """
    return (
        rows.select(*keep, F.explode(split_items("artists", ";")).alias("_item"))
        .select(*keep, trim_chars("_item", " \t").alias("artist"))
        .filter(F.col("artist") != "")
    )
