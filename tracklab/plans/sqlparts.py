"""Small helpers to build the DuckDB SQL statements of report results."""

from __future__ import annotations


def fin(expr: str) -> str:
    """The value as a double with NaN turned into NULL.

    NaN is recognised by its text form: DuckDB can fold ``isnan`` to false
    from Parquet statistics, which do not record NaN.
    """
    return (
        f"(CASE WHEN lower(CAST({expr} AS VARCHAR)) IN ('nan', '-nan') THEN NULL "
        f"ELSE CAST({expr} AS DOUBLE) END)"
    )


def band(expr: str) -> str:
    """Popularity band of ``expr``; NULL stays NULL."""
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} < 20 THEN '00-19' "
        f"WHEN {expr} < 40 THEN '20-39' WHEN {expr} < 60 THEN '40-59' "
        f"WHEN {expr} < 80 THEN '60-79' ELSE '80-100' END)"
    )


CLEAN_TRACKS_CTE = """clean AS (
  SELECT row_id, track_id, trim(artists, ' ') AS artists, album_name, trim(track_name, ' ') AS track_name,
         popularity, duration_ms, explicit, danceability, energy, key, loudness, mode, speechiness,
         acousticness, instrumentalness, liveness, valence, tempo, time_signature, track_genre,
         CAST(duration_ms AS DOUBLE) / 60000.0 AS duration_min
  FROM track_rows
  WHERE track_id IS NOT NULL AND track_name IS NOT NULL AND artists IS NOT NULL
    AND length(trim(artists, ' ')) > 0
)"""

DEDUP_TRACKS_CTE = (
    CLEAN_TRACKS_CTE
    + """,
dedup AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY row_id) AS _rn FROM clean
  ) WHERE _rn = 1
)"""
)

EDGES_CTE = """edges AS (
  SELECT DISTINCT trim(item, ' \t') AS artist, track_id
  FROM (SELECT track_id, unnest(string_split(artists, ';')) AS item
        FROM track_rows
        WHERE track_id IS NOT NULL AND track_id <> '' AND artists IS NOT NULL)
  WHERE trim(item, ' \t') <> ''
)"""

THRESHOLDED_CTE = (
    EDGES_CTE
    + """,
kept AS (
  SELECT e.artist, e.track_id FROM edges e
  WHERE e.artist IN (SELECT artist FROM edges GROUP BY artist HAVING count(*) >= 50)
)"""
)

FEATURES_SQL = [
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


def draw(key: str, seed: int = 42) -> str:
    """The md5 draw of ``key`` for ``seed`` as an integer."""
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"
