"""Column names and types of the catalogue tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of a catalogue export, in file order.  The first column has
# no name in the export header; it is the row's position in the export.
TRACK_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("liveness", T.DoubleType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("time_signature", T.IntegerType()),
        T.StructField("track_genre", T.StringType()),
    ]
)

TRACK_COLUMNS = [f.name for f in TRACK_SCHEMA.fields]

# The nine audio features, in the order every report lists them.
FEATURES = [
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

# Numeric columns summarised by the describe report, in table order.
NUMERIC_COLUMNS = [
    "popularity",
    "duration_ms",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
]

# Header names a delivered export must carry (the unnamed first column aside).
EXPECTED_HEADER = TRACK_COLUMNS[1:]

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

ENERGY_SCHEMA = T.StructType(
    [
        T.StructField("track_ref", T.StringType()),
        T.StructField("energy_text", T.StringType()),
    ]
)
