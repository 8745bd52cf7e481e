"""Reports over the typed ``track_rows`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklab.operators import cleaning, profiling, quality, segments, stats
from tracklab.plans.sqlparts import CLEAN_TRACKS_CTE, DEDUP_TRACKS_CTE, FEATURES_SQL, band, draw, fin
from tracklab.schema import FEATURES, NUMERIC_COLUMNS, TRACK_COLUMNS
from tracklab.sources.tables import read_track_rows

_TRACK_COLS_SQL = ", ".join(TRACK_COLUMNS)
_CLEAN_COLS_SQL = _TRACK_COLS_SQL + ", duration_min"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_tracks(read_track_rows(spark, data_dir))


def _deduped(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Deduplicated cleaned rows restricted to ``columns``.

    Projecting before the deduplication keeps the carried row narrow, so the
    Parquet scan reads only these columns.
    """
    keep = ["track_id", "row_id"] + [c for c in columns if c not in ("track_id", "row_id")]
    return cleaning.dedup_tracks(_clean(spark, data_dir).select(*keep))


# -- cleaning ---------------------------------------------------------------

def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cleaning: required keys, trimmed credits and title, duration in minutes."""
    return _clean(spark, data_dir)


CLEAN_TRACKS_SQL = f"WITH {CLEAN_TRACKS_CTE} SELECT * FROM clean"


def dedup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per track id: the one with the lowest row id."""
    return cleaning.dedup_tracks(_clean(spark, data_dir))


DEDUP_TRACKS_SQL = f"WITH {DEDUP_TRACKS_CTE} SELECT {_CLEAN_COLS_SQL} FROM dedup"


def explode_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per credited item of each cleaned row, with its position."""
    return cleaning.explode_artists(_clean(spark, data_dir))


EXPLODE_ARTISTS_SQL = f"""WITH {CLEAN_TRACKS_CTE}
SELECT row_id, track_id, CAST(pos AS INTEGER) AS item_no, trim(items[pos], ' ') AS artist
FROM (SELECT row_id, track_id, string_split(artists, ';') AS items FROM clean) s,
     range(1, len(items) + 1) r(pos)"""


# -- quality gate -----------------------------------------------------------

_GATE_REASON_SQL = """CASE
  WHEN track_id IS NULL OR regexp_matches(track_id, '^\\s*$')
    OR artists IS NULL OR regexp_matches(artists, '^\\s*$')
    OR track_name IS NULL OR regexp_matches(track_name, '^\\s*$') THEN 'empty_key'
  WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'duration'
  WHEN popularity IS NULL OR popularity = 0 THEN 'popularity'
END"""


def quality_passed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the ordered gate: keys present, positive duration, non-zero popularity."""
    return quality.quality_passed(read_track_rows(spark, data_dir))


QUALITY_PASSED_SQL = f"SELECT * FROM track_rows WHERE ({_GATE_REASON_SQL}) IS NULL"


def quality_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject log of the gate: row id, first failed rule, detail."""
    return quality.quality_rejects(read_track_rows(spark, data_dir))


QUALITY_REJECTS_SQL = f"""SELECT row_id, reason,
  CASE WHEN reason = 'duration' THEN CAST(duration_ms AS VARCHAR) END AS detail
FROM (SELECT *, {_GATE_REASON_SQL} AS reason FROM track_rows) WHERE reason IS NOT NULL"""


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passed and removed by the gate."""
    return quality.quality_summary(read_track_rows(spark, data_dir))


QUALITY_SUMMARY_SQL = f"""SELECT CAST(count(*) FILTER (WHERE r IS NULL) AS BIGINT) AS passed,
  CAST(count(*) FILTER (WHERE r IS NOT NULL) AS BIGINT) AS removed
FROM (SELECT {_GATE_REASON_SQL} AS r FROM track_rows)"""


# -- profiling --------------------------------------------------------------

def _freq(column: str):
    def report(spark: SparkSession, data_dir: str) -> DataFrame:
        return profiling.frequency(read_track_rows(spark, data_dir), column)

    report.__name__ = f"freq_{column}"
    report.__doc__ = f"Rows per distinct {column} value, most frequent first."
    return report


def _freq_sql(column: str) -> str:
    return (
        f"SELECT {column}, count(*) AS count FROM track_rows GROUP BY {column} "
        f"ORDER BY count DESC, {column} DESC NULLS LAST"
    )


freq_danceability = _freq("danceability")
freq_energy = _freq("energy")
freq_album_name = _freq("album_name")
freq_duration = _freq("duration_ms")
FREQ_DANCEABILITY_SQL = _freq_sql("danceability")
FREQ_ENERGY_SQL = _freq_sql("energy")
FREQ_ALBUM_NAME_SQL = _freq_sql("album_name")
FREQ_DURATION_SQL = _freq_sql("duration_ms")


def _top_sql(column: str, k: int) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY count DESC, {column} DESC NULLS LAST) AS INTEGER) AS rank, "
        f"{column}, count FROM (SELECT {column}, count(*) AS count FROM track_rows GROUP BY {column}) "
        f"ORDER BY count DESC, {column} DESC NULLS LAST LIMIT {k}"
    )


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent genre labels as written, ties cut by label descending."""
    return profiling.top_k(read_track_rows(spark, data_dir), "track_genre", 50)


def top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most frequent pitch keys."""
    return profiling.top_k(read_track_rows(spark, data_dir), "key", 5)


def top_danceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent danceability values."""
    return profiling.top_k(read_track_rows(spark, data_dir), "danceability", 50)


TOP_GENRES_SQL = _top_sql("track_genre", 50)
TOP_KEYS_SQL = _top_sql("key", 5)
TOP_DANCEABILITY_SQL = _top_sql("danceability", 50)


def distinct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (popularity, energy, tempo) combinations."""
    return profiling.distinct_rows(read_track_rows(spark, data_dir), ["popularity", "energy", "tempo"])


DISTINCT_TRIPLES_SQL = "SELECT DISTINCT popularity, energy, tempo FROM track_rows"


def sorted_narrow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity, speechiness and instrumentalness of every row with its sorted position."""
    from tracklab.session import checkpoint_dir

    checkpoint_dir(spark)
    return profiling.ranked_descending(
        read_track_rows(spark, data_dir), ["popularity", "speechiness", "instrumentalness"]
    )


SORTED_NARROW_TABLE_SQL = """SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST,
  speechiness DESC NULLS LAST, instrumentalness DESC NULLS LAST) AS BIGINT) AS position,
  popularity, speechiness, instrumentalness FROM track_rows"""


def describe_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric column."""
    return profiling.describe_columns(read_track_rows(spark, data_dir), NUMERIC_COLUMNS)


DESCRIBE_TRACKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({fin(c)}) AS count, avg({fin(c)}) AS mean, "
    f"CASE WHEN count({fin(c)}) >= 2 THEN stddev_samp({fin(c)}) END AS stddev, "
    f"min({fin(c)}) AS min, max({fin(c)}) AS max FROM track_rows"
    for c in NUMERIC_COLUMNS
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the track table."""
    return profiling.table_shape(read_track_rows(spark, data_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(21 AS INTEGER) AS n_columns FROM track_rows"


def sample_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 5% sample of rows (seed 42), independent of partitioning."""
    return profiling.bernoulli_sample(read_track_rows(spark, data_dir), 0.05, 42)


SAMPLE_BERNOULLI_SQL = f"SELECT * FROM track_rows WHERE {draw('row_id')} < 0.05 * 4294967296.0"


def sample_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable sample of 1,000 rows without replacement (seed 42)."""
    return profiling.fixed_sample(read_track_rows(spark, data_dir), 1000, 42)


SAMPLE_FIXED_SQL = f"SELECT {_TRACK_COLS_SQL} FROM track_rows ORDER BY {draw('row_id')}, row_id LIMIT 1000"


def name_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of title lengths: Short (<= 20), Medium (<= 50), Long."""
    return profiling.name_length_buckets(read_track_rows(spark, data_dir))


NAME_LENGTH_BUCKETS_SQL = """SELECT bucket, count(*) AS frequency FROM (
  SELECT CASE WHEN length(coalesce(track_name, '')) <= 20 THEN 'Short'
              WHEN length(coalesce(track_name, '')) <= 50 THEN 'Medium' ELSE 'Long' END AS bucket
  FROM track_rows) GROUP BY bucket"""


def album_words_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album-title word counts per genre over distinct genre-album pairs."""
    return profiling.album_words_by_genre(read_track_rows(spark, data_dir))


ALBUM_WORDS_BY_GENRE_SQL = """WITH pairs AS (
  SELECT DISTINCT lower(replace(coalesce(track_genre, ''), '"', '')) AS genre,
                  lower(replace(coalesce(album_name, ''), '"', '')) AS album FROM track_rows),
words AS (SELECT genre, unnest(regexp_split_to_array(album, '[^a-z0-9]+')) AS word FROM pairs)
SELECT genre, word, count(*) AS count FROM words
WHERE length(word) > 1 AND word NOT IN ('the','a','an','and','or','in','of','on','for','with','ao','de')
GROUP BY genre, word ORDER BY count DESC, genre, word"""


# -- segments ---------------------------------------------------------------

def popularity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per popularity band over deduplicated tracks: count and mean of each feature."""
    return segments.popularity_kpis(_deduped(spark, data_dir, ["popularity"] + FEATURES))


_AVG_FEATURES_SQL = ", ".join(f"avg({fin(f)}) AS avg_{f}" for f in FEATURES_SQL)

POPULARITY_KPIS_SQL = f"""WITH {DEDUP_TRACKS_CTE}
SELECT {band('popularity')} AS popularity_bucket, count(*) AS num_tracks, {_AVG_FEATURES_SQL}
FROM dedup GROUP BY 1 ORDER BY 1 NULLS LAST"""


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised genre: rows, distinct tracks, mean popularity and features."""
    return segments.genre_profile(_clean(spark, data_dir))


GENRE_PROFILE_SQL = f"""WITH {CLEAN_TRACKS_CTE}
SELECT lower(trim(track_genre, ' ')) AS genre, count(*) AS num_rows, count(DISTINCT track_id) AS num_tracks,
  avg({fin('popularity')}) AS avg_popularity, {_AVG_FEATURES_SQL}
FROM clean WHERE track_genre IS NOT NULL AND lower(trim(track_genre, ' ')) <> '' GROUP BY 1"""


def genre_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated tracks per normalised genre and popularity band."""
    return segments.genre_band_counts(_deduped(spark, data_dir, ["popularity", "track_genre"]))


GENRE_BAND_COUNTS_SQL = f"""WITH {DEDUP_TRACKS_CTE}
SELECT lower(trim(track_genre, ' ')) AS genre, {band('popularity')} AS popularity_bucket, count(*) AS num_tracks
FROM dedup WHERE track_genre IS NOT NULL AND lower(trim(track_genre, ' ')) <> '' GROUP BY 1, 2"""


def artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited item of cleaned rows: row count and mean popularity, danceability, energy, minutes."""
    return segments.artist_stats(_clean(spark, data_dir))


ARTIST_STATS_SQL = f"""WITH {CLEAN_TRACKS_CTE}
SELECT trim(item, ' ') AS artist, count(*) AS num_tracks, avg({fin('popularity')}) AS avg_popularity,
  avg({fin('danceability')}) AS avg_danceability, avg({fin('energy')}) AS avg_energy,
  avg({fin('duration_min')}) AS avg_duration_min
FROM (SELECT *, unnest(string_split(artists, ';')) AS item FROM clean)
GROUP BY 1 ORDER BY num_tracks DESC, artist"""


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited artist over gate-passed rows, with speech-ratio band counts."""
    return segments.artist_summary(quality.quality_passed(read_track_rows(spark, data_dir)))


ARTIST_SUMMARY_SQL = f"""WITH passed AS ({QUALITY_PASSED_SQL}),
r AS (SELECT artists, CAST(popularity AS DOUBLE) AS pop,
        coalesce({fin('speechiness')}, 0.0) AS speech, coalesce({fin('instrumentalness')}, 0.0) AS instr
      FROM passed),
r2 AS (SELECT *, CASE WHEN pop + 1.0 = 0 THEN NULL ELSE speech / (pop + 1.0) END AS ratio FROM r),
items AS (SELECT trim(item, ' \t') AS artist, pop, speech, instr, ratio,
            CASE WHEN ratio >= 0.001 THEN 'HI' WHEN ratio >= 0.0005 THEN 'MID' ELSE 'LO' END AS band
          FROM (SELECT *, unnest(string_split(artists, ';')) AS item FROM r2))
SELECT artist, count(*) AS track_count, avg(pop) AS avg_popularity, avg(speech) AS avg_speechiness,
  avg(instr) AS avg_instrumentalness, avg(ratio) AS avg_speech_ratio,
  count(*) FILTER (WHERE band = 'HI') AS bucket_HI, count(*) FILTER (WHERE band = 'MID') AS bucket_MID,
  count(*) FILTER (WHERE band = 'LO') AS bucket_LO
FROM items WHERE artist <> '' GROUP BY artist"""


# -- statistics -------------------------------------------------------------

def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with popularity, strongest first."""
    return stats.feature_correlations(_clean(spark, data_dir))


def _pairs_sql(group: str = "") -> str:
    sel = f"{group}, " if group else ""
    parts = []
    for f in FEATURES_SQL:
        x, y = fin(f), fin("popularity")
        parts.append(
            f"SELECT {sel}'{f}' AS feature, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n, "
            f"regr_sxx({y}, {x}) AS sxx, regr_syy({y}, {x}) AS syy, regr_sxy({y}, {x}) AS sxy, "
            f"regr_avgx({y}, {x}) AS ax, regr_avgy({y}, {x}) AS ay FROM base"
            + (f" GROUP BY {group}" if group else "")
        )
    return "\nUNION ALL\n".join(parts)


FEATURE_CORRELATIONS_SQL = f"""WITH {CLEAN_TRACKS_CTE}, base AS (SELECT * FROM clean),
m AS ({_pairs_sql()})
SELECT feature, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS pearson_corr
FROM m ORDER BY abs(pearson_corr) DESC NULLS LAST, feature"""


def feature_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-variable least-squares fit of popularity on each feature, best R^2 first."""
    return stats.feature_regressions(_clean(spark, data_dir))


FEATURE_REGRESSIONS_SQL = f"""WITH {CLEAN_TRACKS_CTE}, base AS (SELECT * FROM clean),
m AS ({_pairs_sql()})
SELECT feature,
  CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
  CASE WHEN n >= 2 AND sxx > 0 THEN ay - (sxy / sxx) * ax END AS intercept,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) WHEN n >= 2 AND sxx > 0 THEN 1.0 END AS r2
FROM m ORDER BY r2 DESC NULLS LAST, feature"""


def correlations_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with popularity within each normalised genre."""
    return stats.correlations_by_genre(_clean(spark, data_dir))


CORRELATIONS_BY_GENRE_SQL = f"""WITH {CLEAN_TRACKS_CTE},
base AS (SELECT *, lower(trim(track_genre, ' ')) AS genre FROM clean
         WHERE track_genre IS NOT NULL AND lower(trim(track_genre, ' ')) <> ''),
m AS ({_pairs_sql('genre')})
SELECT genre, feature, n AS n_pairs,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS pearson_corr FROM m"""


def regressions_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of popularity on each feature within each normalised genre."""
    return stats.regressions_by_genre(_clean(spark, data_dir))


REGRESSIONS_BY_GENRE_SQL = f"""WITH {CLEAN_TRACKS_CTE},
base AS (SELECT *, lower(trim(track_genre, ' ')) AS genre FROM clean
         WHERE track_genre IS NOT NULL AND lower(trim(track_genre, ' ')) <> ''),
m AS ({_pairs_sql('genre')})
SELECT genre, feature, n AS n_pairs,
  CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
  CASE WHEN n >= 2 AND sxx > 0 THEN ay - (sxy / sxx) * ax END AS intercept,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) WHEN n >= 2 AND sxx > 0 THEN 1.0 END AS r2
FROM m"""


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form feature/popularity points of a repeatable 5% sample (seed 42)."""
    return stats.scatter_points(_clean(spark, data_dir))


SCATTER_POINTS_SQL = f"""WITH {CLEAN_TRACKS_CTE},
s AS (SELECT * FROM clean WHERE {draw('row_id')} < 0.05 * 4294967296.0)
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {fin(f)} AS x, {fin('popularity')} AS y FROM s "
    f"WHERE {fin(f)} IS NOT NULL AND {fin('popularity')} IS NOT NULL"
    for f in FEATURES_SQL
)


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line per feature on the scatter sample, at 100 evenly spaced x."""
    return stats.trend_lines(stats.scatter_points(_clean(spark, data_dir)))


TREND_LINES_SQL = f"""WITH pts AS ({SCATTER_POINTS_SQL.replace("WITH ", "WITH ", 1)}),
fit AS (SELECT feature, count(*) AS n, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy,
          regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay, min(x) AS x0, max(x) AS x1
        FROM pts GROUP BY feature),
f2 AS (SELECT feature, sxy / sxx AS slope, ay - (sxy / sxx) * ax AS intercept, x0, x1
       FROM fit WHERE n >= 2 AND sxx > 0)
SELECT feature, slope, intercept, CAST(step AS INTEGER) AS step,
  x0 + step * (x1 - x0) / 99.0 AS x, intercept + slope * (x0 + step * (x1 - x0) / 99.0) AS y
FROM f2, range(0, 100) r(step)"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of popularity and each feature over cleaned tracks."""
    return stats.approx_quantiles(_clean(spark, data_dir), ["popularity"] + FEATURES)
