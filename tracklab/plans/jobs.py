"""Batch jobs: each chains reports, writes every result and returns row counts.

A job writes each output to ``<output root>/<job>/<output>`` in overwrite
mode, so a rerun after a stop or a failure replaces every output and
returns the same counts.  Large intermediates that several outputs share
(edges, consistent lines) are written once and read back, which both reuses
the work and cuts the lineage that a lost executor would otherwise replay.
Row counts are observed during each write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.operators import cleaning, graph, lines, profiling, quality, segments, stats
from tracklab.plans.outputs import COUNTS_SCHEMA, Outputs
from tracklab.schema import FEATURES, NUMERIC_COLUMNS
from tracklab.session import checkpoint_dir
from tracklab.sources.intermediate import saved
from tracklab.sources.tables import read_energy_lookup, read_track_lines, read_track_rows

def feature_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tracks to KPIs, artist statistics, correlations, regressions and scatter data."""
    out = Outputs(spark, "feature_report")
    cleaned = cleaning.clean_tracks(read_track_rows(spark, data_dir))

    def kpis() -> None:
        table = segments.popularity_kpis(
            cleaning.dedup_tracks(cleaned.select("track_id", "row_id", "popularity", *FEATURES))
        )
        written = out.parquet("popularity_kpis", table, max_files=4)
        out.partitioned("popularity_kpis_by_band", written, "popularity_bucket")

    def artists() -> None:
        out.parquet("artist_stats", segments.artist_stats(cleaned), max_files=4)

    def statistics() -> None:
        # One scan of the cleaned rows gives the moments of all nine
        # features; the tiny moment table feeds correlations and regressions.
        moments = out.parquet("feature_moments", stats.feature_moments(cleaned), record=False)
        out.parquet(
            "feature_correlations",
            stats.pearson_from_moments(moments)
            .select("feature", "pearson_corr")
            .orderBy(F.abs("pearson_corr").desc_nulls_last(), "feature"),
            max_files=1,
        )
        out.parquet(
            "feature_regressions",
            stats.regressions_from_moments(moments).orderBy(F.col("r2").desc_nulls_last(), "feature"),
            max_files=1,
        )

    def scatter() -> None:
        points = out.parquet("scatter_points", stats.scatter_points(cleaned))
        out.parquet("trend_lines", stats.trend_lines(points), max_files=1)

    out.run_chains(kpis, artists, statistics, scatter)
    return out.result()


def artist_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges, degree threshold, cluster sizes, genre rankings, ego network and outcomes."""
    out = Outputs(spark, "artist_graph")
    rows = read_track_rows(spark, data_dir)
    got: dict[str, DataFrame] = {}

    def retained_edges() -> None:
        edge_list = out.parquet("edges", graph.edges(rows), cluster_by=["artist", "track_id"])
        degrees = out.parquet("artist_degrees", graph.artist_degrees(edge_list))
        retained = degrees.filter(F.col("degree") >= graph.DEGREE_THRESHOLD).select("artist")
        got["kept"] = out.tsv("thresholded_edges", edge_list.join(retained, "artist", "left_semi"))

    def overall() -> None:
        got["overall"] = out.parquet("top_genres_overall", profiling.top_normalized_genres(rows, 30), max_files=1)

    def lookup() -> None:
        got["lookup"] = out.parquet("outcome_lookup", graph.outcome_lookup(read_energy_lookup(spark, data_dir)))

    out.run_chains(retained_edges, overall, lookup)
    kept = got["kept"]

    def ego() -> None:
        sizes = out.parquet("cluster_sizes", graph.cluster_sizes(kept), max_files=1)
        out.parquet("ego_edges", graph.ego_edges(kept, graph.top_artist(sizes)))

    def rankings() -> None:
        clusters = out.parquet("top_genres_clusters", graph.top_genres_clusters(rows, kept, 30), max_files=1)
        out.parquet("genre_rank_comparison", graph.genre_rank_comparison(got["overall"], clusters), max_files=1)

    def outcomes() -> None:
        out.tsv("cluster_outcomes", graph.cluster_outcomes(kept, got["lookup"]), header=True)

    checkpoint_dir(spark)
    out.run_chains(ego, rankings, outcomes)
    return out.result()


def artist_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist's ten most popular tracks.

    Also writes all tracks of all artists, sorted by artist across the files, so that
    one artist can be looked up without reading the rest.
    """
    out = Outputs(spark, "artist_pages")
    rows = read_track_rows(spark, data_dir)
    deduped = cleaning.dedup_tracks(cleaning.clean_tracks(rows).select("track_id", "row_id", "track_name", "popularity"))
    tracks = out.parquet("artist_tracks", graph.artist_tracks(graph.edges(rows), deduped), cluster_by=["artist", "track_id"])
    return out.parquet("most_popular_tracks", graph.most_popular_tracks(tracks))


def _line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.once_per_line(read_track_lines(spark, data_dir))


def profile_and_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise raw lines, keep consistent ones, then profile, gate and summarise them."""
    out = Outputs(spark, "profile_and_gate")
    raw = _line_rows(spark, data_dir)
    got: dict[str, DataFrame] = {}

    def consistent() -> None:
        got["consistent"] = out.parquet(
            "consistent_lines",
            lines.consistent_lines(lines.normalized_lines(lines.unquoted_lines(raw))),
            record=False,
        )

    def preview() -> None:
        out.parquet("preview_before_after", lines.preview_before_after(raw), max_files=1)

    out.run_chains(consistent, preview)
    # Fields are named by their file's header, so files whose header fails the
    # check never feed the named-column outputs.
    checked = got["consistent"].join(lines.valid_files(raw), "file_name", "left_semi")
    rows = out.parquet("line_rows", lines.named_track_rows(checked, raw), record=False)
    checkpoint_dir(spark)

    def gate() -> None:
        passed = out.parquet("quality_passed", quality.quality_passed(rows))
        out.tsv("artist_summary", segments.artist_summary(passed), header=True)

    out.run_chains(
        gate,
        lambda: out.parquet("quality_rejects", quality.quality_rejects(rows)),
        lambda: out.csv("quality_summary", quality.quality_summary(rows)),
        lambda: out.csv("freq_album_name", profiling.frequency(rows, "album_name")),
        lambda: out.csv("freq_duration", profiling.frequency(rows, "duration_ms")),
        lambda: out.csv("top_keys", profiling.top_k(rows, "key", 5)),
        lambda: out.csv(
            "sorted_narrow_table", profiling.ranked_descending(rows, ["popularity", "speechiness", "instrumentalness"])
        ),
        lambda: out.csv("name_length_buckets", profiling.name_length_buckets(rows)),
        lambda: out.csv("album_words_by_genre", profiling.album_words_by_genre(rows)),
    )
    return out.result()


def frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick profile of raw lines: value frequencies, top genres, distinct triples.

    Fields are compared as the text between commas at fixed positions:
    6 popularity, 9 danceability, 10 energy, 19 tempo, 21 genre.
    """
    out = Outputs(spark, "frequency")
    data = lines.once_per_line(lines.unquoted_lines(read_track_lines(spark, data_dir)).filter(F.col("line_no") > 1))
    fields = lines.positional_fields(data, [6, 9, 10, 19, 21]).select(
        F.col("field_6").alias("popularity"),
        F.col("field_9").alias("danceability"),
        F.col("field_10").alias("energy"),
        F.col("field_19").alias("tempo"),
        F.col("field_21").alias("track_genre"),
    )
    out.run_chains(
        lambda: out.csv("freq_danceability", profiling.frequency(fields, "danceability")),
        lambda: out.csv("freq_energy", profiling.frequency(fields, "energy")),
        lambda: out.csv("top_genres", profiling.top_k(fields, "track_genre", 50)),
        lambda: out.csv("distinct_triples", profiling.distinct_rows(fields, ["popularity", "energy", "tempo"])),
    )
    return out.result()


def notebook_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview of unquoted lines read as CSV: describe, top danceability values, top genres."""
    out = Outputs(spark, "notebook_overview")
    raw = read_track_lines(spark, data_dir)
    headers = saved(lines.file_headers(raw).join(lines.valid_files(raw), "file_name", "left_semi"), "headers")
    parsed = lines.parse_by_header(lines.unquoted_lines(raw).filter(F.col("line_no") > 1), headers).drop("row_id")
    out.run_chains(
        lambda: out.csv("describe_tracks", profiling.describe_columns(parsed, NUMERIC_COLUMNS)),
        lambda: out.csv("top_danceability", profiling.top_k(parsed, "danceability", 50)),
        lambda: out.csv("top_genres", profiling.top_k(parsed, "track_genre", 50)),
    )
    return out.result()


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines to a typed track table and a quarantine of malformed lines."""
    from tracklab.plans.ingest import destination, run_ingest

    counts = run_ingest(spark, data_dir, destination(spark, data_dir))
    return spark.createDataFrame(sorted(counts.items()), COUNTS_SCHEMA)




# The ten most popular tracks of every artist.
ARTIST_PAGES_JOB_SQL = """WITH clean AS (
  SELECT row_id, track_id, trim(track_name, ' ') AS track_name, popularity FROM track_rows
  WHERE track_id IS NOT NULL AND track_name IS NOT NULL AND artists IS NOT NULL AND trim(artists, ' ') <> ''),
tracks AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY row_id) AS rn FROM clean) WHERE rn = 1),
e AS (SELECT DISTINCT track_id, trim(unnest(string_split(artists, ';')), ' \t') AS artist FROM track_rows WHERE track_id <> '' AND artists IS NOT NULL),
r AS (SELECT artist, track_id, track_name, popularity,
        CAST(row_number() OVER (PARTITION BY artist ORDER BY popularity DESC NULLS LAST, track_id) AS INTEGER) AS rank
      FROM e JOIN tracks USING (track_id) WHERE artist <> '')
SELECT artist, rank, track_id, track_name, popularity FROM r WHERE rank <= 10"""


def _count_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output, CAST(count(*) AS BIGINT) AS rows FROM ({sql})" for name, sql in parts.items()
    )


def _bind_sql() -> tuple[str, str]:
    from tracklab.plans import graph_reports as G
    from tracklab.plans import reports as R

    feature = _count_sql(
        {
            "popularity_kpis": R.POPULARITY_KPIS_SQL,
            "popularity_kpis_by_band": R.POPULARITY_KPIS_SQL,
            "artist_stats": R.ARTIST_STATS_SQL,
            "feature_correlations": R.FEATURE_CORRELATIONS_SQL,
            "feature_regressions": R.FEATURE_REGRESSIONS_SQL,
            "scatter_points": R.SCATTER_POINTS_SQL,
            "trend_lines": R.TREND_LINES_SQL,
        }
    )
    graph_job = _count_sql(
        {
            "edges": G.EDGES_SQL,
            "artist_degrees": G.ARTIST_DEGREES_SQL,
            "thresholded_edges": G.THRESHOLDED_EDGES_SQL,
            "cluster_sizes": G.CLUSTER_SIZES_SQL,
            "top_genres_overall": G.TOP_GENRES_OVERALL_SQL,
            "top_genres_clusters": G.TOP_GENRES_CLUSTERS_SQL,
            "genre_rank_comparison": G.GENRE_RANK_COMPARISON_SQL,
            "ego_edges": G.EGO_EDGES_SQL,
            "outcome_lookup": G.OUTCOME_LOOKUP_SQL,
            "cluster_outcomes": G.CLUSTER_OUTCOMES_SQL,
        }
    )
    return feature, graph_job


# Row counts of every output of the two track-table jobs.
FEATURE_REPORT_JOB_SQL, ARTIST_GRAPH_JOB_SQL = _bind_sql()

_LINE_FIELDS_SQL = """WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) AS _rn
                 FROM track_lines WHERE line_no > 1 AND NOT regexp_matches(line, '(?s)".*,.*"')) WHERE _rn = 1),
f AS (SELECT string_split(line, ',')[6] AS popularity, string_split(line, ',')[9] AS danceability,
             string_split(line, ',')[10] AS energy, string_split(line, ',')[19] AS tempo,
             string_split(line, ',')[21] AS track_genre FROM once)"""

# Row counts of the four text tables of the quick frequency job.
FREQUENCY_JOB_SQL = f"""{_LINE_FIELDS_SQL}
SELECT 'freq_danceability' AS output, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT danceability FROM f)
UNION ALL SELECT 'freq_energy', count(*) FROM (SELECT DISTINCT energy FROM f)
UNION ALL SELECT 'top_genres', least(50, count(*)) FROM (SELECT DISTINCT track_genre FROM f)
UNION ALL SELECT 'distinct_triples', count(*) FROM (SELECT DISTINCT popularity, energy, tempo FROM f)"""


def _bind_line_sql() -> str:
    from tracklab.plans import line_reports as LR

    num = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

    def integer(x: str) -> str:
        return (
            f"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS BIGINT) "
            f"WHEN regexp_matches({x}, {num}) AND CAST({x} AS DOUBLE) = floor(CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST(CAST({x} AS DOUBLE) AS BIGINT) END"
        )

    def number(x: str) -> str:
        return f"CASE WHEN regexp_matches({x}, {num}) THEN CAST({x} AS DOUBLE) END"

    once = """once AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (
      PARTITION BY file_name, line_no ORDER BY landed_at, line_id) AS _rn FROM track_lines) WHERE _rn = 1)"""
    cte = LR.CONSISTENT_SQL_CTE.replace("FROM track_lines", "FROM once")
    rows = f"""rowsx AS (SELECT p[2] AS track_id, p[3] AS artists, p[4] AS album_name, p[5] AS track_name,
        {integer('p[6]')} AS popularity, {integer('p[7]')} AS duration_ms, {integer('p[11]')} AS key,
        {number('p[14]')} AS speechiness, {number('p[17]')} AS instrumentalness, p[21] AS track_genre
      FROM (SELECT string_split(line, ',') AS p FROM cons WHERE line_no > 1)),
    gated AS (SELECT *, CASE
        WHEN regexp_matches(track_id, '^\\s*$') OR regexp_matches(artists, '^\\s*$')
          OR regexp_matches(track_name, '^\\s*$') THEN 'empty_key'
        WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'duration'
        WHEN popularity IS NULL OR popularity = 0 THEN 'popularity' END AS reason FROM rowsx),
    passed AS (SELECT * FROM gated WHERE reason IS NULL),
    pairs AS (SELECT DISTINCT lower(replace(coalesce(track_genre, ''), '"', '')) AS genre,
                              lower(replace(coalesce(album_name, ''), '"', '')) AS album FROM rowsx),
    words AS (SELECT genre, unnest(regexp_split_to_array(album, '[^a-z0-9]+')) AS word FROM pairs)"""
    return f"""WITH {once}, {cte}, {rows}
SELECT 'preview_before_after' AS output, CAST(count(*) AS BIGINT) AS rows FROM ({LR.PREVIEW_BEFORE_AFTER_SQL})
UNION ALL SELECT 'freq_album_name', count(*) FROM (SELECT DISTINCT album_name FROM rowsx)
UNION ALL SELECT 'freq_duration', count(*) FROM (SELECT DISTINCT duration_ms FROM rowsx)
UNION ALL SELECT 'top_keys', least(5, count(*)) FROM (SELECT DISTINCT key FROM rowsx)
UNION ALL SELECT 'sorted_narrow_table', count(*) FROM rowsx
UNION ALL SELECT 'quality_passed', count(*) FROM passed
UNION ALL SELECT 'quality_rejects', count(*) FROM gated WHERE reason IS NOT NULL
UNION ALL SELECT 'quality_summary', 1
UNION ALL SELECT 'artist_summary', count(DISTINCT a) FROM (
  SELECT trim(unnest(string_split(artists, ';')), ' 	') AS a FROM passed) WHERE a <> ''
UNION ALL SELECT 'name_length_buckets', count(DISTINCT CASE WHEN length(coalesce(track_name, '')) <= 20 THEN 'S'
  WHEN length(coalesce(track_name, '')) <= 50 THEN 'M' ELSE 'L' END) FROM rowsx
UNION ALL SELECT 'album_words_by_genre', count(*) FROM (SELECT DISTINCT genre, word FROM words
  WHERE length(word) > 1 AND word NOT IN ('the','a','an','and','or','in','of','on','for','with','ao','de'))"""


# Row counts of every output of the text profiling job.
PROFILE_AND_GATE_JOB_SQL = _bind_line_sql()


def _bind_overview_sql() -> str:
    from tracklab.plans import line_reports as LR

    num = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
    fields = f"""f AS (SELECT trim(p[9], ' \t') AS d, trim(p[21], ' \t') AS g FROM (
      SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM unq
      WHERE line_no > 1 AND file_name IN (SELECT file_name FROM hv WHERE ok)))"""
    return f"""WITH {LR.UNQUOTED_SQL_CTE}, hv AS ({LR.HEADER_VALIDATION_SQL}), {fields}
SELECT 'describe_tracks' AS output, CAST(14 AS BIGINT) AS rows
UNION ALL SELECT 'top_danceability', least(50, count(*)) FROM (
  SELECT DISTINCT CASE WHEN regexp_matches(d, {num}) THEN CAST(d AS DOUBLE) END FROM f)
UNION ALL SELECT 'top_genres', least(50, count(*)) FROM (SELECT DISTINCT CASE WHEN g <> '' THEN g END FROM f)"""


# Row counts of the three outputs of the overview job.
NOTEBOOK_OVERVIEW_JOB_SQL = _bind_overview_sql()
