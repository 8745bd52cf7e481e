"""Reports over the artist-track graph and the energy outcome file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklab.operators import cleaning, graph, profiling
from tracklab.schema import FEATURES
from tracklab.plans.sqlparts import DEDUP_TRACKS_CTE, EDGES_CTE, THRESHOLDED_CTE, fin
from tracklab.session import checkpoint_dir
from tracklab.sources.tables import read_energy_lookup, read_track_rows

K = graph.DEGREE_THRESHOLD


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges(read_track_rows(spark, data_dir))


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.thresholded_edges(_edges(spark, data_dir), K)


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (artist, track_id) pairs of credited artists."""
    return _edges(spark, data_dir)


EDGES_SQL = f"WITH {EDGES_CTE} SELECT artist, track_id FROM edges"


def artist_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks per credited artist."""
    return graph.artist_degrees(_edges(spark, data_dir))


ARTIST_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT artist, count(*) AS degree FROM edges GROUP BY artist"


def thresholded_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of artists with at least 50 distinct tracks."""
    return _kept(spark, data_dir)


THRESHOLDED_EDGES_SQL = f"WITH {THRESHOLDED_CTE} SELECT artist, track_id FROM kept"


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained artists with their track counts, largest first."""
    return graph.cluster_sizes(_kept(spark, data_dir))


CLUSTER_SIZES_SQL = (
    f"WITH {THRESHOLDED_CTE} SELECT artist, count(*) AS size FROM kept GROUP BY artist "
    "ORDER BY size DESC, artist DESC"
)


def top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retained artist with the most tracks."""
    return graph.top_artist(graph.cluster_sizes(_kept(spark, data_dir)))


TOP_ARTIST_SQL = CLUSTER_SIZES_SQL + " LIMIT 1"


def ego_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """All retained edges of the top artist."""
    kept = _kept(spark, data_dir)
    return graph.ego_edges(kept, graph.top_artist(graph.cluster_sizes(kept)))


EGO_EDGES_SQL = f"""WITH {THRESHOLDED_CTE},
top AS (SELECT artist FROM kept GROUP BY artist ORDER BY count(*) DESC, artist DESC LIMIT 1)
SELECT artist, track_id FROM kept WHERE artist IN (SELECT artist FROM top)"""


def top_genres_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent lower-cased genres over all rows."""
    return profiling.top_normalized_genres(read_track_rows(spark, data_dir), 30)


def _top_genre_sql(source: str) -> str:
    return (
        "SELECT CAST(row_number() OVER (ORDER BY count DESC, genre DESC) AS INTEGER) AS rank, genre, count "
        f"FROM (SELECT lower(track_genre) AS genre, count(*) AS count FROM {source} "
        "WHERE track_genre IS NOT NULL AND lower(track_genre) <> '' GROUP BY 1) "
        "ORDER BY count DESC, genre DESC LIMIT 30"
    )


TOP_GENRES_OVERALL_SQL = _top_genre_sql("track_rows")


def top_genres_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent lower-cased genres over rows of retained artists' tracks."""
    rows = read_track_rows(spark, data_dir)
    return graph.top_genres_clusters(rows, graph.thresholded_edges(graph.edges(rows), K), 30)


TOP_GENRES_CLUSTERS_SQL = (
    f"WITH {THRESHOLDED_CTE}, crow AS (SELECT * FROM track_rows WHERE track_id IN (SELECT track_id FROM kept)) "
    + _top_genre_sql("crow")
)


def genre_rank_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall and in-cluster genre rankings side by side, rank by rank."""
    rows = read_track_rows(spark, data_dir)
    overall = profiling.top_normalized_genres(rows, 30)
    clusters = graph.top_genres_clusters(rows, graph.thresholded_edges(graph.edges(rows), K), 30)
    return graph.genre_rank_comparison(overall, clusters)


GENRE_RANK_COMPARISON_SQL = f"""WITH o AS ({TOP_GENRES_OVERALL_SQL}), c AS ({TOP_GENRES_CLUSTERS_SQL})
SELECT coalesce(o.rank, c.rank) AS rank, o.genre AS overall_genre, o.count AS overall_count,
  c.genre AS cluster_genre, c.count AS cluster_count
FROM o FULL OUTER JOIN c ON o.rank = c.rank ORDER BY 1"""


def outcome_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One energy per track id from the raw outcome file: the largest readable value."""
    return graph.outcome_lookup(read_energy_lookup(spark, data_dir))


OUTCOME_LOOKUP_SQL = r"""SELECT track_id, max(energy) AS energy FROM (
  SELECT trim(replace(track_ref, '"', ''), ' ') AS track_id, trim(replace(energy_text, '"', ''), ' ') AS t
  FROM energy_lookup) s,
  LATERAL (SELECT CASE WHEN regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN CAST(t AS DOUBLE) END AS energy)
WHERE track_id IS NOT NULL AND track_id <> '' AND energy IS NOT NULL GROUP BY track_id"""


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.outcome_lookup(read_energy_lookup(spark, data_dir))


def cluster_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retained artist: matched energy count, mean and exact median."""
    checkpoint_dir(spark)
    return graph.cluster_outcomes(_kept(spark, data_dir), _lookup(spark, data_dir))


CLUSTER_OUTCOMES_SQL = f"""WITH {THRESHOLDED_CTE}, lk AS ({OUTCOME_LOOKUP_SQL})
SELECT k.artist, count(*) AS count, avg(l.energy) AS mean_energy, median(l.energy) AS median_energy
FROM kept k JOIN lk l ON k.track_id = l.track_id GROUP BY k.artist"""


def approx_cluster_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outcomes with a sketch-based median, for very large artists."""
    return graph.approx_cluster_outcomes(_kept(spark, data_dir), _lookup(spark, data_dir))


def cluster_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retained artist: mean of each feature over its distinct tracks."""
    rows = read_track_rows(spark, data_dir)
    deduped = cleaning.dedup_tracks(cleaning.clean_tracks(rows).select("track_id", "row_id", *FEATURES))
    return graph.cluster_feature_profile(graph.thresholded_edges(graph.edges(rows), K), deduped)


CLUSTER_FEATURE_PROFILE_SQL = f"""WITH {THRESHOLDED_CTE}, {DEDUP_TRACKS_CTE}
SELECT k.artist, count(*) AS num_tracks, """ + ", ".join(
    f"avg({fin('d.' + f)}) AS avg_{f}"
    for f in ["danceability", "energy", "valence", "tempo", "loudness", "acousticness", "instrumentalness", "liveness", "speechiness"]
) + " FROM kept k JOIN dedup d ON k.track_id = d.track_id GROUP BY k.artist"


def approx_artist_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct tracks per artist."""
    return graph.approx_artist_degrees(read_track_rows(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the artist-track graph, labelled by least artist name."""
    checkpoint_dir(spark)
    return graph.collaboration_components(_edges(spark, data_dir))


COLLABORATION_COMPONENTS_SQL = f"""WITH RECURSIVE {EDGES_CTE},
reach(artist, label) AS (
  SELECT artist, artist FROM edges
  UNION
  SELECT e2.artist, r.label FROM reach r JOIN edges e1 ON e1.artist = r.artist
                                         JOIN edges e2 ON e2.track_id = e1.track_id
),
lab AS (SELECT artist, min(label) AS component FROM reach GROUP BY artist),
ca AS (SELECT component, count(*) AS component_artists FROM lab GROUP BY component),
ct AS (SELECT l.component, count(DISTINCT e.track_id) AS component_tracks
       FROM lab l JOIN edges e ON e.artist = l.artist GROUP BY l.component)
SELECT l.artist, l.component, ca.component_artists, ct.component_tracks
FROM lab l JOIN ca USING (component) JOIN ct USING (component)"""
