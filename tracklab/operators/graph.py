"""The artist-track bipartite graph: edges, degrees, clusters and outcomes.

A "cluster" is one artist's set of tracks.  Every step is a grouped
aggregate or an equi-join; the hot artist credit is absorbed by partial
aggregation, and joins against small sides are left to adaptive execution,
which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.functions.numbers import parse_number
from tracklab.functions.text import trim_chars
from tracklab.operators.cleaning import credited_artists
from tracklab.operators.components import component_labels
from tracklab.operators.profiling import top_normalized_genres
from tracklab.operators.quantiles import exact_group_median
from tracklab.operators.segments import feature_means
from tracklab.schema import FEATURES
from tracklab.sources.intermediate import saved

DEGREE_THRESHOLD = 50


def edges(rows: DataFrame) -> DataFrame:
    """Distinct (artist, track_id) pairs from every row with a track id and credits.

    Credits split at ``;``, trimmed of spaces and tabs, empties dropped.
    The distinct is hashed on both columns, so one artist's edges spread
    over many partitions.
    """
    usable = rows.filter(
        F.col("track_id").isNotNull() & (F.col("track_id") != "") & F.col("artists").isNotNull()
    )
    return credited_artists(usable, keep=["track_id"]).select("artist", "track_id").distinct()


def artist_degrees(edge_list: DataFrame) -> DataFrame:
    """Number of distinct tracks (edges) per artist."""
    return edge_list.groupBy("artist").agg(F.count(F.lit(1)).alias("degree"))


def thresholded_edges(edge_list: DataFrame, k: int = DEGREE_THRESHOLD) -> DataFrame:
    """Edges of artists whose degree is at least ``k`` (one pass, no pruning).

    A semi-join against the qualifying artists.  They are saved first, so both
    sides of the join come straight from a shuffle and adaptive execution can
    split the partition of a hot artist.
    """
    retained = saved(artist_degrees(edge_list).filter(F.col("degree") >= k).select("artist"), "retained-artists")
    return edge_list.join(retained, "artist", "left_semi")


def cluster_sizes(kept_edges: DataFrame) -> DataFrame:
    """One row per retained artist with its edge count, largest first."""
    return (
        kept_edges.groupBy("artist")
        .agg(F.count(F.lit(1)).alias("size"))
        .orderBy(F.col("size").desc(), F.col("artist").desc())
    )


def top_artist(sizes: DataFrame) -> DataFrame:
    """The artist with the largest size; a tie goes to the greater name."""
    return sizes.orderBy(F.col("size").desc(), F.col("artist").desc()).limit(1)


def ego_edges(kept_edges: DataFrame, top: DataFrame) -> DataFrame:
    """All retained edges of the top artist (``top`` holds at most one row)."""
    return kept_edges.join(F.broadcast(top.select("artist")), "artist", "left_semi")


def cluster_track_rows(rows: DataFrame, kept_edges: DataFrame) -> DataFrame:
    """Track rows whose track id belongs to a retained artist, each row once."""
    return rows.join(kept_edges.select("track_id").distinct(), "track_id", "left_semi")


def top_genres_clusters(rows: DataFrame, kept_edges: DataFrame, k: int = 30) -> DataFrame:
    """Top ``k`` lower-cased genres over rows of tracks that a retained artist holds."""
    return top_normalized_genres(cluster_track_rows(rows, kept_edges), k)


def genre_rank_comparison(overall: DataFrame, clusters: DataFrame) -> DataFrame:
    """Row ``i`` of one ranking beside row ``i`` of the other; both are top-k sized."""
    left = overall.select("rank", F.col("genre").alias("overall_genre"), F.col("count").alias("overall_count"))
    right = clusters.select("rank", F.col("genre").alias("cluster_genre"), F.col("count").alias("cluster_count"))
    return (
        left.join(right, "rank", "full_outer")
        .select("rank", "overall_genre", "overall_count", "cluster_genre", "cluster_count")
        .orderBy("rank")
    )


def outcome_lookup(raw: DataFrame) -> DataFrame:
    """One energy per track id: the largest value that reads as a number.

    Both fields lose double quotes and outer spaces; empty ids or values and
    unreadable values are ignored.
    """
    tid = trim_chars(F.translate(F.col("track_ref"), '"', ""), " ")
    txt = trim_chars(F.translate(F.col("energy_text"), '"', ""), " ")
    return (
        raw.select(tid.alias("track_id"), parse_number(txt).alias("energy"))
        .filter(F.col("track_id").isNotNull() & (F.col("track_id") != "") & F.col("energy").isNotNull())
        .groupBy("track_id")
        .agg(F.max("energy").alias("energy"))
    )


def matched_outcomes(kept_edges: DataFrame, lookup: DataFrame) -> DataFrame:
    """Retained edges with their track's energy; unmatched edges drop."""
    return kept_edges.join(lookup, "track_id", "inner").select("artist", "energy")


def cluster_outcomes(kept_edges: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per retained artist: matched count, mean and exact median energy.

    The exact median is the mean of the two middle values for an even count.
    It comes from :func:`exact_group_median`, which sorts value counts
    across the cluster instead of gathering an artist's values in one task.
    The matched edges are checkpointed once because both the statistics and
    the median read them.
    """
    matched = matched_outcomes(kept_edges, lookup).checkpoint(eager=True)
    stats = matched.groupBy("artist").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("energy").alias("mean_energy"),
    )
    medians = exact_group_median(matched, "artist", "energy").select(
        "artist", F.col("median").alias("median_energy")
    )
    return stats.join(medians, "artist").select("artist", "count", "mean_energy", "median_energy")


def approx_cluster_outcomes(kept_edges: DataFrame, lookup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``cluster_outcomes`` with a bounded-memory quantile sketch for the median.

    ``percentile_approx`` returns a value present in the group whose rank is
    within ``count / accuracy`` of the middle rank.
    """
    return matched_outcomes(kept_edges, lookup).groupBy("artist").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("energy").alias("mean_energy"),
        F.percentile_approx("energy", 0.5, accuracy).alias("median_energy"),
    )


def cluster_feature_profile(kept_edges: DataFrame, deduped: DataFrame) -> DataFrame:
    """Per retained artist: matched tracks and mean of each feature over them."""
    cols = ["track_id"] + [f for f in FEATURES if f in deduped.columns]
    joined = kept_edges.join(deduped.select(*cols), "track_id", "inner")
    return joined.groupBy("artist").agg(
        F.count(F.lit(1)).alias("num_tracks"), *feature_means(FEATURES, joined.columns)
    )


def approx_artist_degrees(rows: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Estimated distinct tracks per artist, mostly within 1.2 %, by one sketch for each.

    Skips the distinct shuffle of the exact degree: each partition folds its
    rows into one sketch per artist before the shuffle.  A sketch lists its
    tracks while they are few, so it is small and nearly exact for most artists.
    """
    usable = rows.filter(
        F.col("track_id").isNotNull() & (F.col("track_id") != "") & F.col("artists").isNotNull()
    )
    return (
        credited_artists(usable, keep=["track_id"])
        .groupBy("artist")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("track_id", log2_buckets)).alias("degree_estimate"))
    )


def artist_tracks(edge_list: DataFrame, deduped: DataFrame) -> DataFrame:
    """Every artist's tracks with their title and popularity."""
    return edge_list.join(deduped.select("track_id", "track_name", "popularity"), "track_id").select(
        "artist", "track_id", "track_name", "popularity"
    )


def most_popular_tracks(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular tracks of every artist; ties go to the smaller track id.

    Spark keeps ``k`` rows of an artist in each partition before it shuffles them.
    """
    order = Window.partitionBy("artist").orderBy(F.desc_nulls_last("popularity"), "track_id")
    ranked = tracks.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("artist", "rank", "track_id", "track_name", "popularity")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label every artist with the least artist name of its component.

    Artists of one track are linked through the least of them, so a track with
    many credits gives as many links as it has credits.  The search goes on
    until no label changes, however long the chains of artists are; the number
    of steps grows with the logarithm of their length.
    """
    least = edge_list.groupBy("track_id").agg(F.min("artist").alias("b"))
    links = edge_list.join(saved(least, "least-artists"), "track_id").select(F.col("artist").alias("a"), "b")
    labels = component_labels(links)
    return (
        edge_list.select("artist").distinct()
        .join(labels.withColumnRenamed("node", "artist"), "artist", "left")
        .select("artist", F.coalesce("label", "artist").alias("label"))
    )


def collaboration_components(edge_list: DataFrame) -> DataFrame:
    """Per artist: its component (least artist name), artist and track counts."""
    edge_list = saved(edge_list, "edges")
    labels = saved(connected_components(edge_list), "artist-labels")
    tracks_per_component = (
        edge_list.join(labels, "artist")
        .select("label", "track_id")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("component_tracks"))
    )
    artists_per_component = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_artists"))
    return (
        labels.join(artists_per_component, "label")
        .join(tracks_per_component, "label")
        .select(
            "artist",
            F.col("label").alias("component"),
            "component_artists",
            "component_tracks",
        )
    )
