"""Jobs over delivered files whose columns are found by each file's own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.operators import cleaning, lines, segments
from tracklab.plans.outputs import Outputs
from tracklab.schema import TRACK_COLUMNS
from tracklab.sources.csv_files import scan_csv_files
from tracklab.sources.intermediate import saved
from tracklab.sources.tables import read_track_lines


def csv_files_report(spark: SparkSession, path: str) -> DataFrame:
    """Feature KPIs per popularity band from CSV files, each with its own column order.

    ``path`` holds the files as :func:`scan_csv_files` takes them.  Writes the files
    refused for their header, malformed records with a reason, cleaned tracks
    (all rows of a track in one file), the KPIs, also by band, and artist statistics.
    Returns the KPIs.  Of a track's records the first one of the first file counts.
    """
    out = Outputs(spark, "csv_files_report")
    scanned = scan_csv_files(spark, path)
    headers = saved(lines.file_headers(scanned), "headers")
    checked = lines.header_validation(scanned)
    accepted = saved(headers.join(checked.filter("ok"), "file_name", "left_semi"), "accepted-headers")
    parsed = saved(lines.parse_by_header(scanned.filter("line_no > 1"), accepted), "parsed-records")
    cleaned = out.parquet(
        "clean_tracks",
        cleaning.clean_tracks(parsed.filter("_bad is null").select(*TRACK_COLUMNS, "file_name", "line_no")),
        repartition_by=["track_id"],
    )

    def kpis() -> None:
        tracks = cleaning.dedup_tracks(cleaned.withColumn("position", F.struct("file_name", "line_no")), order="position")
        written = out.parquet("popularity_kpis", segments.popularity_kpis(tracks), max_files=4)
        out.partitioned("popularity_kpis_by_band", written, "popularity_bucket")

    out.run_chains(
        kpis,
        lambda: out.parquet("refused_files", checked.filter("not ok"), max_files=1),
        lambda: out.parquet("quarantine", parsed.filter("_bad is not null").select("file_name", "line_no", F.col("_bad").alias("reason"))),
        lambda: out.parquet("artist_stats", segments.artist_stats(cleaned), max_files=4),
    )
    return spark.read.parquet(out.path("popularity_kpis"))


def file_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every delivered file through the quality gate; return its totals per rule.

    Writes the passed lines, a reject log (file, line number, reason and detail) and
    the totals.  A file whose header lacks a needed column is refused: it has no
    lines in either, and NULL for totals.
    """
    out = Outputs(spark, "file_gate")
    delivered = read_track_lines(spark, data_dir)
    once = lines.once_per_line(lines.unquoted_lines(delivered))
    gated = saved(lines.gate_by_header(lines.normalized_lines(once)), "gated-lines")
    files = saved(delivered.select("file_name").distinct(), "file-names")
    out.run_chains(
        lambda: out.parquet("passed_lines", gated.filter("reason is null and line_no > 1").select("file_name", "line_no", "line")),
        lambda: out.parquet("reject_log", gated.filter("reason is not null").select("file_name", "line_no", "reason", "detail")),
        lambda: out.parquet("totals", lines.gate_totals(gated, files), max_files=1),
    )
    return spark.read.parquet(out.path("totals"))


# Totals per file; fields are found by the names in each file's normalised header.
FILE_GATE_JOB_SQL = r"""WITH unq AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) AS rn
                 FROM track_lines WHERE NOT regexp_matches(line, '(?s)".*,.*"')) WHERE rn = 1),
norm AS (SELECT file_name, line_no, string_split(translate(regexp_replace(regexp_replace(regexp_replace(line,
    '^[ \t\r\n\x0B\f]+', ''), '[ \t\r\n\x0B\f]+$', ''), '[ \t\r\n\x0B\f]*,[ \t\r\n\x0B\f]*', ',', 'g'), '[]{}()', ''), ',') AS p FROM unq),
hdr AS (SELECT file_name, list_transform(p, lambda x: replace(x, '"', '')) AS names FROM norm WHERE line_no = 1),
place AS (SELECT file_name, len(names) AS n, list_transform(['track_id', 'artists', 'track_name', 'popularity', 'duration_ms'],
    lambda c: CASE WHEN list_contains(names, c) THEN len(names) + 1 - list_position(list_reverse(names), c) END) AS pos FROM hdr),
good AS (SELECT * FROM place WHERE len(list_filter(pos, lambda x: x IS NULL)) = 0),
f AS (SELECT file_name, len(p) <> n AS miscounted, p[pos[1]] AS a, p[pos[2]] AS b, p[pos[3]] AS c, p[pos[4]] AS pop, p[pos[5]] AS dur
      FROM norm JOIN good USING (file_name) WHERE line_no > 1),
num AS (SELECT *,
    CASE WHEN regexp_matches(pop, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(pop AS DOUBLE) END AS popn,
    CASE WHEN regexp_matches(dur, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(dur AS DOUBLE) END AS durn FROM f),
r AS (SELECT file_name, CASE WHEN miscounted THEN 'field_count' WHEN a = '' OR b = '' OR c = '' THEN 'empty_key'
    WHEN durn IS NULL OR durn <= 0 THEN 'duration' WHEN popn IS NULL OR popn = 0 THEN 'popularity' END AS reason FROM num),
names AS (SELECT DISTINCT file_name FROM track_lines)
SELECT names.file_name, good.file_name IS NOT NULL AS header_ok,
  CASE WHEN header_ok THEN count(r.file_name) - count(reason) END AS passed, CASE WHEN header_ok THEN count(reason) END AS removed,
  CASE WHEN header_ok THEN count(*) FILTER (reason = 'field_count') END AS removed_field_count,
  CASE WHEN header_ok THEN count(*) FILTER (reason = 'empty_key') END AS removed_empty_key,
  CASE WHEN header_ok THEN count(*) FILTER (reason = 'duration') END AS removed_duration,
  CASE WHEN header_ok THEN count(*) FILTER (reason = 'popularity') END AS removed_popularity
FROM names LEFT JOIN good USING (file_name) LEFT JOIN r ON r.file_name = names.file_name GROUP BY names.file_name, good.file_name"""
