"""Scanning delivered CSV files as numbered lines.

Spark's CSV reader takes the columns of all files from one header.  Delivered files
name their columns in orders of their own, so they are read as lines first, which also
lets Spark split large files; the fields are named later by each file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.sources.intermediate import saved


def scan_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Each line of the files below ``path`` as (file_name, line_no, line).

    Each file lies in a folder ``file_name=<its name>``.  One record is one line;
    ``line_no`` is 1 for a file's header.
    """
    scanned = (
        spark.read.schema("line string, file_name string").option("lineSep", "\n").text(path)
        .select(
            "file_name", "line",
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
            # Ascends by one from line to line of a block, as one task reads it in order.
            F.monotonically_increasing_id().alias("at"),
        )
    )
    # Saved, because another scan may cut the files into other blocks.
    lines = saved(scanned, "scanned-lines")
    block = ["file_name", "path", "block"]
    blocks = lines.groupBy(block).agg(F.min("at").alias("first"), F.count("*").alias("held"))
    earlier = Window.partitionBy("file_name").orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(blocks.select(*block, "first", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")), "blocks")
    number = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(starts, block).select("file_name", number.cast("int").alias("line_no"), "line")
