"""Exact per-group medians without gathering a group into one task.

Spark's exact percentile merges each group's value counts in a single task,
so one very large group with many distinct values would have to fit in one
task's memory.  Here the work is spread instead:

1. count rows per (group, value) with a partial aggregate;
2. range-partition and sort those counts by (group, value) - a large group
   spans many partitions;
3. give every (group, value) its running row count across the whole sorted
   order: a running sum inside each partition plus the total of the
   partitions before it (one row per partition, broadcast);
4. per group, the first running count and the total give each value's rank
   range, and the values covering the middle ranks are picked with grouped
   aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.sources.intermediate import saved


def exact_group_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per ``group``: ``n`` and the exact median of ``value`` (NULL values ignored).

    The median is the middle value, or the mean of the two middle values
    when ``n`` is even.  The sorted counts are checkpointed so the passes
    that read them agree; a checkpoint folder must be configured.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ordered = (
        counts.orderBy(group, value)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Running count inside each sorted partition; the window's shuffle keys on
    # the partition id, so each task holds one partition of the sort.
    in_part = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.withColumn("_local_end", F.sum("_c").over(in_part))
    offsets = ordered.groupBy("_part").agg(F.sum("_c").alias("_part_n")).select(
        "_part",
        F.coalesce(
            F.sum("_part_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    ranked = local.join(F.broadcast(offsets), "_part").select(
        group, value, "_c", (F.col("_before") + F.col("_local_end")).alias("_end")
    )
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_c"))
    # Saved, so that adaptive execution can split a hot group in the join below.
    bounds = saved(ranked.groupBy(group).agg(F.min("_start").alias("_base"), F.sum("_c").alias("n")), "group-bounds")
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1
    pos_start = F.col("_start") - F.col("_base")
    pos_end = F.col("_end") - F.col("_base")
    covers_lo = (pos_start < lo_rank) & (lo_rank <= pos_end)
    covers_hi = (pos_start < hi_rank) & (hi_rank <= pos_end)
    picked = ranked.join(bounds, group).filter(covers_lo | covers_hi)
    return picked.groupBy(group).agg(
        F.max("n").alias("n"),
        (
            (F.max(F.when(covers_lo, F.col(value))) + F.max(F.when(covers_hi, F.col(value)))) / F.lit(2.0)
        ).alias("median"),
    )
