"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.sources.intermediate import saved


def _content(links: DataFrame) -> tuple:
    """Count and sum of hashes: equal for equal links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_labels(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the least node of its component.

    ``links`` has columns ``a`` and ``b``.  Returns ``node`` and ``label``.

    Each step replaces every link by links to the least node around it (first
    among the larger neighbours of each node, then among the smaller ones), so
    paths shrink by a constant factor and every component ends as a star.  The
    steps go on until the links no longer change.  No step gathers a node's
    neighbours: least nodes are aggregates, which Spark folds before shuffling.
    """
    links = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _content(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = (
            both.filter("b > a")
            .join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.filter("a != least"))
            .distinct()
        )
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = saved(
            larger.join(least, "a")
            .filter("b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least)
            .distinct(),
            "links",
        )
        now = _content(links)
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.union(stars.select("label", "label").distinct())
