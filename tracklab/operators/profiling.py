"""Table profiling: frequencies, top-k, distinct projections, ordering, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklab.functions.bands import length_band
from tracklab.functions.draws import md5_draw
from tracklab.functions.numbers import finite

# Words ignored when counting album-title words.
STOP_WORDS = ["the", "a", "an", "and", "or", "in", "of", "on", "for", "with", "ao", "de"]


def frequency(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value, most frequent first.

    Values are grouped as typed values (NaN is one value, NULL one value).
    Ties go to the greater value; NULL sorts last.  Spark aggregates
    partially before the shuffle, so a dominant value costs one partial row
    per partition.
    """
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(column).desc_nulls_last())
    )


def top_k(df: DataFrame, column: str, k: int, value_alias: str | None = None) -> DataFrame:
    """The ``k`` most frequent values with a consecutive ``rank``; ties are cut.

    ``orderBy`` directly followed by ``limit`` plans as a top-k per partition
    and one small merge; ranks are assigned only to those ``k`` rows.
    """
    name = value_alias or column
    counted = df.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col(name).desc_nulls_last()]
    top = counted.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        name,
        "count",
    )


def normalized_genre(trim: bool) -> Column:
    """Lower-cased genre; with ``trim`` also stripped of outer spaces."""
    g = F.col("track_genre")
    if trim:
        g = F.btrim(g, F.lit(" "))
    return F.lower(g)


def top_normalized_genres(rows: DataFrame, k: int = 30) -> DataFrame:
    """Top ``k`` lower-cased genres (outer spaces kept), NULL and empty skipped."""
    genres = rows.select(normalized_genre(trim=False).alias("genre")).filter(
        F.col("genre").isNotNull() & (F.col("genre") != "")
    )
    return top_k(genres, "genre", k)


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations; NULL equals NULL and NaN equals NaN."""
    return df.select(*columns).distinct()


def ranked_descending(df: DataFrame, columns: list[str], position: str = "position") -> DataFrame:
    """Every row with its 1-based place when sorted by ``columns`` descending, NULL last.

    A global ``row_number`` would funnel all rows through one task.  Instead
    the rows are range-partitioned and sorted, each row gets its partition id
    and its index inside the partition, and the partition's offset comes from
    a tiny per-partition count (one row per partition, a proven size bound,
    so it is broadcast).  The sorted rows are checkpointed once so both
    passes see the same order.

    Rows equal in every sort column are interchangeable, so a row id is
    added as a last sort key: the range partitioner can then split a value
    shared by a large share of the rows over several partitions.
    """
    order = [F.col(c).desc_nulls_last() for c in columns]
    sorted_rows = (
        df.select(*columns)
        .withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order, "_tie")
        .drop("_tie")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    return sorted_rows.join(F.broadcast(offsets), "_part").select(
        (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint").alias(position),
        *columns,
    )


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, in one scan.

    Only values that are neither NULL nor NaN take part.  The single wide
    aggregate is reshaped to one row per column with ``inline``.
    """
    present = [c for c in columns if c in df.columns]
    aggs = []
    for c in present:
        v = finite(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").cast("bigint").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in present
        ]
    )
    return wide.select(F.inline(rows))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the row count and the column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "row_id") -> DataFrame:
    """Keep rows whose md5 draw is below ``fraction * 2**32``.

    Copies share a key, hence a draw, and are kept or dropped together; the
    result does not depend on partitioning.
    """
    return df.filter(md5_draw(key, seed) < F.lit(fraction * 4294967296.0))


def fixed_sample(df: DataFrame, n: int, seed: int, key: str = "row_id") -> DataFrame:
    """The ``n`` rows with the smallest md5 draws, ties by key ascending.

    Only rows with draws that the smallest ``n`` are likely to have are sorted:
    about twice ``n``, however many partitions the table has.  If they should be
    too few, all rows are.
    """
    drawn = df.withColumn("_draw", md5_draw(key, seed))
    likely = drawn.filter(F.col("_draw") < F.lit((2 * n + 100) / max(1, df.count()) * 4294967296.0))
    enough = likely.select(key).limit(n).count() >= n
    return (likely if enough else drawn).orderBy("_draw", key).limit(n).drop("_draw")


def name_length_buckets(rows: DataFrame) -> DataFrame:
    """Histogram of title lengths (characters, NULL as 0) in three bands."""
    length = F.length(F.coalesce(F.col("track_name"), F.lit("")))
    return rows.groupBy(length_band(length).alias("bucket")).agg(
        F.count(F.lit(1)).alias("frequency")
    )


def album_words_by_genre(rows: DataFrame) -> DataFrame:
    """Word counts of album titles per genre over distinct (genre, album) pairs.

    Genre and album are lower-cased with double quotes removed (NULL as
    ''); titles split at runs of characters other than ASCII a-z and 0-9;
    tokens of one character and stop words are dropped.  A word twice in one
    title counts twice.
    """

    def norm(c: str) -> Column:
        return F.lower(F.translate(F.coalesce(F.col(c), F.lit("")), '"', ""))

    pairs = rows.select(norm("track_genre").alias("genre"), norm("album_name").alias("album")).distinct()
    words = pairs.select("genre", F.explode(F.split("album", "[^a-z0-9]+", -1)).alias("word")).filter(
        (F.length("word") > 1) & ~F.col("word").isin(STOP_WORDS)
    )
    return (
        words.groupBy("genre", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "genre", "word")
    )
