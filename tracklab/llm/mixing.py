"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed place on a line, a hash of its id and text.  A
source that should give a part of its words gives the documents that lie before
some point of the line.  The point comes from histograms: words are summed by
source and interval of the line, the interval in which the budget runs out is
found, and only that interval is divided again.  Budgets are nested: a larger
one keeps every document that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklab.sources.intermediate import saved

# The line has 2**36 places; each of three rounds divides an interval into 2**12.
PLACE_BITS = 36
STEP_BITS = 12
# A plan with more sources than this is joined by shuffling instead of broadcasting.
BROADCAST_SOURCES = 10_000

WORDS = r"[^\x20\x09-\x0D]+"


def place_on_line(*columns: Column) -> Column:
    """A fixed pseudo-random place from 0 to 2**36 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - PLACE_BITS)


def budget_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find how far along the line each group's budget reaches.

    ``rows`` has ``group``, ``place`` and ``weight``; ``budgets`` has ``group``
    and ``budget``; groups are not null.  Returns ``group`` and ``threshold``:
    the weight of the rows with ``place < threshold`` is as near to the budget
    as whole places allow.  A group whose budget covers all of it is left out.
    """
    # The boundary of each group so far: an interval, and the weight before it.
    found = budgets.select("group", "budget", F.lit(0).cast("long").alias("interval"), F.lit(0.0).alias("before"))
    for shift in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        sums = (
            rows.withColumn("interval", F.shiftright("place", shift + STEP_BITS))
            .join(found.select("group", "interval"), ["group", "interval"], "left_semi")
            .groupBy("group", F.shiftright("place", shift).alias("part"))
            .agg(F.sum("weight").alias("held"))
        )
        # A group has 4096 parts at most.
        upto = F.col("before") + F.sum("held").over(Window.partitionBy("group").orderBy("part"))
        found = saved(
            sums.join(found, "group")
            .select("group", "budget", "part", "held", upto.alias("upto"))
            .filter("upto > budget")
            .groupBy("group", "budget")
            .agg(F.min_by(F.struct("part", "held", "upto"), "part").alias("at"))
            .select("group", "budget", F.col("at.part").alias("interval"), (F.col("at.upto") - F.col("at.held")).alias("before"), "at.upto"),
            "boundaries",
        )
    nearer = F.col("upto") - F.col("budget") < F.col("budget") - F.col("before")
    return found.select("group", (F.col("interval") + nearer.cast("int")).alias("threshold"))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Id, source, number of words and place of every document; texts are read once, here."""
    return docs.select(
        docs[id_col].alias("doc_id"),
        docs[source_col].alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        place_on_line(docs[id_col], docs[text_col]).alias("place"),
    )


def mixing_plan(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2
) -> DataFrame:
    """How many words each source should give, and which of its documents give them.

    ``sizes`` comes from :func:`measured`.  The sources, ordered by code point
    with null last, take ``weights`` in turn and divide ``share`` times all
    words by weight.  No source gives more than ``most_repeats`` times its words;
    what it can't give goes to the others by weight.

    Returns ``source``, ``source_size``, ``target``, ``whole`` (times that every
    document is taken) and ``threshold`` (documents placed before it are taken
    once more).
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows run over one row for each source.
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number - 1) % len(weights) + 1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "group").rowsBetween(Window.unboundedPreceding, -1)
    capped = lambda x: F.coalesce(F.sum(x).over(earlier), F.lit(0.0))
    # Words for each unit of weight if the sources before this one are at their caps.
    # It rises while one more source has to be capped and falls afterwards.
    left = share * F.sum("source_size").over(everything) - capped("cap")
    rate = left / (F.sum("weight").over(everything) - capped("weight"))
    plan = (
        sources.withColumn("group", number)
        .withColumn("weight", weight)
        .withColumn("cap", F.lit(float(most_repeats)) * F.col("source_size"))
        .withColumn("rate", rate)
        .withColumn("target", F.least("cap", F.max("rate").over(everything) * F.col("weight")))
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    )
    plan = saved(plan.select("source", "group", "source_size", "target", "whole"), "targets")
    budgets = plan.select("group", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")).filter("budget > 0")
    rows = with_plan(sizes, plan).select("group", "place", F.col("size").alias("weight")).filter("weight > 0")
    return saved(
        plan.join(budget_thresholds(rows, budgets), "group", "left")
        .select("source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")),
        "mixing-plan",
    )


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns for each row's source; null is a source too."""
    plan = plan.withColumnRenamed("source", "planned_source")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return rows.join(plan, rows["source"].eqNullSafe(plan["planned_source"]), "left").drop("planned_source")


def copies() -> Column:
    """How many times a row with ``place`` and the plan's columns is taken."""
    return F.col("whole") + (F.col("place") < F.col("threshold")).cast("int")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **plan: object) -> DataFrame:
    """Decide how often each document is taken, so that sources reach their targets.

    Keyword arguments go to :func:`mixing_plan`.  Returns one row for each input
    row: ``doc_id``, ``size`` (words, separated by ASCII white space),
    ``source_size``, ``target`` and ``taken`` (words taken, repeats counted).

    A null or empty text has no words.  Rows without a source are a source of
    their own.  Rows with the same id and text are taken or left together.  The
    same rows give the same result in any order and partitioning.
    """
    sizes = saved(measured(docs, id_col, text_col, source_col), "sizes")
    return with_plan(sizes, mixing_plan(sizes, **plan)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **plan: object) -> DataFrame:
    """The mix itself: the input's rows and columns, each row as often as it is taken."""
    sizes = saved(measured(docs, id_col, text_col, source_col), "sizes")
    planned = mixing_plan(sizes, **plan)
    row = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[source_col].alias("source"),
        place_on_line(docs[id_col], docs[text_col]).alias("place"),
    )
    taken = with_plan(row, planned).select("row", F.explode(F.array_repeat(F.lit(0), copies())))
    return taken.select("row.*")
