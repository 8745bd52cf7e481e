"""Positions of pattern matches in texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"


def once(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed a single time, however often ``result`` uses it."""
    return F.element_at(F.transform(F.array(value), result), 1)


def runs(items: Column) -> Column:
    """An array of n elements cut into about as many runs as a run has elements; empty for an empty one."""

    def cut(length: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(items), length), lambda i: i < F.size(items))
        return F.transform(starts, lambda i: F.slice(items, i + 1, length))

    return once(F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(items))).cast("int")), cut)


def find_spans(text: Column, pattern: str | Column, if_contains: tuple[str, ...] = ()) -> Column:
    """All leftmost, non-overlapping matches: start, end (exclusive) and value, in code points.

    ``pattern`` is a Java regular expression, or a column of them, that never matches an empty text.
    Texts without any of ``if_contains`` are not searched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The texts between the matches; with the matches' own lengths they give the positions.
    between = F.split(text, pattern, -1)
    none = F.array().cast(SPANS)

    def place(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.length(x["0"])
        end = start + F.length(x["1"])
        span = F.struct(start.alias("start"), end.alias("end"), x["1"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).cast(SPANS).alias("spans"))

    def place_run(done: Column, run: Column) -> Column:
        start = F.struct(F.coalesce(F.element_at(done, F.size(done))["at"], F.lit(0)).alias("at"), none.alias("spans"))
        return F.concat(done, F.array(F.aggregate(run, start, place)))

    # Adding to an array copies it.  So matches are placed in runs, and only the list of runs grows long.
    first = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
    placed = once(
        F.arrays_zip(F.slice(between, 1, F.size(found)), found),
        lambda matches: F.flatten(F.aggregate(runs(matches), first, place_run)["spans"]),
    )
    any_match = F.regexp_like(text, F.lit(pattern))
    for i, part in enumerate(if_contains):
        holds = F.contains(text, F.lit(part))
        before = holds if not i else before | holds
    return F.when(before & any_match if if_contains else any_match, placed).otherwise(none)


def tagged(kinds: dict[str, Column]) -> Column:
    """Merge the spans of several kinds: by start, then by the order of the kinds."""

    def tag(rank: int, kind: str) -> Callable[[Column], Column]:
        return lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")
        )

    every = [F.transform(spans, tag(rank, kind)) for rank, (kind, spans) in enumerate(kinds.items())]
    return F.array_sort(F.concat(*every))


def written(spans: Column) -> Column:
    """Tagged spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def rewritten(text: Column, spans: Column, write: Callable[[Column, Column], Column]) -> Column:
    """The text with ``write(span, at)`` in place of each span; ``at`` is where the text before it ends.

    ``spans`` are sorted by start.  Of a span that begins within an earlier one only the rest is replaced.
    Each run of spans works on its own part of the text, as finding a position takes as long as the text before it.
    """

    def write_run(done: Column, run: Column) -> Column:
        begin = F.element_at(done, F.size(done))["at"]
        end = F.greatest(begin, F.array_max(run["end"]))
        part = F.struct(begin.alias("begin"), F.substring(text, begin + 1, end - begin).alias("text"))

        def step(part: Column) -> Callable[[Column, Column], Column]:
            return lambda so_far, x: F.struct(
                F.greatest(so_far["at"], x["end"]).alias("at"),
                F.concat(
                    so_far["out"],
                    F.substring(part["text"], so_far["at"] - part["begin"] + 1, F.greatest(x["start"] - so_far["at"], F.lit(0))),
                    write(x, so_far["at"]),
                ).alias("out"),
            )

        start = lambda part: F.struct(part["begin"].alias("at"), F.lit("").alias("out"))
        return F.concat(done, F.array(once(part, lambda p: F.aggregate(run, start(p), step(p)))))

    first = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("out")))
    joined = once(
        F.aggregate(runs(spans), first, write_run),
        lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, F.element_at(done, F.size(done))["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, joined).otherwise(text)
