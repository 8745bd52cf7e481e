"""Raw delivered lines: filtering, normalisation, field checks and parsing.

Lines carry ``line_id``, ``file_name``, ``line_no`` (1 is the file's header)
and ``line``.  Per-file facts (the header's field count, validity) are
computed with one grouped aggregate over header lines and joined back on
``file_name``; adaptive execution broadcasts that side when it measures
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklab.functions.numbers import INTEGER_PATTERN, parse_number
from tracklab.functions.text import comma_pieces, normalize_line, trim_chars
from tracklab.schema import EXPECTED_HEADER, TRACK_SCHEMA
from tracklab.sources.intermediate import saved

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]

# A double quote, a later comma and a later double quote, across the whole line.
QUOTED_COMMA = '(?s)".*,.*"'


def unquoted_lines(lines: DataFrame) -> DataFrame:
    """Drop lines holding a quoted comma (also lines with two quoted fields)."""
    return lines.filter(~F.col("line").rlike(QUOTED_COMMA)).select(*LINE_COLUMNS)


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Trim, collapse whitespace around commas and delete bracket characters."""
    return lines.select("line_id", "file_name", "line_no", normalize_line("line").alias("line"))


def field_count(line: Column | str = "line") -> Column:
    """Pieces between commas, quotes ignored, empty pieces counted."""
    return F.size(comma_pieces(line))


def header_field_counts(lines: DataFrame) -> DataFrame:
    """Field count of each file's header line (line 1)."""
    return (
        lines.filter(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.max(field_count()).alias("header_fields"))
    )


def consistent_lines(normalized: DataFrame) -> DataFrame:
    """Header lines plus data lines whose field count equals their file header's.

    A file without a header line keeps nothing.
    """
    headers = header_field_counts(normalized)
    return (
        normalized.join(headers, "file_name", "inner")
        .filter(field_count() == F.col("header_fields"))
        .select(*LINE_COLUMNS)
    )


def positional_fields(lines: DataFrame, positions: list[int]) -> DataFrame:
    """Fields by 1-based position from data lines; NULL past the end of the line."""
    split = lines.filter(F.col("line_no") > 1).select("line_id", comma_pieces("line").alias("_p"))
    return split.select("line_id", *[F.get(F.col("_p"), p - 1).alias(f"field_{p}") for p in positions])


def once_per_line(lines: DataFrame) -> DataFrame:
    """Keep one copy of lines equal in (file_name, line_no): the earliest landed.

    Redelivered files repeat the same lines under new line ids.  The
    per-key ``row_number() == 1`` is limited per partition before the
    shuffle.
    """
    order = [F.col(c) for c in ("landed_at", "line_id") if c in lines.columns]
    w = Window.partitionBy("file_name", "line_no").orderBy(*order)
    return lines.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def line_quality_rejects(normalized: DataFrame) -> DataFrame:
    """Reject log of data lines: field count first, then keys, duration, popularity.

    Positions follow the header: 2 track_id, 3 artists, 5 track_name,
    6 popularity, 7 duration_ms.  Numbers may use scientific notation.
    Each line is split once; later steps read the split fields.
    """
    headers = header_field_counts(normalized)
    split = (
        normalized.filter(F.col("line_no") > 1)
        .join(headers, "file_name", "left")
        .select("line_id", "header_fields", comma_pieces("line").alias("_p"))
    )
    fields = split.select(
        "line_id",
        "header_fields",
        F.size("_p").alias("_n"),
        *[F.get(F.col("_p"), p - 1).alias(f"_f{p}") for p in (2, 3, 5, 6, 7)],
    )
    numbers = fields.select(
        "*", parse_number("_f7").alias("_dur"), parse_number("_f6").alias("_pop")
    )
    reason = (
        F.when(F.col("header_fields").isNull() | (F.col("_n") != F.col("header_fields")), F.lit("field_count"))
        .when((F.col("_f2") == "") | (F.col("_f3") == "") | (F.col("_f5") == ""), F.lit("empty_key"))
        .when(F.col("_dur").isNull() | (F.col("_dur") <= 0), F.lit("duration"))
        .when(F.col("_pop").isNull() | (F.col("_pop") == 0), F.lit("popularity"))
    )
    flagged = numbers.select("line_id", "_n", "_f7", reason.alias("reason")).filter(F.col("reason").isNotNull())
    detail = F.when(F.col("reason") == "field_count", F.col("_n").cast("string")).when(
        F.col("reason") == "duration", F.col("_f7")
    )
    return flagged.select("line_id", "reason", detail.alias("detail"))


# Columns that the gate reads, and its rules in their order.
GATED_COLUMNS = ["track_id", "artists", "track_name", "popularity", "duration_ms"]
GATE_RULES = ["field_count", "empty_key", "duration", "popularity"]


def gate_by_header(normalized: DataFrame) -> DataFrame:
    """Every line of files whose header has the gated columns, with the first rule that a data line fails.

    Columns are found by the names in each file's normalised header, so their
    order doesn't matter.  Headers stay in the result, with line number 1 and no
    reason.  ``detail`` is the field count or the duration that a line failed for.
    """
    names = F.transform(comma_pieces("line"), lambda x: F.translate(x, '"', ""))
    headers = normalized.filter("line_no = 1").select("file_name", names.alias("names"))
    places = headers.select("file_name", F.size("names").alias("_expected"), *[place_of(c).alias(f"_at_{c}") for c in GATED_COLUMNS])
    places = saved(places.dropna(), "header-places")
    split = normalized.join(places, "file_name").withColumn("_p", comma_pieces("line"))
    fields = split.select(
        "file_name", "line_no", "line", "_expected", F.size("_p").alias("_n"), *[F.get("_p", F.col(f"_at_{c}")).alias(f"_{c}") for c in GATED_COLUMNS]
    )
    numbers = fields.select("*", parse_number("_duration_ms").alias("_length"), parse_number("_popularity").alias("_score"))
    reason = (
        F.when(F.col("line_no") == 1, None)
        .when(F.col("_n") != F.col("_expected"), "field_count")
        .when((F.col("_track_id") == "") | (F.col("_artists") == "") | (F.col("_track_name") == ""), "empty_key")
        .when(F.col("_length").isNull() | (F.col("_length") <= 0), "duration")
        .when(F.col("_score").isNull() | (F.col("_score") == 0), "popularity")
    )
    detail = F.when(F.col("reason") == "field_count", F.col("_n").cast("string")).when(F.col("reason") == "duration", F.col("_duration_ms"))
    return numbers.withColumn("reason", reason).select("file_name", "line_no", "line", "reason", detail.alias("detail"))


def gate_totals(gated: DataFrame, files: DataFrame) -> DataFrame:
    """Lines passed and removed, by rule, for each of ``files``; NULL for files that were refused."""
    data = F.col("line_no") > 1
    counts = gated.groupBy("file_name").agg(
        F.count_if(data & F.col("reason").isNull()).alias("passed"),
        F.count("reason").alias("removed"),
        *[F.count_if(F.col("reason") == rule).alias(f"removed_{rule}") for rule in GATE_RULES],
    )
    columns = [c for c in counts.columns if c != "file_name"]
    return files.join(counts, "file_name", "left").select("file_name", F.col("passed").isNotNull().alias("header_ok"), *columns)


def header_names(line: Column | str = "line") -> Column:
    """Names of a header line: pieces without double quotes, spaces trimmed.

    A carriage return at the end of the line belongs to its line break.
    """
    text = F.regexp_replace(F.col(line) if isinstance(line, str) else line, "\r$", "")
    return F.transform(comma_pieces(text), lambda p: trim_chars(F.translate(p, '"', ""), " "))


def file_headers(lines: DataFrame) -> DataFrame:
    """The names in each file's first line, whichever delivery of the file it comes from."""
    headers = lines.filter(F.col("line_no") == 1).groupBy("file_name").agg(F.min("line").alias("line"))
    return headers.select("file_name", header_names("line").alias("names"))


def place_of(name: str, names: str = "names") -> Column:
    """Where a column stands in a header, from 0; of a repeated name the last counts; NULL if absent."""
    from_end = F.array_position(F.reverse(names), name)
    return F.when(from_end > 0, F.size(names) - from_end).cast("int")


def header_validation(lines: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Per file: field count of its header, expected names missing, and a verdict."""
    expected = expected or EXPECTED_HEADER
    missing = F.size(F.array_except(F.array(*[F.lit(x) for x in expected]), "names"))
    return file_headers(lines).select(
        "file_name",
        F.size("names").cast("int").alias("n_fields"),
        missing.cast("int").alias("n_missing"),
        (missing == 0).alias("ok"),
    )


def valid_files(lines: DataFrame) -> DataFrame:
    """File names whose header passes :func:`header_validation`."""
    return header_validation(lines).filter("ok").select("file_name")


def first_lines_per_file(lines: DataFrame, n: int, stage: str) -> DataFrame:
    """The ``n`` lines with the smallest line numbers of each file.

    ``row_number() <= n`` over a per-file window plans a partial group limit
    before the shuffle, so a large file sends at most ``n`` rows per input
    partition.
    """
    w = Window.partitionBy("file_name").orderBy("line_no")
    return (
        lines.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .select(F.lit(stage).alias("stage"), "file_name", "line_no", "line")
    )


def preview_before_after(lines: DataFrame, n: int = 10) -> DataFrame:
    """Header and first data lines per file, raw and after the field-count check."""
    once = once_per_line(lines)
    raw = once.filter(F.col("line_no") <= n).select(F.lit("raw").alias("stage"), "file_name", "line_no", "line")
    consistent = consistent_lines(normalized_lines(unquoted_lines(once)))
    return raw.unionByName(first_lines_per_file(consistent, n, "consistent"))


# ---------------------------------------------------------------------------
# Typed parsing of delivered CSV lines.

_TEXT_CSV_SCHEMA = ", ".join(f"c{i} STRING" for i in range(len(TRACK_SCHEMA.fields))) + ", _corrupt STRING"
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
}


_LINE_END = "\u0001"

# A quoted field with spaces outside its quotes.
_PADDED_QUOTES = r'(^|,) *("(?:[^"]++|"")*+") *(?=,|$)'


def parse_track_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into the 21 typed track columns plus a ``_bad`` reason.

    Fields split at commas outside double quotes; quoted fields lose their
    quotes and read doubled quotes as one; a trailing carriage return is
    ignored; fields are trimmed of spaces; empty fields are NULL.  A line is
    bad when it does not hold exactly 21 fields (``field_count``) or a
    non-empty field does not read as its column's type (``bad_<column>``).

    The work runs in three projections (split, type, check) so each field's
    parse is written once and the generated code stays small.
    """
    text = _csv_text("line")
    keep = [c for c in lines.columns if c != "line"]
    fields = lines.select(*keep, F.from_csv(text, _TEXT_CSV_SCHEMA, _CSV_OPTIONS).alias("_p"), (text == "").alias("_empty"))
    texts = fields.select(
        *keep,
        (F.col("_p._corrupt").isNotNull() | F.col("_empty")).alias("_wrong_count"),
        *[F.nullif(trim_chars(F.col(f"_p.c{i}")), F.lit("")).alias(f"_t{i}") for i in range(len(TRACK_SCHEMA.fields))],
    )
    return _typed_fields(texts, keep)


def parse_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """As :func:`parse_track_lines`, with each file's columns found by the names in its header.

    ``headers`` has ``file_name`` and ``names`` (see :func:`file_headers`); lines
    of other files are dropped.  The column without a name is ``row_id``,
    unknown names are passed over, and of a repeated name the last counts.  A
    line has the wrong field count when it differs from its file's header.
    Save the result before filtering it by ``_bad``: otherwise Spark copies the
    parsing of all fields into the filter.
    """
    keep = [c for c in lines.columns if c != "line"]
    # A mark behind each line tells how many fields come before it, as empty and missing ones both read as NULL.
    width = (headers.agg(F.max(F.size("names"))).first()[0] or 0) + 1
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    places = [place_of("" if f.name == "row_id" else f.name).alias(f"_at{i}") for i, f in enumerate(TRACK_SCHEMA.fields)]
    known = headers.select("file_name", F.size("names").alias("_expected"), *places)
    fields = lines.join(known, "file_name").select(
        *keep, "_expected", *[f"_at{i}" for i in range(len(places))],
        F.from_csv(F.concat(_csv_text("line"), F.lit("," + _LINE_END)), schema, _CSV_OPTIONS).alias("_p"),
    )
    split = fields.withColumn("_p", F.array(*[F.col(f"_p.c{i}") for i in range(width)]))
    texts = split.select(
        *keep,
        (F.array_position("_p", _LINE_END) - 1 != F.col("_expected")).alias("_wrong_count"),
        *[F.nullif(trim_chars(F.get("_p", F.col(f"_at{i}"))), F.lit("")).alias(f"_t{i}") for i in range(len(places))],
    )
    return _typed_fields(texts, keep)


def _csv_text(line: str) -> Column:
    return F.regexp_replace(F.regexp_replace(F.col(line), "\r$", ""), _PADDED_QUOTES, "$1$2")


def _typed_fields(texts: DataFrame, keep: list[str]) -> DataFrame:
    """Read the texts ``_t0``, ``_t1``, ... as the track columns, and say in ``_bad`` what is wrong with a line."""
    specs = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(TRACK_SCHEMA.fields)]
    # Numbers first as doubles (decimal or scientific); integers also exactly
    # when written with digits only.
    numbers = texts.select(
        "*",
        *[parse_number(f"_t{i}").alias(f"_d{i}") for i, _, t in specs if t != "string" and t != "boolean"],
        *[
            F.when(F.col(f"_t{i}").rlike(INTEGER_PATTERN), F.col(f"_t{i}").try_cast(t)).alias(f"_i{i}")
            for i, _, t in specs
            if t in ("int", "bigint")
        ],
    )

    def typed(i: int, t: str):
        if t == "string":
            return F.col(f"_t{i}")
        if t == "double":
            return F.col(f"_d{i}")
        if t == "boolean":
            low = F.lower(F.col(f"_t{i}"))
            return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
        d = F.col(f"_d{i}")
        return F.coalesce(F.col(f"_i{i}"), F.when(d == F.floor(d), d.try_cast(t)))

    values = numbers.select(
        *keep,
        "_wrong_count",
        *[F.col(f"_t{i}") for i, _, _ in specs],
        *[typed(i, t).alias(name) for i, name, t in specs],
    )
    bad = F.when(F.col("_wrong_count"), F.lit("field_count"))
    for i, name, t in specs:
        if t != "string":
            bad = bad.when(F.col(f"_t{i}").isNotNull() & F.col(name).isNull(), F.lit(f"bad_{name}"))
    return values.select(*keep, *[name for _, name, _ in specs], bad.alias("_bad"))


def named_track_rows(consistent: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed track columns from consistent data lines, by the names in each file's header.

    ``lines`` are the raw lines with the headers, which may name the columns in
    any order; the column without a name is ``row_id``.  Text stays as written; numbers read in decimal or scientific notation, anything else
    NULL; ``explicit`` reads True or False in any case.
    """
    split = consistent.filter(F.col("line_no") > 1).join(file_headers(lines), "file_name").select(
        "line_id", "file_name", "line_no", comma_pieces("line").alias("_p"), "names"
    )
    place = lambda name: place_of("" if name == "row_id" else name)
    data = split.select(
        "line_id", "file_name", "line_no",
        *[F.get(F.col("_p"), place(f.name)).alias(f"_t{i}") for i, f in enumerate(TRACK_SCHEMA.fields)],
    )
    cols = []
    for i, f in enumerate(TRACK_SCHEMA.fields):
        t = F.col(f"_t{i}")
        kind = f.dataType.simpleString()
        if kind == "string":
            v = t
        elif kind == "double":
            v = parse_number(t)
        elif kind == "boolean":
            low = F.lower(t)
            v = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
        else:
            d = parse_number(t)
            v = F.coalesce(F.when(t.rlike(INTEGER_PATTERN), t.try_cast(kind)), F.when(d == F.floor(d), d.try_cast(kind)))
        cols.append(v.alias(f.name))
    return data.select("line_id", "file_name", "line_no", *cols)
