"""Property tests: Spark expressions against plain-Python statements of the same rules.

Each example is a batch of random strings or values, so one Spark job checks
many inputs at once.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tracklab.functions.draws import md5_draw
from tracklab.functions.numbers import parse_number
from tracklab.functions.text import normalize_line
from tracklab.operators import lines, profiling

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

WS = " \t\r\n\x0b\f"


def py_normalize(line: str) -> str:
    line = line.lstrip(WS).rstrip(WS)
    line = re.sub(r"[ \t\r\n\x0b\f]*,[ \t\r\n\x0b\f]*", ",", line)
    return "".join(ch for ch in line if ch not in "[]{}()")


def py_number(text: str):
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text)
    return None


line_text = st.text(alphabet=list(' \t\r\x0b\f,a"b()[]{}é'), max_size=30)
number_text = st.text(alphabet=list("0123456789.eE+-x "), max_size=10)


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=40))
def test_normalize_and_pieces(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select(normalize_line("line").alias("n"), lines.field_count("line").alias("c")).collect()
    assert [r.n for r in got] == [py_normalize(t) for t in texts]
    assert [r.c for r in got] == [len(t.split(",")) for t in texts]


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=40))
def test_quoted_comma_rule(spark, texts):
    df = spark.createDataFrame([(i, "f", 2, t) for i, t in enumerate(texts)], "line_id long, file_name string, line_no int, line string")
    kept = sorted(r.line_id for r in lines.unquoted_lines(df).collect())
    want = [i for i, t in enumerate(texts) if not re.search(r'".*,.*"', t, re.S)]
    assert kept == want


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=40))
def test_number_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [py_number(t) for t in texts]


@SETTINGS
@given(st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=1, max_size=40), st.integers(0, 1000))
def test_md5_draw(spark, keys, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r[0] for r in df.select(md5_draw("k", seed)).collect()]
    assert got == [int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16) for k in keys]


@SETTINGS
@given(st.lists(st.sampled_from(["a", "b", "c", "d", "B", None]), min_size=1, max_size=60), st.integers(1, 5))
def test_top_k_against_counter(spark, values, k):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r["rank"], r.v, r["count"]) for r in profiling.top_k(df, "v", k).collect()]
    counts = Counter(values)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, [-b for b in kv[0].encode()] if kv[0] else []))
    assert got == [(i + 1, v, n) for i, (v, n) in enumerate(order[:k])]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from([0.1, 0.2, None])), min_size=1, max_size=60))
def test_positions_against_sort(spark, rows):
    df = spark.createDataFrame(rows, "p int, s double").repartition(3)
    got = sorted((r.position, r.p, r.s) for r in profiling.ranked_descending(df, ["p", "s"]).collect())

    def key(r):
        return tuple((x is None, -(x or 0)) for x in r)

    want = sorted(rows, key=key)
    assert [(p, s) for _, p, s in got] == want
    assert [pos for pos, _, _ in got] == list(range(1, len(rows) + 1))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]), st.one_of(st.none(), st.integers(-3, 50))),
        min_size=1,
        max_size=120,
    ),
    st.integers(1, 6),
)
def test_exact_median_against_statistics(spark, rows, parts):
    import statistics

    from tracklab.operators.quantiles import exact_group_median

    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_group_median(df.repartition(parts), "g", "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(float(v))
    assert got == {g: (len(vs), statistics.median(vs)) for g, vs in groups.items()}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", "c", "B", "", None])), min_size=1, max_size=30),
    st.permutations([0, 1, 2]),
)
def test_merge_order_does_not_matter(spark, rows, order):
    import tempfile

    from tracklab.operators import catalogue
    from tracklab.schema import TRACK_COLUMNS, TRACK_SCHEMA

    def row(row_id, track_id):
        values = {c: None for c in TRACK_COLUMNS}
        values.update(row_id=row_id, track_id=track_id, popularity=row_id % 7)
        return tuple(values[c] for c in TRACK_COLUMNS)

    batches = [[row(r, t) for i, (r, t) in enumerate(rows) if i % 3 == b] for b in range(3)]
    path = tempfile.mkdtemp(prefix="merge-") + "/catalogue"
    for b in order:
        catalogue.merge_batch(spark, path, spark.createDataFrame(batches[b], TRACK_SCHEMA))
    got = sorted((r.track_id, r.row_id) for r in catalogue.read_catalogue(spark, path).collect())
    best = {}
    for r, t in rows:
        if t:
            best[t] = min(best.get(t, r), r)
    assert got == sorted(best.items())
