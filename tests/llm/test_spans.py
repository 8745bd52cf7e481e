"""Positions of matches against Python's own, and in texts with very many matches."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from tracklab.llm.spans import find_spans, rewritten


def test_positions_equal_a_plain_search(spark):
    rng = random.Random(10)
    texts = ["".join(rng.choice("ab1 é\U0001f600\n") for _ in range(rng.choice([0, 5, 40, 900]))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for pattern in ("[0-9]+", "a+b", "é"):
        got = {r["id"]: [tuple(x) for x in r["s"]] for r in df.select("id", find_spans(F.col("text"), pattern).alias("s")).collect()}
        assert got == {i: [(m.start(), m.end(), m.group()) for m in re.finditer(pattern, t)] for i, t in enumerate(texts)}


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(lines: int) -> float:
        text = F.array_join(F.transform(F.sequence(F.lit(1), F.col("id").cast("int")), lambda i: F.concat(F.lit("at "), i.cast("string"))), "\n")
        df = spark.range(lines, lines + 1).select(text.alias("text"))
        start = time.time()
        assert df.select(F.size(find_spans(F.col("text"), "[0-9]+")).alias("n")).first()["n"] == lines
        return time.time() - start

    seconds(1000)
    few = seconds(40_000)
    assert seconds(160_000) < 8 * few + 2


def test_replaced_spans(spark):
    """Overlapping and touching spans, in one run and in many."""
    rng = random.Random(11)
    texts = ["".join(rng.choice("ab é\U0001f600") for _ in range(n)) for n in (0, 10, 60, 700)]
    rows, want = [], []
    for i, text in enumerate(texts):
        starts = sorted(rng.randrange(len(text)) for _ in range(len(text) // 4))
        spans = [(s, min(len(text), s + rng.randrange(1, 6))) for s in starts]
        rows.append((i, text, spans))
        out, at = "", 0
        for start, end in spans:
            out += text[at:start] + ("<x>" if start >= at else "")
            at = max(at, end)
        want.append(out + text[at:])
    df = spark.createDataFrame(rows, "id long, text string, spans array<struct<start:int,end:int>>")
    write = lambda x, at: F.when(x["start"] >= at, "<x>").otherwise("")
    got = df.select("id", rewritten(F.col("text"), F.col("spans"), write).alias("t")).orderBy("id").collect()
    assert [r["t"] for r in got] == want
