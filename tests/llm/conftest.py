"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import pytest

WORDS = "red blue green gold grey pink cyan lime teal plum rust sand snow coal jade ruby onyx opal pearl amber".split()


def words(seed: int, n: int) -> list[str]:
    return [WORDS[(seed * 7919 + i * i * 31 + i * seed) % len(WORDS)] + str((seed * 13 + i) % 97) for i in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, very long and repeated texts, repeated rows and a missing id."""
    base = " ".join(words(1, 60))
    near = base.replace(words(1, 60)[30], "changed")
    return [
        (5, base), (3, base), (9, near), (4, None), (6, ""), (7, " \n\t "), (8, "one two"), (10, "ONE\ttwo"),
        (11, " ".join(words(2, 30000))), (12, " ".join(words(3, 40))), (12, " ".join(words(3, 40))), (None, base),
        (13, "café über \U0001f600 " + " ".join(words(4, 20))), (14, "\n".join(["Same long line here", "x", "Same long line here"])),
        (15, " same LONG line here\t\nown line of this one"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The same with extra columns whose names the operators use themselves."""
    rows = [(i, t, f"s{n % 3}" if n % 4 else None, "x", n, b"y") for n, (i, t) in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, label string, size int, place binary").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
