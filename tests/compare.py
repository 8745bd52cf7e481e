"""Comparison helpers: DuckDB views over a data folder and tolerant row equality."""

from __future__ import annotations

import math
import os

import pytest


def data_root() -> str:
    """The folder that holds the test tables; tests that need it are skipped without it."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ("track_rows", "track_lines", "energy_lookup"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = "NaN" if math.isnan(v) else f"{v:.10g}"
        out.append(repr(v))
    return out


def rows_equal(spark_rows, duck_rows, rel=1e-6) -> None:
    """Multiset equality with a relative tolerance on doubles."""
    a = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if math.isnan(u) or math.isnan(v):
                    assert math.isnan(u) and math.isnan(v), (x, y)
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
