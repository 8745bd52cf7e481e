"""Groups of rows that are alike in their features: k-means over a whole table.

The best of several fits to a bounded sample gives the first centres.  Then all rows
take part: each step assigns every row to its nearest centre and moves the centres to
the means of their rows, which Spark sums in one aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklab.functions.numbers import finite

# Rows that the first centres are fitted on, and how many fits are tried.
SAMPLE_ROWS = 50_000
FITS = 20
# Steps over all rows end when no centre moves by more than this many standard deviations.
STILL = 1e-3
MOST_STEPS = 100
SEED = 29


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each centre."""
    return np.maximum((points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T, 0)


def first_centres(points: np.ndarray, k: int) -> np.ndarray:
    """The centres of the best of FITS fits; each starts from points drawn far from those before."""
    rng, best, least = np.random.default_rng(SEED), points[:1], np.inf
    for _ in range(FITS):
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < k:
            far = _squares(points, centres).min(axis=1)
            if far.sum() <= 1e-9:
                break
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(MOST_STEPS):
            near = _squares(points, centres).argmin(axis=1)
            held = np.bincount(near, minlength=len(centres))
            sums = np.column_stack([np.bincount(near, x, len(centres)) for x in points.T])
            moved = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
            still = np.abs(moved - centres).max() <= STILL
            centres = moved
            if still:
                break
        cost = _squares(points, centres).min(axis=1).sum()
        if cost < least:
            best, least = centres, cost
    return best


def _distance(columns: list[str], centre: list[float]) -> Column:
    return F.sqrt(sum((F.pow(F.col(c) - F.lit(float(x)), F.lit(2.0)) for c, x in zip(columns, centre)), F.lit(0.0)))


def _nearest(columns: list[str], centres: np.ndarray) -> Column:
    """The number of the nearest centre, from 1; the first one of equals."""
    return F.array_min(F.array(*[F.struct(_distance(columns, c).alias("far"), F.lit(i + 1).alias("group")) for i, c in enumerate(centres)]))["group"]


def sound_groups(rows: DataFrame, key: str, features: list[str], k: int = 8) -> DataFrame:
    """``key``, ``group`` (1 to ``k``) and ``distance`` to the group's centre for each row.

    Features are divided by their standard deviations; constant ones are left out.
    There are fewer groups if there are fewer different rows.  Rows that lack a feature
    are left out.
    """
    spread = rows.agg(F.count("*"), *[F.stddev(finite(f)) for f in features]).first()
    used = [(f, s) for f, s in zip(features, spread[1:]) if s and s > 1e-12]
    columns = [f"x{i}" for i in range(len(used))]
    scaled = rows.dropna(subset=features).select(key, *[(finite(f) / F.lit(s)).alias(c) for c, (f, s) in zip(columns, used)]).dropna(subset=columns or None)
    if not used:
        return scaled.select(key, F.lit(1).alias("group"), F.lit(0.0).alias("distance"))
    share = min(1.0, SAMPLE_ROWS / spread[0])
    drawn = F.pmod(F.xxhash64(key, F.lit(SEED)), F.lit(1_000_000)) < int(share * 1_000_000)
    centres = first_centres(scaled.filter(drawn).select(columns).limit(2 * SAMPLE_ROWS).toPandas().to_numpy(), k)
    for _ in range(MOST_STEPS):
        grouped = scaled.withColumn("group", _nearest(columns, centres))
        moved = centres.copy()
        for row in grouped.groupBy("group").agg(*[F.avg(c) for c in columns]).collect():
            moved[row["group"] - 1] = row[1:]
        still = np.abs(moved - centres).max() <= STILL
        # Distances are to the means of the groups as they are.
        own = F.element_at(F.array(*[_distance(columns, c) for c in moved]), F.col("group"))
        centres = moved
        if still:
            break
    return grouped.select(key, "group", own.alias("distance"))
