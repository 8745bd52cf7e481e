"""Nearest neighbours of every row, without comparing all pairs.

Rows that are near each other mostly fall into the same part when the space is halved
again and again.  One such tree loses neighbours at its cuts, so several are used, each
over axes turned at random; a pair is missed only if every tree cuts between its rows.
The trees are fitted on a bounded sample and deal the rows out to large groups, so that
few trees are enough and few copies of a row are sent.

Within a group the halving goes on, over more turned axes, until parts are small enough to
compare all rows.  What that misses is found among the neighbours of neighbours.  Each
group passes on only pairs that no earlier tree has put into one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.functions.numbers import finite

TREES = 4
# Times that a group is halved into parts, each time over other axes.
HALVINGS = 8
# Times that neighbours of neighbours are looked at.
VISITS = 1
# Rows that are compared with each other; more rows find more neighbours.
PART_ROWS = 500
# Groups of no more rows than this are not halved, so no neighbour is missed.
WHOLE_ROWS = 2_000
# Rows that a task gets at once, as long as the tree has no more than 2 ** DEEPEST groups.
GROUP_ROWS = 400_000
DEEPEST = 12
# Rows that the upper part of each tree is fitted on.
SAMPLE_ROWS = 200_000
SEED = 17

Cuts = tuple[np.ndarray, np.ndarray]


def turned_axes(n_columns: int, n: int = TREES, seed: int = SEED) -> list[np.ndarray]:
    """``n`` random rotations."""
    rng = np.random.default_rng(seed)
    return [np.linalg.qr(rng.normal(size=(n_columns, n_columns)))[0] for _ in range(n)]


def fit_cuts(points: np.ndarray, depth: int) -> Cuts:
    """Halve the points ``depth`` times, each part along its widest axis; the parts of node i are 2i+1 and 2i+2."""
    axes, cuts = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
    parts = {0: points}
    for node in range(len(axes)):
        part = parts.pop(node)
        if len(part):
            axes[node] = np.argmax(part.std(axis=0))
            cuts[node] = np.median(part[:, axes[node]])
        above = part[:, axes[node]] > cuts[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~above], part[above]
    return axes, cuts


def part_of(points: np.ndarray, fitted: Cuts) -> np.ndarray:
    """The part that each point falls into, counted from 0."""
    axes, cuts = fitted
    node = np.zeros(len(points), int)
    while len(axes) and node.min(initial=len(axes)) < len(axes):
        node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > cuts[node])
    return node - len(axes)


def small_parts(points: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of parts of at most PART_ROWS points, halved by rank, so equal points don't matter."""
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= PART_ROWS:
            yield rows
            continue
        part = points[rows]
        order = np.argsort(part[:, np.argmax(part.std(axis=0))], kind="stable")
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]


def nearest_in_part(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each point the places of its ``k`` nearest other points, and their exact distances."""
    k = min(k, len(points) - 1)
    size = (points**2).sum(axis=1)
    squares = size[:, None] + size - 2 * points @ points.T
    np.fill_diagonal(squares, np.inf)
    near = np.argpartition(squares, k - 1, axis=1)[:, :k] if k else np.zeros((len(points), 0), int)
    return near, np.sqrt(((points[:, None] - points[near]) ** 2).sum(axis=2))


def _nearest_of(points: np.ndarray, rows: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``rows`` the ``k`` nearest of its own ``others``, each taken once, and their distances."""
    others = np.sort(others, axis=1)
    distances = np.sqrt(((points[rows][:, None] - points[others]) ** 2).sum(axis=2))
    distances[others == rows[:, None]] = np.inf
    distances[:, 1:][others[:, 1:] == others[:, :-1]] = np.inf
    best = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return np.take_along_axis(others, best, axis=1), np.take_along_axis(distances, best, axis=1)


def nearest_in_group(points: np.ndarray, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Like ``nearest_in_part``, but for many points, of which few neighbours are missed."""
    if len(points) <= WHOLE_ROWS:
        return nearest_in_part(points, k)
    found = np.zeros((len(points), HALVINGS * k), np.int32)
    for i, axis in enumerate(turned_axes(points.shape[1], HALVINGS, SEED + 1 + seed)):
        for rows in small_parts(points @ axis):
            found[rows, i * k : (i + 1) * k] = rows[nearest_in_part(points[rows], k)[0]]
    near, distances = np.zeros((len(points), k), np.int32), np.zeros((len(points), k))
    for visit in range(VISITS + 1):
        last = near.copy()
        for rows in np.array_split(np.arange(len(points)), -(-len(points) // PART_ROWS)):
            others = np.hstack([last[rows], last[last[rows]].reshape(len(rows), -1)]) if visit else found[rows]
            near[rows], distances[rows] = _nearest_of(points, rows, others, k)
    return near, distances


def _deal(columns: list[str], axes: list[np.ndarray], fitted: list[Cuts]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch[columns].to_numpy() + batch[["salt"]].to_numpy()
            parts = [part_of(points @ axis, cuts) for axis, cuts in zip(axes, fitted)]
            # The row's groups in all trees, DEEPEST bits each.
            places = sum(part << DEEPEST * tree for tree, part in enumerate(parts))
            for tree, part in enumerate(parts):
                yield batch.drop(columns="salt").assign(places=places, tree=tree, part=part)

    return run


def _search(columns: list[str], k: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        points = np.column_stack([np.zeros((len(group), 0)), *(group[c].to_numpy() for c in columns)])
        tree, places = group["tree"][0].as_py(), group["places"].to_numpy()
        near, distances = nearest_in_group(points, k, tree)
        new = np.ones(near.shape, bool)
        for earlier in range(tree):
            own = places >> DEEPEST * earlier & 2**DEEPEST - 1
            new &= own[:, None] != own[near]
        rows = np.flatnonzero(new.any(axis=1))
        offsets = pa.array(np.append(0, np.cumsum(new[rows].sum(axis=1))), pa.int32())
        ids = group["id"].combine_chunks()
        lists = [pa.ListArray.from_arrays(offsets, x) for x in (ids.take(pa.array(near[new])), pa.array(distances[new]))]
        return pa.table([ids.take(pa.array(rows)), *lists], ["id", "ids", "distances"])

    return run


def nearest_neighbours(rows: DataFrame, key: str, features: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the smallest Euclidean distance to each row.

    Each feature is first divided by its standard deviation; constant ones are left
    out.  ``key`` names a row and must be unique.  Returns ``key``, ``rank`` from
    1, ``neighbour`` and ``distance``; fewer ranks if there are fewer other rows.
    Distances are exact.  Some of the nearest rows can be missed, about one in
    twenty for nine independent features in a large table; up to WHOLE_ROWS rows
    none is.  Rows that lack a feature are left out.
    """
    spread = rows.agg(F.count("*"), *[F.stddev(finite(f)) for f in features]).first()
    used = [(f, s) for f, s in zip(features, spread[1:]) if s]
    columns = [f"x{i}" for i in range(len(used))]
    scaled = rows.select(
        F.col(key).cast("string").alias("id"),
        *[(finite(f) / F.lit(s)).alias(c) for c, (f, s) in zip(columns, used)],
        # Too little to matter, but it parts equal rows, however many there are.
        (F.xxhash64(key) / F.lit(2.0**63) * 1e-9).alias("salt"),
    ).dropna(subset=columns or None)

    depth = min(DEEPEST, max(0, int(np.ceil(np.log2(max(spread[0], 1) / GROUP_ROWS)))))
    # Without cuts, all trees would be the same.
    axes = turned_axes(len(columns), TREES if depth else 1)
    fitted: list[Cuts] = [(np.zeros(0, int), np.zeros(0))] * len(axes)
    if depth:
        share = min(1.0, SAMPLE_ROWS / spread[0])
        drawn = F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1_000_000)) < int(share * 1_000_000)
        sample = scaled.filter(drawn).limit(2 * SAMPLE_ROWS).toPandas()
        points = sample[columns].to_numpy() + sample[["salt"]].to_numpy()
        fitted = [fit_cuts(points @ axis, depth) for axis in axes]
    vector = ", ".join(f"{c} double" for c in columns)
    dealt = scaled.mapInPandas(_deal(columns, axes, fitted), f"id string, {vector + ', ' if vector else ''}places long, tree int, part long")
    found = dealt.groupBy("tree", "part").applyInArrow(_search(columns, k), "id string, ids array<string>, distances array<double>")
    lists = F.transform(F.collect_list(F.struct("distances", "ids")), lambda x: F.arrays_zip(x["distances"], x["ids"]))
    near = F.transform(F.flatten(lists), lambda x: F.struct(x["distances"].alias("distance"), x["ids"].alias("neighbour")))
    merged = found.groupBy("id").agg(F.slice(F.array_sort(F.array_distinct(near)), 1, k).alias("near"))
    return merged.select(F.col("id").alias(key), F.posexplode("near").alias("at", "near")).select(
        key, (F.col("at") + 1).cast("int").alias("rank"), "near.neighbour", "near.distance"
    )
