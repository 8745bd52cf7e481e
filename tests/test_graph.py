"""Graph operators against brute-force Python on small made-up graphs."""

from __future__ import annotations

import random

from tracklab.operators import graph


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, t in edges:
        parent[find(("a", a))] = find(("t", t))
    groups = {}
    for a, t in edges:
        groups.setdefault(find(("a", a)), set()).add(("a", a))
        groups.setdefault(find(("a", a)), set()).add(("t", t))
    out = {}
    for members in groups.values():
        artists = sorted(m[1] for m in members if m[0] == "a")
        tracks = {m[1] for m in members if m[0] == "t"}
        for a in artists:
            out[a] = (min(artists, key=lambda s: s.encode()), len(artists), len(tracks))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = set()
    # A long chain, a star, isolated pairs and random links.
    for i in range(12):
        edges.add((f"chain{i:02d}", f"c{i}"))
        edges.add((f"chain{i + 1:02d}", f"c{i}"))
    for i in range(30):
        edges.add(("Hub", f"h{i}"))
    edges.add(("Ümlaut", "h3"))
    for i in range(40):
        edges.add((f"r{rng.randint(0, 25)}", f"x{rng.randint(0, 30)}"))
    df = spark.createDataFrame(sorted(edges), "artist string, track_id string").repartition(4)
    got = {r.artist: (r.component, r.component_artists, r.component_tracks) for r in graph.collaboration_components(df).collect()}
    assert got == brute_components(edges)


def test_ego_edges_of_top_artist(spark):
    rows = [("B", f"t{i}") for i in range(3)] + [("A", f"u{i}") for i in range(3)] + [("C", "v")]
    kept = spark.createDataFrame(rows, "artist string, track_id string")
    top = graph.top_artist(graph.cluster_sizes(kept))
    assert [tuple(r) for r in top.collect()] == [("B", 3)]
    assert sorted(r.track_id for r in graph.ego_edges(kept, top).collect()) == ["t0", "t1", "t2"]
    empty = kept.limit(0)
    assert graph.ego_edges(empty, graph.top_artist(graph.cluster_sizes(empty))).count() == 0
