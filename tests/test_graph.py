"""The author graph against brute-force answers on small made-up forums."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from forumlens.operators import graph

# Made-up posts: (topic, author). Names differ only in case or a trailing space
# on purpose, and one author posts alone.
HAND = [("t1", "ann"), ("t1", "ann"), ("t1", "bob"), ("t1", "cy"), ("t2", "cy"),
        ("t2", "dee"), ("t3", "eve"), ("t4", "Ann"), ("t4", "ann "), ("t4", "bob")]


def brute(posts):
    authors = sorted({a for _, a in posts})
    ids = {a: i + 1 for i, a in enumerate(authors)}
    by_topic = {}
    for t, a in posts:
        by_topic.setdefault(t, set()).add(ids[a])
    edges = {(max(x, y), min(x, y)) for members in by_topic.values()
             for x, y in itertools.combinations(sorted(members), 2)}
    adj = {i: set() for i in ids.values()}
    for x, y in edges:
        adj[x].add(y)
        adj[y].add(x)
    parent = {i: i for i in adj}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for x, y in edges:
        a, b = find(x), find(y)
        parent[max(a, b)] = min(a, b)
    comp = {i: min(j for j in adj if find(j) == find(i)) for i in adj}
    tri = {i: sum(1 for a, b in itertools.combinations(sorted(adj[i]), 2) if b in adj[a]) for i in adj}
    return ids, edges, comp, tri


def run(spark, posts, block_members=graph.BLOCK_MEMBERS):
    df = spark.createDataFrame(posts, "topic string, author string")
    vertices = graph.author_ids(df)
    edges = graph.canonical_edges(graph.member_ids(df, vertices), block_members)
    return vertices, edges


def check(spark, posts, block_members=graph.BLOCK_MEMBERS):
    ids, want_edges, want_comp, want_tri = brute(posts)
    vertices, edges = run(spark, posts, block_members)
    assert {r.author: r.id for r in vertices.collect()} == ids
    assert sorted((r.src, r.dst) for r in edges.collect()) == sorted(want_edges)
    comps = graph.connected_components(vertices, edges)
    assert {r.id: r.component for r in comps.collect()} == want_comp
    df = spark.createDataFrame(posts, "topic string, author string")
    stars = graph.connected_components(*graph.component_graph(df))
    assert {r.id: r.component for r in stars.collect()} == want_comp
    tri = graph.triangle_counts(vertices, edges)
    assert {r.id: r["count"] for r in tri.collect()} == want_tri
    size = graph.graph_size(vertices, edges).first()
    assert size.pairs == 2 * size.edges + size.authors == 2 * len(want_edges) + len(ids)
    coh = graph.cohesion_summary(vertices, edges).first()
    assert coh.total == sum(want_tri.values()) == 3 * coh.triangles


def test_hand_written_forum(spark):
    check(spark, HAND)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_forums(spark, seed):
    rng = random.Random(seed)
    authors = [f"a{i}" for i in range(30)] + ["hot"]
    posts = [(f"t{rng.randrange(12)}", rng.choice(authors)) for _ in range(120)]
    posts += [(f"t{t}", "hot") for t in range(12)]  # one author in every thread
    check(spark, posts)


def test_small_blocks_give_the_same_edges_once(spark):
    rng = random.Random(7)
    posts = [("mega", f"u{i}") for i in range(60)] + [(f"s{rng.randrange(5)}", f"u{rng.randrange(60)}")
                                                     for _ in range(40)]
    check(spark, posts, block_members=9)


def test_long_path_converges(spark):
    # A path of 1,000 authors, each thread shared by two neighbours.
    posts = [(f"t{i}", f"a{i:04d}") for i in range(1000)] + [(f"t{i}", f"a{i + 1:04d}") for i in range(999)]
    vertices, edges = run(spark, posts)
    comps = graph.connected_components(vertices, edges, max_rounds=60)
    assert {r.component for r in comps.collect()} == {1}


def test_approximate_triangles_close_to_exact(spark):
    rng = random.Random(11)
    posts = [(f"t{rng.randrange(40)}", f"a{rng.randrange(80)}") for _ in range(900)]
    _, edges = run(spark, posts)
    exact = graph.cohesion_summary(graph.author_ids(spark.createDataFrame(posts, "topic string, author string")),
                                   edges).first().triangles
    sampled = graph.approx_triangles(edges, closed=2_000, first_sample=5_000)
    assert abs(sampled - exact) <= 0.05 * exact
    assert graph.approx_triangles(run(spark, [("t", "a"), ("t", "b")])[1]) == 0.0


def test_approximate_triangles_hold_with_one_heavy_edge(spark):
    # All 12,000 triangles share the edge (1, 2); a bipartite block adds only open wedges.
    pairs = [(1, 2)] + [(hub, leaf) for hub in (1, 2) for leaf in range(1000, 13_000)]
    pairs += [(a, b) for a in range(100, 160) for b in range(200, 260)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    found = [graph.approx_triangles(edges, closed=1_500, seed=seed) for seed in range(20)]
    assert len(set(found)) > 1
    assert sum(abs(f - 12_000) <= 600 for f in found) >= 19


@pytest.mark.parametrize("task_edges", [2, 40, 10_000])
def test_triangles_with_any_number_of_colours(spark, monkeypatch, task_edges):
    # A hub author in every thread plus random others; broadcasts are off.
    monkeypatch.setattr(graph, "TASK_EDGES", task_edges)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(13)
    posts = [(f"t{rng.randrange(10)}", f"a{rng.randrange(25)}") for _ in range(90)]
    posts += [(f"t{t}", "hub") for t in range(10)]
    try:
        vertices, edges = run(spark, posts)
        got = {r.id: r["count"] for r in graph.triangle_counts(vertices, edges).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == brute(posts)[3]


def test_edges_travel_to_the_triangle_tasks_in_packed_rows(spark, monkeypatch):
    sent = []
    frame = type(spark.range(1))
    deal = frame.repartition

    def repartition(df, *how):
        if "packed" in df.columns:
            sent.append(df.count())
        return deal(df, *how)

    monkeypatch.setattr(frame, "repartition", repartition)
    edges = spark.createDataFrame([(a, b) for a in range(60) for b in range(a)], "src long, dst long")
    assert graph.triangle_total(edges).first()[0] == 60 * 59 * 58 // 6
    assert sent and sent[0] < edges.count()
