"""Operators checked against brute-force versions on rows built here (with odd rows)."""

from __future__ import annotations

import datetime as dt
import random

from tillstar.operators.graph import bipartite_components, connected_components
from tillstar.operators.ordering import equal_groups, global_row_number, next_in_order


def test_next_in_order_matches_sorted_list(spark):
    rnd = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    rows = [(f"id{i:04d}", base + dt.timedelta(minutes=rnd.choice([0, 1, 1, 5, 60, 600])
                                                * rnd.randint(0, 40)))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id string, t timestamp_ntz")
    got = {r["id"]: r["next_t"] for r in next_in_order(df, "t", "id", "next_t", 7).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    want = {ordered[i][0]: (ordered[i + 1][1] if i + 1 < len(ordered) else None)
            for i in range(len(ordered))}
    assert got == want


def test_global_row_number_and_equal_groups(spark):
    rows = [(f"u{i:03d}", i % 7) for i in range(103)]
    df = spark.createDataFrame(rows, "u string, v int")
    numbered = global_row_number(df, ["v", "u"], "pos", 5)
    from pyspark.sql import functions as F
    got = {r["u"]: (r["pos"], r["g"]) for r in numbered.select(
        "u", "pos", equal_groups("pos", F.lit(103)).alias("g")).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    sizes = [21, 21, 21, 20, 20]
    groups = [g + 1 for g, n in enumerate(sizes) for _ in range(n)]
    want = {u: (i + 1, groups[i]) for i, (u, _) in enumerate(ordered)}
    assert got == want


def test_bipartite_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"u{rnd.randint(0, 60):02d}", f"c{rnd.randint(0, 50):02d}") for _ in range(70)]
    edges += edges[:5]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for u, c in edges:
        parent[find(u)] = find(c)
    members = {}
    for u, _ in edges:
        members.setdefault(find(u), set()).add(u)
    want = {u: min(m) for m in members.values() for u in m}
    df = spark.createDataFrame(edges, "u string, c string")
    got = {r["u"]: r["component"] for r in bipartite_components(df, "u", "c").collect()}
    assert got == want


def test_positions_are_right_beyond_the_sample_that_sets_range_bounds(spark):
    n = 300_000
    rows = spark.range(0, n, 1, 8).selectExpr("id", "(id * 7919) % 300007 AS v")
    numbered = global_row_number(rows, ["v", "id"], "pos", 7)
    ordered = sorted(((k * 7919) % 300007, k) for k in range(n))
    got = sorted((r.pos, r.v, r.id) for r in numbered.collect())
    assert got == [(i + 1, v, k) for i, (v, k) in enumerate(ordered)]


def test_long_chains_and_hubs_are_one_component(spark):
    chain = [(k, k + 1) for k in range(1500)]
    hub = [(5000, k) for k in range(5001, 5300)]
    edges = spark.createDataFrame([*chain, *hub, (9000, 9000), (None, 3)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {k: 0 for k in range(1501)} | {k: 5000 for k in range(5000, 5300)} | {9000: 9000}
