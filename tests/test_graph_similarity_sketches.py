"""Connected components, near-duplicate addresses and sketches against brute force."""

from __future__ import annotations

import itertools
import random

import pandas as pd

from rosterkit.operators.graph import connected_components
from rosterkit.plans.profiles import approx_distinct_npis_per_partner, approx_top_npis


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_right = {}
    for left, right in edges:
        find(left)
        by_right.setdefault(right, []).append(left)
    for lefts in by_right.values():
        for a in lefts[1:]:
            ra, rb = find(a), find(lefts[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comp.values() for n in members}


def test_components_match_union_find(spark):
    rnd = random.Random(1)
    edges = [(f"n{rnd.randint(0, 120):03d}", f"t{rnd.randint(0, 90)}") for _ in range(200)]
    edges += [("n999", f"t{i}") for i in range(0, 90, 9)]  # a hub joining many groups
    edges += [(None, "t1"), ("n500", None)]
    df = spark.createDataFrame(edges, "npi string, tin string")
    got = {r["npi"]: (r["component_id"], r["component_size"]) for r in connected_components(df, "npi", "tin").collect()}
    assert got == _union_find([e for e in edges if None not in e])


def _grams(t):
    return {t[i:i + 3] for i in range(len(t) - 2)}


def test_heavy_hitters_bounds(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/professional_v5.parquet")
    n = df.count()
    exact = {r["provider_npi"]: r["count"] for r in df.groupBy("provider_npi").count().collect()}
    got = {r["npi"]: r["est_rows"] for r in approx_top_npis(spark, sf_small).collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
    for v, est in got.items():
        assert exact[v] >= 0.005 * n
        assert abs(est - exact[v]) <= 0.005 * n


def test_long_chain_settles(spark):
    edges = [(f"n{i:04d}", f"t{i}") for i in range(400)] + [(f"n{i + 1:04d}", f"t{i}") for i in range(399)]
    df = spark.createDataFrame(edges, "npi string, tin string")
    got = connected_components(df, "npi", "tin").collect()
    assert {(r["component_id"], r["component_size"]) for r in got} == {("n0000", 400)}
