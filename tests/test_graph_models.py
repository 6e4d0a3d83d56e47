"""Station graphs, models, approximate analyses and the sampler, checked
against brute-force computations on the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from velotrip.functions.components import connected_components
from velotrip.plans import graph
from velotrip.sources.tables import read_rentals


@pytest.fixture(scope="module")
def rentals(spark, small_tables):
    cached = read_rentals(spark, small_tables).cache()
    yield cached
    cached.unpersist()


@pytest.fixture(scope="module")
def rows(rentals):
    return rentals.collect()


def test_flow_rank_matches_power_iteration(rentals, rows):
    weights = Counter(
        (r.start_station, r.end_station)
        for r in rows
        if r.start_station is not None and r.end_station is not None and r.start_station != r.end_station
    )
    names = sorted({a for a, _ in weights} | {b for _, b in weights})
    index = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for (a, b), c in weights.items():
        w[index[a], index[b]] = c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    n = len(names)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    got = {row.station_name: row.flow_rank for row in graph.station_flow_rank(rentals).collect()}
    assert set(got) == set(names)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for name in names:
        assert math.isclose(got[name], r[index[name]], rel_tol=1e-6)


def test_components_match_union_find(rentals, rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        for name in (r.start_station, r.end_station):
            if name is not None:
                parent.setdefault(name, name)
        if r.start_station is not None and r.end_station is not None:
            a, b = find(r.start_station), find(r.end_station)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for name in parent:
        groups[find(name)].append(name)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.station_name: (r.component, r.component_size) for r in graph.station_components(rentals).collect()}
    assert got == expected


def test_long_chain_is_one_component(spark):
    chain = spark.range(1200).selectExpr("id AS a", "id + 1 AS b")
    got = connected_components(chain).collect()
    assert len(got) == 1201 and {r.component for r in got} == {0}
