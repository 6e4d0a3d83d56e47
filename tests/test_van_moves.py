"""Van plans against every possible plan on small nights."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from velotrip.operators.van_moves import least_moves, nightly_moves
from velotrip.schema import DOCK_STATUS_SCHEMA, STATION_SCHEMA


def test_least_cost_of_all_plans():
    draw = np.random.default_rng(6)
    for _ in range(150):
        given, taken = draw.integers(0, 4, draw.integers(1, 4)), draw.integers(0, 4, draw.integers(1, 5))
        if given.sum() > taken.sum():
            given, taken = taken, given
        if taken.sum() > 7:
            continue
        costs = draw.integers(0, 6, (len(given), len(taken))).astype(float)
        sent = least_moves(costs, given, taken)
        assert (sent >= 0).all() and (sent.sum(axis=1) == given).all() and (sent.sum(axis=0) <= taken).all()
        bikes, places = np.repeat(np.arange(len(given)), given), np.repeat(np.arange(len(taken)), taken)
        best = min(costs[bikes, list(way)].sum() for way in set(permutations(places.tolist(), len(bikes))))
        assert (sent * costs).sum() == pytest.approx(best)


def test_large_night_has_no_cheaper_detour():
    """In the best plan no ring of moves can be redirected at a gain."""
    draw = np.random.default_rng(1)
    costs = np.linalg.norm(draw.random((60, 1, 2)) - draw.random((1, 70, 2)), axis=2)
    given = draw.integers(0, 30, 60)
    taken = np.bincount(draw.integers(0, 70, given.sum() + 50), minlength=70)
    sent = least_moves(costs, given, taken)
    steps = np.full((131, 131), np.inf)  # rows, columns, and a place where room is left
    steps[:60, 60:130] = costs
    steps[60:130, :60] = np.where(sent.T > 0, -costs.T, np.inf)
    steps[60:130, 130] = np.where(sent.sum(axis=0) < taken, 0, np.inf)
    steps[130, 60:130] = np.where(sent.sum(axis=0) > 0, 0, np.inf)
    for k in range(131):
        steps = np.minimum(steps, steps[:, k : k + 1] + steps[k : k + 1])
    assert steps.diagonal().min() > -1e-9


def test_nights(spark):
    at = dt.datetime(2024, 5, 1)
    stations = [(1, "A", None, 11, 0.0, 0.0, None), (2, "B", None, 4, 0.0, 0.01, None), (3, "C", None, 6, 0.0, 0.02, None)]
    readings = [  # station 1 has 4 spare bikes, later 5; a reading at 3 is too late for its night
        (1, at + dt.timedelta(hours=1), 1, 9), (2, at + dt.timedelta(hours=2), 2, 0), (3, at + dt.timedelta(hours=3), 3, 0),
        (4, at + dt.timedelta(days=2, hours=3), 1, 10), (5, at + dt.timedelta(days=3, hours=2), 2, 2), (6, at + dt.timedelta(days=3), 2, 99),
    ]
    register = spark.createDataFrame(stations, STATION_SCHEMA)
    found = defaultdict(dict)
    for r in nightly_moves(spark.createDataFrame(readings, DOCK_STATUS_SCHEMA), register).collect():
        found[(r.move_date - at.date()).days][r.from_station_id, r.to_station_id] = r.bikes
        assert r.distance_km == pytest.approx(1.11195 * (r.to_station_id - r.from_station_id), rel=1e-4)
    assert found == {0: {(1, 2): 2}, 1: {(1, 2): 2, (1, 3): 2}, 2: {(1, 2): 2, (1, 3): 2}, 3: {(1, 3): 3}}
    assert nightly_moves(spark.createDataFrame([], DOCK_STATUS_SCHEMA), register).count() == 0
