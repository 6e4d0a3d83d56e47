"""Rides in groups, misspelt names, riders in any period and demand changes,
against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from helpers import duck_over_frame, duck_rows, rentals_frame, spark_rows
from pyspark.sql import functions as F

from velotrip.operators import groups
from velotrip.operators.groups import group_rides
from velotrip.operators.misspelt import suggest_names
from velotrip.operators.periods import riders_in_any_period, save_daily_riders
from velotrip.plans.changes import demand_changes, periods
from velotrip.schema import STATION_SCHEMA
from velotrip.sources.tables import read_rentals

DAY = dt.datetime(2024, 3, 1, 8)


def ride(i, start, end, origin="A", target="B", user=1):
    times = [None if s is None else str(DAY + dt.timedelta(seconds=s)) for s in (start, end)]
    return (i, user, 30, "M", *times, origin, target, 5, 1.0)


def groups_by_pairs(rows):
    """Every pair of rentals compared, links followed to the end."""
    rows = list({row[0]: row for row in rows if None not in row[4:8]}.values())
    times = {r[0]: [dt.datetime.fromisoformat(t) for t in r[4:6]] for r in rows}
    top = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                near = all(abs(x - y) <= dt.timedelta(minutes=2) for x, y in zip(times[a[0]], times[b[0]]))
                same = [x.strip(" ").lower() for x in a[6:8]] == [x.strip(" ").lower() for x in b[6:8]]
                if near and same and top[a[0]] < top[b[0]]:
                    top[b[0]], changed = top[a[0]], True
    sizes = defaultdict(int)
    for group in top.values():
        sizes[group] += 1
    return sorted((i, group, sizes[group]) for i, group in top.items() if sizes[group] > 1)


def test_group_rides(spark):
    draw = random.Random(8)
    rows = [ride(i, draw.randrange(3000), draw.randrange(4000, 5000), draw.choice(["A", " a", "C"])) for i in range(250)]
    rows += [ride(300 + i, 119 * i, 9000 + 120 * i) for i in range(6)]  # a chain over many cells
    rows += [ride(400, 50_000, 51_000), ride(401, 50_120, 51_120), ride(402, 50_241, 51_120), ride(403, None, 51_000)]
    rows += [ride(500 + i, 70_000, 71_000, user=i) for i in range(60)] + [ride(500, 70_000, 71_000), ride(600, 0, 1, None)]
    found = group_rides(rentals_frame(spark, rows).repartition(5))
    assert sorted(map(tuple, found.collect())) == groups_by_pairs(rows)
    assert group_rides(rentals_frame(spark, rows[-1:])).count() == 0


def test_rides_alone_on_their_route_are_set_aside(spark, monkeypatch):
    """Of 400 lonely rentals and one pair around midnight, only the pair is compared."""
    kept = []
    monkeypatch.setattr(groups, "stored", lambda df, name: kept.append((name, df.count())) or df)
    midnight = 16 * 3600
    rows = [ride(i, 1000 + 200 * i, 90_000 + 200 * i) for i in range(270)] + [ride(300 + i, 500, 900, f"S{i}") for i in range(130)]
    rows += [ride(900, midnight - 60, midnight + 600, "M"), ride(901, midnight + 60, midnight + 700, "M")]
    assert sorted(map(tuple, group_rides(rentals_frame(spark, rows)).collect())) == [(900, 900, 2), (901, 900, 2)]
    assert kept[0][0] == "rides" and kept[0][1] < 6


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_names(spark):
    """Made-up misspellings of made-up stations."""
    known = ["Mill Green", "mill greed", "Élan Quay", "Quay", "Central Station Plaza", "Ab", "Ac"]
    asked = ["Mil Green", "MILL  GREEN", "Elan Quay", "Qauy", "Cntral Staton Plza", "completely different", "a", "", "ä", " Ad ", "𝒬uay"]
    register = spark.createDataFrame([(i, name, None, 1, 0.0, 0.0, None) for i, name in enumerate(known)], STATION_SCHEMA)
    found = suggest_names(spark.createDataFrame([(name,) for name in asked * 2], "station_name string"), register)

    def key(name):
        return name.strip(" ").lower()

    best = {name: min((edits(key(name), key(other)), other.encode()) for other in known) for name in asked}
    assert sorted(map(tuple, found.collect())) == sorted((name, other.decode(), n) for name, (n, other) in best.items())


def test_riders_in_any_period(spark, small_tables, scratch):
    rentals = read_rentals(spark, small_tables).where("start_time < TIMESTAMP_NTZ '2024-02-20' AND dayofweek(start_time) <> 2")
    save_daily_riders(rentals.union(rentals), f"{scratch}/daily")
    riders = defaultdict(set)
    for row in rentals.where("user_id IS NOT NULL").select("user_id", F.to_date("start_time").alias("date")).collect():
        riders[row.date].add(row.user_id)
    dates = [min(riders) + dt.timedelta(days=i) for i in range((max(riders) - min(riders)).days + 1)]
    exact = {(a, b): len(set().union(*(riders.get(d, ()) for d in dates[i : j + 1]))) for i, a in enumerate(dates) for j, b in enumerate(dates) if i <= j}
    found = {(r.from_date, r.to_date): r.riders for r in riders_in_any_period(spark, f"{scratch}/daily").collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    save_daily_riders(rentals.where("false"), f"{scratch}/none")
    assert riders_in_any_period(spark, f"{scratch}/none").count() == 0


def cost_of_cut(own, city, cuts, price):
    total = 0.0
    for a, b in cuts:
        y, c = own[a:b].sum(), city[a:b].sum()
        total += price - (2 * y * math.log(y / c) if y else 0)
    return total


def test_periods_cost_least():
    draw = np.random.default_rng(2)
    for _ in range(20):
        city = draw.integers(0, 9, 9)
        own = draw.binomial(city, draw.choice([0.1, 0.9], 9))
        ways = [[0, *(i for i in range(1, 9) if mask >> i - 1 & 1), 9] for mask in range(256)]
        least = min(cost_of_cut(own, city, list(zip(way, way[1:])), 2.0) for way in ways)
        assert cost_of_cut(own, city, periods(own, city, 2.0), 2.0) == pytest.approx(least)


def test_demand_changes(spark):
    """A made-up station triples its share on day 60 while the city doubles on day 30."""
    rows, i = [], 0
    for day in range(120):
        for name, n in (("Steady", 20), (" moving ", 10 if day < 60 else 40), (None, 10)):
            for _ in range(n * (1 if day < 30 else 2)):
                i += 1
                rows.append(ride(i, day * 86400, None, name))
    stations = [(1, "Steady", None, 5, 0.0, 0.0, None), (2, "Moving", None, 5, 0.0, 0.0, None), (3, "Unused", None, 5, 0.0, 0.0, None)]
    register = spark.createDataFrame(stations, STATION_SCHEMA)
    rentals = rentals_frame(spark, rows)
    found = sorted(map(tuple, demand_changes(rentals.union(rentals.limit(900)), register).where("station_id > 1").collect()))
    first, change, last = (dt.date(2024, 3, 1) + dt.timedelta(days=d) for d in (0, 60, 119))
    assert found == [
        (2, first, change - dt.timedelta(days=1), 900, 900 / 3600),
        (2, change, last, 4800, 4800 / 8400),
        (3, first, last, 0, 0.0),
    ]
    assert demand_changes(rentals.where("false"), register).count() == 0
