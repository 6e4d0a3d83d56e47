"""Clean trips, lost demand and the return forecast."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from helpers import assert_same_rows, duck_over, duck_over_frame, duck_rows, rentals_frame, spark_rows

from velotrip.operators.lost_demand import EMPTY_STATION_DEMAND_SQL, empty_station_demand
from velotrip.plans.return_forecast import return_forecast
from velotrip.schema import DOCK_STATUS_SCHEMA, STATION_SCHEMA
from velotrip.sources.clean import CLEAN_TRIPS_SQL, clean_trips, save_clean_trips
from velotrip.sources.tables import read_dock_status, read_rentals, read_stations


def trip(i, user, age, gender, start="A", end="B", at="2024-01-01 08:00:00"):
    return (i, user, age, gender, at, None, start, end, 5, 1.0)


@pytest.fixture(scope="module")
def register(spark):
    rows = [(2, "Mill Green", None, 5, 0.0, 0.0, None), (1, "MILL GREEN", None, 5, 0.0, 0.0, None), (3, "Élan", None, 4, 0.0, 0.0, None)]
    return spark.createDataFrame(rows, STATION_SCHEMA)


def test_clean_trips_by_hand(spark, register, scratch):
    rows = [
        trip(1, 7, 30, " Male", " mill green ", "élan"),
        trip(1, 7, 30, " Male", " mill green ", "élan"),
        trip(2, 7, 31, "f", "nowhere", None),
        trip(3, 7, 30, "F ", None, "Élan"),
        trip(4, 7, None, "?", "Mill Green", "Mill Green"),
        trip(5, 8, 40, None),
        trip(6, 8, 39, "x"),
        trip(7, None, 99, "FEMALE", "Élan", "Élan"),
        trip(8, 9, None, "other"),
    ]
    rentals = rentals_frame(spark, rows)
    once = clean_trips(rentals, register)
    assert {r.rental_id: (r.age, r.gender, r.start_station, r.end_station) for r in once.collect()} == {
        1: (30, "F", "MILL GREEN", "Élan"),
        2: (30, "F", None, None),
        3: (30, "F", None, "Élan"),
        4: (30, "F", "MILL GREEN", "MILL GREEN"),
        5: (39, "X", None, None),
        6: (39, "X", None, None),
        7: (99, "F", "Élan", "Élan"),
        8: (None, None, None, None),
    }
    assert spark_rows(clean_trips(once, register)) == spark_rows(once)
    save_clean_trips(rentals, register, f"{scratch}/clean")
    assert spark_rows(spark.read.parquet(f"{scratch}/clean/trips")) == spark_rows(once)
    unknown = {r.rental_id: (r.start_station, r.end_station) for r in spark.read.parquet(f"{scratch}/clean/unknown").collect()}
    assert unknown == {2: ("nowhere", None), 5: ("A", "B"), 6: ("A", "B"), 8: ("A", "B")}


def test_clean_trips_equal_sql(spark, small_tables):
    found = clean_trips(read_rentals(spark, small_tables), read_stations(spark, small_tables))
    assert spark_rows(found) == duck_rows(duck_over(small_tables), CLEAN_TRIPS_SQL)


def test_lost_demand_by_hand(spark, register, scratch):
    at = dt.datetime(2024, 1, 1)
    # Élan has bikes until 6, none until 6 the next day, and bikes again until 12.
    counts = [(0, 3, 2), (6, 3, 0), (30, 3, 1), (36, 3, 4), (0, 2, 5), (1, 2, 5)]
    readings = [(i, at + dt.timedelta(hours=hour), station, bikes) for i, (hour, station, bikes) in enumerate(counts)]
    starts = [("élan ", 0), ("x", 1), ("x", 5), (None, 5), ("Élan", 6), ("x", 7), ("x", 23), ("x", 24), ("x", 29), ("Élan", 30), ("x", 36)]
    rows = [trip(i, 1, 30, "M", name, "B", str(at + dt.timedelta(hours=hour))) for i, (name, hour) in enumerate(starts)]
    rows += rows[:3]
    frames = {"rentals": rentals_frame(spark, rows), "stations": register, "dock_status": spark.createDataFrame(readings, DOCK_STATUS_SCHEMA)}
    found = empty_station_demand(frames["dock_status"], register, frames["rentals"])
    # While it had bikes, 2 of 5 rentals were its own.
    assert sorted(map(tuple, found.collect())) == [
        (3, dt.date(2024, 1, 1), 18 * 60.0, 1, pytest.approx(0.4 * 3)),
        (3, dt.date(2024, 1, 2), 6 * 60.0, 0, pytest.approx(0.4 * 2)),
    ]
    assert_same_rows(spark_rows(found), duck_rows(duck_over_frame(spark, frames, scratch), EMPTY_STATION_DEMAND_SQL))


def test_lost_demand_equals_sql(spark, small_tables):
    given = (read(spark, small_tables) for read in (read_dock_status, read_stations, read_rentals))
    assert_same_rows(spark_rows(empty_station_demand(*given)), duck_rows(duck_over(small_tables), EMPTY_STATION_DEMAND_SQL))


def test_return_forecast(spark, medium_tables):
    rentals = read_rentals(spark, medium_tables)
    found = {(r.user_id, r.month): (r.returned, r.probability) for r in return_forecast(rentals).collect()}
    active = defaultdict(set)
    for user, month in rentals.where("user_id IS NOT NULL AND start_time IS NOT NULL").selectExpr("user_id", "date_format(start_time, 'yyyy-MM')").distinct().collect():
        active[month].add(user)
    months = sorted(active)
    assert found.keys() == {(user, month) for month in months[1:-1] for user in active[month]}
    error = plain = 0.0
    for before, month, after in zip(months, months[1:], months[2:]):
        share = len(active[before] & active[month]) / len(active[before])
        for user in active[month]:
            returned, probability = found[user, month]
            assert returned == (user in active[after]) and 0 <= probability <= 1
            error += (probability - returned) ** 2
            plain += (share - returned) ** 2
    assert error < plain

    early = return_forecast(rentals.where("start_time < TIMESTAMP_NTZ '2024-07-01' OR user_id % 2 = 0")).collect()
    assert all(found[r.user_id, r.month][1] == r.probability for r in early if r.month <= "2024-06")
    assert return_forecast(rentals.where("false")).count() == 0
