"""Dock lookups against SQL that looks at every reading, on made-up stations
and on the given tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import assert_same_rows, duck_over, duck_over_frame, duck_rows, rentals_frame, spark_rows

from velotrip.operators.dock_lookup import NEAREST_WITH_BIKES_SQL, STOCK_AT_DEPARTURE_SQL, nearest_with_bikes, stock_at_departure
from velotrip.schema import DOCK_STATUS_SCHEMA, STATION_SCHEMA
from velotrip.sources.tables import read_dock_status, read_rentals, read_stations

DAY = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def made_up(spark):
    """Stations in one street, at a pole, on the date line, and at one place."""
    draw = random.Random(4)
    places = [(51.4, 12.2 + i / 100) for i in range(8)] + [(51.4, 12.2), (89.9, 0.0), (89.9, 180.0), (0.0, 179.999), (0.0, -179.999)]
    stations = [(i, f"Stop {i}", None, 5, *place, None) for i, place in enumerate(places, 1)]
    stations.append((99, " STOP 3", None, 5, -30.0, 60.0, None))
    readings = [
        (i, DAY + dt.timedelta(hours=draw.randrange(24 * 9)), draw.randint(1, 15), draw.choice([0, 0, 0, 0, 1, 5, 7, None]))
        for i in range(700)
    ]
    trips = []
    for i in range(500):
        start = DAY + dt.timedelta(hours=draw.randrange(-20, 24 * 11), minutes=draw.choice([0, 0, 17]))
        name = draw.choice(["Stop 1", "Stop 1", "stop 3 ", f"Stop {draw.randint(1, 13)}", "nowhere", None])
        trips.append((i, 1, 30, "M", None if i % 50 == 7 else f"{start}", None, name, "B", 5, 1.0))
    return {
        "rentals": rentals_frame(spark, trips + trips[:20]),
        "stations": spark.createDataFrame(stations, STATION_SCHEMA),
        "dock_status": spark.createDataFrame(readings, DOCK_STATUS_SCHEMA),
    }


def test_stock_at_departure(spark, made_up, small_tables, scratch):
    found = stock_at_departure(made_up["rentals"], made_up["stations"], made_up["dock_status"])
    assert spark_rows(found) == duck_rows(duck_over_frame(spark, made_up, scratch), STOCK_AT_DEPARTURE_SQL)
    given = [read(spark, small_tables) for read in (read_rentals, read_stations, read_dock_status)]
    assert spark_rows(stock_at_departure(*given)) == duck_rows(duck_over(small_tables), STOCK_AT_DEPARTURE_SQL)


def test_nearest_with_bikes(spark, made_up, small_tables, scratch):
    found = nearest_with_bikes(made_up["dock_status"], made_up["stations"])
    assert_same_rows(spark_rows(found), duck_rows(duck_over_frame(spark, made_up, scratch), NEAREST_WITH_BIKES_SQL))
    given = [read(spark, small_tables) for read in (read_dock_status, read_stations)]
    assert_same_rows(spark_rows(nearest_with_bikes(*given)), duck_rows(duck_over(small_tables), NEAREST_WITH_BIKES_SQL))


def test_nobody_has_bikes(spark, made_up):
    none = made_up["dock_status"].where("bikes_available = 0")
    rows = nearest_with_bikes(none, made_up["stations"]).collect()
    assert rows and all(row.nearest_station_id is None and row.distance_km is None for row in rows)
    assert nearest_with_bikes(none.where("false"), made_up["stations"]).count() == 0
    trips = stock_at_departure(made_up["rentals"], made_up["stations"], none.where("false")).collect()
    assert len(trips) == 500 and all(row.reported_at is None for row in trips)
