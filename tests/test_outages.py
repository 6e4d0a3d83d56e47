"""Outages of made-up stations, read as a stream that stops and starts again."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import duck_over_frame, duck_rows, spark_rows

from velotrip.schema import DOCK_STATUS_SCHEMA, STATION_SCHEMA
from velotrip.streaming import outages
from velotrip.streaming.feed import run_until_drained


def at(hour):
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hour)


STATIONS = [(1, "A", None, 10, 0.0, 0.0, None), (2, "B", None, 3, 0.0, 0.0, None)]
COUNTS = [  # station and count of each reading, one an hour
    (1, 0), (1, 0), (2, 3), (1, None), (1, 0), (2, 3), (1, 11), (1, 4), (9, 0), (2, 0), (1, 0), (2, 0), (1, 10), (1, 10), (2, 1), (1, 0),
]
READINGS = [(100 + i, at(i), station, bikes) for i, (station, bikes) in enumerate(COUNTS)]
EXPECTED = [
    (100, 1, "empty", at(0), at(7), 3),
    (102, 2, "full", at(2), at(9), 2),
    (109, 2, "empty", at(9), at(14), 2),
    (110, 1, "empty", at(10), at(12), 1),
    (112, 1, "full", at(12), at(15), 2),
    (115, 1, "empty", at(15), None, 1),
]


@pytest.mark.parametrize("cuts", [[], [1], [4, 10], list(range(1, 16))])
def test_outages_do_not_depend_on_stops(spark, scratch, cuts):
    stations = spark.createDataFrame(STATIONS, STATION_SCHEMA)
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(READINGS)])):
        landed = spark.createDataFrame(READINGS[a:b], DOCK_STATUS_SCHEMA)
        landed.coalesce(1).write.parquet(f"{scratch}/landing/{i:03d}")
        if len(cuts) < 5 or b == len(READINGS):
            stream = outages.read_readings(spark, f"{scratch}/landing")
            run_until_drained(outages.report_outages(stream, stations, f"{scratch}/out", f"{scratch}/checkpoint"))
            known = {row.first_status_id for row in outages.load_outages(spark, f"{scratch}/out").collect()}
            assert known == {first for first, *_ in EXPECTED if first < 100 + b}  # told when they start
    assert sorted(tuple(row) for row in outages.load_outages(spark, f"{scratch}/out").collect()) == EXPECTED


def test_outages_equal_sql(spark, scratch):
    frames = {"dock_status": (READINGS, DOCK_STATUS_SCHEMA), "stations": (STATIONS, STATION_SCHEMA)}
    frames = {name: spark.createDataFrame(*made) for name, made in frames.items()}
    con = duck_over_frame(spark, frames, f"{scratch}/sql")
    expected = spark.createDataFrame(EXPECTED, outages.OUTAGE_SCHEMA)
    assert duck_rows(con, outages.STATION_OUTAGES_SQL) == spark_rows(expected)
