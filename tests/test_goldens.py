"""Answers worked out by hand for two small inputs: six ordinary trips, and ten edge rows that cover band edges,
both ends of the morning, exactly 30 minutes, a repeat rider, mixed case,
NULLs, a refund, a trip over midnight, a time in New York's daylight-saving
gap and a tie with a NULL key."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, rentals_frame, spark_rows

from velotrip.operators import hours, riders, stations, trips
from velotrip.plans.report import rental_report, rental_report_by_sections
from velotrip.sources.csv_files import read_rentals_csv

# Six trips of three riders over two days (made up for these tests).
SAMPLE = [
    (11, 7, 19, "F", "2024-05-03 17:40:00", "2024-05-03 17:52:00", "Harbour", "Old Mill", 12, 1.25),
    (12, 7, 19, "F", "2024-05-03 18:30:00", "2024-05-03 19:18:00", "Old Mill", "Harbour", 48, 6.0),
    (13, 8, 44, "M", "2024-05-04 07:05:00", "2024-05-04 07:20:00", "Old Mill", "Museum", 15, 2.0),
    (14, 9, 61, "M", "2024-05-04 12:10:00", "2024-05-04 13:25:00", "Museum", "Museum", 75, 9.5),
    (15, 8, 44, "M", "2024-05-04 17:15:00", "2024-05-04 17:45:00", "Museum", "Old Mill", 30, 3.75),
    (16, 7, 19, "F", "2024-06-01 09:00:00", "2024-06-01 09:09:00", "Museum", "Harbour", 9, 0.5),
]

# Edge rows, as a CSV export would hold them (made up for these tests).
EDGE_CSV = """rental_id,user_id,age,gender,start_time,end_time,start_station,end_station,duration_minutes,price
1,1,17,F,2024-03-08 06:59:59,2024-03-08 07:29:59,Station A,Station B,30,0.10
2,2,18,M,2024-03-08 07:00:00,2024-03-08 07:31:00,Station B,Station A,31,0.20
3,3,30,F,2024-03-08 12:59:59,2024-03-08 13:09:59,Station B,Station C,10,1.00
4,3,30,F,2024-03-09 12:00:00,2024-03-09 12:29:00,Station A,Station A,29,2.00
5,4,31,M,2024-03-08 13:00:00,2024-03-08 14:00:00,station a,Station B,60,3.00
6,5,40,,2024-03-08 23:50:00,2024-03-09 00:40:00,Station C,Station A,,4.00
7,6,41,X,2024-03-09 00:00:00,2024-03-09 00:00:00,,Station A,0,
8,7,50,M,,,,,45,-1.00
9,8,51,F,2024-03-10 02:30:00,2024-03-10 02:35:00,Station D,Station A,5,0.70
10,9,,m,2024-03-09 07:30:00,2024-03-09 07:50:00,Station C,Station D,20,5.00
"""


@pytest.fixture(scope="module")
def sample(spark):
    return rentals_frame(spark, SAMPLE)


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "edge.csv"
    path.write_text(EDGE_CSV)
    cached = read_rentals_csv(spark, str(path)).cache()
    yield cached
    cached.unpersist()


def ids(df):
    return sorted(r.rental_id for r in df.select("rental_id").collect())


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


# ------------------------------------------------------------------ sample


def test_sample_filters(sample):
    assert ids(trips.long_rentals(sample)) == [12, 14]
    assert ids(trips.rentals_from_station(sample, "Old Mill")) == [12, 13]
    assert [r.rental_id for r in trips.preview(sample, 2, "rental_id").collect()] == [11, 12]


def test_sample_totals(sample):
    assert trips.total_rentals(sample).first()[0] == 6
    assert trips.total_revenue(sample).first()[0] == pytest.approx(23.0)
    assert riders.average_age(sample).first()[0] == pytest.approx(206 / 6)


def test_sample_groups(sample):
    assert as_dict(stations.rentals_per_station(sample), "start_station", "rentals") == {
        "Harbour": 1, "Old Mill": 2, "Museum": 3
    }
    assert as_dict(stations.avg_duration_per_station(sample), "start_station", "avg_duration") == {
        "Harbour": 12.0, "Old Mill": 31.5, "Museum": 38.0
    }
    assert [tuple(r) for r in hours.rentals_per_hour(sample).collect()] == [
        (17, 2), (7, 1), (9, 1), (12, 1), (18, 1)
    ]
    assert as_dict(riders.rentals_by_gender(sample), "gender", "total_users") == {"F": 3, "M": 3}
    assert [tuple(r) for r in riders.rentals_by_age_group(sample).collect()] == [
        ("18-30", 3), ("41-50", 2), ("51+", 1)
    ]
    assert [tuple(r) for r in stations.top_stations(sample).collect()] == [("Museum", 3)]
    assert [tuple(r) for r in stations.top_stations_in_hours(sample).collect()] == [("Museum", 2)]


def test_sample_retention(sample):
    got = sorted(tuple(r) for r in riders.monthly_retention(sample).collect())
    assert got == [("2024-05", "2024-05", 3, 1, pytest.approx(1 / 3)), ("2024-05", "2024-06", 1, None, None)]


def test_minutes_ignore_session_zone(spark):
    # Clocks in New York skip the hour after 01:59:59 on this night.
    row = (1, 1, 30, "F", "2024-03-10 01:50:00", "2024-03-10 02:10:00", "Harbour", "Museum", 21, 1.0)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in trips.duration_mismatch(rentals_frame(spark, [row])).collect()] == [(1, 21, 20)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


# -------------------------------------------------------------- edge rows


def test_edge_filters(edges):
    assert ids(trips.long_rentals(edges)) == [2, 5, 8]
    assert ids(trips.rentals_from_station(edges)) == [1, 4]


def test_edge_hours_ignore_session_zone(spark, edges):
    expected = {1: 6, 2: 7, 3: 12, 4: 12, 5: 13, 6: 23, 7: 0, 8: None, 9: 2, 10: 7}
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert as_dict(hours.rental_hours(edges), "rental_id", "rental_hour") == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_edge_totals(edges):
    assert trips.total_rentals(edges).first()[0] == 10
    assert trips.total_revenue(edges).first()[0] == pytest.approx(15.0)
    assert riders.average_age(edges).first()[0] == pytest.approx(308 / 9)


def test_edge_station_groups(edges):
    assert as_dict(stations.rentals_per_station(edges), "start_station", "rentals") == {
        "Station A": 2,
        "Station B": 2,
        "Station C": 2,
        "Station D": 1,
        "station a": 1,
        None: 2,
    }
    assert as_dict(stations.avg_duration_per_station(edges), "start_station", "avg_duration") == {
        "Station A": 29.5,
        "Station B": 20.5,
        "Station C": 20.0,
        "Station D": 5.0,
        "station a": 60.0,
        None: 22.5,
    }
    assert [tuple(r) for r in stations.top_stations(edges).collect()] == [("Station A", 2)]
    assert [tuple(r) for r in stations.top_stations_in_hours(edges).collect()] == [("Station B", 2)]


def test_edge_hour_and_rider_groups(edges):
    assert [tuple(r) for r in hours.rentals_per_hour(edges).collect()] == [
        (7, 2), (12, 2), (0, 1), (2, 1), (6, 1), (13, 1), (23, 1), (None, 1)
    ]
    assert as_dict(riders.rentals_by_gender(edges), "gender", "total_users") == {
        "F": 4, "M": 3, "X": 1, "m": 1, None: 1
    }
    assert [tuple(r) for r in riders.rentals_by_age_group(edges).collect()] == [
        ("18-30", 3), ("51+", 3), ("31-40", 2), ("41-50", 2)
    ]


def test_edge_report_matches_sections(edges):
    one_scan = spark_rows(rental_report(edges))
    assert len(one_scan) == 34
    assert_same_rows(one_scan, spark_rows(rental_report_by_sections(edges)))


def test_empty_input_report(spark, edges):
    empty = edges.where("rental_id < 0")
    rows = {(r.section, r.item): r.value for r in rental_report(empty).collect()}
    assert rows == {("total_rentals", None): 0.0, ("total_revenue", None): None, ("average_age", None): None}
    assert trips.total_revenue(empty).first()[0] is None
    assert stations.top_stations(empty).count() == 0
