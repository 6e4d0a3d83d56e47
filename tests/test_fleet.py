"""Fleet, dock and journey analyses with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import rentals_frame, ts

from velotrip import session
from velotrip.operators import docks, fleet, riders, trips
from velotrip.plans.analysis import save_analysis
from velotrip.schema import DOCK_STATUS_SCHEMA, STATION_SCHEMA


def trip(rental_id, user_id, start, end, start_station="Quay", end_station="Hill"):
    return (rental_id, user_id, 30, "F", start, end, start_station, end_station, 10, 1.0)


# Made up for these tests: a chain of rides, a ride over midnight, a copy, a
# ride that ends before it starts and one without an end.
TRIPS = [
    trip(1, 1, "2024-05-01 08:00:00", "2024-05-01 08:20:00"),
    trip(2, 1, "2024-05-01 08:30:00", "2024-05-01 08:40:00", "Hill", "Park"),
    trip(3, 1, "2024-05-01 08:50:01", "2024-05-01 09:00:00", "Park", None),
    trip(4, 2, "2024-05-01 08:10:00", "2024-05-01 08:30:00", " QUAY"),
    trip(5, 2, "2024-05-01 23:30:00", "2024-05-02 00:15:00"),
    trip(5, 2, "2024-05-01 23:30:00", "2024-05-02 00:15:00"),
    trip(6, 2, "2024-05-02 00:20:00", "2024-05-02 00:30:00", "Hill", "Quay"),
    trip(7, 3, "2024-05-02 10:00:00", "2024-05-02 09:00:00", None, None),
    trip(8, 3, "2024-05-02 11:00:00", None, None, None),
]


@pytest.fixture(scope="module")
def rentals(spark):
    return rentals_frame(spark, TRIPS)


@pytest.fixture(scope="module")
def register(spark):
    rows = [(1, "Quay", None, 5, None, None, None), (2, "Hill", None, 9, None, None, None)]
    return spark.createDataFrame(rows, STATION_SCHEMA)


@pytest.fixture(scope="module")
def readings(spark):
    """Station 1 is full, then empty over midnight; the rest can't be used."""
    rows = [
        (1, "2024-05-01 08:00:00", 1, 5),
        (2, "2024-05-01 08:10:00", 1, 2),
        (3, "2024-05-01 08:10:00", 1, 0),
        (4, "2024-05-01 12:00:00", 1, 6),
        (5, "2024-05-02 01:00:00", 1, 1),
        (6, "2024-05-01 08:00:00", 2, 4),
        (7, "2024-05-01 08:00:00", 3, 4),
        (8, "2024-05-01 09:00:00", 3, None),
    ]
    return spark.createDataFrame([(i, ts(at), *rest) for i, at, *rest in rows], DOCK_STATUS_SCHEMA)


@pytest.mark.parametrize("busy", [riders.BUSY_ACCOUNT, 3, 0])
def test_journeys(rentals, busy):
    """The same whether an account is joined at once or day by day."""
    got = sorted(tuple(r) for r in riders.journeys(rentals, busy=busy).collect())
    assert got == [
        (1, ts("2024-05-01 08:00:00"), ts("2024-05-01 08:40:00"), 2, "Quay", "Park"),
        (1, ts("2024-05-01 08:50:01"), ts("2024-05-01 09:00:00"), 1, "Park", None),
        (2, ts("2024-05-01 08:10:00"), ts("2024-05-01 08:30:00"), 1, " QUAY", "Hill"),
        (2, ts("2024-05-01 23:30:00"), ts("2024-05-02 00:30:00"), 2, "Quay", "Quay"),
    ]


@pytest.mark.parametrize("busy", [riders.BUSY_ACCOUNT, 0])
def test_journeys_of_repeated_ids(spark, busy):
    """Only rows that are equal in all columns used are copies, also without names."""
    start, end = "2024-05-01 23:00:00", "2024-05-03 01:00:00"
    rows = [trip(None, 1, start, end, None, None)] * 3 + [trip(7, 1, start, end, "Quay", name) for name in (None, "Hill", "Hill", "Park")]
    made = riders.journeys(rentals_frame(spark, [*rows, trip(8, 1, "2024-05-03 01:10:00", "2024-05-03 01:10:00")]), busy=busy)
    assert "hashpartitioning(rental_id" not in made._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in made.collect()] == [(1, ts(start), ts("2024-05-03 01:10:00"), 5, None, "Hill")]


def test_bikes_in_use(rentals):
    got = {r.use_date.day: tuple(r)[1:] for r in fleet.bikes_in_use_daily(rentals).collect()}
    assert got[1][:2] == (2, ts("2024-05-01 08:10:00"))
    assert got[1][2] == pytest.approx(20 + 10 + 9 + 59 / 60 + 20 + 30)
    assert got[2] == (1, ts("2024-05-02 00:00:00"), 25.0)


def test_rebalancing_need(rentals):
    """Two days: the smallest gap is the low and the median one."""
    got = {(r.station_name, r.hour): tuple(r)[2:] for r in fleet.rebalancing_need(rentals).collect()}
    assert got == {
        ("Quay", 8): (-0.5, -1, -1, 0),
        (" QUAY", 8): (-0.5, -1, -1, 0),
        ("Hill", 8): (0.5, 0, 0, 1),
        ("Park", 8): (0.0, 0, 0, 0),
        ("Quay", 23): (-0.5, -1, -1, 0),
        ("Hill", 0): (0.0, 0, 0, 0),
        ("Quay", 0): (0.5, 0, 0, 1),
    }


def test_outages(readings, register):
    got = sorted(tuple(r) for r in docks.outage_daily(readings, register).collect())
    assert got == [(1, dt.date(2024, 5, 1), 960.0, 950.0, 10.0), (1, dt.date(2024, 5, 2), 60.0, 60.0, 0.0)]


def test_flow_audit(readings, register, rentals):
    """The trip at 08:10 belongs to the second span."""
    got = sorted(tuple(r)[3:] for r in docks.flow_audit(readings, register, rentals).collect())
    assert got == [(0, 1, 2, 1, 2), (5, 0, 1, 0, -4)]


def test_flow_audit_reads_the_docks_once(readings, register, rentals):
    plan = docks.flow_audit(readings, register, rentals)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD[status_id") == 1


def test_flow_audit_of_odd_readings(spark, register, rentals):
    """Without a time a reading still begins a span, and a long span has all its trips."""
    rows = [(1, None, 1, 3), (2, None, 1, 4), (3, ts("2024-05-01 08:00:00"), 1, 5), (4, ts("2024-05-03 00:00:00"), 1, 5)]
    got = sorted(docks.flow_audit(spark.createDataFrame(rows, DOCK_STATUS_SCHEMA), register, rentals).collect(), key=lambda r: r.to_time)
    assert [tuple(r) for r in got] == [
        (1, None, ts("2024-05-01 08:00:00"), 4, 5, 0, 0, 1),
        (1, ts("2024-05-01 08:00:00"), ts("2024-05-03 00:00:00"), 5, 5, 3, 1, 2),
    ]


def test_no_rows(readings, register, rentals):
    none = rentals.where("false")
    for made in (riders.journeys(none), fleet.bikes_in_use_daily(none), fleet.rebalancing_need(none)):
        assert made.count() == 0
    assert docks.outage_daily(readings.where("false"), register).count() == 0
    assert docks.flow_audit(readings, register, none).count() == 2


def test_quality_report_counts_copies(rentals):
    got = {r.check_name: (r.failing, r.total) for r in trips.quality_report(rentals).collect()}
    assert len(got) == 14
    assert (got["repeated_row"], got["null_end_station"], got["end_before_start"]) == ((1, 9), (3, 9), (1, 9))


def test_saved_analysis(spark, tmp_path):
    header = "rental_id,user_id,age,gender,start_time,end_time,start_station,end_station,duration_minutes,price\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        header
        + "1,1,30,F,2024-05-01 08:00:00,2024-05-01 08:31:00,Quay,Hill,31,2.5\n"
        + "2,2,52,M,2024-05-01 18:00:00,2024-05-01 18:05:00,Hill,Quay,5,0.5\n"
    )
    saved = save_analysis(spark, str(tmp_path / "in"), str(tmp_path / "out"), station="Hill")
    counts = {r.result: r.row_count for r in saved.collect()}
    assert len(counts) == 15
    assert (counts["schema"], counts["preview"], counts["long_rentals"], counts["rental_hours"]) == (10, 2, 1, 2)

    def table(name):
        return [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / name)).collect()]

    assert table("total_rentals") == [(2,)] and table("total_revenue") == [(3.0,)]
    assert [r[0] for r in table("long_rentals")] == [1] and [r[0] for r in table("rentals_from_station")] == [2]
    assert table("top_morning_station") == [("Quay", 1)]


def test_more_rentals_make_more_tasks_not_larger_ones(spark, monkeypatch):
    """A busy day is counted up by the hour, in tasks of a bounded size."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    start = dt.datetime(2024, 3, 1, 22)
    times = [(start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i + 90)) for i in range(200)]
    rows = [(i, 1, 30, "M", str(a), str(b), "A", "B", 90, 1.0) for i, (a, b) in enumerate(times)]
    found = fleet.bikes_in_use_daily(rentals_frame(spark, rows))
    plan = found._jdf.queryExecution().toString()
    assert "hashpartitioning(rental_id" in plan and ", 20)" in plan and ", 40)" in plan
    got = {r.use_date.day: (r.peak_bikes, r.peak_at, r.bike_minutes) for r in found.collect()}
    midnight = dt.datetime(2024, 3, 2)
    inside = sum((min(b, midnight) - min(a, midnight)).total_seconds() / 60 for a, b in times)
    assert got == {1: (90, start + dt.timedelta(minutes=89), inside), 2: (90, midnight, 200 * 90 - inside)}
