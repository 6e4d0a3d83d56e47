"""Streaming jobs over a small made-up feed, run in two halves on one
checkpoint (a stop and a restart), checked against answers computed
directly from the deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velotrip.schema import FEED_SCHEMA
from velotrip.streaming import feed as jobs
from velotrip.streaming.batch_log import append_batch, read_batches

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)


def delivery(seq, rental, start_min, recv_min, station="A", price=2.0):
    start = None if start_min is None else T0 + dt.timedelta(minutes=start_min)
    return (
        seq, T0 + dt.timedelta(minutes=recv_min), rental, 1, 30, "M",
        start, None, station, "B", 10, price,
    )


# Made-up deliveries: repeats, an on-time repeat, late repeats of counted
# and uncounted trips, a NULL start and a NULL station.
FEED = [
    delivery(1, 100, 5, 20),            # window 08:00, on time
    delivery(2, 101, 30, 40, "C"),
    delivery(3, 100, 5, 50),            # repeat, on time
    delivery(4, 102, 65, 70),           # window 09:00
    delivery(5, 103, None, 71),         # no start time
    delivery(6, 104, 70, 80, None, None),
    delivery(7, 100, 5, 200),           # repeat after 08:00 window closed (11:00)
    delivery(8, 105, 10, 190),          # first delivery already late
    delivery(9, 105, 10, 230),          # late repeat of an uncounted trip
    delivery(10, 106, 400, 410, "C", 1.25),
]


def land(spark, landing, rows, index):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/file_{index:03d}")


def run_twice(spark, scratch, start):
    landing = f"{scratch}/landing"
    land(spark, landing, FEED[:5], 0)
    jobs.run_until_drained(start(jobs.read_feed(spark, landing)))
    land(spark, landing, FEED[5:], 1)
    jobs.run_until_drained(start(jobs.read_feed(spark, landing)))


def test_append_new_trips_once(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.append_new_trips(s, f"{scratch}/trips", f"{scratch}/ckpt"))
    ids = sorted(r.rental_id for r in jobs.load_new_trips(spark, f"{scratch}/trips").collect())
    assert ids == [100, 101, 102, 103, 104, 105, 106]


def test_rentals_per_hour(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.rentals_per_hour(s, f"{scratch}/out", f"{scratch}/ckpt"))
    got = {r.hour: r.rentals for r in jobs.load_rentals_per_hour(spark, f"{scratch}/out").collect()}
    assert got == {8: 3, 9: 2, None: 1, 14: 1}


def test_revenue_per_day(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.revenue_per_day(s, f"{scratch}/out", f"{scratch}/ckpt"))
    got = {r.rental_date: (r.rentals, r.revenue) for r in jobs.load_revenue_per_day(spark, f"{scratch}/out").collect()}
    assert got == {dt.date(2024, 5, 1): (6, 9.25), None: (1, 2.0)}


def test_station_hourly_windows(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.station_hourly_windows(s, f"{scratch}/out", f"{scratch}/ckpt"))
    got = {
        (r.start_station, r.window_start.hour): (r.window_end.hour, r.rentals)
        for r in jobs.load_window_counts(spark, f"{scratch}/out").collect()
    }
    assert got == {("A", 8): (9, 1), ("C", 8): (9, 1), ("A", 9): (10, 1), (None, 9): (10, 1), ("C", 14): (15, 1)}


def test_windows_are_emitted_once_when_they_close(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.station_hourly_windows(s, f"{scratch}/out", f"{scratch}/ckpt"))
    closed = read_batches(spark, f"{scratch}/out/closed", jobs.WINDOW_COUNTS).collect()
    # The window from 14:00 is open when the feed ends.
    assert sorted((r.window_start.hour, r.start_station or "") for r in closed) == [(8, "A"), (8, "C"), (9, ""), (9, "A")]


def test_batch_that_runs_twice_counts_once(spark, scratch):
    rows = spark.range(3)
    for batch in (0, 1, 1):
        append_batch(rows, f"{scratch}/table", batch)
    rows.withColumns({"batch": F.lit(2).cast("long"), "run": F.lit("broke off")}).write.mode("append").parquet(f"{scratch}/table/rows")
    assert read_batches(spark, f"{scratch}/table", "id long").count() == 6
    assert read_batches(spark, f"{scratch}/table", "id long", last_only=True).count() == 3
    assert read_batches(spark, f"{scratch}/nowhere", "id long").count() == 0


def test_late_deliveries(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.station_hourly_windows(s, f"{scratch}/out", f"{scratch}/ckpt"))
    got = sorted((r.feed_seq, r.rental_id, r.counted) for r in jobs.load_late_deliveries(spark, f"{scratch}/out").collect())
    assert got == [(7, 100, True), (8, 105, False), (9, 105, False)]


@pytest.mark.parametrize("files", [1, 3])
def test_batching_does_not_change_windows(spark, scratch, files):
    landing = f"{scratch}/landing"
    for i in range(0, len(FEED), files):
        land(spark, landing, FEED[i : i + files], i)
    jobs.run_until_drained(
        jobs.station_hourly_windows(jobs.read_feed(spark, landing), f"{scratch}/out", f"{scratch}/ckpt")
    )
    assert jobs.load_window_counts(spark, f"{scratch}/out").count() == 5


def test_first_delivery_wins_within_a_batch(spark, scratch):
    # Made-up feed: the second delivery of trip 200 lost its station and
    # arrives in the same file as the first; it must not replace it.
    rows = [delivery(2, 200, 5, 30, None), delivery(1, 200, 5, 20, "X"), delivery(3, 201, 6, 25, "Y")]
    landing = f"{scratch}/landing"
    land(spark, landing, rows, 0)
    jobs.run_until_drained(
        jobs.append_new_trips(jobs.read_feed(spark, landing), f"{scratch}/trips", f"{scratch}/ckpt1")
    )
    got = {r.rental_id: r.start_station for r in jobs.load_new_trips(spark, f"{scratch}/trips").collect()}
    assert got == {200: "X", 201: "Y"}
    jobs.run_until_drained(
        jobs.station_hourly_windows(jobs.read_feed(spark, landing), f"{scratch}/out", f"{scratch}/ckpt2")
    )
    windows = {(r.start_station, r.rentals) for r in jobs.load_window_counts(spark, f"{scratch}/out").collect()}
    assert windows == {("X", 1), ("Y", 1)}


def test_state_does_not_grow_with_repeats(spark, scratch):
    """However often a trip is delivered, only its id is remembered."""
    sizes = []
    for repeats in (1, 5000):
        folder = f"{scratch}/{repeats}"
        # Made-up feed: one trip, delivered again and again after its window closed.
        land(spark, f"{folder}/landing", [delivery(seq, 300, 5, 1000 + seq) for seq in range(repeats)], 0)
        query = jobs.station_hourly_windows(jobs.read_feed(spark, f"{folder}/landing"), f"{folder}/out", f"{folder}/ckpt")
        jobs.run_until_drained(query)
        sizes.append(sum(state.memoryUsedBytes for state in query.lastProgress.stateOperators))
        assert jobs.load_late_deliveries(spark, f"{folder}/out").where("NOT counted").count() == repeats
    assert sizes[1] < 2 * sizes[0]
