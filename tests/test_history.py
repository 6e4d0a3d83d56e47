"""The trip table: which record of a trip wins, and loads that are repeated,
reordered or corrected."""

from __future__ import annotations

import datetime as dt

import pytest

from velotrip.plans import jobs
from velotrip.schema import EXPORT_LINE_SCHEMA, FEED_SCHEMA, RENTAL_COLUMNS, RENTAL_SCHEMA, STATION_SCHEMA
from velotrip.sources import history
from velotrip.sources.export_lines import EXPECTED_HEADER, read_malformed

AT = dt.datetime(2024, 5, 1, 8)


def trip(rental_id, station, price):
    return (rental_id, 1, 30, "M", AT, None, station, "Elsewhere", 5, price)


# Trip 1 is everywhere, 2 in the feed and an export, 3 in two exports.
RENTALS = [trip(1, " MILL green ", 1.0), trip(1, " MILL green ", 1.0), trip(7, None, 7.0)]
FEED = [(9, AT, *trip(1, "Feed", 1.5)), (12, AT, *trip(2, "Later", 2.5)), (11, AT, *trip(2, "Élan", 2.0))]
LINES = {
    "b.csv": ["3,1,30,M,,,b,B,5,3.5", "4,1,30,M,,,Mill Green,B,5,4.0", "4,1,30,M,,,again,B,5,4.5"],
    "B.csv": ["2,1,30,M,,,export,B,5,2.75", "3,1,30,M,,,B,B,5,3.0", "", ",1,30,M,,,no id,B,5,1", "5,1,30,M,,,A,B,5,free", "6,1"],
}
STATIONS = [(20, "Mill Green", None, 5, 0.0, 0.0, None), (10, "mill green", None, 5, 0.0, 0.0, None), (30, "élan ", None, 5, 0.0, 0.0, None)]


@pytest.fixture(scope="module")
def sources(spark):
    lines = [(name, i, line) for name, data in LINES.items() for i, line in enumerate([EXPECTED_HEADER, *data], 1)]
    return {
        "rentals": spark.createDataFrame(RENTALS, RENTAL_SCHEMA),
        "rental_feed": spark.createDataFrame(FEED, FEED_SCHEMA),
        "rental_csv": spark.createDataFrame(lines, EXPORT_LINE_SCHEMA),
        "stations": spark.createDataFrame(STATIONS, STATION_SCHEMA),
    }


EXPECTED = {
    1: (1.0, 10, None, "history"),
    7: (7.0, None, None, "history"),
    2: (2.0, 30, None, "feed"),
    3: (3.0, None, None, "export"),  # B.csv comes before b.csv
    4: (4.0, 10, None, "export"),
}


def loaded(frame):
    assert frame.columns == [*RENTAL_COLUMNS, "start_station_id", "end_station_id", "source"]
    rows = frame.collect()
    assert len({r.rental_id for r in rows}) == len(rows)
    return {r.rental_id: (r.price, r.start_station_id, r.end_station_id, r.source) for r in rows}


def test_whole_load(spark, sources, scratch):
    for name, frame in sources.items():
        frame.write.parquet(f"{scratch}/{name}.parquet")
    assert loaded(jobs.trip_history_load(spark, scratch)) == EXPECTED


def test_loads_in_any_order_end_alike(spark, sources, scratch):
    found = {
        "export": history.export_records(sources["rental_csv"], f"{scratch}/quarantine"),
        "feed": history.records(sources["rental_feed"], "feed", "feed_seq"),
        "history": history.records(sources["rentals"], "history"),
    }
    uri = f"{scratch}/trips"
    with pytest.raises(FileNotFoundError):
        history.read_trips(spark, uri, sources["stations"])
    assert [history.load_trips(found[name], uri) for name in ("export", "feed", "history", "export", "feed")] == [3, 2, 2, 0, 0]
    assert loaded(history.read_trips(spark, uri, sources["stations"])) == EXPECTED
    reasons = {(r.file_name, r.line_no): r.reason for r in read_malformed(spark, f"{scratch}/quarantine").collect()}
    assert reasons == {("B.csv", 5): "missing_value", ("B.csv", 6): "bad_value", ("B.csv", 7): "field_count"}


def test_nothing_to_load(spark, sources, scratch):
    nothing = history.records(sources["rentals"].where("false"), "history")
    assert history.load_trips(nothing, f"{scratch}/trips") == 0
    assert history.read_trips(spark, f"{scratch}/trips", sources["stations"]).count() == 0


def test_loading_again_moves_no_whole_records(spark, sources, scratch, monkeypatch):
    """Only the ids of changed trips are kept aside, none of their other columns."""
    kept = []

    def noted(df, name):
        kept.append((df.columns, df.count()))
        return df

    monkeypatch.setattr(history, "stored", noted)
    feed, best = history.records(sources["rental_feed"], "feed", "feed_seq"), history.records(sources["rentals"], "history")
    assert [history.load_trips(found, f"{scratch}/trips") for found in (feed, feed, best)] == [feed.select("rental_id").distinct().count(), 0, 2]
    assert kept == [(["rental_id"], 0), (["rental_id"], 2)]
