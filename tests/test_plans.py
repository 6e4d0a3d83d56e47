"""Physical plans: filters reach the Parquet scan, only needed columns are
read, top-k avoids a full sort, and the report reads the table once."""

from __future__ import annotations

import pytest

from velotrip.operators import stations, trips
from velotrip.plans.report import rental_report
from velotrip.sources.tables import read_rentals


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def rentals(spark, small_tables):
    return read_rentals(spark, small_tables)


def test_filters_are_pushed_into_the_scan(rentals):
    plan = plan_of(trips.long_rentals(rentals))
    assert "PushedFilters: [IsNotNull(duration_minutes), GreaterThan(duration_minutes,30)]" in plan
    plan = plan_of(trips.rentals_from_station(rentals, "Central Station Plaza"))
    assert "EqualTo(start_station,Central Station Plaza)" in plan


def test_aggregates_read_only_their_columns(rentals):
    plan = plan_of(stations.avg_duration_per_station(rentals))
    assert "ReadSchema: struct<start_station:string,duration_minutes:int>" in plan


def test_top_station_is_a_top_k(rentals):
    assert "TakeOrderedAndProject" in plan_of(stations.top_stations(rentals))
    assert "TakeOrderedAndProject" in plan_of(stations.top_stations_in_hours(rentals))


def test_report_scans_rentals_once(rentals):
    df = rental_report(rentals)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1, final


def test_header_binding_never_shuffles_lines(spark, small_tables):
    from velotrip.sources import export_lines
    from velotrip.sources.tables import read_export_lines_table

    parsed = export_lines.parse_export_lines(read_export_lines_table(spark, small_tables))
    plan = plan_of(parsed)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
