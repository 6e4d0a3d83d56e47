"""Invariants over the small tables: group counts add up to the total, the
top station holds the largest count, and results depend neither on
partitioning nor on the session time zone."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from velotrip.operators import hours, riders, stations, trips
from velotrip.plans.report import rental_report
from velotrip.sources.tables import read_rentals


@pytest.fixture(scope="module")
def rentals(spark, small_tables):
    return read_rentals(spark, small_tables)


def test_group_counts_add_up(rentals):
    total = trips.total_rentals(rentals).first()[0]
    for frame, column in (
        (stations.rentals_per_station(rentals), "rentals"),
        (hours.rentals_per_hour(rentals), "rentals"),
        (riders.rentals_by_gender(rentals), "total_users"),
        (riders.rentals_by_age_group(rentals), "rentals"),
    ):
        assert frame.agg(F.sum(column)).first()[0] == total


def test_top_station_holds_the_maximum(rentals):
    top = stations.top_stations(rentals).first()
    best = stations.rentals_per_station(rentals).agg(F.max("rentals")).first()[0]
    assert top.rentals == best


def test_results_ignore_partitioning_and_zone(spark, rentals):
    base = spark_rows(rental_report(rentals))
    assert_same_rows(spark_rows(rental_report(rentals.repartition(13))), base)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_rows(spark_rows(rental_report(rentals)), base)
        assert trips.total_revenue(rentals.repartition(5)).first()[0] == trips.total_revenue(
            rentals
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
