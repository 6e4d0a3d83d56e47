"""One function per named query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding ``<table>.parquet`` tables (``rentals``,
``stations``, ``dock_status``, ``rental_feed``, ``rental_csv``).  Each function reads what it
needs and returns a lazy DataFrame; parameters are the library defaults
unless the docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrip.operators import (
    approx,
    dock_lookup,
    docks,
    fleet,
    groups,
    hours,
    lost_demand,
    misspelt,
    periods,
    riders,
    stations,
    trips,
    van_moves,
)
from velotrip.plans import changes, graph, models, report, return_forecast, sql
from velotrip.session import scratch_uri
from velotrip.sources import clean, export_lines, history, store
from velotrip.sources.tables import read_dock_status, read_export_lines_table, read_feed, read_rentals, read_stations

# Station used by the station filters when run over the trip tables: the
# busiest registered station.
BUSIEST_STATION = "Central Station Plaza"


def long_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals longer than 30 minutes."""
    return trips.long_rentals(read_rentals(spark, tables_dir), 30)


def rentals_from_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals starting at the busiest registered station, exact text."""
    return trips.rentals_from_station(read_rentals(spark, tables_dir), BUSIEST_STATION)


def rental_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.rental_hours(read_rentals(spark, tables_dir))


def total_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.total_rentals(read_rentals(spark, tables_dir))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.total_revenue(read_rentals(spark, tables_dir))


def average_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.average_age(read_rentals(spark, tables_dir))


def rentals_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.rentals_per_station(read_rentals(spark, tables_dir))


def avg_duration_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.avg_duration_per_station(read_rentals(spark, tables_dir))


def rentals_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.rentals_per_hour(read_rentals(spark, tables_dir))


def rentals_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.rentals_by_gender(read_rentals(spark, tables_dir))


def rentals_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.rentals_by_age_group(read_rentals(spark, tables_dir))


def top_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.top_stations(read_rentals(spark, tables_dir), 1)


def top_morning_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest start station for starts from 07:00:00 to 12:59:59."""
    return stations.top_stations_in_hours(read_rentals(spark, tables_dir), 7, 12, 1)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rentals with the smallest ids, in id order."""
    return trips.preview(read_rentals(spark, tables_dir), 5, "rental_id")


def rental_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.rental_report(read_rentals(spark, tables_dir))


def sql_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals from the busiest station longer than 30 minutes, through the
    ``bike_rentals_view`` SQL view with bound parameters."""
    return sql.station_long_rentals(read_rentals(spark, tables_dir), BUSIEST_STATION, 30)


def rentals_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.rentals_per_district(read_rentals(spark, tables_dir), read_stations(spark, tables_dir))


def rentals_per_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.rentals_per_station_day(read_rentals(spark, tables_dir))


def rentals_per_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.rentals_per_date_hour(read_rentals(spark, tables_dir))


def rentals_per_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.rentals_per_weekday_hour(read_rentals(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.monthly_summary(read_rentals(spark, tables_dir))


def revenue_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.revenue_per_station(read_rentals(spark, tables_dir))


def revenue_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.revenue_per_day(read_rentals(spark, tables_dir))


def station_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_pair_counts(read_rentals(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.top_routes(read_rentals(spark, tables_dir), 10)


def station_net_flow_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_net_flow_daily(read_rentals(spark, tables_dir))


def duplicate_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.duplicate_rentals(read_rentals(spark, tables_dir))


def rental_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.quality_report(read_rentals(spark, tables_dir))


def duration_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.duration_mismatch(read_rentals(spark, tables_dir))


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_name_variants(read_rentals(spark, tables_dir), read_stations(spark, tables_dir))


def unknown_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.unknown_stations(read_rentals(spark, tables_dir), read_stations(spark, tables_dir))


def open_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.open_rentals(read_rentals(spark, tables_dir))


def rider_profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.rider_profile_conflicts(read_rentals(spark, tables_dir))


def top_station_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.top_station_per_hour(read_rentals(spark, tables_dir))


def top_station_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.top_station_per_day(read_rentals(spark, tables_dir))


def peak_hour_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.peak_hour_per_station(read_rentals(spark, tables_dir))


def station_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_rank(read_rentals(spark, tables_dir))


def rolling_7day_station_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.rolling_7day_station_rentals(read_rentals(spark, tables_dir))


def rentals_by_age_group_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.rentals_by_age_group_per_station(read_rentals(spark, tables_dir))


def distinct_riders_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.distinct_riders_per_station(read_rentals(spark, tables_dir))


def rider_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.rider_summary(read_rentals(spark, tables_dir))


def repeat_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.repeat_riders(read_rentals(spark, tables_dir))


def rentals_in_hour_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals per start station for start hours 16 to 19 inclusive."""
    return stations.rentals_in_hour_range(read_rentals(spark, tables_dir), 16, 19)


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.duration_histogram(read_rentals(spark, tables_dir), 5)


def long_rentals_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.long_rentals_per_station(read_rentals(spark, tables_dir), 30)


def approx_distinct_riders_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_riders_per_station(read_rentals(spark, tables_dir))


def approx_duration_quantiles_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles_per_station(read_rentals(spark, tables_dir))


def approx_heavy_hitter_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_routes(read_rentals(spark, tables_dir), 0.01)


def sample_rentals_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent reproducible sample of distinct rentals."""
    return approx.sample_rentals_per_station(read_rentals(spark, tables_dir), 0.01)


def round_trip_share_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.round_trip_share_per_station(read_rentals(spark, tables_dir))


def station_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_daily_utilization(
        read_rentals(spark, tables_dir), read_stations(spark, tables_dir)
    )


# ------------------------------------------------------- export-file checks


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header status and data-line count of every export file."""
    return export_lines.header_check(read_export_lines_table(spark, tables_dir))


def csv_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of every header column of every export file."""
    return export_lines.infer_file_schemas(read_export_lines_table(spark, tables_dir))


def csv_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine malformed export lines and load the good ones.

    All data lines are written in one pass to a new Parquet table under the
    shared folder, malformed lines and typed rentals in separate
    partitions; the quarantined lines are read back and returned.
    """
    uri = scratch_uri(spark, "export-load")
    export_lines.quarantine(read_export_lines_table(spark, tables_dir), uri)
    return export_lines.read_malformed(spark, uri)


# ------------------------------------------------------------ stored tables


def table_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rentals saved to a new date-partitioned store and loaded back."""
    return store.store_roundtrip(read_rentals(spark, tables_dir), scratch_uri(spark, "rentals-store"))


def rental_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rentals written as a new Parquet table and read back."""
    uri = scratch_uri(spark, "rentals-dedup")
    trips.deduplicate(read_rentals(spark, tables_dir)).write.mode("errorifexists").parquet(uri)
    return spark.read.parquet(uri)


def trip_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the history, the live feed and the export files in one table.

    Loaded twice, as after a load whose success is in doubt; the second load
    finds nothing to change.
    """
    uri = scratch_uri(spark, "trip-history")
    exported = history.export_records(read_export_lines_table(spark, tables_dir), scratch_uri(spark, "trip-history-quarantine"))
    found = (
        history.records(read_rentals(spark, tables_dir), "history")
        .union(history.records(read_feed(spark, tables_dir), "feed", "feed_seq"))
        .union(exported)
    )
    history.load_trips(found, uri)
    if history.load_trips(found, uri):
        raise RuntimeError("loading the same trips again changed the trip table")
    return history.read_trips(spark, uri, read_stations(spark, tables_dir))


# --------------------------------------------------------- graphs and models


def station_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected networks of station names linked by trips."""
    return graph.station_components(read_rentals(spark, tables_dir))


def station_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary importance of each station name in the trip graph."""
    return graph.station_flow_rank(read_rentals(spark, tables_dir))


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares tariff line of price on stored duration."""
    return models.price_model(read_rentals(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day rentals per registered station after the last day of data."""
    return models.demand_forecast(read_rentals(spark, tables_dir), read_stations(spark, tables_dir))


def station_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commuter, leisure and mixed stations from hourly demand profiles."""
    return models.station_clusters(read_rentals(spark, tables_dir))


def rider_monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's riders who rent again in the next month."""
    return riders.monthly_retention(read_rentals(spark, tables_dir))


def rider_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals at most ten minutes apart joined into journeys."""
    return riders.journeys(read_rentals(spark, tables_dir))


def bikes_in_use_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most bikes on the road at once, per day."""
    return fleet.bikes_in_use_daily(read_rentals(spark, tables_dir))


def station_rebalancing_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual gap between arrivals and departures per station name and hour."""
    return fleet.rebalancing_need(read_rentals(spark, tables_dir))


def station_outage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes without a bike or a free dock, per station and day."""
    return docks.outage_daily(read_dock_status(spark, tables_dir), read_stations(spark, tables_dir))


def dock_flow_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported changes of bikes at the docks that trips don't explain."""
    return docks.flow_audit(
        read_dock_status(spark, tables_dir), read_stations(spark, tables_dir), read_rentals(spark, tables_dir)
    )


def dock_state_at_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes last reported at its start station, for every rental."""
    return dock_lookup.stock_at_departure(
        read_rentals(spark, tables_dir), read_stations(spark, tables_dir), read_dock_status(spark, tables_dir)
    )


def nearest_station_with_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest station with a bike, whenever a station is reported empty."""
    return dock_lookup.nearest_with_bikes(read_dock_status(spark, tables_dir), read_stations(spark, tables_dir))


def demand_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and actual rentals of every station and past day."""
    return models.forecast_backtest(read_rentals(spark, tables_dir), read_stations(spark, tables_dir))


def group_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals taken together."""
    return groups.group_rides(read_rentals(spark, tables_dir))


def misspelt_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered stations that unknown names most likely mean."""
    return misspelt.misspelt_station_names(read_rentals(spark, tables_dir), read_stations(spark, tables_dir))


def riders_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different riders in every range of dates, from summaries saved per date."""
    uri = scratch_uri(spark, "daily-riders")
    periods.save_daily_riders(read_rentals(spark, tables_dir), uri)
    return periods.riders_in_any_period(spark, uri)


def station_demand_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a station's share of all rentals stayed the same."""
    return changes.demand_changes(read_rentals(spark, tables_dir), read_stations(spark, tables_dir))


def nightly_van_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes to move between stations each night."""
    return van_moves.nightly_moves(read_dock_status(spark, tables_dir), read_stations(spark, tables_dir))


def clean_trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips, written as a table and read back."""
    uri = scratch_uri(spark, "clean-trips")
    clean.save_clean_trips(read_rentals(spark, tables_dir), read_stations(spark, tables_dir), uri)
    return spark.read.parquet(f"{uri}/trips")


def empty_station_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals lost because a station had no bike."""
    return lost_demand.empty_station_demand(
        read_dock_status(spark, tables_dir), read_stations(spark, tables_dir), read_rentals(spark, tables_dir)
    )


def rider_return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each month's riders rent again in the next."""
    return return_forecast.return_forecast(read_rentals(spark, tables_dir))
