"""What the docks last said at a given moment: the stock a rider found at the
start, and the nearest station with a bike when one has run empty.

A reading is usable if its station is registered and its count is from 0 to
the station's capacity.  It holds until the station's next usable reading,
however far off.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrip.operators.stations import name_key
from velotrip.session import bounded_broadcast, stored

EARTH_RADIUS_KM = 6371.0

# Distance, in km, within which the first round looks for a bike, and by how
# much each round looks further.
FIRST_REACH = 1.0
WIDER = 3.0


def usable_readings(readings: DataFrame, register: DataFrame) -> DataFrame:
    """``station_id``, ``reported_at``, ``status_id`` and ``bikes`` of usable
    readings; of several at the same time the last one."""
    last = F.max(F.struct("status_id", F.col("bikes_available").alias("bikes"))).alias("last")
    return (
        readings.join(bounded_broadcast(register.select("station_id", "capacity")), "station_id")
        .where("bikes_available BETWEEN 0 AND capacity")
        .groupBy("station_id", "reported_at")
        .agg(last)
        .select("station_id", "reported_at", "last.*")
    )


def _wall_clock(at: dt.datetime | None) -> Column:
    """A wall-clock time that no session time zone touches."""
    return F.lit(None if at is None else at.isoformat()).cast("timestamp_ntz")


def _later_dates(until: Column) -> Column:
    """The dates after that of ``reported_at``, up to that of ``until``."""
    first, last = F.date_add(F.to_date("reported_at"), 1), F.to_date(until)
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def stock_at_departure(rentals: DataFrame, register: DataFrame, readings: DataFrame) -> DataFrame:
    """The last reading of its start station at or before each rental's start.

    One row per ``rental_id``: ``station_id`` (the register's smallest id whose
    name matches, whatever its case and outer spaces), ``reported_at`` and
    ``bikes_available``, NULL where there is none.  Copies of a rental count
    once.

    Rentals and readings are lined up per station and date.  Each date opens
    with the last reading before it, so it needs no other date, and a busy
    station is as many small groups as there are dates.
    """
    trips = rentals.select("rental_id", "start_station", "start_time").dropDuplicates(["rental_id"])
    names = register.groupBy(name_key("station_name").alias("key")).agg(F.min("station_id").alias("station_id"))
    trips = stored(
        trips.join(bounded_broadcast(names), name_key("start_station") == F.col("key"), "left")
        .select("rental_id", "station_id", F.col("start_time").alias("at")),
        "departures",
    )
    end = trips.agg(F.max("at")).first()[0]
    own = Window.partitionBy("station_id").orderBy("reported_at")
    used = usable_readings(readings, register).withColumn("until", F.coalesce(F.lead("reported_at").over(own), _wall_clock(end)))
    found = F.struct("reported_at", F.col("bikes").alias("bikes_available")).alias("found")
    no_trip = F.lit(None).cast("long").alias("rental_id")
    reported = used.select("station_id", F.to_date("reported_at").alias("date"), F.col("reported_at").alias("at"), no_trip, found)
    opening = used.select("station_id", F.explode(_later_dates(F.col("until"))).alias("date"), no_trip, found).select(
        "station_id", "date", F.col("date").cast("timestamp_ntz").alias("at"), "rental_id", "found"
    )
    left = trips.where("station_id IS NOT NULL AND at IS NOT NULL").select(
        "station_id", F.to_date("at").alias("date"), "at", "rental_id", F.lit(None).cast(reported.schema["found"].dataType).alias("found")
    )
    # A reading at the very moment of a start counts, and a date's own one
    # comes after that which opens it.
    in_order = Window.partitionBy("station_id", "date").orderBy("at", F.col("rental_id").isNotNull(), "found.reported_at")
    latest = F.last("found", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    looked_up = left.union(reported).union(opening).withColumn("found", latest).where("rental_id IS NOT NULL")
    rest = trips.where("station_id IS NULL OR at IS NULL").select(
        "rental_id", "station_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (("reported_at", "timestamp_ntz"), ("bikes_available", "int")))
    )
    return looked_up.select("rental_id", "station_id", "found.*").union(rest)


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the positions with prefixes ``a`` and ``b``."""
    north = [F.radians(f"{p}latitude") for p in (a, b)]
    east = [F.radians(f"{p}longitude") for p in (a, b)]

    def half_square(angle: Column) -> Column:
        return F.pow(F.sin(angle / 2), 2)

    over = half_square(north[1] - north[0]) + F.cos(north[0]) * F.cos(north[1]) * half_square(east[1] - east[0])
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(over), F.lit(1.0)))


def stations_within(register: DataFrame, reach: float) -> DataFrame:
    """``station_id``, ``other_id`` and ``distance_km`` of stations at most
    ``reach`` km apart.

    Positions are points of a sphere in cubes with an edge of ``reach``; two
    stations in reach lie in the same cube or in cubes that touch.
    """
    north, east = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    placed = register.select(
        "station_id", "latitude", "longitude", *(F.floor(axis * EARTH_RADIUS_KM / reach).alias(name) for name, axis in axes.items())
    )
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    looking = placed
    for axis in axes:
        looking = looking.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step"))
    others = placed.select(*axes, *(F.col(name).alias(f"other_{name}") for name in ("latitude", "longitude")), F.col("station_id").alias("other_id"))
    return (
        looking.join(others, list(axes))
        .where("station_id <> other_id")
        .select("station_id", "other_id", distance_km("", "other_").alias("distance_km"))
        .where(F.col("distance_km") <= reach)
    )


def nearest_with_bikes(readings: DataFrame, register: DataFrame) -> DataFrame:
    """For each reading without bikes, the nearest other station that had one.

    Returns ``status_id``, ``station_id``, ``reported_at``,
    ``nearest_station_id`` and ``distance_km``; the smaller id of equally near
    stations, NULL if no other station had a bike.

    The search looks at stations within a short distance first and goes on with
    those further off only for readings that found none.
    """
    used = usable_readings(readings, register)
    own = Window.partitionBy("station_id").orderBy("reported_at")
    # Runs of readings with bikes become one span each, cut at midnight.
    begins = (F.col("bikes") > 0) & (F.coalesce(F.lag("bikes").over(own), F.lit(0)) == 0)
    marked = used.withColumn("span", F.sum(begins.cast("int")).over(own)).withColumn("until", F.lead("reported_at").over(own))
    end = _wall_clock(readings.agg(F.max("reported_at")).first()[0]) + F.expr("INTERVAL 1 SECOND")
    spans = marked.where("bikes > 0").groupBy("station_id", "span").agg(
        F.min("reported_at").alias("reported_at"), F.max(F.coalesce("until", end)).alias("until")
    )
    dates = F.concat(F.array(F.to_date("reported_at")), _later_dates(F.col("until")))
    stocked = stored(
        spans.select(F.col("station_id").alias("other_id"), F.explode(dates).alias("date"), F.col("reported_at").alias("since"), "until"),
        "stocked-stations",
    )
    left = stored(used.where("bikes = 0").select("status_id", "station_id", "reported_at"), "empty-stations")
    stations = register.select("station_id", "latitude", "longitude")
    n_stations = stations.count()
    found, reach, inner = [], FIRST_REACH, -1.0
    while not left.isEmpty():
        near = stored(stations_within(stations, reach), "near-stations", True)
        at_hand = (
            left.withColumn("date", F.to_date("reported_at"))
            .join(bounded_broadcast(near.where(F.col("distance_km") > inner)), "station_id")
            .join(stocked, ["other_id", "date"])
            .where("reported_at >= since AND reported_at < until")
            .groupBy("status_id")
            # Rounding to a micrometre makes equal distances equal numbers.
            .agg(F.min(F.struct(F.round("distance_km", 9).alias("distance_km"), "other_id")).alias("nearest"))
        )
        looked_up = stored(left.join(at_hand, "status_id", "left"), "nearest-stations")
        found.append(looked_up.where("nearest IS NOT NULL"))
        left = looked_up.where("nearest IS NULL").drop("nearest")
        if reach > math.pi * EARTH_RADIUS_KM or near.count() == n_stations * (n_stations - 1):
            found.append(looked_up.where("nearest IS NULL"))
            break
        inner, reach = reach, reach * WIDER
    if not found:
        nearest = F.lit(None).cast("struct<distance_km: double, other_id: bigint>").alias("nearest")
        found = [left.select("*", nearest)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result.select(
        "status_id", "station_id", "reported_at", F.col("nearest.other_id").alias("nearest_station_id"), "nearest.distance_km"
    )


STOCK_AT_DEPARTURE_SQL = """
WITH names AS (SELECT lower(trim(station_name, ' ')) AS key, MIN(station_id) AS station_id FROM stations GROUP BY 1),
trips AS (
  SELECT DISTINCT rental_id, station_id, start_time
  FROM rentals LEFT JOIN names ON lower(trim(start_station, ' ')) = key),
used AS (
  SELECT station_id, reported_at, arg_max(bikes_available, status_id) AS bikes_available
  FROM dock_status JOIN stations USING (station_id) WHERE bikes_available BETWEEN 0 AND capacity GROUP BY ALL)
SELECT rental_id, t.station_id, reported_at, bikes_available
FROM trips t ASOF LEFT JOIN used u ON t.station_id = u.station_id AND t.start_time >= u.reported_at
"""

NEAREST_WITH_BIKES_SQL = """
WITH used AS (
  SELECT station_id, reported_at, MAX(status_id) AS status_id, arg_max(bikes_available, status_id) AS bikes
  FROM dock_status JOIN stations USING (station_id) WHERE bikes_available BETWEEN 0 AND capacity GROUP BY ALL),
pairs AS (
  SELECT a.station_id, b.station_id AS other_id,
         2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
  FROM stations a, stations b WHERE a.station_id <> b.station_id),
tried AS (
  SELECT e.status_id, other_id, km, e.reported_at FROM used e JOIN pairs USING (station_id) WHERE bikes = 0),
stocked AS (
  SELECT t.status_id, other_id, km
  FROM tried t ASOF JOIN used u ON t.other_id = u.station_id AND t.reported_at >= u.reported_at WHERE u.bikes > 0)
SELECT status_id, station_id, reported_at, arg_min(other_id, (round(km, 9), other_id)) AS nearest_station_id, MIN(km) AS distance_km
FROM used LEFT JOIN stocked USING (status_id) WHERE bikes = 0 GROUP BY ALL
"""
