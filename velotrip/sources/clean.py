"""One clean table of trips for every analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrip.operators.stations import name_key
from velotrip.schema import RENTAL_COLUMNS
from velotrip.session import bounded_broadcast

# What riders and clerks enter for each gender, without outer spaces and case.
GENDERS = {"M": ("m", "male"), "F": ("f", "female"), "X": ("x",)}


def read_gender(column: str) -> Column:
    entered = F.lower(F.trim(F.col(column)))
    return F.coalesce(*(F.when(entered.isin(*forms), F.lit(gender)) for gender, forms in GENDERS.items()))


def usual_value(trips: DataFrame, column: str) -> DataFrame:
    """Each rider's most frequent value of ``column``, the smallest of several;
    a busy rider is one row per value before anything is exchanged."""
    counts = trips.where(F.col("user_id").isNotNull() & F.col(column).isNotNull()).groupBy("user_id", column).agg(F.count("*").alias("n"))
    return counts.groupBy("user_id").agg(F.min(F.struct(-F.col("n"), F.col(column).alias("value")))["value"].alias(f"usual_{column}"))


def registered_names(trips: DataFrame, register: DataFrame) -> DataFrame:
    """``trips`` with ``known_start_station`` and ``known_end_station``: the
    registered name that matches whatever its case and outer spaces, that of the
    smallest ``station_id`` if several do."""
    names = bounded_broadcast(
        register.groupBy(name_key("station_name").alias("key")).agg(F.min_by("station_name", "station_id").alias("name"))
    )
    for end in ("start", "end"):
        named = names.withColumnsRenamed({"key": f"{end}_key", "name": f"known_{end}_station"})
        trips = trips.join(named, name_key(f"{end}_station") == F.col(f"{end}_key"), "left").drop(f"{end}_key")
    return trips


def clean_trips(rentals: DataFrame, register: DataFrame) -> DataFrame:
    """``rentals`` without copies, with registered station names (NULL if none
    matches), and with one age and gender per rider, the most frequent.

    Rentals without a rider keep their own age and gender.  Cleaning the result
    again changes nothing.
    """
    trips = registered_names(rentals.dropDuplicates(["rental_id"]), register).withColumn("gender", read_gender("gender"))
    trips = trips.withColumns({f"{end}_station": F.col(f"known_{end}_station") for end in ("start", "end")}).select(*RENTAL_COLUMNS)
    known = trips.where("user_id IS NOT NULL")
    for column in ("age", "gender"):
        known = known.join(usual_value(trips, column), "user_id", "left").withColumn(column, F.col(f"usual_{column}"))
    return known.select(*RENTAL_COLUMNS).union(trips.where("user_id IS NULL"))


def save_clean_trips(rentals: DataFrame, register: DataFrame, uri: str) -> None:
    """Write ``clean_trips`` to ``<uri>/trips`` and, to ``<uri>/unknown``, the
    ``rental_id`` and station names as they were of rentals in which a name
    matches no registered station."""
    clean_trips(rentals, register).write.parquet(f"{uri}/trips")
    named = registered_names(rentals.select("rental_id", "start_station", "end_station").distinct(), register)
    unknown = " OR ".join(f"({end}_station IS NOT NULL AND known_{end}_station IS NULL)" for end in ("start", "end"))
    named.where(unknown).select("rental_id", "start_station", "end_station").write.parquet(f"{uri}/unknown")


CLEAN_TRIPS_SQL = """
WITH names AS (SELECT lower(trim(station_name, ' ')) AS key, arg_min(station_name, station_id) AS name FROM stations GROUP BY 1),
trips AS (
  SELECT DISTINCT r.* REPLACE (
    s.name AS start_station, e.name AS end_station,
    CASE WHEN lower(trim(gender, ' ')) IN ('m', 'male') THEN 'M' WHEN lower(trim(gender, ' ')) IN ('f', 'female') THEN 'F'
         WHEN lower(trim(gender, ' ')) = 'x' THEN 'X' END AS gender)
  FROM rentals r LEFT JOIN names s ON lower(trim(start_station, ' ')) = s.key LEFT JOIN names e ON lower(trim(end_station, ' ')) = e.key),
ages AS (
  SELECT user_id, arg_min(age, (-n, age)) AS usual_age FROM (
    SELECT user_id, age, COUNT(*) AS n FROM trips WHERE age IS NOT NULL GROUP BY ALL) GROUP BY 1),
genders AS (
  SELECT user_id, arg_min(gender, (-n, gender)) AS usual_gender FROM (
    SELECT user_id, gender, COUNT(*) AS n FROM trips WHERE gender IS NOT NULL GROUP BY ALL) GROUP BY 1)
SELECT t.* REPLACE (CASE WHEN user_id IS NULL THEN age ELSE usual_age END AS age,
                    CASE WHEN user_id IS NULL THEN gender ELSE usual_gender END AS gender)
FROM trips t LEFT JOIN ages USING (user_id) LEFT JOIN genders USING (user_id)
"""
