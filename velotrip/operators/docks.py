"""What the docks report: times without a bike or a free dock, and moves of
bikes that no recorded trip explains.

A reading is used if its station is registered and its count is from 0 to the
station's capacity.  Of several readings at the same time the latest counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions import count_rows
from velotrip.operators.fleet import split_at_midnight
from velotrip.operators.stations import name_key


def reading_spans(readings: DataFrame, register: DataFrame) -> DataFrame:
    """One row per pair of successive readings of a station: ``station_id``,
    ``capacity``, ``start_time``, ``end_time``, ``bikes`` and ``bikes_after``."""
    station = Window.partitionBy("station_id")
    in_order = station.orderBy("start_time", "capacity", "status_id")
    same_time, same_capacity = (F.lead(c).over(in_order).eqNullSafe(F.col(c)) for c in ("start_time", "capacity"))
    used = (
        readings.join(register.select("station_id", "capacity"), "station_id")
        .where("bikes_available BETWEEN 0 AND capacity")
        .select("station_id", "capacity", F.col("reported_at").alias("start_time"), F.col("bikes_available").alias("bikes"), "status_id")
        .withColumn("replaced", same_time & same_capacity)
        .where("NOT replaced")
        .select("station_id", "capacity", "start_time", F.when(F.col("status_id").isNotNull(), F.col("bikes")).alias("bikes"))
    )
    own = station.orderBy("start_time")
    return (
        used.withColumn("end_time", F.lead("start_time").over(own))
        .withColumn("bikes_after", F.lead("bikes").over(own))
        .where("end_time IS NOT NULL")
    )


def outage_daily(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Per station and date: minutes observed, without bikes and without free docks.

    A count holds until the station's next reading, however far off.
    """

    def minutes(seconds) -> F.Column:
        return F.sum(seconds).cast("double") / 60

    pieces = split_at_midnight(reading_spans(readings, register), "status_date")
    return pieces.groupBy("station_id", "status_date").agg(
        minutes(F.col("seconds")).alias("observed_minutes"),
        minutes(F.when(F.col("bikes") == 0, F.col("seconds")).otherwise(0)).alias("empty_minutes"),
        minutes(F.when(F.col("bikes") == F.col("capacity"), F.col("seconds")).otherwise(0)).alias("full_minutes"),
    )


def flow_audit(readings: DataFrame, register: DataFrame, rentals: DataFrame) -> DataFrame:
    """Change of a station's count between two readings against its trips.

    ``unexplained`` is the change that arrivals and departures from the first
    reading up to the second, which isn't included, don't account for.  Station
    names match whatever their case and outer spaces; copies of a rental count
    once.

    Trips meet the spans of the same station and date, so a busy station is
    spread over its dates.
    """
    spans = reading_spans(readings, register)
    trips = rentals.select("rental_id", "start_station", "start_time", "end_station", "end_time").distinct()
    leaves = F.struct(name_key("start_station").alias("name"), F.col("start_time").alias("at"), F.lit(True).alias("leaves"))
    arrives = F.struct(name_key("end_station").alias("name"), F.col("end_time").alias("at"), F.lit(False).alias("leaves"))
    moves = (
        trips.select(F.inline(F.array(leaves, arrives)))
        .join(register.select("station_id", name_key("station_name").alias("name")), "name")
        .select("station_id", F.to_date("at").alias("date"), "at", "leaves")
    )
    span = ["station_id", "from_time", "to_time", "bikes_before", "bikes_after"]
    # A span without a start has no trips, but a row in the result.
    start = F.least("start_time", F.col("end_time") - F.expr("INTERVAL '0.000001' SECOND"))
    pieces = split_at_midnight(
        spans.withColumns({"from_time": F.col("start_time"), "to_time": F.col("end_time"), "start_time": start}), "date"
    ).withColumnRenamed("bikes", "bikes_before")
    during = (
        (pieces["station_id"] == moves["station_id"])
        & (pieces["date"] == moves["date"])
        & (moves["at"] >= pieces["from_time"])
        & (moves["at"] < pieces["to_time"])
    )
    return (
        pieces.join(moves, during, "left")
        .groupBy(*(pieces[c] for c in span))
        .agg(F.count_if("leaves").alias("departures"), F.count_if(~F.col("leaves")).alias("arrivals"))
        .withColumn("unexplained", F.col("bikes_after") - F.col("bikes_before") - F.col("arrivals") + F.col("departures"))
    )


READINGS_SQL = """
WITH used AS (
  SELECT station_id, capacity, reported_at, arg_max(bikes_available, status_id) AS bikes
  FROM dock_status JOIN stations USING (station_id)
  WHERE bikes_available BETWEEN 0 AND capacity GROUP BY ALL),
spans AS (
  SELECT *, LEAD(reported_at) OVER own AS until, LEAD(bikes) OVER own AS bikes_after
  FROM used WINDOW own AS (PARTITION BY station_id ORDER BY reported_at) QUALIFY until IS NOT NULL)
"""

OUTAGE_DAILY_SQL = READINGS_SQL + """
SELECT station_id, d::DATE AS status_date, SUM(m) AS observed_minutes,
       SUM(CASE WHEN bikes = 0 THEN m ELSE 0 END) AS empty_minutes,
       SUM(CASE WHEN bikes = capacity THEN m ELSE 0 END) AS full_minutes
FROM (SELECT *, date_diff('microsecond', greatest(reported_at, d), least(until, d + INTERVAL 1 DAY)) / 6e7 AS m
      FROM (SELECT *, unnest(generate_series(date_trunc('day', reported_at), until, INTERVAL 1 DAY)) AS d FROM spans))
WHERE m > 0 GROUP BY 1, 2
"""

FLOW_AUDIT_SQL = READINGS_SQL + """,
trips AS (SELECT DISTINCT * FROM rentals),
moves AS (
  SELECT station_id, moved_at, change FROM (
    SELECT start_station AS name, start_time AS moved_at, -1 AS change FROM trips
    UNION ALL SELECT end_station, end_time, 1 FROM trips)
  JOIN stations ON lower(trim(name, ' ')) = lower(trim(station_name, ' ')))
SELECT s.station_id, reported_at AS from_time, until AS to_time, bikes AS bikes_before, bikes_after,
       COUNT(*) FILTER (WHERE change = -1) AS departures, COUNT(*) FILTER (WHERE change = 1) AS arrivals,
       CAST(bikes_after - bikes - COALESCE(SUM(change), 0) AS BIGINT) AS unexplained
FROM spans s LEFT JOIN moves m ON m.station_id = s.station_id AND moved_at >= reported_at AND moved_at < until
GROUP BY s.station_id, reported_at, until, bikes, bikes_after
"""
