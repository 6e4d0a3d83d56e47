"""Rentals lost because a station stood empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.operators.docks import READINGS_SQL, reading_spans
from velotrip.operators.fleet import split_at_midnight
from velotrip.operators.stations import name_key
from velotrip.session import bounded_broadcast, stored


def started_before(starts: DataFrame, moments: DataFrame) -> DataFrame:
    """``moment`` and ``before``: how many of ``starts`` (``at``, ``n``) come
    before each of ``moments``.

    Running totals go over one date at a time, on top of those of whole dates.
    """
    date = F.to_date("at").alias("date")
    daily = starts.groupBy(date).agg(F.sum("n").alias("n"))
    # One row per date, so one task does.
    dates = moments.select(F.to_date("moment").alias("date"), F.lit(0).alias("n")).distinct().union(daily).groupBy("date").agg(F.sum("n").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    events = starts.select(date, "at", "n").union(
        moments.select(F.to_date("moment"), "moment", F.lit(None).cast("bigint"))
    )
    # A start at the very moment isn't before it: moments come first.
    in_date = Window.partitionBy("date").orderBy("at", F.col("n").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.withColumn("so_far", F.coalesce(F.sum("n").over(in_date), F.lit(0)))
        .where("n IS NULL")
        .join(bounded_broadcast(dates.select("date", earlier.alias("earlier"))), "date")
        .select(F.col("at").alias("moment"), (F.col("so_far") + F.col("earlier")).alias("before"))
    )


def empty_station_demand(readings: DataFrame, register: DataFrame, rentals: DataFrame) -> DataFrame:
    """Expected against recorded rentals while a station had no bike.

    One row per station and date with some empty time: ``empty_minutes``,
    ``recorded_rentals`` (its own that start in that time) and
    ``expected_rentals``: all rentals of the city that start in that time, times
    the station's share of the city's rentals while it had bikes.  NULL if
    nobody rented anywhere while it had.

    A count holds until the station's next reading, a span's end not included.
    Copies of a rental count once; names match whatever their case and outer
    spaces.  The city's rentals are summed up to each moment at which any span
    begins or ends, so a span takes two look-ups however many trips it holds.
    """
    trips = rentals.select("rental_id", "start_station", "start_time").where("start_time IS NOT NULL").distinct()
    counts = stored(trips.groupBy(name_key("start_station").alias("key"), F.col("start_time").alias("at")).agg(F.count("*").alias("n")), "departures")
    spans = reading_spans(readings, register).select("station_id", "start_time", "end_time", (F.col("bikes") == 0).alias("empty"))
    spans = stored(split_at_midnight(spans, "date"), "stock-spans")

    moments = spans.select(F.explode(F.array("start_time", "end_time")).alias("moment")).distinct()
    before = stored(started_before(counts.groupBy("at").agg(F.sum("n").alias("n")), moments), "city-rentals", True)
    city = (
        spans.join(bounded_broadcast(before.toDF("start_time", "first")), "start_time")
        .join(bounded_broadcast(before.toDF("end_time", "last")), "end_time")
        .groupBy("station_id", "date", "empty")
        .agg(F.sum("seconds").alias("seconds"), F.sum(F.col("last") - F.col("first")).alias("city"))
    )
    stations = bounded_broadcast(register.select("station_id", name_key("station_name").alias("key")))
    own = (
        counts.join(stations, "key")
        .select("station_id", F.to_date("at").alias("date"), "at", "n")
        .join(spans, ["station_id", "date"])
        .where("at >= start_time AND at < end_time")
        .groupBy("station_id", "date", "empty")
        .agg(F.sum("n").alias("own"))
    )
    found = stored(city.join(own, ["station_id", "date", "empty"], "left").fillna(0, ["own"]), "station-demand")
    stocked = found.where("NOT empty").groupBy("station_id").agg((F.sum("own") / F.nullif(F.sum("city"), F.lit(0))).alias("share"))
    return found.where("empty").join(stocked, "station_id", "left").select(
        "station_id",
        F.col("date").alias("status_date"),
        (F.col("seconds").cast("double") / 60).alias("empty_minutes"),
        F.col("own").alias("recorded_rentals"),
        (F.col("share") * F.col("city")).alias("expected_rentals"),
    )


EMPTY_STATION_DEMAND_SQL = READINGS_SQL + """,
trips AS (
  SELECT DISTINCT rental_id, lower(trim(start_station, ' ')) AS key, start_time AS begun FROM rentals WHERE start_time IS NOT NULL),
totals AS (SELECT begun, SUM(COUNT(*)) OVER (ORDER BY begun) AS up_to FROM trips GROUP BY begun),
owned AS (
  SELECT station_id, begun, SUM(COUNT(*)) OVER (PARTITION BY station_id ORDER BY begun) AS up_to
  FROM trips JOIN stations ON key = lower(trim(station_name, ' ')) GROUP BY station_id, begun),
pieces AS (
  SELECT station_id, bikes = 0 AS empty, d::DATE AS status_date, greatest(reported_at, d) AS a, least(until, d + INTERVAL 1 DAY) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', reported_at), until, INTERVAL 1 DAY)) AS d FROM spans) WHERE b > a),
counted AS (
  SELECT p.*, COALESCE(ct.up_to, 0) - COALESCE(cf.up_to, 0) AS city, COALESCE(ot.up_to, 0) - COALESCE(f.up_to, 0) AS own
  FROM pieces p ASOF LEFT JOIN totals cf ON p.a > cf.begun ASOF LEFT JOIN totals ct ON p.b > ct.begun
  ASOF LEFT JOIN owned f ON p.station_id = f.station_id AND p.a > f.begun
  ASOF LEFT JOIN owned ot ON p.station_id = ot.station_id AND p.b > ot.begun),
shares AS (SELECT station_id, SUM(own) / NULLIF(SUM(city), 0) AS share FROM counted WHERE NOT empty GROUP BY 1)
SELECT station_id, status_date, SUM(date_diff('microsecond', a, b)) / 6e7 AS empty_minutes,
       CAST(SUM(own) AS BIGINT) AS recorded_rentals, any_value(share) * SUM(city) AS expected_rentals
FROM counted LEFT JOIN shares USING (station_id) WHERE empty GROUP BY 1, 2
"""
