"""Sizing the fleet and the vans that move it: bikes on the road at once, and
the gap between arrivals and departures at each station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.operators.trips import clock_seconds
from velotrip.session import dealt_out


def split_at_midnight(spans: DataFrame, date: str) -> DataFrame:
    """``spans`` (``start_time``, ``end_time``, the end not included) cut at
    midnight, with the calendar date of each piece in the column ``date`` and
    its length in ``seconds``.  Spans that don't end after they start vanish.
    """
    last = F.to_date(F.col("end_time") - F.expr("INTERVAL '0.000001' SECOND"))
    midnight = F.col(date).cast("timestamp_ntz")
    next_midnight = F.date_add(date, 1).cast("timestamp_ntz")
    return (
        spans.where("end_time > start_time")
        .withColumn(date, F.explode(F.sequence(F.to_date("start_time"), last)))
        .withColumn("start_time", F.greatest("start_time", midnight))
        .withColumn("end_time", F.least("end_time", next_midnight))
        .withColumn("seconds", clock_seconds("end_time") - clock_seconds("start_time"))
    )


def bikes_in_use_daily(rentals: DataFrame) -> DataFrame:
    """Per calendar date, the most rentals under way at the same moment.

    ``peak_at`` is the first moment of the date with that many, ``bike_minutes``
    the time under way on that date.  A bike returned at the moment another
    leaves doesn't overlap with it, and copies of a rental count once.

    Starts and ends are summed per moment and counted up within each hour; the
    hours of a date, a few rows, are then put one after the other.  Tasks get
    more numerous with the rentals, not larger.
    """
    rows = rentals.count()
    trips = dealt_out(rentals.select("rental_id", "start_time", "end_time"), rows, "rental_id").distinct()
    micros = (F.col("seconds") * 1_000_000).cast("long").alias("micros")
    starts = F.struct(F.col("start_time").alias("moment"), F.lit(1).alias("change"), micros)
    ends = F.struct(F.col("end_time").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("micros"))
    # The midnight that ends a date comes after all its hours.
    hour = F.when(F.to_date("moment") > F.col("use_date"), 24).otherwise(F.hour("moment"))
    changes = split_at_midnight(trips, "use_date").select("use_date", F.inline(F.array(starts, ends))).withColumn("hour", hour)
    moments = (
        dealt_out(changes, 2 * rows, "use_date", "hour")
        .groupBy("use_date", "hour", "moment")
        .agg(F.sum("change").alias("change"), F.sum("micros").alias("micros"))
    )
    so_far = F.sum("change").over(Window.partitionBy("use_date", "hour").orderBy("moment"))
    hours = (
        moments.withColumn("bikes", so_far)
        .groupBy("use_date", "hour")
        .agg(
            F.min(F.struct((-F.col("bikes")).alias("fewest"), "moment")).alias("peak"),
            F.sum("change").alias("change"),
            F.sum("micros").alias("micros"),
        )
    )
    earlier = Window.partitionBy("use_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (
        hours.withColumn("before", before)
        .groupBy("use_date")
        .agg(
            F.min(F.struct((F.col("peak.fewest") - F.col("before")).alias("fewest"), "peak.moment")).alias("peak"),
            F.sum("micros").alias("micros"),
        )
        .select(
            "use_date",
            (-F.col("peak.fewest")).alias("peak_bikes"),
            F.col("peak.moment").alias("peak_at"),
            (F.col("micros") / F.lit(1e6) / 60).alias("bike_minutes"),
        )
    )


def rebalancing_need(rentals: DataFrame) -> DataFrame:
    """Per station name and hour of day, arrivals minus departures on a usual day.

    All dates from the first to the last start count, those without trips as
    0: ``mean_gap`` is the mean, and ``low_gap``, ``median_gap`` and
    ``high_gap`` are the gaps that a tenth, half and nine tenths of the days
    don't exceed.  Positive means that bikes pile up.  Copies of a rental count
    once; a missing station or time drops only that end of the trip.
    """
    first, last = rentals.agg(F.to_date(F.min("start_time")), F.to_date(F.max("start_time"))).first()
    days = (last - first).days + 1 if first else 1
    trips = rentals.select("rental_id", "start_station", "start_time", "end_station", "end_time").distinct()
    leaves = F.struct(F.col("start_station").alias("station_name"), F.col("start_time").alias("at"), F.lit(-1).alias("change"))
    arrives = F.struct(F.col("end_station").alias("station_name"), F.col("end_time").alias("at"), F.lit(1).alias("change"))
    gaps = (
        trips.select(F.inline(F.array(leaves, arrives)))
        .where(F.col("station_name").isNotNull() & F.to_date("at").between(F.lit(first), F.lit(last)))
        .groupBy("station_name", F.hour("at").alias("hour"), F.to_date("at").alias("date"))
        .agg(F.sum("change").alias("gap"))
    )
    # One number for each day at most.
    daily = F.collect_list("gap")
    idle = F.array_repeat(F.lit(0).cast("bigint"), F.lit(days) - F.count("*").cast("int"))

    def gap_at(percent: int):
        return F.element_at("gaps", -(-days * percent // 100))

    return (
        gaps.groupBy("station_name", "hour")
        .agg(F.sum("gap").alias("total"), F.array_sort(F.concat(daily, idle)).alias("gaps"))
        .select(
            "station_name",
            "hour",
            (F.col("total") / F.lit(days)).alias("mean_gap"),
            gap_at(10).alias("low_gap"),
            gap_at(50).alias("median_gap"),
            gap_at(90).alias("high_gap"),
        )
    )


BIKES_IN_USE_DAILY_SQL = """
WITH trips AS (SELECT DISTINCT rental_id, start_time, end_time FROM rentals WHERE end_time > start_time),
pieces AS (
  SELECT rental_id, d::DATE AS use_date, greatest(start_time, d) AS s, least(end_time, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', start_time),
                                         date_trunc('day', end_time - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d
        FROM trips)),
-- Most bikes are under way just after one of them leaves.
moments AS (SELECT DISTINCT use_date, s AS moment FROM pieces),
counted AS (
  SELECT m.use_date, m.moment,
         (SELECT COUNT(*) FROM pieces p WHERE p.use_date = m.use_date AND p.s <= m.moment AND p.e > m.moment) AS bikes
  FROM moments m)
SELECT use_date, peak_bikes, peak_at, bike_minutes FROM (
  SELECT use_date, MAX(bikes) AS peak_bikes, arg_min(moment, (-bikes, moment)) AS peak_at FROM counted GROUP BY 1)
JOIN (SELECT use_date, SUM(date_diff('microsecond', s, e)) / 6e7 AS bike_minutes FROM pieces GROUP BY 1) USING (use_date)
"""

REBALANCING_NEED_SQL = """
WITH trips AS (SELECT DISTINCT * FROM rentals),
days AS (SELECT unnest(generate_series(MIN(start_time)::DATE, MAX(start_time)::DATE, INTERVAL 1 DAY))::DATE AS date FROM trips),
ends AS (
  SELECT start_station AS station_name, hour(start_time) AS hour, start_time::DATE AS date, -1 AS change FROM trips
  UNION ALL SELECT end_station, hour(end_time), end_time::DATE, 1 FROM trips),
used AS (SELECT DISTINCT station_name, hour FROM ends JOIN days USING (date) WHERE station_name IS NOT NULL),
gaps AS (
  SELECT u.station_name, u.hour, d.date, COALESCE(SUM(change), 0) AS gap
  FROM used u CROSS JOIN days d LEFT JOIN ends e ON e.station_name = u.station_name AND e.hour = u.hour AND e.date = d.date
  GROUP BY ALL)
SELECT station_name, CAST(hour AS INTEGER) AS hour, AVG(gap) AS mean_gap,
       CAST(quantile_disc(gap, 0.1) AS BIGINT) AS low_gap, CAST(quantile_disc(gap, 0.5) AS BIGINT) AS median_gap,
       CAST(quantile_disc(gap, 0.9) AS BIGINT) AS high_gap
FROM gaps GROUP BY 1, 2
"""
