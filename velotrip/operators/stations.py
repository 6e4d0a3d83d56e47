"""Per-station analyses.

Station names are free text: every analysis groups on the exact value, so
case, spaces and accents make separate groups and NULL is one group of its
own.  The register (``stations``) is joined only after the trips have been
aggregated to one row per name, so no join ever touches raw trip rows and
the hot station (a tenth of all trips) is collapsed by partial aggregation
inside each task before any exchange.

Rankings run a window over the *aggregated* frame (at most one row per
station name, or per station and hour/day), never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions import age_band, count_rows, exact_revenue, most_first, start_date, start_hour
from velotrip.session import bounded_broadcast


def rentals_per_station(df: DataFrame) -> DataFrame:
    """Rows per exact ``start_station`` value; unordered."""
    return df.groupBy("start_station").agg(count_rows("rentals"))


def avg_duration_per_station(df: DataFrame) -> DataFrame:
    """Unrounded mean of non-NULL stored durations per start station; NULL
    when the station has no duration."""
    return df.groupBy("start_station").agg(
        F.avg("duration_minutes").alias("avg_duration")
    )


def top_stations(df: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` start stations with the most rentals.

    Ties go to the smaller name by code point, NULL last.  Planned as a
    partial/final aggregate and ``TakeOrderedAndProject``.
    """
    return (
        rentals_per_station(df)
        .orderBy(*most_first("rentals", "start_station"))
        .limit(k)
    )


def rentals_in_hours(df: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Rentals whose start hour (as written, any date) lies in
    ``[first_hour, last_hour]``; NULL start times are out."""
    return df.where(start_hour().between(first_hour, last_hour))


def top_stations_in_hours(
    df: DataFrame, first_hour: int = 7, last_hour: int = 12, k: int = 1
) -> DataFrame:
    """Busiest start stations among rentals starting in an inclusive range
    of hours.  With the defaults that is 07:00:00 to 12:59:59."""
    return top_stations(rentals_in_hours(df, first_hour, last_hour), k)


def rentals_in_hour_range(df: DataFrame, first_hour: int = 16, last_hour: int = 19) -> DataFrame:
    """Rentals per start station within an inclusive range of start hours."""
    return rentals_per_station(rentals_in_hours(df, first_hour, last_hour))


def revenue_per_station(df: DataFrame) -> DataFrame:
    """Rows and exact revenue per start station (refunds negative)."""
    return df.groupBy("start_station").agg(
        count_rows("rentals"), exact_revenue("price").alias("revenue")
    )


def long_rentals_per_station(df: DataFrame, minutes: int = 30) -> DataFrame:
    """Per start station: all rows, rows longer than ``minutes`` (NULL is
    not long) and the long share."""
    is_long = F.when(F.col("duration_minutes") > F.lit(minutes), 1).otherwise(0)
    return (
        df.groupBy("start_station")
        .agg(count_rows("rentals"), F.sum(is_long).cast("bigint").alias("long_rentals"))
        .withColumn("long_share", F.col("long_rentals") / F.col("rentals"))
    )


def distinct_riders_per_station(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL riders and all rows per start station.

    Spark plans the distinct count by first aggregating on
    (station, rider), so the hot station is spread over many tasks.
    """
    return df.groupBy("start_station").agg(
        F.count_distinct("user_id").alias("riders"), count_rows("rentals")
    )


def rentals_by_age_group_per_station(df: DataFrame) -> DataFrame:
    """Rows per (start station, age band)."""
    return df.groupBy("start_station", age_band().alias("age_group")).agg(count_rows("rentals"))


def station_rank(df: DataFrame) -> DataFrame:
    """Every start station ranked by rentals (ties by name, NULL last), with
    its share of all rows.

    Rank and total are windows over the aggregated frame, which holds one
    row per station name, so the trips are read once.
    """
    counts = rentals_per_station(df)
    order = Window.orderBy(*most_first("rentals", "start_station"))
    total = F.sum("rentals").over(Window.partitionBy())
    return counts.select(
        "start_station",
        "rentals",
        F.row_number().over(order).cast("int").alias("rank"),
        (F.col("rentals") / total).alias("share"),
    )


def station_pair_counts(df: DataFrame) -> DataFrame:
    """Origin-destination matrix: rows per exact (start, end) pair, NULL on
    either side its own value, round trips included."""
    return df.groupBy("start_station", "end_station").agg(count_rows("rentals"))


def top_routes(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used routes between named stations, ranked by rentals,
    then start and end name by code point."""
    routes = (
        df.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull())
        .groupBy("start_station", "end_station")
        .agg(count_rows("rentals"))
    )
    order = [F.col("rentals").desc(), F.col("start_station").asc(), F.col("end_station").asc()]
    top = routes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "start_station",
        "end_station",
        "rentals",
    )


def station_net_flow_daily(df: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and day.

    One scan: each trip yields a departure at (start station, start date)
    and an arrival at (end station, end date); both are summed in one
    aggregation, so there is no join of departures and arrivals.
    """
    events = F.array(
        F.struct(
            F.col("start_station").alias("station_name"),
            start_date("start_time").alias("flow_date"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
        ),
        F.struct(
            F.col("end_station").alias("station_name"),
            start_date("end_time").alias("flow_date"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
        ),
    )
    flows = (
        df.select(F.inline(events))
        .where(F.col("station_name").isNotNull() & F.col("flow_date").isNotNull())
        .groupBy("station_name", "flow_date")
        .agg(
            F.sum("dep").cast("bigint").alias("departures"),
            F.sum("arr").cast("bigint").alias("arrivals"),
        )
    )
    return flows.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def rentals_per_station_day(df: DataFrame) -> DataFrame:
    """Daily rows per start station (NULL station and NULL date are groups)."""
    return df.groupBy("start_station", start_date().alias("rental_date")).agg(count_rows("rentals"))


def rolling_7day_station_rentals(df: DataFrame, days: int = 7) -> DataFrame:
    """Per station and day with rentals: that day's rows and the rows of the
    ``days`` days ending that day (days without rentals count 0).

    The window is a range frame over day numbers on the daily aggregate, so
    each partition holds one station's days, not its trips.
    """
    daily = (
        df.where(F.col("start_station").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("start_station", start_date().alias("rental_date"))
        .agg(count_rows("rentals"))
    )
    frame = (
        Window.partitionBy("start_station")
        .orderBy(F.unix_date("rental_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn("rentals_7d", F.sum("rentals").over(frame).cast("bigint"))


def _top_per(counts: DataFrame, group: str, name: str = "start_station") -> DataFrame:
    """Keep the busiest name per ``group`` of an aggregated frame."""
    w = Window.partitionBy(group).orderBy(*most_first("rentals", name))
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def top_station_per_hour(df: DataFrame) -> DataFrame:
    """For each hour of day with rentals, the busiest start station."""
    counts = (
        df.where(F.col("start_time").isNotNull())
        .groupBy(start_hour().alias("hour"), "start_station")
        .agg(count_rows("rentals"))
    )
    return _top_per(counts, "hour").select("hour", "start_station", "rentals")


def top_station_per_day(df: DataFrame) -> DataFrame:
    """For each calendar day with rentals, the busiest start station."""
    counts = (
        df.where(F.col("start_time").isNotNull())
        .groupBy(start_date().alias("rental_date"), "start_station")
        .agg(count_rows("rentals"))
    )
    return _top_per(counts, "rental_date").select("rental_date", "start_station", "rentals")


def peak_hour_per_station(df: DataFrame) -> DataFrame:
    """For each start station, its busiest hour of day (ties to the lower
    hour) with that hour's rows and the station's rows over all hours."""
    counts = (
        df.where(F.col("start_time").isNotNull())
        .groupBy("start_station", start_hour().alias("hour"))
        .agg(count_rows("rentals"))
    )
    by_station = Window.partitionBy("start_station")
    ranked = counts.withColumn(
        "_rank",
        F.row_number().over(by_station.orderBy(F.col("rentals").desc(), F.col("hour").asc())),
    ).withColumn("station_rentals", F.sum("rentals").over(by_station).cast("bigint"))
    return ranked.where(F.col("_rank") == 1).select(
        "start_station", "hour", "rentals", "station_rentals"
    )


def round_trip_share_per_station(df: DataFrame) -> DataFrame:
    """Per start station: rows, round trips (ending at the same station,
    exact text; an unknown end is not a round trip) and their share.  A
    high share marks leisure use next to the hourly profile."""
    round_trip = F.when(F.col("end_station") == F.col("start_station"), 1).otherwise(0)
    return (
        df.groupBy("start_station")
        .agg(count_rows("rentals"), F.sum(round_trip).cast("bigint").alias("round_trips"))
        .withColumn("round_trip_share", F.col("round_trips") / F.col("rentals"))
    )


# ---------------------------------------------------------------- register


def name_key(col: str):
    """Comparison key for loose name matching: surrounding spaces removed,
    Unicode lower case."""
    return F.lower(F.trim(F.col(col)))


def station_name_uses(df: DataFrame) -> DataFrame:
    """Every non-NULL start or end station value with how often it is used
    as a start and as an end.  One scan, one small aggregation."""
    uses = F.array(
        F.struct(F.col("start_station").alias("name"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("end_station").alias("name"), F.lit(0).alias("s"), F.lit(1).alias("e")),
    )
    return (
        df.select(F.inline(uses))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.sum("s").cast("bigint").alias("start_uses"),
            F.sum("e").cast("bigint").alias("end_uses"),
        )
    )


def rentals_per_district(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows per district of the start station, matched by exact name.

    Matched rows carry the register's district (NULL when it has none); all
    unmatched rows, NULL station included, form one row with ``matched``
    false.  Trips are aggregated per station name first, and only that
    small frame meets the register.
    """
    per_name = rentals_per_station(rentals)
    register = bounded_broadcast(
        stations.select(F.col("station_name"), F.col("district"), F.lit(True).alias("matched"))
    )
    joined = per_name.join(
        register, per_name["start_station"] == register["station_name"], "left"
    )
    matched = F.coalesce(F.col("matched"), F.lit(False))
    return joined.groupBy(
        matched.alias("matched"),
        F.when(matched, F.col("district")).alias("district"),
    ).agg(F.sum("rentals").cast("bigint").alias("rentals"))


def station_name_variants(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Names used by trips that differ from a registered name only by case
    or surrounding spaces, mapped to that name, with their number of uses.

    Names equal to a registered name are not variants.
    """
    names = station_name_uses(rentals).select(
        F.col("name").alias("raw_name"),
        (F.col("start_uses") + F.col("end_uses")).alias("uses"),
    )
    register = bounded_broadcast(
        stations.select("station_name", name_key("station_name").alias("key"))
    )
    exact = names.join(register, names["raw_name"] == register["station_name"], "left_anti")
    return exact.join(register, name_key("raw_name") == register["key"], "inner").select(
        "raw_name", "station_name", "uses"
    )


def unknown_stations(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Names used by trips that match no registered name even ignoring case
    and surrounding spaces, with their start and end uses."""
    names = station_name_uses(rentals)
    keys = bounded_broadcast(stations.select(name_key("station_name").alias("key")).distinct())
    return names.join(keys, name_key("name") == keys["key"], "left_anti").select(
        F.col("name").alias("station_name"), "start_uses", "end_uses"
    )


def station_daily_utilization(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Per registered station and day with departures: departures, the
    register's dock capacity and departures per dock, the daily turnover
    that rebalancing plans for.  Trips are matched by exact name and
    aggregated per (name, day) before meeting the register."""
    daily = (
        rentals.where(F.col("start_station").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("start_station", start_date().alias("rental_date"))
        .agg(count_rows("departures"))
    )
    register = bounded_broadcast(stations.select("station_id", "station_name", "capacity"))
    return daily.join(register, daily["start_station"] == register["station_name"]).select(
        "station_id",
        "station_name",
        "rental_date",
        "departures",
        "capacity",
        (F.col("departures") / F.col("capacity")).alias("departures_per_dock"),
    )


RENTALS_PER_STATION_SQL = (
    "SELECT start_station, COUNT(*) AS rentals FROM rentals GROUP BY start_station"
)

AVG_DURATION_PER_STATION_SQL = (
    "SELECT start_station, AVG(duration_minutes) AS avg_duration FROM rentals GROUP BY start_station"
)

TOP_STATION_SQL = """
SELECT start_station, COUNT(*) AS rentals FROM rentals GROUP BY start_station
ORDER BY rentals DESC, start_station ASC NULLS LAST LIMIT 1
"""

TOP_MORNING_STATION_SQL = """
SELECT start_station, COUNT(*) AS rentals FROM rentals
WHERE hour(start_time) BETWEEN 7 AND 12
GROUP BY start_station ORDER BY rentals DESC, start_station ASC NULLS LAST LIMIT 1
"""

RENTALS_IN_HOUR_RANGE_SQL = """
SELECT start_station, COUNT(*) AS rentals FROM rentals
WHERE hour(start_time) BETWEEN 16 AND 19 GROUP BY start_station
"""

REVENUE_PER_STATION_SQL = """
SELECT start_station, COUNT(*) AS rentals,
       CAST(SUM(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS revenue
FROM rentals GROUP BY start_station
"""

LONG_RENTALS_PER_STATION_SQL = """
SELECT start_station, COUNT(*) AS rentals,
       COUNT(*) FILTER (WHERE duration_minutes > 30) AS long_rentals,
       COUNT(*) FILTER (WHERE duration_minutes > 30) / COUNT(*) AS long_share
FROM rentals GROUP BY start_station
"""

DISTINCT_RIDERS_PER_STATION_SQL = """
SELECT start_station, COUNT(DISTINCT user_id) AS riders, COUNT(*) AS rentals
FROM rentals GROUP BY start_station
"""

RENTALS_BY_AGE_GROUP_PER_STATION_SQL = """
SELECT start_station,
       CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
            WHEN age BETWEEN 41 AND 50 THEN '41-50' ELSE '51+' END AS age_group,
       COUNT(*) AS rentals
FROM rentals GROUP BY 1, 2
"""

STATION_RANK_SQL = """
SELECT start_station, rentals,
       CAST(row_number() OVER (ORDER BY rentals DESC, start_station ASC NULLS LAST) AS INTEGER) AS rank,
       rentals / SUM(rentals) OVER () AS share
FROM (SELECT start_station, COUNT(*) AS rentals FROM rentals GROUP BY start_station)
"""

STATION_PAIR_COUNTS_SQL = """
SELECT start_station, end_station, COUNT(*) AS rentals FROM rentals GROUP BY 1, 2
"""

TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rentals DESC, start_station, end_station) AS INTEGER) AS rank,
       start_station, end_station, rentals
FROM (SELECT start_station, end_station, COUNT(*) AS rentals FROM rentals
      WHERE start_station IS NOT NULL AND end_station IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""

STATION_NET_FLOW_DAILY_SQL = """
WITH dep AS (
  SELECT start_station AS station_name, CAST(start_time AS DATE) AS flow_date, COUNT(*) AS n
  FROM rentals WHERE start_station IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2),
arr AS (
  SELECT end_station AS station_name, CAST(end_time AS DATE) AS flow_date, COUNT(*) AS n
  FROM rentals WHERE end_station IS NOT NULL AND end_time IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(dep.station_name, arr.station_name) AS station_name,
       COALESCE(dep.flow_date, arr.flow_date) AS flow_date,
       COALESCE(dep.n, 0) AS departures, COALESCE(arr.n, 0) AS arrivals,
       COALESCE(arr.n, 0) - COALESCE(dep.n, 0) AS net_flow
FROM dep FULL OUTER JOIN arr
  ON dep.station_name = arr.station_name AND dep.flow_date = arr.flow_date
"""

RENTALS_PER_STATION_DAY_SQL = """
SELECT start_station, CAST(start_time AS DATE) AS rental_date, COUNT(*) AS rentals
FROM rentals GROUP BY 1, 2
"""

ROLLING_7DAY_STATION_RENTALS_SQL = """
WITH daily AS (
  SELECT start_station, CAST(start_time AS DATE) AS rental_date, COUNT(*) AS rentals
  FROM rentals WHERE start_station IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2)
SELECT a.start_station, a.rental_date, a.rentals, CAST(SUM(b.rentals) AS BIGINT) AS rentals_7d
FROM daily a JOIN daily b
  ON a.start_station = b.start_station
 AND b.rental_date BETWEEN a.rental_date - INTERVAL 6 DAY AND a.rental_date
GROUP BY 1, 2, 3
"""

TOP_STATION_PER_HOUR_SQL = """
SELECT hour, start_station, rentals FROM (
  SELECT hour, start_station, rentals,
         row_number() OVER (PARTITION BY hour ORDER BY rentals DESC, start_station ASC NULLS LAST) AS rn
  FROM (SELECT CAST(hour(start_time) AS INTEGER) AS hour, start_station, COUNT(*) AS rentals
        FROM rentals WHERE start_time IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""

TOP_STATION_PER_DAY_SQL = """
SELECT rental_date, start_station, rentals FROM (
  SELECT rental_date, start_station, rentals,
         row_number() OVER (PARTITION BY rental_date
                            ORDER BY rentals DESC, start_station ASC NULLS LAST) AS rn
  FROM (SELECT CAST(start_time AS DATE) AS rental_date, start_station, COUNT(*) AS rentals
        FROM rentals WHERE start_time IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""

PEAK_HOUR_PER_STATION_SQL = """
SELECT start_station, hour, rentals, station_rentals FROM (
  SELECT start_station, hour, rentals,
         SUM(rentals) OVER (PARTITION BY start_station) AS station_rentals,
         row_number() OVER (PARTITION BY start_station ORDER BY rentals DESC, hour) AS rn
  FROM (SELECT start_station, CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS rentals
        FROM rentals WHERE start_time IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""

RENTALS_PER_DISTRICT_SQL = """
SELECT s.station_name IS NOT NULL AS matched, s.district, COUNT(*) AS rentals
FROM rentals r LEFT JOIN stations s ON r.start_station = s.station_name
GROUP BY 1, 2
"""

STATION_NAME_VARIANTS_SQL = """
WITH names AS (
  SELECT name, COUNT(*) AS uses FROM (
    SELECT start_station AS name FROM rentals UNION ALL SELECT end_station FROM rentals)
  WHERE name IS NOT NULL GROUP BY name)
SELECT n.name AS raw_name, s.station_name, n.uses
FROM names n JOIN stations s ON lower(trim(n.name, ' ')) = lower(trim(s.station_name, ' '))
WHERE n.name NOT IN (SELECT station_name FROM stations)
"""

UNKNOWN_STATIONS_SQL = """
WITH names AS (
  SELECT name, SUM(s) AS start_uses, SUM(e) AS end_uses FROM (
    SELECT start_station AS name, 1 AS s, 0 AS e FROM rentals
    UNION ALL SELECT end_station, 0, 1 FROM rentals)
  WHERE name IS NOT NULL GROUP BY name)
SELECT name AS station_name, CAST(start_uses AS BIGINT) AS start_uses,
       CAST(end_uses AS BIGINT) AS end_uses
FROM names
WHERE lower(trim(name, ' ')) NOT IN (SELECT lower(trim(station_name, ' ')) FROM stations)
"""

ROUND_TRIP_SHARE_PER_STATION_SQL = """
SELECT start_station, COUNT(*) AS rentals,
       COUNT(*) FILTER (WHERE end_station = start_station) AS round_trips,
       COUNT(*) FILTER (WHERE end_station = start_station) / COUNT(*) AS round_trip_share
FROM rentals GROUP BY start_station
"""

STATION_DAILY_UTILIZATION_SQL = """
SELECT s.station_id, s.station_name, CAST(r.start_time AS DATE) AS rental_date,
       COUNT(*) AS departures, s.capacity, COUNT(*) / s.capacity AS departures_per_dock
FROM rentals r JOIN stations s ON r.start_station = s.station_name
WHERE r.start_time IS NOT NULL
GROUP BY 1, 2, 3, 5
"""
