"""Rider analyses.

The two "user" figures (average age, gender counts) work on rentals, not
on riders: a repeat rider counts once per trip in the average age and in the
gender counts (whose column is nevertheless called ``total_users``).  The
per-rider summaries below group by ``user_id`` and, where stated, count a
repeated row once.

The busiest account holds about one percent of all trips.  Every grouping
on ``user_id`` is a partial/final aggregation, so that account is reduced
inside each task before the exchange.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions import age_band, count_rows, exact_revenue
from velotrip.schema import AGE_BANDS, OTHER_AGE_BAND
from velotrip.session import bounded_broadcast, stored

# Rentals of an account that are no burden to one task.  Few riders take more in
# a year, but accounts of firms do.
BUSY_ACCOUNT = 1_000


def average_age(df: DataFrame) -> DataFrame:
    """Mean non-NULL age over rentals (riders not de-duplicated, outliers
    kept); NULL if no age."""
    return df.agg(F.avg("age").alias("average_age"))


def rentals_by_gender(df: DataFrame) -> DataFrame:
    """Rows per gender value exactly as stored ('M', 'm', ' M', '' and NULL
    are different groups)."""
    return df.groupBy("gender").agg(count_rows("total_users"))


def rentals_by_age_group(
    df: DataFrame, bands=AGE_BANDS, other: str = OTHER_AGE_BAND
) -> DataFrame:
    """Rows per age band, busiest band first, then band ascending.

    Ages outside every band -- under-18s, outliers and NULL -- count in
    ``other`` ('51+'); pass ``bands``/``other`` to separate them.
    """
    return (
        df.groupBy(age_band("age", bands, other).alias("age_group"))
        .agg(count_rows("rentals"))
        .orderBy(F.col("rentals").desc(), F.col("age_group").asc())
    )


def rider_summary(df: DataFrame) -> DataFrame:
    """Per non-NULL rider, copies of a rental counted once: rentals, exact
    spend, total minutes, first and last start."""
    return (
        df.where(F.col("user_id").isNotNull())
        .select("rental_id", "user_id", "price", "duration_minutes", "start_time")
        .distinct()
        .groupBy("user_id")
        .agg(
            count_rows("rentals"),
            exact_revenue("price").alias("spend"),
            F.sum("duration_minutes").cast("bigint").alias("minutes"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )


def repeat_riders(df: DataFrame) -> DataFrame:
    """Rental-frequency distribution: how many riders have exactly n
    distinct rentals, for each n that occurs."""
    per_rider = (
        df.where(F.col("user_id").isNotNull())
        .select("rental_id", "user_id")
        .distinct()
        .groupBy("user_id")
        .agg(count_rows("rentals_per_rider"))
    )
    return per_rider.groupBy("rentals_per_rider").agg(count_rows("riders"))


def monthly_retention(df: DataFrame) -> DataFrame:
    """Riders active in a month who rent again in the next, by first month.

    ``first_month`` and ``month`` are written yyyy-MM.  For the latest month
    what follows is unknown, so ``returning_riders`` and ``retention`` are
    NULL there.  Trips without a rider or a start time are left out.
    """
    month = F.trunc(F.col("start_time").cast("date"), "month")
    active = df.where("user_id IS NOT NULL AND start_time IS NOT NULL").select("user_id", month.alias("month")).distinct()
    latest = active.agg(F.max("month")).first()[0]
    own = Window.partitionBy("user_id")
    returns = F.lead("month").over(own.orderBy("month")) == F.add_months("month", 1)
    return (
        active.select("month", F.min("month").over(own).alias("first_month"), F.coalesce(returns, F.lit(False)).alias("returns"))
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("active_riders"), F.count_if("returns").alias("returning"))
        .withColumn("returning_riders", F.when(F.col("month") < F.lit(latest), F.col("returning")))
        .select(
            F.date_format("first_month", "yyyy-MM").alias("first_month"),
            F.date_format("month", "yyyy-MM").alias("month"),
            "active_riders",
            "returning_riders",
            (F.col("returning_riders") / F.col("active_riders")).alias("retention"),
        )
    )


def journeys(rentals: DataFrame, pause_minutes: int = 10, busy: int = BUSY_ACCOUNT) -> DataFrame:
    """Rentals of a rider that follow each other closely, joined into journeys.

    A rental belongs to the journey before it if it starts at most
    ``pause_minutes`` after the latest end so far.  Rentals without a rider or
    a time, or that end before they start, are left out; copies count once.
    ``start_station`` is that of the rental that starts first (then: lowest
    id), ``end_station`` that of the one that ends last (then: highest id).

    All rentals of a rider meet in one task.  Those of an account with more than
    ``busy`` are first joined within each day, and then what is left.
    """
    rides = rentals.where("user_id IS NOT NULL AND end_time >= start_time").select(
        "user_id",
        F.to_date("start_time").alias("day"),
        "start_time",
        F.col("rental_id").alias("first_id"),
        "start_station",
        "end_time",
        F.col("rental_id").alias("last_id"),
        "end_station",
        F.lit(1).cast("bigint").alias("rentals"),
    )
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    first, last = ["start_time", "first_id", "start_station"], ["end_time", "last_id", "end_station"]

    def joined(rides: DataFrame, *own: str) -> DataFrame:
        # Copies follow each other.
        in_order = Window.partitionBy(*own).orderBy(*first, *last)
        copy = reduce(and_, (F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in (*first, *last)))
        latest_end = F.max("end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.col("start_time") > latest_end + pause, F.lit(False))
        return (
            rides.withColumns({"begins": begins.cast("int"), "rentals": F.when(copy, 0).otherwise(F.col("rentals"))})
            .withColumn("journey", F.sum("begins").over(in_order))
            .groupBy(*own, "journey")
            .agg(F.min(F.struct(*first)).alias("first"), F.max(F.struct(*last)).alias("last"), F.sum("rentals").alias("rentals"))
            .select(*own, "first.*", "last.*", "rentals")
        )

    accounts = rides.groupBy("user_id").count().where(F.col("count") > busy).select("user_id")
    accounts = bounded_broadcast(stored(accounts, "busy-accounts", True))
    days = joined(rides.join(accounts, "user_id", "left_semi"), "user_id", "day")
    return (
        joined(rides.join(accounts, "user_id", "left_anti"), "user_id")
        .union(joined(days.drop("day"), "user_id"))
        .select(
            "user_id",
            F.col("start_time").alias("journey_start"),
            F.col("end_time").alias("journey_end"),
            "rentals",
            "start_station",
            "end_station",
        )
    )


def rider_profile_conflicts(df: DataFrame) -> DataFrame:
    """Riders whose rentals disagree on age or on gender as entered
    (compared exactly), with their number of rows."""
    return (
        df.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("age").alias("ages"),
            F.count_distinct("gender").alias("genders"),
            count_rows("rentals"),
        )
        .where((F.col("ages") > 1) | (F.col("genders") > 1))
    )


AVERAGE_AGE_SQL = "SELECT AVG(age) AS average_age FROM rentals"

RENTALS_BY_GENDER_SQL = "SELECT gender, COUNT(*) AS total_users FROM rentals GROUP BY gender"

RENTALS_BY_AGE_GROUP_SQL = """
SELECT CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
            WHEN age BETWEEN 41 AND 50 THEN '41-50' ELSE '51+' END AS age_group,
       COUNT(*) AS rentals
FROM rentals GROUP BY 1 ORDER BY rentals DESC, age_group
"""

RIDER_SUMMARY_SQL = """
SELECT user_id, COUNT(*) AS rentals,
       CAST(SUM(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS spend,
       CAST(SUM(duration_minutes) AS BIGINT) AS minutes,
       MIN(start_time) AS first_start, MAX(start_time) AS last_start
FROM (SELECT DISTINCT * FROM rentals WHERE user_id IS NOT NULL) GROUP BY user_id
"""

REPEAT_RIDERS_SQL = """
SELECT rentals_per_rider, COUNT(*) AS riders FROM (
  SELECT user_id, COUNT(*) AS rentals_per_rider
  FROM (SELECT DISTINCT * FROM rentals WHERE user_id IS NOT NULL) GROUP BY user_id)
GROUP BY 1
"""

RIDER_PROFILE_CONFLICTS_SQL = """
SELECT user_id, COUNT(DISTINCT age) AS ages, COUNT(DISTINCT gender) AS genders, COUNT(*) AS rentals
FROM rentals WHERE user_id IS NOT NULL GROUP BY user_id
HAVING COUNT(DISTINCT age) > 1 OR COUNT(DISTINCT gender) > 1
"""

JOURNEYS_SQL = """
WITH rides AS (SELECT DISTINCT * FROM rentals WHERE user_id IS NOT NULL AND end_time >= start_time),
marked AS (
  SELECT *, start_time > MAX(end_time) OVER (PARTITION BY user_id ORDER BY start_time, rental_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 10 MINUTE AS begins
  FROM rides),
numbered AS (SELECT *, SUM(COALESCE(begins, false)::INT) OVER (PARTITION BY user_id ORDER BY start_time, rental_id) AS journey FROM marked)
SELECT user_id, MIN(start_time) AS journey_start, MAX(end_time) AS journey_end, COUNT(*) AS rentals,
       FIRST(start_station ORDER BY start_time, rental_id) AS start_station,
       FIRST(end_station ORDER BY end_time DESC, rental_id DESC) AS end_station
FROM numbered GROUP BY user_id, journey
"""
