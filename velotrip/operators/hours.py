"""Time-of-day and calendar analyses.

Hours, dates and weekdays are taken from the wall-clock ``timestamp_ntz``
start time, so a trip at 02:30 on a daylight-saving night stays at hour 2.
The hourly profile groups all dates together; it is a batch grouping on
hour of day, not an event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.functions import count_rows, exact_revenue, start_date, start_hour, weekday_of


def rental_hours(df: DataFrame) -> DataFrame:
    """Each rental's id and starting hour 0-23 (NULL for NULL start)."""
    return df.select("rental_id", start_hour().alias("rental_hour"))


def rentals_per_hour(df: DataFrame) -> DataFrame:
    """Rows per hour of day across all dates, busiest first, then hour
    ascending with NULL last.  Hours without rentals are absent; the whole
    result is returned."""
    return (
        df.groupBy(start_hour().alias("hour"))
        .agg(count_rows("rentals"))
        .orderBy(F.col("rentals").desc(), F.col("hour").asc_nulls_last())
    )


def rentals_per_date_hour(df: DataFrame) -> DataFrame:
    """Rows per (calendar date, hour); NULL start time gives one row with
    both NULL."""
    return df.groupBy(
        start_date().alias("rental_date"), start_hour().alias("hour")
    ).agg(count_rows("rentals"))


def rentals_per_weekday_hour(df: DataFrame) -> DataFrame:
    """Weekly profile: rows per (weekday 1=Monday..7=Sunday, hour)."""
    return df.groupBy(weekday_of().alias("weekday"), start_hour().alias("hour")).agg(
        count_rows("rentals")
    )


def revenue_per_day(df: DataFrame) -> DataFrame:
    """Rows and exact revenue per calendar day of the trip start."""
    return df.groupBy(start_date().alias("rental_date")).agg(
        count_rows("rentals"), exact_revenue("price").alias("revenue")
    )


def monthly_summary(df: DataFrame) -> DataFrame:
    """Per calendar month ('yyyy-MM', NULL one group): rows, exact revenue,
    mean stored duration and distinct riders."""
    return df.groupBy(F.date_format("start_time", "yyyy-MM").alias("month")).agg(
        count_rows("rentals"),
        exact_revenue("price").alias("revenue"),
        F.avg("duration_minutes").alias("avg_duration"),
        F.count_distinct("user_id").alias("riders"),
    )


RENTAL_HOURS_SQL = "SELECT rental_id, CAST(hour(start_time) AS INTEGER) AS rental_hour FROM rentals"

RENTALS_PER_HOUR_SQL = """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS rentals FROM rentals
GROUP BY 1 ORDER BY rentals DESC, hour ASC NULLS LAST
"""

RENTALS_PER_DATE_HOUR_SQL = """
SELECT CAST(start_time AS DATE) AS rental_date, CAST(hour(start_time) AS INTEGER) AS hour,
       COUNT(*) AS rentals
FROM rentals GROUP BY 1, 2
"""

RENTALS_PER_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       COUNT(*) AS rentals
FROM rentals GROUP BY 1, 2
"""

REVENUE_PER_DAY_SQL = """
SELECT CAST(start_time AS DATE) AS rental_date, COUNT(*) AS rentals,
       CAST(SUM(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS revenue
FROM rentals GROUP BY 1
"""

MONTHLY_SUMMARY_SQL = """
SELECT strftime(start_time, '%Y-%m') AS month, COUNT(*) AS rentals,
       CAST(SUM(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
       AVG(duration_minutes) AS avg_duration, COUNT(DISTINCT user_id) AS riders
FROM rentals GROUP BY 1
"""
