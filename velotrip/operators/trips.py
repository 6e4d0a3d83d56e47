"""Row-level analyses of trips: filters, totals, preview, duplicates and
simple data checks.

Each function takes a frame with the ten rental columns and returns a lazy
frame.  Filters on plain columns are pushed into the Parquet scan by
Catalyst; aggregates are planned as a partial aggregate in each task, one
small exchange and a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.functions import count_rows, exact_revenue
from velotrip.schema import RENTAL_COLUMNS


def long_rentals(df: DataFrame, minutes: int = 30) -> DataFrame:
    """Rentals whose stored duration is strictly longer than ``minutes``.

    The stored ``duration_minutes`` is trusted and never recomputed from the
    times; exactly ``minutes`` is not long and NULL durations are dropped.
    Repeated rows stay repeated.
    """
    return df.where(F.col("duration_minutes") > F.lit(minutes))


def rentals_from_station(df: DataFrame, station: str = "Station A") -> DataFrame:
    """Rentals that start at ``station``, by exact text (case and spaces
    matter; NULL never matches)."""
    return df.where(F.col("start_station") == F.lit(station))


def total_rentals(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and all-NULL rows included."""
    return df.agg(count_rows("total_rentals"))


def total_revenue(df: DataFrame) -> DataFrame:
    """One row: exact sum of prices rounded to 4 places, NULL if none."""
    return df.agg(exact_revenue("price").alias("total_revenue"))


def preview(df: DataFrame, rows: int = 5, order_by: str | None = None) -> DataFrame:
    """The first ``rows`` rows, by ``order_by`` ascending when given.

    With an order this plans as ``TakeOrderedAndProject``: each task keeps
    its own top rows and only those reach the final merge.
    """
    if order_by is not None:
        return df.orderBy(F.col(order_by).asc_nulls_last()).limit(rows)
    return df.limit(rows)


def open_rentals(df: DataFrame) -> DataFrame:
    """Distinct rentals with no end time (bike not returned or trip lost).

    The filter runs before the de-duplicating shuffle, so only open trips
    are exchanged.
    """
    return df.where(F.col("end_time").isNull()).distinct()


def deduplicate(df: DataFrame) -> DataFrame:
    """Each distinct row once.  Rows are equal only if every column is,
    NULL equal to NULL; text variants are left alone."""
    return df.distinct()


def duplicate_rentals(df: DataFrame) -> DataFrame:
    """Rental ids found on two or more rows, with their number of rows."""
    return (
        df.groupBy("rental_id")
        .agg(count_rows("copies"))
        .where(F.col("copies") >= 2)
    )


def clock_minutes(start: str = "start_time", end: str = "end_time"):
    """Whole minutes from ``start`` to ``end``, rounded toward negative
    infinity (so 59 seconds before the start is -1)."""
    return F.floor((clock_seconds(end) - clock_seconds(start)) / F.lit(60)).cast("bigint")


def clock_seconds(column: str):
    """Seconds from 1970 to a wall-clock time, as if no clock ever shifted.

    Built from the date and the parts of the time, which no time zone
    affects.
    """
    at = F.col(column)
    whole = F.unix_date(at.cast("date")).cast("bigint") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60
    return whole + F.extract(F.lit("SECOND"), at)


def duration_mismatch(df: DataFrame) -> DataFrame:
    """Distinct rentals whose stored duration differs from the whole minutes
    between their start and end times.

    Only rows with both times and a duration are checked.  The mismatch
    filter runs before the de-duplicating shuffle.
    """
    checked = df.where(
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & F.col("duration_minutes").isNotNull()
    ).withColumn("clock_minutes", clock_minutes())
    return (
        checked.where(F.col("duration_minutes").cast("bigint") != F.col("clock_minutes"))
        .select(*RENTAL_COLUMNS, "clock_minutes")
        .distinct()
        .select("rental_id", "duration_minutes", "clock_minutes")
    )


def duration_histogram(df: DataFrame, width: int = 5) -> DataFrame:
    """Rentals per ``width``-minute bin of stored duration.

    ``bin_start`` is the duration rounded down to a multiple of ``width``
    (negative durations toward negative infinity); NULL durations form one
    bin with ``bin_start`` NULL.
    """
    d = F.col("duration_minutes")
    bin_start = (d - F.pmod(d, F.lit(width))).cast("int")
    return df.groupBy(bin_start.alias("bin_start")).agg(count_rows("rentals"))


def quality_report(df: DataFrame) -> DataFrame:
    """Rows failing each basic data check, with the total row count.

    One row per check, always all of them, 0 when nothing fails.  Rows with
    the same ``rental_id`` are copies, and ``repeated_row`` counts those
    beyond the first.  Only that check exchanges rows, and of these only the
    ids; the others are conditional sums.
    """
    start, end, dur = F.col("start_time"), F.col("end_time"), F.col("duration_minutes")
    checks = {f"null_{c}": F.col(c).isNull() for c in RENTAL_COLUMNS} | {
        "negative_price": F.col("price") < 0,
        "end_before_start": end < start,
        "duration_mismatch": dur.cast("bigint") != clock_minutes(),
    }
    counted = df.agg(
        F.array(*[F.struct(F.lit(name).alias("check_name"), F.count_if(c).alias("failing")) for name, c in checks.items()]).alias("checks"),
        count_rows("total"),
    )
    copies = F.when(F.col("rental_id").isNotNull(), F.col("copies") - 1)
    repeated = (
        df.groupBy("rental_id")
        .agg(count_rows("copies"))
        .agg(F.coalesce(F.sum(copies), F.lit(0)).alias("failing"), F.coalesce(F.sum("copies"), F.lit(0)).alias("total"))
        .select(F.lit("repeated_row").alias("check_name"), "failing", "total")
    )
    return counted.select(F.inline("checks"), "total").union(repeated)


TOTAL_RENTALS_SQL = "SELECT COUNT(*) AS total_rentals FROM rentals"

TOTAL_REVENUE_SQL = (
    "SELECT CAST(SUM(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue FROM rentals"
)

LONG_RENTALS_SQL = "SELECT * FROM rentals WHERE duration_minutes > 30"

RENTALS_FROM_CENTRAL_SQL = (
    "SELECT * FROM rentals WHERE start_station = 'Central Station Plaza'"
)

PREVIEW_ROWS_SQL = "SELECT * FROM rentals ORDER BY rental_id LIMIT 5"

OPEN_RENTALS_SQL = "SELECT DISTINCT * FROM rentals WHERE end_time IS NULL"

DEDUPLICATED_SQL = "SELECT DISTINCT * FROM rentals"

DUPLICATE_RENTALS_SQL = (
    "SELECT rental_id, COUNT(*) AS copies FROM rentals GROUP BY rental_id HAVING COUNT(*) >= 2"
)

DURATION_MISMATCH_SQL = """
SELECT rental_id, duration_minutes, clock_minutes FROM (
  SELECT DISTINCT *,
         CAST(floor(date_diff('microsecond', start_time, end_time) / 60000000.0) AS BIGINT)
           AS clock_minutes
  FROM rentals
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND duration_minutes IS NOT NULL
) WHERE duration_minutes <> clock_minutes
"""

DURATION_HISTOGRAM_SQL = """
SELECT CAST(floor(duration_minutes / 5.0) * 5 AS INTEGER) AS bin_start, COUNT(*) AS rentals
FROM rentals GROUP BY 1
"""

QUALITY_REPORT_SQL = """
WITH base AS (SELECT * FROM rentals),
d AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM base)),
t AS (SELECT COUNT(*) AS n FROM base)
SELECT check_name, CAST(failing AS BIGINT) AS failing, (SELECT n FROM t) AS total FROM (
  SELECT 'null_rental_id' AS check_name, COUNT(*) FILTER (WHERE rental_id IS NULL) AS failing FROM base
  UNION ALL SELECT 'null_user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM base
  UNION ALL SELECT 'null_age', COUNT(*) FILTER (WHERE age IS NULL) FROM base
  UNION ALL SELECT 'null_gender', COUNT(*) FILTER (WHERE gender IS NULL) FROM base
  UNION ALL SELECT 'null_start_time', COUNT(*) FILTER (WHERE start_time IS NULL) FROM base
  UNION ALL SELECT 'null_end_time', COUNT(*) FILTER (WHERE end_time IS NULL) FROM base
  UNION ALL SELECT 'null_start_station', COUNT(*) FILTER (WHERE start_station IS NULL) FROM base
  UNION ALL SELECT 'null_end_station', COUNT(*) FILTER (WHERE end_station IS NULL) FROM base
  UNION ALL SELECT 'null_duration_minutes', COUNT(*) FILTER (WHERE duration_minutes IS NULL) FROM base
  UNION ALL SELECT 'null_price', COUNT(*) FILTER (WHERE price IS NULL) FROM base
  UNION ALL SELECT 'negative_price', COUNT(*) FILTER (WHERE price < 0) FROM base
  UNION ALL SELECT 'end_before_start', COUNT(*) FILTER (WHERE end_time < start_time) FROM base
  UNION ALL SELECT 'duration_mismatch', COUNT(*) FILTER (
      WHERE duration_minutes IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
        AND duration_minutes <> floor(date_diff('microsecond', start_time, end_time) / 60000000.0))
    FROM base
  UNION ALL SELECT 'repeated_row', (SELECT n FROM t) - (SELECT n FROM d)
)
"""
