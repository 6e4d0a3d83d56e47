"""Different riders in any date range, from stored daily summaries.

Each date has a sketch of its riders: a few kilobytes from which their number
is estimated, whoever many they are, and which merges with others without
counting anybody twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrip.functions import start_date
from velotrip.session import bounded_broadcast, stored

# Binary logarithm of the numbers in a sketch: 16 kilobytes for an error of
# about 0.8 %.
SKETCH_SIZE = 14

# Sketches broadcast at once, 160 megabytes: as many dates in 27 years.
MAX_SKETCHES = 10_000


def save_daily_riders(rentals: DataFrame, uri: str, size: int = SKETCH_SIZE) -> None:
    """Write one summary for each start date in ``rentals`` to a new table."""
    timed = rentals.where("user_id IS NOT NULL AND start_time IS NOT NULL")
    timed.groupBy(start_date().alias("date")).agg(F.hll_sketch_agg("user_id", size).alias("riders")).write.parquet(uri)


def riders_in_any_period(spark: SparkSession, uri: str) -> DataFrame:
    """Estimated number of different riders in every range of dates.

    ``uri`` is a table that ``save_daily_riders`` wrote.  Returns ``from_date``,
    ``to_date`` (included) and ``riders`` for all ranges between the first and
    the last date.

    Sketches are merged over 1, 2, 4, 8 and so on dates from each date.  Two of
    these cover any range; where they overlap nobody is counted twice.
    """
    daily = spark.read.schema("date date, riders binary").parquet(uri)
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return daily.selectExpr("date AS from_date", "date AS to_date", "0D AS riders")
    days = (last - first).days + 1
    merged = stored(daily.select(F.date_diff("date", F.lit(first)).alias("day"), "riders"), "riders-in-1-days")
    found, span = [], 1
    while span <= days:
        ranges = spark.range(days).select(
            F.col("id").cast("int").alias("from"),
            F.explode(F.sequence(F.lit(span), F.least(F.lit(2 * span - 1), F.lit(days) - F.col("id")).cast("int"))).alias("length"),
        ).where(F.lit(span) <= F.lit(days) - F.col("from"))
        ends = ranges.select(F.col("from"), (F.col("from") + F.col("length")).alias("until"), (F.col("from") + F.col("length") - span).alias("second"))
        sketches = bounded_broadcast(merged, MAX_SKETCHES)
        both = ends.join(sketches.toDF("from", "a"), "from", "left").join(sketches.toDF("second", "b"), "second", "left")
        riders = F.hll_sketch_estimate(F.coalesce(F.hll_union("a", "b"), "a", "b"))
        found.append(both.select("from", "until", F.coalesce(riders, F.lit(0)).cast("double").alias("riders")))
        # A date is in the ranges that start there and ``span`` dates before.
        starts = F.explode(F.array(F.col("day"), F.col("day") - span))
        merged = merged.select(starts.alias("day"), "riders").where("day >= 0").groupBy("day").agg(F.hll_union_agg("riders").alias("riders"))
        span *= 2
        merged = stored(merged, f"riders-in-{span}-days")
    return reduce(DataFrame.union, found).select(
        F.date_add(F.lit(first), F.col("from")).alias("from_date"), F.date_add(F.lit(first), F.col("until") - 1).alias("to_date"), "riders"
    )
