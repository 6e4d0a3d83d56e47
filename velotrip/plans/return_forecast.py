"""How likely a rider is to rent again next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.session import bounded_broadcast, stored

# Rentals that every rider is credited with in advance, so that one trip more or
# less doesn't decide.
CREDIT = 2.0


def return_forecast(rentals: DataFrame, credit: float = CREDIT) -> DataFrame:
    """Chance, at each month's end, that a rider active in it rents in the next.

    One row per rider and active month, from the second month in the data to
    the last but one: ``user_id``, ``month`` ('yyyy-MM'), ``returned`` and
    ``probability``.

    A rider's share of all rentals up to the month, with ``credit`` rentals
    more for everybody, is taken to last.  Next month's rentals are foreseen as
    this month's plus half of what they gained on the month before.  Both give
    the number of rentals to expect of the rider, and so the chance of any.  A
    forecast rests on no later month than its own.
    """
    timed = rentals.where("user_id IS NOT NULL AND start_time IS NOT NULL")
    number = (F.year("start_time") * 12 + F.month("start_time") - 1).alias("number")
    active = stored(timed.select("rental_id", "user_id", number).distinct().groupBy("user_id", "number").agg(F.count("*").alias("n")), "active-months")

    # A rider has one row a month.
    own = Window.partitionBy("user_id").orderBy("number")
    riders = stored(
        active.select(
            "user_id",
            "number",
            "n",
            F.sum("n").over(own).alias("so_far"),
            (F.row_number().over(own) == 1).alias("new"),
            F.coalesce(F.lead("number").over(own) == F.col("number") + 1, F.lit(False)).alias("returned"),
        ),
        "rider-months",
    )
    # The city has one row a month, so one task does.
    months = riders.groupBy("number").agg(F.sum("n").alias("n"), F.sum(F.col("new").cast("int")).alias("new"))
    city = Window.orderBy("number")
    gained = F.col("n") - F.coalesce(F.when(F.lag("number").over(city) == F.col("number") - 1, F.lag("n").over(city)), F.col("n"))
    outlook = months.select(
        "number",
        F.greatest(F.col("n") + gained / 2, F.lit(0)).alias("foreseen"),
        (F.sum("n").over(city) + credit * F.sum("new").over(city)).alias("credited"),
    )
    first, last = months.agg(F.min("number"), F.max("number")).first()
    expected = (F.col("so_far") + credit) / F.col("credited") * F.col("foreseen")
    return (
        riders.where((F.col("number") > F.lit(first)) & (F.col("number") < F.lit(last)))
        .join(bounded_broadcast(outlook), "number")
        .select(
            "user_id",
            F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1).alias("month"),
            "returned",
            (1 - F.exp(-expected)).alias("probability"),
        )
    )
