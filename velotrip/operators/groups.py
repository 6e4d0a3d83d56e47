"""Rentals taken together: friends on one trip, or one account with several bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.components import connected_components
from velotrip.operators.stations import name_key
from velotrip.operators.trips import clock_seconds
from velotrip.session import stored

# Most seconds between the starts, and between the ends, of two rentals that go together.
APART = 120

# Seconds of starts on a route that are sorted together to find rentals with company.
STRETCH = 86_400


def _with_company(trips: DataFrame, apart: int) -> DataFrame:
    """``trips`` without those that start alone on their route.

    What remains has another trip at most ``apart`` microseconds before or
    after, or lies that close to the end of a stretch.
    """
    stretch = F.floor(F.col("start") / (STRETCH * 1_000_000))
    near = Window.partitionBy("origin", "target", stretch).orderBy("start")
    edge = F.pmod("start", F.lit(STRETCH * 1_000_000))
    waits = [F.col("start") - F.lag("start").over(near), F.lead("start").over(near) - F.col("start")]
    return (
        trips.withColumn("wait", F.least(*waits, edge, STRETCH * 1_000_000 - edge)).where(F.col("wait") <= apart).drop("wait")
    )


def group_rides(rentals: DataFrame, apart: int = APART) -> DataFrame:
    """Rentals linked, directly or through others, by going together.

    Two rentals go together if they have the same start and end station
    (whatever the names' case and outer spaces) and both their start times and
    their end times differ by at most ``apart`` seconds.  Returns
    ``rental_id``, ``group_id`` (the smallest in the group) and ``group_size``
    for groups of at least two.  Copies of a rental count once, and rentals
    without a station or time don't count.

    Most rentals start alone on their route and are set aside first.  Among the
    others, start and end times span a grid of cells ``apart`` seconds
    wide on each route.  All rentals of a cell go together, so a crowd at one moment is one
    cell and never compared pair by pair.  Only times in cells that touch are
    compared, and cells are what gets linked into groups.
    """
    cell = ["origin", "target", "start_cell", "end_cell"]
    apart *= 1_000_000
    trips = rentals.select(
        "rental_id", "start_station", "end_station", "start_time", "end_time"
    ).dropna().select(
        "rental_id",
        name_key("start_station").alias("origin"),
        name_key("end_station").alias("target"),
        (clock_seconds("start_time") * 1_000_000).cast("long").alias("start"),
        (clock_seconds("end_time") * 1_000_000).cast("long").alias("end"),
    )
    trips = (
        _with_company(trips, apart)
        .dropDuplicates(["rental_id"])
        .withColumns({"start_cell": F.floor(F.col("start") / apart), "end_cell": F.floor(F.col("end") / apart)})
    )
    trips = stored(trips, "rides")
    moments = stored(trips.groupBy(*cell, "start", "end").agg(F.count("*").alias("n"), F.min("rental_id").alias("id")), "ride-moments")
    cells = stored(moments.groupBy(*cell).agg(F.sum("n").alias("n"), F.min("id").alias("id")), "ride-cells")

    # Each pair of cells that touch is looked at from one side.
    steps = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))))
    timed = moments.drop("n", "id").join(cells.select(*cell, "id"), cell)
    reaching = (
        timed.withColumn("step", F.explode(steps))
        .withColumns({"start_cell": F.col("start_cell") + F.col("step.a"), "end_cell": F.col("end_cell") + F.col("step.b")})
        .select(*cell, F.col("start").alias("start_a"), F.col("end").alias("end_a"), F.col("id").alias("a"))
    )
    links = (
        reaching.join(timed, cell)
        .where((F.abs(F.col("start") - F.col("start_a")) <= apart) & (F.abs(F.col("end") - F.col("end_a")) <= apart))
        .select("a", F.col("id").alias("b"))
    )
    linked = cells.join(connected_components(links).toDF("id", "component"), "id", "left")
    linked = linked.withColumn("group_id", F.coalesce("component", "id"))
    sizes = linked.groupBy("group_id").agg(F.sum("n").alias("group_size")).where("group_size > 1")
    return trips.join(linked.join(sizes, "group_id").select(*cell, "group_id", "group_size"), cell).select(
        "rental_id", "group_id", "group_size"
    )
