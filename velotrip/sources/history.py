"""One table of all trips, whichever way they came in.

A trip may be in the trip history, in the live feed and in an export file, and
more than once in each.  ``load_trips`` brings such records together: the
record of the best source wins, and within a source the earliest one.  Loads
can be repeated and can come in any order; the table ends up the same.

Parquet tables can't be changed in place, so every load that changes anything
writes the table anew under a name of its own and then adds that name to the
table's log.  A reader takes the latest name in the log.  It never sees half a
load, and a load that breaks off leaves the table as it was.  One load may run
at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrip.operators.stations import name_key
from velotrip.schema import RENTAL_COLUMNS, RENTAL_SCHEMA
from velotrip.session import bounded_broadcast, stored
from velotrip.sources.export_lines import LOAD_SCHEMA, quarantine

# Sources of trips, the most trusted first.
SOURCES = ("history", "feed", "export")

# Where a record stands among those of its trip: its source, then its file (by
# code point) and its number in it.
PLACE = ("source_rank", "file_name", "number")

TRIP_SCHEMA = ", ".join(
    [*(f"{f.name} {f.dataType.simpleString()}" for f in RENTAL_SCHEMA), "source_rank int, file_name string, number long"]
)


def records(trips: DataFrame, source: str, number: str | None = None) -> DataFrame:
    """``trips`` as records of ``source``, numbered by the column ``number``
    and named by ``file_name`` if they have such columns."""
    file_name = F.col("file_name") if "file_name" in trips.columns else F.lit("")
    return trips.where("rental_id IS NOT NULL").select(
        *RENTAL_COLUMNS,
        F.lit(SOURCES.index(source)).alias("source_rank"),
        file_name.alias("file_name"),
        (F.col(number) if number else F.lit(0)).cast("long").alias("number"),
    )


def export_records(lines: DataFrame, quarantine_uri: str) -> DataFrame:
    """The trips in export lines (``file_name``, ``line_no``, ``line``).

    Lines that can't be loaded, because they don't parse as a complete rental or
    have no ``rental_id``, are kept at ``quarantine_uri`` with the reason; see
    ``velotrip.sources.export_lines.read_malformed``.
    """
    quarantine(lines, quarantine_uri, required=("rental_id",))
    loaded = lines.sparkSession.read.schema(LOAD_SCHEMA).parquet(quarantine_uri).where("outcome = 'loaded'")
    return records(loaded, "export", "line_no")


def _first_of_each(found: DataFrame) -> DataFrame:
    # Spark drops later records of a trip before the exchange too.
    place = Window.partitionBy("rental_id").orderBy(*PLACE)
    return found.withColumn("_place", F.row_number().over(place)).where("_place = 1").drop("_place")


def _latest(spark: SparkSession, uri: str) -> DataFrame | None:
    """The table's present state, None before its first load."""
    try:
        log = spark.read.schema("load int, name string").parquet(f"{uri}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    name = log.agg(F.max_by("name", "load")).first()[0]
    return spark.read.schema(TRIP_SCHEMA).parquet(f"{uri}/{name}") if name else None


def load_trips(found: DataFrame, uri: str) -> int:
    """Bring records (see ``records``) into the trip table at ``uri``.

    Returns how many trips are new or come from a better record than before.
    If there are none, nothing is written.
    """
    spark, present = found.sparkSession, _latest(found.sparkSession, uri)
    name = f"trips-{uuid.uuid4().hex}"
    if present is None:
        _first_of_each(found).write.parquet(f"{uri}/{name}")
        loads, changes = 0, spark.read.schema(TRIP_SCHEMA).parquet(f"{uri}/{name}").count()
    else:
        # Only places are compared; whole records move only for trips that change.
        places = found.groupBy("rental_id").agg(F.min(F.struct(*PLACE)).alias("place"))
        known = present.select("rental_id", F.struct(*PLACE).alias("known"))
        better = F.col("known").isNull() | (F.col("place") < F.col("known"))
        changed = stored(places.join(known, "rental_id", "left").where(better).select("rental_id"), "changed-trips")
        changes = changed.count()
        if not changes:
            return 0
        new = _first_of_each(found.join(changed, "rental_id", "left_semi"))
        present.join(changed, "rental_id", "left_anti").unionByName(new).write.parquet(f"{uri}/{name}")
        loads = spark.read.parquet(f"{uri}/log").agg(F.max("load")).first()[0]
    spark.createDataFrame([(loads + 1, name)], "load int, name string").coalesce(1).write.mode("append").parquet(f"{uri}/log")
    return changes


def read_trips(spark: SparkSession, uri: str, stations: DataFrame) -> DataFrame:
    """All trips of the table at ``uri``: the ten rental columns as loaded,
    ``start_station_id``, ``end_station_id`` and ``source``.

    Station ids are looked up in the register ``stations`` by name, whatever
    its case and outer spaces: the smallest id that matches, NULL if none.
    """
    trips = _latest(spark, uri)
    if trips is None:
        raise FileNotFoundError(f"no trips have been loaded into {uri}")
    register = stations.groupBy(name_key("station_name").alias("key")).agg(F.min("station_id").alias("id")).where("key IS NOT NULL")
    register = bounded_broadcast(register)
    for end in ("start", "end"):
        named = register.withColumnsRenamed({"key": f"{end}_key", "id": f"{end}_station_id"})
        trips = trips.join(named, name_key(f"{end}_station") == F.col(f"{end}_key"), "left")
    source = F.array(*map(F.lit, SOURCES))[F.col("source_rank")]
    return trips.select(*RENTAL_COLUMNS, "start_station_id", "end_station_id", source.alias("source"))
