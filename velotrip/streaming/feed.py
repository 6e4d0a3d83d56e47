"""Structured Streaming jobs over the live feed of finished trips.

The feed is a sequence of deliveries (``feed_seq``, ``received_at`` and the
ten rental columns) landing as Parquet files in a folder; ``read_feed``
turns the folder into a stream that takes files in arrival order.  A trip
(``rental_id``) may be delivered more than once, and deliveries may arrive
hours or days after the trip.  Only its first delivery in feed order counts.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarted with the same checkpoint continues where it stopped, without
losing or double counting a delivery:

* ``append_new_trips`` writes each trip once; ``load_new_trips`` reads them.
* ``rentals_per_hour`` and ``revenue_per_day`` write what each micro-batch adds
  to the totals, a few rows; ``load_rentals_per_hour`` and
  ``load_revenue_per_day`` add them up.
* ``station_hourly_windows`` counts trips per station in one-hour event-time
  windows, emits each window when it closes and sets deliveries that come too
  late aside; ``load_window_counts`` and ``load_late_deliveries`` read both.

State: Spark's state store holds the ``rental_id`` of every trip seen and nothing
else of it, because a repeat may come however late, so it grows with the number
of trips.  It is kept by ``dropDuplicates``; no Python runs per trip.  On a cluster run these
jobs with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass =
org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
which keeps state on local disk with incremental checkpoints instead of in
executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotrip.functions import start_date, start_hour
from velotrip.schema import FEED_SCHEMA, RENTAL_COLUMNS, RENTAL_SCHEMA
from velotrip.streaming.batch_log import append_batch, read_batches

# How long after its end a window stays open for deliveries.
WINDOW_CLOSE_AFTER_HOURS = 2


def read_feed(spark: SparkSession, landing_uri: str, files_per_trigger: int = 1) -> DataFrame:
    """The feed folder as a stream, at most ``files_per_trigger`` files per
    micro-batch, oldest files first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_uri)
        .select(*FEED_SCHEMA.fieldNames())
    )


def start_query(writer, checkpoint_uri: str, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    """Start a stream on its checkpoint; by default it ends once all that has
    landed is read."""
    writer = writer.option("checkpointLocation", checkpoint_uri).trigger(
        **(trigger or {"availableNow": True})
    )
    return writer.start(path) if path else writer.start()


# ------------------------------------------------------- first deliveries


def with_new_trips(feed: DataFrame) -> DataFrame:
    """The deliveries of each micro-batch (``is_new`` false) and one more row for
    each trip that no earlier micro-batch brought: its ``rental_id`` with
    ``is_new`` true.  ``first_deliveries`` puts the two together."""
    # Which of several deliveries dropDuplicates keeps is open, so it only tells
    # that a trip is new.
    new = feed.select("rental_id").dropDuplicates(["rental_id"]).withColumn("is_new", F.lit(True))
    return feed.withColumn("is_new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def first_deliveries(batch: DataFrame, *columns: str) -> DataFrame:
    """``rental_id`` and ``columns`` of the first delivery, in feed order, of each
    new trip in a micro-batch of ``with_new_trips``."""
    first = F.min_by(F.struct(*columns), "feed_seq").alias("first")  # passes over rows without feed_seq
    trips = batch.groupBy("rental_id").agg(first, F.max("is_new").alias("is_new"))
    return trips.where("is_new").select("rental_id", "first.*")


def _run(feed: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_uri: str, trigger: dict | None) -> StreamingQuery:
    return start_query(with_new_trips(feed).writeStream.foreachBatch(write), checkpoint_uri, trigger)


def append_new_trips(feed: DataFrame, table_uri: str, checkpoint_uri: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each trip of the feed exactly once to the table at ``table_uri``:
    the first delivery of a ``rental_id`` is kept, later ones are dropped
    however late they come."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(first_deliveries(batch, *RENTAL_COLUMNS[1:]), table_uri, batch_id)

    return _run(feed.select("feed_seq", *RENTAL_COLUMNS), write, checkpoint_uri, trigger)


def load_new_trips(spark: SparkSession, table_uri: str) -> DataFrame:
    """The trips that ``append_new_trips`` has written."""
    return read_batches(spark, table_uri, _ddl(RENTAL_SCHEMA))


def _ddl(schema) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)


# --------------------------------------------------------------- running totals


def rentals_per_hour(feed: DataFrame, output_uri: str, checkpoint_uri: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the number of trips per hour of day (0-23 as written, all dates
    together; NULL start time one row) current at ``output_uri``.  No lateness
    limit: every delivered trip counts once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        added = first_deliveries(batch, "start_time").groupBy(start_hour().alias("hour")).agg(F.count("*").alias("rentals"))
        append_batch(added, output_uri, batch_id)

    return _run(feed.select("feed_seq", "rental_id", "start_time"), write, checkpoint_uri, trigger)


def load_rentals_per_hour(spark: SparkSession, output_uri: str) -> DataFrame:
    """Trips per hour of day so far."""
    return read_batches(spark, output_uri, "hour int, rentals long").groupBy("hour").agg(F.sum("rentals").alias("rentals"))


def revenue_per_day(feed: DataFrame, output_uri: str, checkpoint_uri: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep trips and their exact revenue per start date current at
    ``output_uri``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        revenue = F.sum(F.col("price").cast("decimal(18,4)")).cast("decimal(28,4)").alias("revenue")
        added = first_deliveries(batch, "start_time", "price").groupBy(start_date().alias("rental_date")).agg(F.count("*").alias("rentals"), revenue)
        append_batch(added, output_uri, batch_id)

    return _run(feed.select("feed_seq", "rental_id", "start_time", "price"), write, checkpoint_uri, trigger)


def load_revenue_per_day(spark: SparkSession, output_uri: str) -> DataFrame:
    """Trips and revenue per start date so far."""
    added = read_batches(spark, output_uri, "rental_date date, rentals long, revenue decimal(28,4)")
    return added.groupBy("rental_date").agg(F.sum("rentals").alias("rentals"), F.sum("revenue").cast("double").alias("revenue"))


# --------------------------------------------------------- event-time windows

WINDOW_COUNTS = "start_station string, window_start timestamp_ntz, window_end timestamp_ntz, rentals long"
LATE_DELIVERIES = "feed_seq long, rental_id long, start_time timestamp_ntz, received_at timestamp_ntz"
ON_TIME = "rental_id long, feed_seq long"


def station_hourly_windows(
    feed: DataFrame,
    output_uri: str,
    checkpoint_uri: str,
    trigger: dict | None = None,
    close_after_hours: int = WINDOW_CLOSE_AFTER_HOURS,
) -> StreamingQuery:
    """Trips per (start station, one-hour window of start_time).

    A trip counts when its first delivery (which also gives its station and
    start time) arrives no later than its window end plus
    ``close_after_hours``; later deliveries never count.  The test uses each
    delivery's own ``received_at``, so it does not depend on how deliveries are
    batched.

    A window closes once a delivery received after that time has been read.
    Each micro-batch adds the windows it closes to ``<output_uri>/closed``,
    and every window is there once.  Counts of windows still open are handed on
    from batch to batch in ``<output_uri>/open``.  Late deliveries go to
    ``<output_uri>/late``, and the numbers of those on time to
    ``<output_uri>/on_time``.  ``received_at`` must not fall as ``feed_seq`` grows.
    """
    window_end = F.date_trunc("hour", "start_time").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
    closes_at = window_end + F.make_dt_interval(hours=F.lit(close_after_hours))
    deliveries = feed.select(
        "feed_seq",
        "rental_id",
        "start_station",
        "start_time",
        "received_at",
        (F.col("received_at") <= closes_at).alias("on_time"),  # NULL without a start time
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        read_up_to = batch.agg(F.max("received_at").cast("string")).first()[0]
        counted = first_deliveries(batch, "start_station", "start_time", "on_time").where("on_time").select(
            "start_station", (window_end - F.expr("INTERVAL 1 HOUR")).alias("window_start"), window_end.alias("window_end"), F.lit(1).cast("long").alias("rentals")
        )
        still_open = read_batches(spark, f"{output_uri}/open", WINDOW_COUNTS, before=batch_id, last_only=True)
        keys = ("start_station", "window_start", "window_end")
        windows = still_open.union(counted).groupBy(*keys).agg(F.sum("rentals").alias("rentals")).persist()
        closed = F.col("window_end") + F.make_dt_interval(hours=F.lit(close_after_hours)) < F.lit(read_up_to).cast("timestamp_ntz")
        closed = F.coalesce(closed, F.lit(False))
        append_batch(windows.where(closed), f"{output_uri}/closed", batch_id)
        append_batch(windows.where(~closed), f"{output_uri}/open", batch_id)
        append_batch(batch.where("NOT on_time").select("feed_seq", "rental_id", "start_time", "received_at"), f"{output_uri}/late", batch_id)
        append_batch(batch.where("on_time").select("rental_id", "feed_seq"), f"{output_uri}/on_time", batch_id)
        windows.unpersist()
        batch.unpersist()

    return _run(deliveries, write, checkpoint_uri, trigger)


def load_window_counts(spark: SparkSession, output_uri: str) -> DataFrame:
    """Every window of ``station_hourly_windows``, those still open as they
    stand: one row per (start station, window)."""
    closed = read_batches(spark, f"{output_uri}/closed", WINDOW_COUNTS)
    return closed.union(read_batches(spark, f"{output_uri}/open", WINDOW_COUNTS, last_only=True))


def load_late_deliveries(spark: SparkSession, output_uri: str) -> DataFrame:
    """Deliveries that came after their window closed, with ``counted``: whether
    an earlier delivery of the same trip was on time, so that the trip is in
    the window counts.  Deliveries without a start time are not listed."""
    late = read_batches(spark, f"{output_uri}/late", LATE_DELIVERIES)
    on_time = read_batches(spark, f"{output_uri}/on_time", ON_TIME).groupBy("rental_id").agg(F.min("feed_seq").alias("first_on_time"))
    counted = F.coalesce(F.col("first_on_time") < F.col("feed_seq"), F.lit(False)).alias("counted")
    return late.join(on_time, "rental_id", "left").select("feed_seq", "rental_id", "start_time", "received_at", counted)


# ------------------------------------------------------------- final state


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for a query started with the ``availableNow`` trigger to finish
    and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
