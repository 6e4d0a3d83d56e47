"""Live alerts: stations that run out of bikes or of free docks.

An outage is an unbroken run of a station's usable readings that are all empty
(no bike) or all full (no free dock).  Each station is a small state machine:
its state is the outage it is in, if any, and lives in Spark's state store.  A
micro-batch reports every outage that began, went on or ended in it, so an
outage is known as soon as its first reading is read, and its latest report
is what became of it.

Reports are appended through Spark's file sink, whose commit log makes them
exactly-once: a stopped job that starts again on its checkpoint neither loses
nor repeats one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from velotrip.schema import DOCK_STATUS_SCHEMA
from velotrip.streaming.feed import start_query

OUTAGE_SCHEMA = (
    "first_status_id long, station_id long, state string, started_at timestamp_ntz, ended_at timestamp_ntz, readings long"
)
REPORT_SCHEMA = f"{OUTAGE_SCHEMA}, last_status_id long"

# What is remembered of a station: the run of readings that it is in.
_RUN = "state string, first_status_id long, started_at timestamp_ntz, readings long"


def read_readings(spark: SparkSession, landing_uri: str, files_per_trigger: int = 1) -> DataFrame:
    """Readings that land as Parquet files, in ``status_id`` order from file to
    file, as a stream."""
    return (
        spark.readStream.schema(DOCK_STATUS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_uri)
    )


def _report_runs(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Outages of one station that a micro-batch began, went on with or ended."""
    rows = pd.concat(list(frames), ignore_index=True).sort_values("status_id", ignore_index=True)
    states, ids, times = rows["state"].to_numpy(), rows["status_id"].to_numpy(), rows["reported_at"]
    starts = np.flatnonzero(np.append(True, states[1:] != states[:-1]))
    ends = np.append(starts[1:], len(rows))
    runs = [[states[a], int(ids[a]), times[a], int(b - a)] for a, b in zip(starts, ends)]
    last_ids = [int(ids[b - 1]) for b in ends]
    if state.exists:
        earlier = list(state.get)
        if earlier[0] == runs[0][0]:  # the run from before goes on
            runs[0][1:] = [earlier[1], pd.Timestamp(earlier[2]), earlier[3] + runs[0][3]]
        else:
            runs.insert(0, [earlier[0], earlier[1], pd.Timestamp(earlier[2]), earlier[3]])
            last_ids.insert(0, int(ids[0]))
    ended = [*(run[2] for run in runs[1:]), None]
    state.update((runs[-1][0], runs[-1][1], runs[-1][2].to_pydatetime(), runs[-1][3]))
    found = [
        (first, key[0], kind, started, end, readings, last)
        for (kind, first, started, readings), end, last in zip(runs, ended, last_ids)
        if kind != "stocked"
    ]
    if not found:
        return
    names = ["first_status_id", "station_id", "state", "started_at", "ended_at", "readings", "last_status_id"]
    out = pd.DataFrame(found, columns=names)
    out["started_at"], out["ended_at"] = (out[name].astype("datetime64[us]") for name in ("started_at", "ended_at"))
    yield out


def report_outages(
    readings: DataFrame, stations: DataFrame, output_uri: str, checkpoint_uri: str, trigger: dict | None = None
) -> StreamingQuery:
    """Report the outages in a stream of readings (see ``read_readings``).

    A reading is usable if its station is in the register ``stations`` and its
    count is from 0 to the station's capacity.  ``load_outages`` gives the
    state of each outage from the reports at ``output_uri``.
    """
    bikes, capacity = F.col("bikes_available"), F.col("capacity")
    usable = (
        readings.join(F.broadcast(stations.select("station_id", "capacity")), "station_id")
        .where(bikes.between(0, capacity))
        .select(
            "station_id",
            "status_id",
            "reported_at",
            F.when(bikes == 0, "empty").when(bikes == capacity, "full").otherwise("stocked").alias("state"),
        )
    )
    reports = usable.groupBy("station_id").applyInPandasWithState(
        _report_runs, REPORT_SCHEMA, _RUN, "append", GroupStateTimeout.NoTimeout
    )
    return start_query(reports.writeStream.format("parquet").outputMode("append"), checkpoint_uri, trigger, output_uri)


def load_outages(spark: SparkSession, output_uri: str) -> DataFrame:
    """One row per outage as last reported: ``first_status_id``,
    ``station_id``, ``state``, ``started_at``, ``ended_at`` (NULL while it
    lasts) and ``readings``."""
    reports = spark.read.schema(REPORT_SCHEMA).parquet(output_uri)
    # An outage ends on a later reading than its last report, or on a new state.
    latest = F.max_by(F.struct("station_id", "state", "started_at", "ended_at", "readings"), F.struct("last_status_id", "readings"))
    return reports.groupBy("first_status_id").agg(latest.alias("outage")).select("first_status_id", "outage.*")


STATION_OUTAGES_SQL = """
WITH used AS (
  SELECT status_id, station_id, reported_at,
         CASE bikes_available WHEN 0 THEN 'empty' WHEN capacity THEN 'full' ELSE 'stocked' END AS state
  FROM dock_status JOIN stations USING (station_id) WHERE bikes_available BETWEEN 0 AND capacity),
begun AS (
  SELECT *, state IS DISTINCT FROM LAG(state) OVER own AS begins FROM used
  WINDOW own AS (PARTITION BY station_id ORDER BY status_id)),
runs AS (
  SELECT *, SUM(begins::INT) OVER (PARTITION BY station_id ORDER BY status_id) AS run FROM begun),
spans AS (
  SELECT station_id, run, state, MIN(status_id) AS first_status_id, arg_min(reported_at, status_id) AS started_at,
         COUNT(*) AS readings FROM runs GROUP BY ALL)
SELECT first_status_id, station_id, state, started_at, ended_at, readings
FROM (SELECT *, LEAD(started_at) OVER (PARTITION BY station_id ORDER BY run) AS ended_at FROM spans)
WHERE state <> 'stocked'
"""
