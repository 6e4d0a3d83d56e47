"""velotrip: analytics over station-based bike rental trips on Apache Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from
Spark's DataFrame API, so Catalyst can push filters into scans, prune
columns and plan partial aggregation before any shuffle.  Nothing here
creates a session, collects rows or prints.

Subpackages:

* ``velotrip.functions``  -- shared column expressions (hour as written,
  exact revenue, age bands, tie-broken ordering).
* ``velotrip.operators``  -- the analyses themselves.
* ``velotrip.sources``    -- Parquet tables, CSV export files, the
  date-partitioned columnar store.
* ``velotrip.plans``      -- whole jobs: the report, the analysis run, the
  SQL view, station graphs, models and one entry per named query.
* ``velotrip.streaming``  -- Structured Streaming jobs over the live feed.
"""

from velotrip.schema import RENTAL_COLUMNS, RENTAL_SCHEMA

__all__ = ["RENTAL_COLUMNS", "RENTAL_SCHEMA"]
